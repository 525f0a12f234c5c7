"""Tell prose from junk without hand-made labels.

Simple labellers vote on every document by its symbols, capitals, separators,
repetitions and common words. Expectation-maximisation estimates from the
votes of all documents how accurate each labeller is, and with that the chance
that a document is good. A linear classifier on hashed features then learns
these chances. It sees the measures finely graded and the letters of the whole
text, three at a time, and so decides where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.batches import slices
from cardledger.llm.shared import BATCH_BYTES, LEAN_BATCH, Workspace, options
from cardledger.llm.weak_labels import posteriors

#: Documents the classifier is fitted to, taken by the hash of their ids. All documents count in the estimates.
TRAINING_DOCS = 20_000
#: Features for the graded measures, and for the text itself: every three bytes in a row fall into one by their hash.
FEATURES = 4096
TRIPLES_BITS = 9
#: Bytes of text whose triples are hashed at a time.
PIECE = 1 << 20
#: Steps into which a measure is graded.
GRADES = 20
#: Signs of junk: words that show it, and the share of them from which on the labeller votes against a text. Below that
#: it abstains, as the lack of one kind of junk says little.
SIGNS = {
    "symbols": r"[#$%&*<>\\^~{}\[\]|]",
    "shouts": "^[^a-zß-öø-ÿ]*[A-ZÀ-ÖØ-Þ]{2}[^a-zß-öø-ÿ]*$",
    "separators": r"^[|/\\_-]+$",
}
BOUNDS = {"symbols": 0.25, "shouts": 0.4, "separators": 0.2, "repeats": 0.4}
#: A text with less than this part of every bound has a vote for it.
PLAIN = 0.25
#: Very common words of English, German, French and Spanish. Their labeller votes for a text from the upper share on,
#: and against it up to the lower.
COMMON = "the of and to in is that it for on was der die und ist das von zu den le la les de et en un que el los y con del"
COMMON_BOUNDS = (0.01, 0.08)
MEASURES = ("words", *BOUNDS, "common")
#: In texts with fewer words, a lack of common words says nothing. Those that are there still count.
LEAST_WORDS = 12


def shares(texts: pa.Array) -> dict[str, np.ndarray]:
    """The number of words of each text, and the shares of those that show each sign.

    Signs are looked up once for each distinct word of the batch.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    words = lists.flatten().dictionary_encode()
    distinct, codes = words.dictionary, words.indices.to_numpy()
    real = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes]
    again = np.zeros(len(codes), dtype=bool)
    again[1:] = codes[1:] == codes[:-1]
    again[bounds[:-1][np.diff(bounds) > 0]] = False

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags & real)])[bounds])

    def shown(by: pa.Array) -> np.ndarray:
        return by.to_numpy(zero_copy_only=False)[codes]

    n = count(real)
    found = {name: count(shown(pc.match_substring_regex(distinct, sign))) for name, sign in SIGNS.items()}
    # A common word that only repeats the word before it shows nothing.
    common = shown(pc.is_in(distinct, value_set=pa.array(COMMON.split(), distinct.type)))
    found |= {"repeats": count(again), "common": count(common & ~again)}
    return {"words": n} | {name: c / np.maximum(n, 1) for name, c in found.items()}


def triples(data: np.ndarray) -> np.ndarray:
    """The feature of every three bytes in a row."""
    a, b, c = (data[i:len(data) - 2 + i].astype(np.uint32) for i in range(3))
    return ((a << 16 | b << 8 | c) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLES_BITS)


def _texts(texts: pa.Array) -> list[np.ndarray]:
    """The bytes of each text; none for null."""
    rows = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    ends = np.frombuffer(rows.buffers()[1], dtype=np.int64)[rows.offset:rows.offset + len(rows) + 1].tolist()
    data = np.frombuffer(rows.buffers()[2] or b"", dtype=np.uint8)
    return [data[start:end] for start, end in zip(ends[:-1], ends[1:])]


def profile(text: np.ndarray) -> np.ndarray:
    """The share that each feature has in the triples of a text. Long texts are handled piece by piece."""
    found = np.zeros(1 << TRIPLES_BITS)
    for start in range(0, len(text) - 2, PIECE):
        found += np.bincount(triples(text[start:start + PIECE + 2]), minlength=len(found))
    return found / max(1, len(text) - 2)


def weighed(text: np.ndarray, weights: np.ndarray) -> float:
    """The sum of a text's :func:`profile` by ``weights``."""
    pieces = (weights[triples(text[start:start + PIECE + 2])].sum() for start in range(0, len(text) - 2, PIECE))
    return float(sum(pieces)) / max(1, len(text) - 2)


def measured(docs: DataFrame, text_col: str = "text", weights: np.ndarray | None = None, profiles: bool = False) -> DataFrame:
    """``row`` (all columns of ``docs`` as one), ``measures`` and ``wording``.

    ``wording`` is what the text weighs by ``weights``, or its whole profile if asked for, else empty.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shares(batch["text"])
            texts = _texts(batch["text"]) if profiles or weights is not None else [None] * batch.num_rows
            wording = [[] if text is None else profile(text) if profiles else [weighed(text, weights)] for text in texts]
            yield pa.record_batch({"row": batch["row"], "measures": pa.StructArray.from_arrays(
                [pa.array(found[name]) for name in MEASURES], names=list(MEASURES)), "wording": pa.array(wording, pa.list_(pa.float64()))})

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    kinds = ", ".join(f"{name}: {'bigint' if name == 'words' else 'double'}" for name in MEASURES)
    return rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, measures struct<{kinds}>, wording array<double>")


def _short(measured: str) -> Column:
    return F.col(f"{measured}.words") < LEAST_WORDS


def votes(measured: str):
    against = [F.when(F.col(f"{measured}.{name}") >= bound, -1).otherwise(0) for name, bound in BOUNDS.items()]
    sign = F.greatest(*(F.col(f"{measured}.{name}") / bound for name, bound in BOUNDS.items()))
    common, (low, high) = F.col(f"{measured}.common"), COMMON_BOUNDS
    # Common words speak for a text only as long as no sign of junk does against it: junk may be made of prose.
    return F.array(*against, F.when(sign < PLAIN, 1).otherwise(0),
                   F.when((common >= high) & (sign < 1), 1).when((common <= low) & ~_short(measured), -1).otherwise(0))


def _grades(measured: str) -> list[Column]:
    """A word for each measure's grade."""
    grades = {name: F.least(F.floor(F.sqrt(f"{measured}.{name}") * GRADES), F.lit(2 * GRADES)).cast("string") for name in MEASURES[1:]}
    grades["common"] = F.when(_short(measured) & (F.col(f"{measured}.common") <= COMMON_BOUNDS[0]), "short").otherwise(grades["common"])
    return [F.concat(F.lit(f"{name}:"), grade) for name, grade in grades.items()]


@dataclass(frozen=True)
class Scorer:
    """A fitted linear classifier: what each grade and each triple of letters says for a text."""

    start: float
    grades: dict[str, float]
    triples: np.ndarray

    def good(self, measured: str, wording: str) -> Column:
        """The chance that a text is good; 1 for texts without words."""
        known = F.create_map(*(F.lit(x) for pair in self.grades.items() for x in pair))
        odds = F.lit(self.start) + F.col(wording)[0] + sum(F.try_element_at(known, grade) for grade in _grades(measured))
        return F.when(F.col(f"{measured}.words") == 0, 1.0).otherwise(1 / (1 + F.exp(-odds)))


def fit(docs: DataFrame, measures: DataFrame, training_docs: int = TRAINING_DOCS) -> Scorer | None:
    """The classifier for ``docs`` (``doc_id, text``) with their stored ``doc_id, measures``; None if no text has words."""
    voted = measures.filter("measures.words > 0").withColumn("votes", votes("measures"))
    # A row per combination of votes: at most 3 to the power of the labellers.
    chances = posteriors({tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()})
    if not chances:
        return None
    known = docs.sparkSession.createDataFrame([(list(v), p) for v, p in chances.items()], "votes array<int>, good double")
    place = F.xxhash64("doc_id")
    last = voted.select(place.alias("place")).distinct().orderBy("place").limit(training_docs).agg(F.max("place")).first()[0]
    # One row per id, so that the sample stays bounded if an id repeats without end.
    sample = measured(docs.filter(place <= last), profiles=True).filter("measures.words > 0").select(
        "row.doc_id", "measures", votes("measures").alias("votes"), "wording").dropDuplicates(["doc_id"])
    both = sample.join(F.broadcast(known), "votes").select("measures", "wording", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("side"))
    hashing = HashingTF(numFeatures=FEATURES, inputCol="grades", outputCol="graded")
    rows = hashing.transform(both.select(F.array(*_grades("measures")).alias("grades"), array_to_vector("wording").alias("wording"), "side.*"))
    rows = VectorAssembler(inputCols=["graded", "wording"], outputCol="features").transform(rows).select("features", "label", "weight")
    with options(docs.sparkSession, {BATCH_BYTES: LEAN_BATCH}):
        model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(rows)
    weights = model.coefficients.toArray()
    words = [f"{name}:{grade}" for name in MEASURES[1:] for grade in [*range(2 * GRADES + 1), "short"]]
    return Scorer(float(model.intercept), {word: float(weights[hashing.indexOf(word)]) for word in words}, weights[FEATURES:])


def _scored(docs: DataFrame, ids: DataFrame, training_docs: int, text_col: str) -> DataFrame:
    """``row, measures, quality`` of ``docs``; ``ids`` are their ``doc_id, text``. Texts are read anew for each step and never shuffled."""
    stored = Workspace(docs.sparkSession, "quality").store(measured(ids).select("row.doc_id", "measures"), "measures")
    scorer = fit(ids, stored, training_docs)
    if scorer is None:
        return measured(docs, text_col).withColumn("quality", F.lit(1.0))
    return measured(docs, text_col, scorer.triples).withColumn("quality", scorer.good("measures", "wording"))


def quality(docs: DataFrame, training_docs: int = TRAINING_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, row, measures, votes, quality, kept``.

    ``quality`` is the chance that the text is good; ``kept`` holds from one
    half on. Null and empty texts and others without words are kept: there is
    nothing to hold against them. ``row`` is the
    row's ``monotonically_increasing_id`` in ``docs``. Repeated rows get the
    same verdict; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    return _scored(rows, rows.select("doc_id", "text"), training_docs, "text").select(
        "row.doc_id", "row.row", "measures", votes("measures").alias("votes"), "quality", (F.col("quality") >= 0.5).alias("kept"))


def good(docs: DataFrame, training_docs: int = TRAINING_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`quality` keeps, with all their columns."""
    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _scored(docs, ids, training_docs, text_col).filter("quality >= 0.5").select("row.*")
