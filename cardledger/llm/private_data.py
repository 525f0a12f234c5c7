"""Find personal data in texts by letting several weak labellers vote.

Patterns find the certain spans: e-mail addresses, IP addresses, card numbers
and phone numbers in their usual forms. Wider patterns find candidates in
unusual forms, such as a phone number without a country code. On each
candidate several labellers vote: its own form, a gazetteer of words that
announce personal data, and its surroundings. Expectation-maximisation
estimates from the votes of all documents how reliable each labeller is, and
a classifier trained on the resulting odds decides about each candidate.

All steps are column expressions. Only counts per combination of votes, of
which there are a few dozen, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.shared import Workspace
from cardledger.llm.weak_labels import Votes, chance, posteriors

#: Possessive repeats keep every search linear, also in very long runs of letters or digits. A run is entered at its
#: start or right after the last match only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: An address's parts are numbers up to 255, with or without leading zeros.
ADDRESS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Unusual forms: written-out address signs, and grouped digits without a country code.
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?(?:at|AT) ?[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[\[(] ?(?:dot|DOT) ?[\])]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9A-Za-z+.,$-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9A-Za-z]|[.,-][0-9])",
}
#: Words that announce personal data, in lower case.
ANNOUNCED = r"\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|mail|e-mail|email|write to|reach)\b[^0-9@]{0,12}$"
DENIED = r"\b(?:version|build|isbn|issn|order|invoice|page|pages|serial|part|no|id|total|sum)\b[^0-9@]{0,6}$"
#: Characters of context before a candidate.
CONTEXT = 24
LABELLERS = ("form", "announced", "denied", "separators")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(ADDRESS),
    "card": lambda match: F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(10, 15),
}


SPAN = "struct<start:int,rank:int,kind:string,end:int,match:string,before:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it; null values are passed over.

    Every pass doubles how far back the results reach, so an array of n values takes n log n steps.
    """
    def double(done: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(done, lambda value, i: F.coalesce(combine(value, F.get(done, i - back)), value, F.get(done, i - back)))

    return _with(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(v))) - 1), v, double))


def spans(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """All valid matches of a pattern, leftmost first, as an array of ``SPAN``.

    ``end`` is exclusive, and ``before`` is the nearest text between the match and the one before it.
    The texts between the matches tell where these stand, in characters.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(matches.alias("match"), F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("between"))

    def span(piece: Column, end: Column) -> Column:
        return F.struct((end - F.length(piece["match"])).alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"),
                        F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("match"),
                        F.right(piece["between"], F.lit(CONTEXT)).alias("before"))

    def place(found: Column) -> Column:
        lengths = F.transform(found, lambda piece: F.length(piece["between"]) + F.length(piece["match"]))
        return F.zip_with(found, running(lengths, lambda a, b: a + b), span)

    placed = F.filter(_with(pieces, place), lambda s: valid(s["match"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def apart(candidates: Column, certain: Column) -> Column:
    """The candidates that overlap no certain span. Sorted together, only the nearest certain ends and starts matter."""
    def marked(found: Column, is_candidate: bool) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(is_candidate).alias("candidate"), s.alias("span")))

    def free(both: Column) -> Column:
        ends = running(F.transform(both, lambda s: F.when(~s["candidate"], s["span"]["end"])), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(~s["candidate"], s["start"]))), F.least))
        near = F.arrays_zip(both.alias("own"), ends.alias("reached"), starts.alias("next"))
        kept = F.filter(near, lambda s: s["own"]["candidate"] & (F.coalesce(s["reached"], F.lit(0)) <= s["own"]["start"])
                        & (F.coalesce(s["next"], s["own"]["span"]["end"]) >= s["own"]["span"]["end"]))
        return F.transform(kept, lambda s: s["own"]["span"])

    both = F.array_sort(F.concat(marked(certain, False), marked(candidates, True)))
    return F.when(F.size(candidates) > 0, _with(both, free)).otherwise(candidates)


def votes(span: Column) -> Column:
    """What each labeller says of a candidate: 1 for personal data, -1 against it, 0 for nothing."""
    before, match, is_phone = F.lower(span["before"]), span["match"], span["kind"] == "phone"
    usual = F.when(is_phone, F.length(_digits(match)) == 10).otherwise(F.lower(match).rlike("(?:com|org|net|edu|gov)$"))
    one_sign = F.regexp_replace(match, "[^.-]", "").rlike(r"^(?:\.*|-*)$")
    return F.array(
        F.when(usual, 1).otherwise(-1),
        F.when(before.rlike(ANNOUNCED), 1).otherwise(0),
        F.when(before.rlike(DENIED), -1).otherwise(0),
        F.when(~is_phone, 0).when(one_sign, 1).otherwise(-1),
    )


def train(counts: Mapping[Votes, int], steps: int = 300) -> list[float]:
    """Weights of a logistic classifier on the votes, the last a constant, fitted to the posterior chances."""
    chances, total = posteriors(counts), sum(counts.values())
    weights = [0.5] * (max(map(len, counts), default=len(LABELLERS)) + 1)
    for _ in range(steps):
        slopes = [0.001 * w for w in weights]
        for votes, n in counts.items():
            inputs = (*votes, 1)
            miss = chance(sum(w * x for w, x in zip(weights, inputs))) - chances[votes]
            slopes = [slope + n / total * miss * x for slope, x in zip(slopes, inputs)]
        weights = [w - slope for w, slope in zip(weights, slopes)]
    return weights


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, certain, added``, two arrays of spans ordered by start.

    A span has ``start, rank, kind, end, match, before``, with places in characters and
    ``end`` exclusive. ``certain`` holds the usual forms, whatever the labellers
    say. ``added`` holds the candidates that the classifier accepts; none
    overlaps a certain span. A null or empty text has no spans; repeated rows
    each give a row, and an empty table gives none.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    certain = F.concat(*(spans(text, p, kind, VALID[kind]) for kind, p in PATTERNS.items()))
    wider = F.concat(*(spans(text, p, kind, lambda match: F.lit(True)) for kind, p in CANDIDATES.items()))
    rows = rows.select("doc_id", F.array_sort(certain).alias("certain"), wider.alias("wider"))
    judged = F.transform(apart(F.col("wider"), F.col("certain")), lambda s: F.struct(s.alias("span"), votes(s).alias("votes")))
    found = Workspace(docs.sparkSession, "private-data").store(rows.select("doc_id", "certain", judged.alias("judged")), "spans")

    # A row per kind and combination of votes: a few dozen at most.
    tally = found.select(F.explode("judged").alias("j")).groupBy("j.span.kind", "j.votes").count().collect()
    weights = {kind: train({tuple(r["votes"]): r["count"] for r in tally if r["kind"] == kind}) for kind in CANDIDATES}

    def accepted(candidate: Column) -> Column:
        score = {kind: sum((candidate["votes"][i] * w for i, w in enumerate(ws[:-1])), F.lit(ws[-1])) for kind, ws in weights.items()}
        return F.greatest(*(F.when(candidate["span"]["kind"] == kind, s > 0).otherwise(False) for kind, s in score.items()))

    added = F.transform(F.filter("judged", accepted), lambda candidate: candidate["span"])
    return found.select("doc_id", "certain", F.array_sort(added).alias("added"))
