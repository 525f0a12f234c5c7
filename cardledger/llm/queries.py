"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import decontamination, exact_dedup, lexical_search, matrices, mixing, near_duplicates as near, neighbours, packing, phrases, private_data as private, quality, repeated_passages as passages
from cardledger.llm.shared import Workspace, table


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def packed_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of packed token ids, segment lengths and positions, ready for training."""
    return matrices.packed_matrices(table(spark, sf_dir, "documents"), packing.default_tokenizer())


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes to bring its source to the target."""
    return mixing.taken_words(table(spark, sf_dir, "documents")).drop("row")


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind and place."""
    found = private.private_spans(table(spark, sf_dir, "documents"))

    def count(kind):
        return F.size(F.filter("certain", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, private.PATTERNS), F.sha2(places("certain"), 256).alias("base_sha256"),
                        places(F.array_sort(F.concat("certain", "added"))).alias("spans"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being good prose, and whether it stays."""
    return quality.quality(table(spark, sf_dir, "documents")).select("doc_id", "votes", "quality", "kept")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what remains without it."""
    cut = passages.without_repeats(table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near.near_duplicates(table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in passages of test items, and in which items."""
    found = decontamination.contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.phrases(table(spark, sf_dir, "documents"))


def related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each test item, by the weight of their common words."""
    index = Workspace(spark, "search-index").store(lexical_search.index(table(spark, sf_dir, "documents")), "index")
    return lexical_search.search(index, table(spark, sf_dir, "benchmark"))
