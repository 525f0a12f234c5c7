import pytest

from cardledger.session import scratch_dir

DOCS = "doc_id long, text string, source string, ids int, row string, component int"


@pytest.fixture
def stored(spark):
    """Stores made-up documents; the further columns have names that operators use inside."""

    def store(rows):
        path = scratch_dir(spark, "documents")
        full = [(doc_id, text, source, 1, "x", 2) for doc_id, text, source in rows]
        spark.createDataFrame(full, DOCS).repartition(3, "doc_id").write.parquet(path)
        return spark.read.schema(DOCS).parquet(path)

    return store
