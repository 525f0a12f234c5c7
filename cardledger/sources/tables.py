"""Readers for the ledger tables, always with their declared schemas.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Nothing is inferred: every reader passes the schema
from :mod:`cardledger.schemas`, so a drifting file fails loudly instead of
changing a column's type.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardledger import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What a job has written to ``path`` so far; no rows if that is nothing.

    Only a missing path counts as nothing written. Any other failure, such as
    denied access, is raised, or a job would repeat what it has done before.
    """
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(nothing.schema).parquet(path).select(*nothing.columns)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


class Ledger:
    """The ledger tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def card_applications(self) -> DataFrame:
        return self.table("card_applications")

    @property
    def purchase_requests(self) -> DataFrame:
        return self.table("purchase_requests")

    @property
    def purchase_log(self) -> DataFrame:
        return self.table("purchase_log")

    @property
    def decision_log(self) -> DataFrame:
        return self.table("decision_log")

    @property
    def limit_log(self) -> DataFrame:
        return self.table("limit_log")

    @property
    def balance_log(self) -> DataFrame:
        return self.table("balance_log")

    @property
    def adjustment_log(self) -> DataFrame:
        return self.table("adjustment_log")

    @property
    def topic_records(self) -> DataFrame:
        return self.table("topic_records")

    @property
    def card_queries(self) -> DataFrame:
        return self.table("card_queries")

    @property
    def append_times(self) -> DataFrame:
        return self.table("append_times")
