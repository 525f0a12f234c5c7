"""Several output tables of a job that change together.

A run writes its rows to new folders, which nobody reads yet, and then
publishes them all with one small file, the next version. A run that is stopped
before that leaves no trace in what readers see, wherever it was stopped, and
the next run can do its work as if it had never begun. Two runs that start from
the same version cannot both publish the next one.

A folder of tables looks like this::

    versions/00000000000000000007    the runs whose rows make up version 7
    decisions/<run>/*.parquet
    adjustments/<run>/*.parquet
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Tables:
    """The tables of a folder as of its latest version when this object was made."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.version, self.runs = self._latest()

    def _path(self, *names: str):
        return self._hadoop.Path("/".join((self.folder, *names)))

    def _latest(self) -> tuple[int, list[str]]:
        files = self._path("versions").getFileSystem(self._conf)
        if not files.exists(self._path("versions")):
            return 0, []
        names = [status.getPath().getName() for status in files.listStatus(self._path("versions"))]
        numbers = [int(name) for name in names if name.isdigit()]
        if not numbers:
            return 0, []
        text = self.spark.read.text(str(self._path("versions", f"{max(numbers):020d}")), wholetext=True).first()[0]
        return max(numbers), json.loads(text)

    def read(self, table: str, schema: str | T.StructType, runs: list[str] | None = None) -> DataFrame:
        """The rows of all runs that make up this version, or of some of them."""
        runs = self.runs if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{table}/{run}" for run in runs))

    def begin(self, replace: bool = False) -> Run:
        """A new run, whose rows are added to this version's, or replace them."""
        return Run(self, [] if replace else self.runs)


class Run:
    """Output rows that readers see once all are written and published."""

    def __init__(self, tables: Tables, before: list[str]):
        self.tables, self.before = tables, before
        self.name = uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame, *by: str) -> DataFrame:
        """Write the rows, in a folder for each value of ``by``, and read them back, so that nothing is computed twice."""
        path = f"{self.tables.folder}/{table}/{self.name}"
        rows.write.parquet(path, partitionBy=list(by) or None)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def publish(self, parts: list[str] | None = None) -> int:
        """Make everything written, or only these folders of it, part of the next version.

        Fails if another run has published that version first.
        """
        tables = self.tables
        number = tables.version + 1
        draft, target = tables._path("versions", f".{self.name}"), tables._path("versions", f"{number:020d}")
        stream = draft.getFileSystem(tables._conf).create(draft, False)
        stream.write(bytearray(json.dumps([*self.before, *([self.name] if parts is None else (f"{self.name}/{part}" for part in parts))]).encode()))
        stream.close()
        jvm = tables.spark.sparkContext._jvm
        no_options = tables.spark.sparkContext._gateway.new_array(getattr(tables._hadoop, "Options$Rename"), 0)
        try:
            # Without the option to overwrite, the second of two runs fails here.
            tables._hadoop.FileContext.getFileContext(jvm.java.net.URI(tables._path().toUri().toString()), tables._conf).rename(
                draft, target, no_options)
        except Py4JJavaError as exc:
            raise RuntimeError(f"another run has published version {number} of {tables.folder}") from exc
        return number
