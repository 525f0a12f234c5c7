"""The purchase service: requests and ledger logs stream in, outcomes stream out.

One query does it all. Requests pass once per request id, are validated and
join the ledger's events, and the keyed fold judges each card's events in
order. A batch that is replayed after a stop replaces what it wrote, so the outputs
together hold every decision once. State is never dropped: a copy of a
request or purchase is recognised however late it comes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger import schemas as S
from cardledger.operators import fold
from cardledger.plans import requests as requests_plan
from cardledger.sources.tables import table_path
from cardledger.streaming.jobs import fold_stream, persisted, use_rocksdb_state, write_batch
from cardledger.streaming.once import once_per

INPUTS = ("purchase_requests", "purchase_log", "limit_log", "balance_log", "adjustment_log")
#: Take all that has arrived, then stop.
DRAIN = {"availableNow": True}


def service_events(streams: dict[str, DataFrame]) -> DataFrame:
    """All five inputs as events of the keyed fold."""
    first = once_per(streams["purchase_requests"], "request_id")
    logged = once_per(streams["purchase_log"], "id")
    return fold.union_events(
        fold.limit_events(streams["limit_log"]),
        fold.balance_events(streams["balance_log"]),
        fold.adjustment_events(streams["adjustment_log"]).drop("amount"),
        *(rows.withColumn("micros", F.unix_micros("ts")).drop("amount", "ts")
          for rows in (fold.purchase_events(logged), requests_plan.request_purchases(first))),
    )


def _write(output: str):
    """Writes all outputs of a micro-batch, each into the batch's own partition."""

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.withColumns({
            "amount": fold.from_cents(F.col("cents")), "balance_after": fold.from_cents(F.col("after")), "ts": F.timestamp_micros("micros")})
        bought, accepted = F.col("kind") == fold.KIND_PURCHASE, F.col("reason") == S.OK
        outcomes = requests_plan.judged_requests(rows)
        outputs = {
            "outcomes": outcomes,
            "refused": requests_plan.derived_outputs(outcomes)["refused"],
            "purchases": requests_plan.derived_outputs(outcomes)["purchases"],
            "decisions": rows.filter(bought & F.col("error").isNull()).select(
                "id", "card_no", "amount", "ts", "seq", "reason", requests_plan.outcome(F.col("reason")).alias("status"), "balance_after"),
            "adjustments": rows.filter(accepted).select(
                F.col("id").alias("source_id"), "card_no", "amount", "ts", "seq", F.lit(S.PURCHASE).alias("type")),
            "balances": rows.filter(accepted | F.col("kind").isin(fold.KIND_BALANCE, fold.KIND_ADJUSTMENT)).select(
                "card_no", "seq", F.col("balance_after").alias("balance")),
        }
        for name, part in outputs.items():
            write_batch(part, f"{output}/{name}", number)

    return persisted(write)


def start_purchase_service(streams: dict[str, DataFrame], output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the service over one streaming DataFrame for each of ``INPUTS``.

    ``trigger`` has the arguments of Spark's ``trigger``: ``DRAIN``, or
    ``{"processingTime": "10 seconds"}`` to keep running. Outputs below ``output`` are ``outcomes`` (one row per request), ``refused``, ``purchases`` (the
    requests that were recorded), ``decisions`` (of all purchases), ``adjustments`` and ``balances``.
    """
    use_rocksdb_state(streams["purchase_requests"].sparkSession)
    rows = fold_stream(service_events(streams))
    return rows.writeStream.foreachBatch(_write(output.rstrip("/"))).option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()


class Service:
    """A service run that another process can ask to stop, by a file in the output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output, self.name = spark, output.rstrip("/"), uuid.uuid4().hex

    def _path(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.output, "_service", *names)))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def run(self, query: StreamingQuery, poll_seconds: int = 5) -> None:
        """Wait until the query ends, or stop it when asked to. A batch cut short is done anew after the next start."""
        running = self._path("running", self.name)
        self._files().create(running, False).close()
        try:
            while not query.awaitTermination(poll_seconds):
                if self._files().exists(self._path("stop", self.name)):
                    query.stop()
        finally:
            self._files().delete(running, False)

    def stop_all(self) -> int:
        """Ask all running services of this output to stop; returns how many were asked."""
        if not self._files().exists(self._path("running")):
            return 0
        names = [status.getPath().getName() for status in self._files().listStatus(self._path("running"))]
        for name in names:
            self._files().create(self._path("stop", name), True).close()
        return len(names)


def run_purchase_service(spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None) -> dict[str, str]:
    """Streaming job: serve requests and logs as their files arrive in the folders ``<input_dir>/<table>.parquet``.

    With ``every``, such as ``10 seconds``, it runs until it is stopped; without, until
    all that has arrived is done. It goes on where an earlier run stopped.
    """
    out = output_dir.rstrip("/")
    streams = {name: spark.readStream.schema(S.TABLES[name]).parquet(table_path(input_dir, name)) for name in INPUTS}
    query = start_purchase_service(streams, out, f"{out}/_checkpoint", {"processingTime": every} if every else DRAIN)
    Service(spark, out).run(query)
    return {name: f"{out}/{name}" for name in ("outcomes", "refused", "purchases", "decisions", "adjustments", "balances")}


def stop_purchase_service(spark: SparkSession, input_dir: str, output_dir: str) -> int:
    """Ask the services that write to ``output_dir`` to stop; returns how many there are."""
    return Service(spark, output_dir).stop_all()
