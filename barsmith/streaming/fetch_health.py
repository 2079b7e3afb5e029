"""Count landed responses by fetch hour, status and failure reason while they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.ingest import validate_payloads
from barsmith.session import work_dir
from barsmith.sources.payloads import read_payload_stream


def start_fetch_health(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the watch; returns the running query.

    Each micro-batch logs one narrow row for each response under its batch id,
    so a batch that runs again after a stop replaces its own rows. Progress is
    kept in ``<root>/checkpoint``.
    """

    def log(batch: DataFrame, batch_id: int) -> None:
        # Subtracted, as date_trunc would go through the session's time zone.
        past = F.make_dt_interval(mins=F.minute("fetched_at"), secs=F.extract(F.lit("SECOND"), "fetched_at"))
        hour = (F.col("fetched_at") - past).alias("fetch_hour")
        seen = validate_payloads(batch).select("payload_id", hour, "status_code", "reason", "landed_at")
        seen.write.mode("overwrite").parquet(f"{root}/responses/batch_id={batch_id}")

    writer = read_payload_stream(spark, landing, files_per_batch).writeStream.foreachBatch(log)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Counts over everything logged so far; a response landed twice counts once."""
    return spark.read.parquet(f"{root}/responses").groupBy("fetch_hour", "status_code", "reason").agg(
        F.count_distinct("payload_id").alias("responses"), F.max("landed_at").alias("last_landed_at")
    )


def run_stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses and return their counts."""
    root = work_dir(spark, "fetch-health")
    start_fetch_health(spark, f"{data_dir.rstrip('/')}/quote_payloads.parque[t]", root).awaitTermination()
    return fetch_health(spark, root)
