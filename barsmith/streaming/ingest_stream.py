"""Keep the bar table folded up to date from a stream of landed responses.

Each micro-batch is parsed and reduced to per (run day, symbol, date)
partial aggregates: the day's best record and whether that day holds a value
that cannot be stored. The partials are associative. They are logged by month
and batch, and a small log of run days says which months each run delivered
and whether it failed.

A batch can change the months it delivered, and those of a run that its rows
make fail. Only these months are read from the log, recomputed from the
starting table and the winners among runs that have not failed, and
overwritten. A run whose offending response lands late therefore drops out
again, an earlier fetch never beats a later one whatever the landing order,
and copies change nothing.

The months never depend on what the table held before. A batch that stopped
part way, even between two months, is repeated from the checkpoint and writes
the same months again, so a restart neither loses nor double-applies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from barsmith.operators import ingest as ing
from barsmith.operators.upsert import KEYS, upsert_bars
from barsmith.plans.daily_ingest import ingest_frames
from barsmith.plans.inputs import load
from barsmith.schemas import BAR_FIELDS, MARKET_DATA
from barsmith.session import work_dir
from barsmith.sources.payloads import read_payload_stream
from barsmith.sources.tables import current_path, read_table, table_exists, with_schema, write_table

#: ``held`` is false for a bar that only failed runs delivered.
STREAM_BARS = StructType([*MARKET_DATA, StructField("held", BooleanType()), StructField("month", DateType())])


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def _overwrite_months(rows: DataFrame, path: str, *partitions: str) -> None:
    writer = rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month", *partitions).parquet(path)


class StreamIngest:
    """The micro-batch function of the streaming ingest, bound to its folders."""

    def __init__(self, root: str, start: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.start = start

    @property
    def table_dir(self) -> str:
        return f"{self.root}/market_data"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = with_schema(self.start if self.start is not None else spark.createDataFrame([], MARKET_DATA), MARKET_DATA)
        if not table_exists(spark, self.table_dir):
            write_table(start.select("*", F.lit(True).alias("held"), _month()).hint("rebalance", "month"), self.table_dir, ["month"])
        frames = ingest_frames(batch, persist=True)
        try:
            frames.rejects.write.mode("overwrite").parquet(f"{self.root}/rejects/batch_id={batch_id}")
            frames.offending.write.mode("overwrite").parquet(f"{self.root}/offending/batch_id={batch_id}")
            daily = ing.daily_best(frames.coerced).select("*", _month(), F.lit(batch_id).cast("long").alias("batch_id"))
            _overwrite_months(daily, f"{self.root}/partials", "batch_id")
        finally:
            frames.entries.unpersist()
        months = self._log_runs(spark, daily.schema, batch_id)
        if months:
            _overwrite_months(self._bars_of(start, daily.schema, months), current_path(spark, self.table_dir))

    def _partials(self, spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
        partials = f"{self.root}/partials"
        return spark.read.schema(schema).option("basePath", partials).parquet(*(f"{partials}/{folder}" for folder in folders))

    def _log_runs(self, spark: SparkSession, schema: StructType, batch_id: int) -> list[dt.date]:
        """Log the months of each run day in a batch; returns the months that the batch can change."""
        mine = self._partials(spark, schema, [""]).where(F.col("batch_id") == batch_id)
        runs = mine.groupBy("run_date", "month").agg(F.max("any_bad").alias("any_bad"))
        runs.write.mode("overwrite").parquet(f"{self.root}/runs/batch_id={batch_id}")
        logged = spark.read.parquet(f"{self.root}/runs")
        own = F.col("batch_id") == batch_id
        failing = F.broadcast(ing.failed_days(logged.where(own)))
        months = logged.where(own).select("month").union(logged.join(failing, "run_date", "left_semi").select("month"))
        return sorted(r.month for r in months.distinct().collect())  # one for each calendar month at most

    def _bars_of(self, start: DataFrame, schema: StructType, months: list[dt.date]) -> DataFrame:
        """All bars of some months: the starting ones, upserted with the winners of runs that have not failed.

        Keys that only failed runs delivered stay as rows that are not held, so
        that a month which loses its last bar is overwritten too.
        """
        spark = start.sparkSession
        failed = ing.failed_days(spark.read.parquet(f"{self.root}/runs")).withColumn("failed", F.lit(True))
        logged = self._partials(spark, schema, [f"month={month}" for month in months])
        valid = F.when(F.col("failed").isNull(), F.col("w"))
        best = logged.join(F.broadcast(failed), "run_date", "left").groupBy(*KEYS).agg(F.max(valid).alias("w"))
        landed = best.select(*KEYS, *[F.col("w")[c].alias(c) for c in BAR_FIELDS], F.col("w").isNotNull().alias("held"))
        stored = start.where(F.col("date") >= months[0]).where(_month().isin(months))
        bars = with_schema(upsert_bars(stored, landed.where("held")), MARKET_DATA).withColumn("held", F.lit(True))
        lost = with_schema(landed.where("not held"), MARKET_DATA).withColumn("held", F.lit(False))
        return bars.unionByName(lost).withColumn("month", _month())


def start_stream_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    start: DataFrame | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the streaming ingest; returns the running query.

    ``landing`` is a folder of landed response files or a pattern; progress is kept in
    ``<root>/checkpoint``.
    """
    stream = read_payload_stream(spark, landing, files_per_batch)
    writer = stream.writeStream.foreachBatch(StreamIngest(root, start)).option(
        "checkpointLocation", f"{root.rstrip('/')}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_ingest(spark: SparkSession, landing: str, root: str, start: DataFrame | None = None) -> DataFrame:
    """Fold every delivery landed so far into the bar table and return it;
    safe to repeat, since progress lives in the checkpoint."""
    start_stream_ingest(spark, landing, root, start).awaitTermination()
    return stream_table(spark, root, start)


def stream_table(spark: SparkSession, root: str, start: DataFrame | None = None) -> DataFrame:
    """The bar table as the streaming ingest last wrote it.

    Read it between micro-batches: a running one replaces the files of its months.
    """
    table_dir = f"{root.rstrip('/')}/market_data"
    if table_exists(spark, table_dir):
        return read_table(spark, table_dir, STREAM_BARS).where("held").select(*MARKET_DATA.names)
    return with_schema(start, MARKET_DATA) if start is not None else spark.createDataFrame([], MARKET_DATA)


def run_stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landed response into the bar table and return the table."""
    root = work_dir(spark, "stream")
    start = load(spark, data_dir, "market_data")
    # As a pattern, the path names the table whether it is one file or a folder of files.
    return incremental_ingest(spark, f"{data_dir.rstrip('/')}/quote_payloads.parque[t]", root, start)
