"""Apply archived daily runs one by one and keep a ledger of what each did.

The archive is parsed once, into each run's winning bars and its response
counts. A run then costs a merge of its own bars into the months they belong
to. A run counts as done once its ledger row is written; one that stopped before
that is finished under the same number and reports what it did the first time.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import ingest as ing
from barsmith.plans.daily_ingest import ingest_frames
from barsmith.plans.inputs import load
from barsmith.plans.replay import daily_winners
from barsmith.schemas import MARKET_DATA
from barsmith.session import work_dir
from barsmith.sources.monthly import create_bars, forget, merge_bars, read_bars
from barsmith.sources.tables import path_exists, table_exists

LEDGER = (
    "run_date date, responses bigint, rejected bigint, failed boolean, "
    "bars_inserted bigint, bars_changed bigint, bars_unchanged bigint"
)


def parse_archive(payloads: DataFrame, root: str) -> None:
    """Write each run's winning bars and response counts, from one parse of the bodies."""
    spark = payloads.sparkSession
    if path_exists(spark, f"{root}/runs/_SUCCESS"):
        return
    frames = ingest_frames(payloads, persist=True)
    daily = ing.daily_best(frames.coerced).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        daily_winners(daily).hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date").parquet(f"{root}/winners")
        seen = frames.responses.groupBy(F.to_date("fetched_at").alias("run_date")).agg(
            F.count_distinct("payload_id").alias("responses"),
            F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("payload_id"))).alias("rejected"),
        )
        # Joined by run: one row for each day at most.
        months = daily.groupBy("run_date").agg(F.collect_set(F.trunc("date", "month")).alias("months"), F.max("any_bad").alias("failed"))
        runs = seen.join(months, "run_date", "left").fillna(False, "failed")
        runs.coalesce(1).write.mode("overwrite").parquet(f"{root}/runs")
    finally:
        daily.unpersist()
        frames.entries.unpersist()


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ledger so far."""
    if not path_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{root}/ledger")


def apply_runs(payloads: DataFrame, start: DataFrame, root: str, through: dt.date | None = None) -> DataFrame:
    """Apply every run up to ``through`` that the ledger lacks, in order; returns the ledger.

    The bar table is ``<root>/market_data``. A failed run, or one whose bars all
    match the stored ones, leaves it untouched. Loops over runs, of which there
    is one a day.
    """
    spark = payloads.sparkSession
    parse_archive(payloads, root)
    table_dir = f"{root}/market_data"
    if not table_exists(spark, table_dir):
        create_bars(start, table_dir)
    done = {r.run_date for r in finished_runs(spark, root).select("run_date").collect()}
    for run in spark.read.parquet(f"{root}/runs").orderBy("run_date").collect():
        if run.run_date in done or through is not None and run.run_date > through:
            continue
        merge, counts = None, (0, 0, 0)
        if run.months and not run.failed:
            winners = spark.read.schema(MARKET_DATA).parquet(f"{root}/winners/run_date={run.run_date}")
            merge = merge_bars(winners, table_dir, int(f"{run.run_date:%Y%m%d}"), run.months)
            counts = merge.inserted, merge.changed, merge.unchanged
        values = zip(LEDGER.split(", "), (run.run_date, run.responses, run.rejected, run.failed, *counts), strict=True)
        row = spark.range(1).select(*(F.lit(value).cast(field.split()[1]).alias(field.split()[0]) for field, value in values))
        row.write.mode("overwrite").parquet(f"{root}/ledger/run={run.run_date:%Y%m%d}")
        if merge:
            forget(spark, merge)
    return finished_runs(spark, root).select(*[c.split()[0] for c in LEDGER.split(", ")])


def bars_after_runs(spark: SparkSession, root: str) -> DataFrame:
    """The bar table after the runs in the ledger."""
    return read_bars(spark, f"{root}/market_data")


def run_daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all archived runs to the bar table one by one and return the ledger."""
    root = work_dir(spark, "runs")
    return apply_runs(load(spark, data_dir, "quote_payloads"), load(spark, data_dir, "market_data"), root)
