"""Add the bars that responses deliver beyond the ingest's lookback."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import ingest as ing
from barsmith.operators.upsert import KEYS
from barsmith.plans.daily_ingest import IngestFrames, run_ingest, shared_frames
from barsmith.plans.inputs import load
from barsmith.schemas import MARKET_DATA, bar_schema
from barsmith.session import work_dir
from barsmith.sources.monthly import create_bars, forget, merge_bars, read_bars
from barsmith.sources.tables import remove_own_folder, table_exists, with_schema, write_table


def older_bars(frames: IngestFrames, days: int = 90, price_scale: int = 0) -> DataFrame:
    """One bar for each key that accepted responses deliver outside their own lookback.

    An entry that cannot be stored is skipped alone. Runs that failed add none.
    """
    older = frames.records.where(~ing.in_lookback(F.col("date"), F.col("fetched_at"), days))
    typed = ing.coerce_bars(older, price_scale).where("not is_bad").withColumn("run_date", F.to_date("fetched_at"))
    return ing.pick_winners(typed.join(F.broadcast(frames.failed), "run_date", "left_anti"))


def ingest_with_older_bars(
    payloads: DataFrame, table_dir: str, start: DataFrame | None = None, days: int = 90, price_scale: int = 0
) -> int:
    """Run the ingest, then add older bars under keys that the table lacks; returns how many.

    Each body is parsed once for both. Stored bars never change, and a repeated
    run adds nothing. Added bars carry no fetch mark, so any later delivery
    within its lookback replaces them.
    """
    spark = payloads.sparkSession
    frames = shared_frames(payloads, days, price_scale, keep_older=True)
    found = write_table(with_schema(older_bars(frames, days, price_scale), bar_schema(price_scale)), f"{table_dir}_older")
    run_ingest(payloads, table_dir, start, days, price_scale, frames)
    if not table_exists(spark, table_dir):
        empty = spark.createDataFrame([], MARKET_DATA)
        create_bars(with_schema(empty if start is None else start, bar_schema(price_scale)), table_dir)
    absent = spark.read.parquet(found).join(read_bars(spark, table_dir).select(*KEYS), list(KEYS), "left_anti")
    absent = absent.persist(StorageLevel.MEMORY_AND_DISK)  # the merge looks up their months first
    try:
        merge = merge_bars(absent, table_dir)
    finally:
        absent.unpersist()
    forget(spark, merge)
    remove_own_folder(spark, found)
    return merge.inserted


def run_backfill_old_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table after the ingest, with the older bars that it leaves out."""
    table_dir = work_dir(spark, "backfill")
    ingest_with_older_bars(load(spark, data_dir, "quote_payloads"), table_dir, load(spark, data_dir, "market_data"))
    return read_bars(spark, table_dir)
