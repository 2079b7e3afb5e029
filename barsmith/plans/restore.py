"""Restore a lost bar table from the feeds that still hold its bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.plans.daily_ingest import run_rebuild_bars_from_landing
from barsmith.plans.inputs import load
from barsmith.schemas import BAR_FIELDS, MARKET_DATA, PRICE_FIELDS
from barsmith.session import work_dir
from barsmith.sources.tables import read_table, with_schema, write_table


def bars_of_history(history: DataFrame) -> DataFrame:
    """The newest open version of each bar, in the bar table's types.

    A price that is not finite or does not fit becomes null.
    """
    values = F.struct("valid_from", *(f"{c}_price" for c in PRICE_FIELDS), "volume")
    newest = history.filter("valid_to is null").groupBy("symbol", "date").agg(F.max(values).alias("bar"))
    # Through its shortest text, a double rounds like the decimal it was printed from.
    price = lambda c: F.col(f"bar.{c}_price").cast("string").try_cast("decimal(38,0)").alias(c)
    return newest.select("symbol", "date", *map(price, PRICE_FIELDS), "bar.volume")


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Join feeds of bars; where several have a bar, the first of them supplies it."""
    ranked = [feed.select("symbol", "date", F.struct(F.lit(-i).alias("rank"), *BAR_FIELDS).alias("bar")) for i, feed in enumerate(feeds)]
    best = reduce(DataFrame.unionByName, ranked).groupBy("symbol", "date").agg(F.max("bar").alias("bar"))
    return best.select("symbol", "date", *(F.col(f"bar.{c}").alias(c) for c in BAR_FIELDS))


def run_restore_bars_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bar table from the landing archive and the open history in one write."""
    landed, history = run_rebuild_bars_from_landing(spark, data_dir), bars_of_history(load(spark, data_dir, "bar_history"))
    table_dir = work_dir(spark, "restored")
    write_table(with_schema(union_feeds(landed, history), MARKET_DATA), table_dir)
    return read_table(spark, table_dir)
