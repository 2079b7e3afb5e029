"""Bar tables partitioned by month, merged month by month.

A daily load touches the few months of its lookback. Only those are read,
joined and overwritten; the files of all other months stay as they are.

Overwriting several months is not one step on a file system. The new content of
the months is therefore written beside the table first. A load that stopped
part way is finished from there before the next one starts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barsmith.operators.upsert import KEYS
from barsmith.schemas import BAR_FIELDS, bar_schema
from barsmith.sources.tables import (
    create_marker,
    current_path,
    path_exists,
    read_table,
    refuse_bad_rows,
    remove_own_folder,
    table_exists,
    with_schema,
    write_table,
)

MARK = "struct<fetched_at:timestamp_ntz,payload_id:bigint,pos:int>"
STORED = [*KEYS, *BAR_FIELDS, "mark", "month"]


@dataclass(frozen=True)
class Merge:
    """What a load did to the table, in bars; ``path`` holds the months it went through."""

    path: str
    inserted: int
    changed: int
    unchanged: int


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def _by_month(bars: DataFrame) -> DataFrame:
    """Gather each month's rows before a partitioned write; a large month is split over tasks."""
    return bars.select(*STORED).hint("rebalance", "month")


def _marked(bars: DataFrame) -> DataFrame:
    mark = F.col("mark") if "mark" in bars.columns else F.lit(None)
    return bars.select(*KEYS, *BAR_FIELDS, mark.cast(MARK).alias("mark"), _month())


def _counts() -> list[Column]:
    """What a merge does, over the rows of its working copy; ``months`` are those to overwrite."""
    change = F.col("change")
    return [
        F.count_if(change == "insert").alias("inserted"),
        F.count_if(change == "update").alias("changed"),
        F.count_if(change.isin("unchanged", "confirmed")).alias("unchanged"),
        # A confirmed bar keeps its values but now comes from a later fetch.
        F.collect_set(F.when(change != "unchanged", F.col("month"))).alias("months"),
    ]


def create_bars(bars: DataFrame, table_dir: str) -> None:
    """Write a whole bar table. ``mark`` says which fetch a bar came from, if known."""
    write_table(_by_month(_marked(bars)), table_dir, ["month"])


def read_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir).select(*KEYS, *BAR_FIELDS)


def merge_bars(winners: DataFrame, table_dir: str, number: int | None = None, months: list[dt.date] | None = None) -> Merge:
    """Upsert one bar for each key into the months they belong to.

    Where ``winners`` has a ``mark``, a stored bar from a later fetch stays. A
    month in which nothing changes is not written. ``number`` names the load: a
    load repeated under its number reports what it did the first time and
    changes nothing. ``months`` are those of the winners, if known.
    """
    spark, winners = winners.sparkSession, _marked(winners)
    finish_merge(spark, table_dir)
    changes_dir = f"{table_dir}_changes"
    path = f"{changes_dir}/v{number:06d}" if number else None
    if path and path_exists(spark, f"{path}/_SUCCESS"):
        return _apply(spark, path, table_dir, winners.schema)
    counts = Observation()  # counted while the working copy is written, which saves a scan of it
    merged = _merged(winners, table_dir, months).observe(counts, *_counts())
    path = write_table(merged, changes_dir, ["month"], number)
    return _apply(spark, path, table_dir, winners.schema, Row(**counts.get))


def _merged(winners: DataFrame, table_dir: str, months: list[dt.date] | None) -> DataFrame:
    """New content of the months that ``winners`` touches, with what happens to each bar."""
    if months is None:
        months = [r.month for r in winners.select("month").distinct().collect()]  # one for each calendar month at most
    stored = read_table(winners.sparkSession, table_dir, winners.schema).where(F.col("month").isin(months))
    old, new = F.struct(*BAR_FIELDS, "mark").alias("old"), F.struct(*BAR_FIELDS, "mark").alias("new")
    keys = ["month", *KEYS]
    both = stored.select(*keys, old).join(winners.select(*keys, new), keys, "full")
    late = F.coalesce(F.col("new.mark") < F.col("old.mark"), F.lit(False))
    same = F.lit(True)
    for c in BAR_FIELDS:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = (
        F.when(F.col("new").isNull() | late, F.lit(None))
        .when(F.col("old").isNull(), F.lit("insert"))
        .when(~same, F.lit("update"))
        .when(F.col("new.mark").eqNullSafe(F.col("old.mark")), F.lit("unchanged"))
        .otherwise(F.lit("confirmed"))
    )
    bar = F.when(F.col("new").isNull() | late, F.col("old")).otherwise(F.col("new"))
    return both.select(*keys, change.alias("change"), bar.alias("bar")).select("month", "change", *KEYS, "bar.*")


def _apply(spark: SparkSession, path: str, table_dir: str, schema: StructType | None = None, counts: Row | None = None) -> Merge:
    """Overwrite the months in which a merge changed something.

    ``schema`` is that of the table; if unknown, it is looked up in its files.
    So are the ``counts`` in the working copy.
    """
    schema = schema or read_table(spark, table_dir).schema
    merged = spark.read.schema(StructType([*schema, StructField("change", StringType())])).parquet(path)
    counts = counts or merged.agg(*_counts()).first()
    if not path_exists(spark, f"{path}/_APPLIED"):
        if counts.months:
            touched = _by_month(merged.where(F.col("month").isin(counts.months)))
            writer = touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
            writer.parquet(current_path(spark, table_dir))
        create_marker(spark, f"{path}/_APPLIED")
    return Merge(path, counts.inserted, counts.changed, counts.unchanged)


def finish_merge(spark: SparkSession, table_dir: str) -> None:
    """Finish the last merge if it stopped between two months."""
    path = current_path(spark, f"{table_dir}_changes")
    if path and not path_exists(spark, f"{path}/_APPLIED"):
        _apply(spark, path, table_dir)


def forget(spark: SparkSession, merge: Merge) -> None:
    """Remove the working copy of a merge that this process made and applied."""
    remove_own_folder(spark, merge.path)


def load_batch(
    winners: DataFrame, table_dir: str, start: DataFrame | None = None, bad_rows: DataFrame | None = None, price_scale: int = 0
) -> bool:
    """Load one bar for each key into a table; says whether there was any.

    An empty batch writes nothing, not even an empty table. Any row in
    ``bad_rows`` refuses the batch with an error. A new table is written once, whole: the bars
    of ``start`` that the batch does not replace, and the batch.
    """
    spark = winners.sparkSession
    if bad_rows is not None:
        refuse_bad_rows(bad_rows)
    if winners.isEmpty():
        return False
    if table_exists(spark, table_dir):
        forget(spark, merge_bars(winners, table_dir))
        return True
    bars = winners
    if start is not None:
        kept = with_schema(start, bar_schema(price_scale)).join(winners.select(*KEYS), list(KEYS), "left_anti")
        bars = kept.unionByName(winners, allowMissingColumns=True)
    create_bars(bars, table_dir)
    return True
