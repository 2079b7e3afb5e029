"""Set-based upsert of typed bars on (symbol, date)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import BAR_FIELDS

KEYS = ("symbol", "date")


def upsert_bars(target: DataFrame, batch: DataFrame, keys: tuple[str, ...] = KEYS, date_col: str = "date") -> DataFrame:
    """Every target row whose key is not in the batch, plus the batch rows.

    A matched key takes all of the batch's values, even equal or NULL ones;
    nothing is deleted. ``batch`` must hold one row per key (see
    ``pick_winners``), which makes the upsert idempotent.

    A daily batch touches only the few months of its lookback, so the table
    is split on the months the batch touches (one row per calendar month at
    most, broadcast). Rows of other months pass straight through without a
    shuffle; only the touched months meet the batch keys, in a join that
    adaptive execution broadcasts when the batch is small and sort-merges
    otherwise.
    """
    cols = list(keys) + [c for c in BAR_FIELDS if c not in keys]
    month = F.trunc(F.col(date_col), "month")
    months = F.broadcast(batch.select(month.alias("_month")).distinct())
    target = target.withColumn("_month", month)
    untouched = target.join(months, "_month", "left_anti")
    touched = target.join(months, "_month", "left_semi")
    kept = touched.join(batch.select(*keys), list(keys), "left_anti")
    return untouched.select(*cols).unionByName(kept.select(*cols)).unionByName(batch.select(*cols))


def _touched_months(target: DataFrame, batch: DataFrame, date_col: str = "date") -> DataFrame:
    """Stored rows in the calendar months the batch touches (broadcast list
    of at most one row per month)."""
    month = F.trunc(F.col(date_col), "month")
    months = F.broadcast(batch.select(month.alias("_month")).distinct())
    return target.withColumn("_month", month).join(months, "_month", "left_semi").drop("_month")


def change_summary(target: DataFrame, winners: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """For each winning key: ``insert`` (no stored row), ``unchanged`` (all five
    values equal, NULLs equal) or ``update``, with the old and new close.
    Only the stored months the winners touch take part in the join."""
    target = _touched_months(target, winners)
    old = target.select(*keys, *[F.col(c).alias(f"old_{c}") for c in BAR_FIELDS], F.lit(True).alias("_found"))
    joined = winners.join(old, list(keys), "left")
    same = None
    for c in BAR_FIELDS:
        eq = F.col(c).eqNullSafe(F.col(f"old_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_found").isNull(), F.lit("insert")).when(same, F.lit("unchanged")).otherwise(F.lit("update"))
    return joined.select(*keys, change.alias("change"), F.col("old_close"), F.col("close").alias("new_close"))


def changed_keys(target: DataFrame, winners: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Winning keys whose stored values the upsert inserts or changes."""
    return change_summary(target, winners, keys).filter(F.col("change") != "unchanged").select(*keys)
