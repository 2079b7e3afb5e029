"""Type-2 history.

A history holds business columns plus ``scd_id``, ``updated_at``,
``valid_from`` and ``valid_to`` (NULL while a version is open).

Two settings are supported. The general one keys versions by (symbol, date)
and takes a real change time: ``snapshot_changes`` finds new and changed keys
and ``snapshot_apply`` closes superseded versions and appends new ones. The
date-keyed setting uses the date both as key and change time, so no version
is ever closed and a date already recorded never changes
(``snapshot_by_date``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import md5_version_id
from barsmith.schemas import STAGED_VALUES

KEYS = ("symbol", "date")


def _date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def open_versions(history: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The open version of each key: one row per key even when the history
    holds copies of it."""
    open_rows = history.filter(F.col("valid_to").isNull())
    others = [c for c in history.columns if c not in keys]
    best = open_rows.groupBy(*keys).agg(F.max(F.struct("valid_from", *[c for c in others if c != "valid_from"])).alias("v"))
    return best.select(*keys, *[F.col("v")[c].alias(c) for c in others])


def _differs(values: tuple[str, ...], left: str = "", right: str = "h_") -> Column:
    out = None
    for c in values:
        d = ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
        out = d if out is None else out | d
    return out


def snapshot_changes(
    history: DataFrame,
    source: DataFrame,
    load_date: dt.date,
    keys: tuple[str, ...] = KEYS,
    values: tuple[str, ...] = STAGED_VALUES,
) -> DataFrame:
    """Source rows that need a new version: ``insert`` when the key has no open
    version, ``update`` when the open version differs (NULL-safe, exact).
    Vanished keys give nothing. ``updated_at`` is the load date."""
    current = open_versions(history.select(*keys, *values, "valid_from", "valid_to"), keys)
    current = current.select(*keys, *[F.col(c).alias(f"h_{c}") for c in values], F.lit(True).alias("_open"))
    joined = source.select(*keys, *values).join(current, list(keys), "left")
    change = F.when(F.col("_open").isNull(), F.lit("insert")).when(_differs(values), F.lit("update"))
    return (
        joined.withColumn("change_type", change)
        .filter(F.col("change_type").isNotNull())
        .select(*keys, *values, "change_type", F.lit(load_date).cast("date").alias("updated_at"))
    )


def snapshot_apply(
    history: DataFrame,
    changes: DataFrame,
    keys: tuple[str, ...] = KEYS,
    values: tuple[str, ...] = STAGED_VALUES,
) -> DataFrame:
    """Close the open version of every ``update`` or ``delete`` key at the
    change's ``updated_at`` and append one open version per ``insert`` or
    ``update``. ``scd_id`` is the MD5 of key and change time, so it is unique
    per (key, valid_from)."""
    closing = (
        changes.filter(F.col("change_type").isin("update", "delete"))
        .groupBy(*keys)
        .agg(F.max("updated_at").alias("_close_at"))
    )
    hist = history.join(closing, list(keys), "left")
    hist = hist.withColumn(
        "valid_to",
        F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at")).otherwise(F.col("valid_to")),
    ).drop("_close_at")
    added = changes.filter(F.col("change_type").isin("insert", "update")).select(
        *keys,
        *values,
        md5_version_id(*[F.col(k).cast("string") if k != "date" else _date_text(F.col(k)) for k in keys], _date_text(F.col("updated_at"))).alias("scd_id"),
        F.col("updated_at"),
        F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    cols = history.columns
    return hist.select(*cols).unionByName(added.select(*cols))


def with_date_versions(source: DataFrame, date_col: str = "date") -> DataFrame:
    """Version columns of the date-keyed setting: change time is the date."""
    d = F.col(date_col)
    return source.select(
        "*",
        md5_version_id(_date_text(d), _date_text(d)).alias("scd_id"),
        d.alias("updated_at"),
        d.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )


def new_dates(history: DataFrame, source: DataFrame, date_col: str = "date") -> DataFrame:
    """Versions of the source rows whose date has no open version yet.

    The open dates are one row per calendar day, so they are broadcast.
    """
    added = with_date_versions(source, date_col)
    open_dates = history.filter(F.col("valid_to").isNull()).select(F.col(date_col).alias("_d")).distinct()
    fresh = added.join(F.broadcast(open_dates), added[date_col] == open_dates["_d"], "left_anti")
    return fresh.select(*history.columns)


def snapshot_by_date(history: DataFrame | None, source: DataFrame, date_col: str = "date") -> DataFrame:
    """The history with the source rows whose date has no open version yet.

    With the date as key and change time, an existing date never changes,
    even for new symbols or new values, and a repeat run adds nothing.
    """
    if history is None:
        return with_date_versions(source, date_col)
    return history.unionByName(new_dates(history, source, date_col))


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day``: valid_from <= day < valid_to (open counts)."""
    d = F.lit(day).cast("date")
    return history.filter((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def gap_audit(history: DataFrame, staged: DataFrame, keys: tuple[str, ...] = KEYS, values: tuple[str, ...] = STAGED_VALUES) -> DataFrame:
    """Staged rows up to the history's last date that the history lost
    (``missing``: no open version) or never updated (``changed``)."""
    cutoff = history.select(F.max("date")).scalar()
    current = open_versions(history.select(*keys, *values, "valid_from", "valid_to"), keys)
    current = current.select(*keys, *[F.col(c).alias(f"h_{c}") for c in values], F.lit(True).alias("_open"))
    joined = staged.filter(F.col("date") <= cutoff).select(*keys, *values).join(current, list(keys), "left")
    issue = F.when(F.col("_open").isNull(), F.lit("missing")).when(_differs(values), F.lit("changed"))
    return joined.select(*keys, issue.alias("issue")).filter(F.col("issue").isNotNull())
