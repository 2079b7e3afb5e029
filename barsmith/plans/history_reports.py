"""Type-2 history reports over the bar table and its history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import history as hist
from barsmith.operators.staging import stage_bars
from barsmith.plans.inputs import load
from barsmith.schemas import BAR_HISTORY
from barsmith.session import work_dir
from barsmith.sources.tables import with_schema, write_table

LOAD_DATE = dt.date(2026, 10, 1)
AS_OF_DAY = dt.date(2026, 8, 31)

HISTORY_AS_OF_SQL = """
SELECT symbol, date, open_price, high_price, low_price, close_price, volume, valid_from
FROM bar_history
WHERE valid_from <= DATE '2026-08-31' AND (valid_to IS NULL OR valid_to > DATE '2026-08-31')
"""

_STAGED_SQL = """
SELECT symbol, date, CAST(open AS DOUBLE) AS open_price, CAST(high AS DOUBLE) AS high_price,
       CAST(low AS DOUBLE) AS low_price, CAST(close AS DOUBLE) AS close_price, volume
FROM market_data
"""

_OPEN_VERSIONS_SQL = """
SELECT DISTINCT symbol, date, open_price AS h_open, high_price AS h_high, low_price AS h_low,
       close_price AS h_close, volume AS h_volume
FROM bar_history WHERE valid_to IS NULL
"""

_DIFFERS_SQL = """(open_price IS DISTINCT FROM h_open OR high_price IS DISTINCT FROM h_high
        OR low_price IS DISTINCT FROM h_low OR close_price IS DISTINCT FROM h_close
        OR volume IS DISTINCT FROM h_volume)"""

HISTORY_GAP_AUDIT_SQL = f"""
SELECT s.symbol, s.date,
       CASE WHEN o.symbol IS NULL THEN 'missing' ELSE 'changed' END AS issue
FROM ({_STAGED_SQL}) s
LEFT JOIN ({_OPEN_VERSIONS_SQL}) o ON s.symbol = o.symbol AND s.date = o.date
WHERE s.date <= (SELECT max(date) FROM bar_history)
  AND (o.symbol IS NULL OR {_DIFFERS_SQL})
"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT s.symbol, s.date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
       CASE WHEN o.symbol IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       DATE '2026-10-01' AS updated_at
FROM ({_STAGED_SQL}) s
LEFT JOIN ({_OPEN_VERSIONS_SQL}) o ON s.symbol = o.symbol AND s.date = o.date
WHERE o.symbol IS NULL OR {_DIFFERS_SQL}
"""

SNAPSHOT_APPLY_SQL = f"""
WITH changes AS ({SNAPSHOT_CHANGES_SQL})
SELECT h.symbol, h.date, h.open_price, h.high_price, h.low_price, h.close_price, h.volume, h.scd_id,
       h.updated_at, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND u.symbol IS NOT NULL THEN DATE '2026-10-01' ELSE h.valid_to END AS valid_to
FROM bar_history h
LEFT JOIN (SELECT DISTINCT symbol, date FROM changes WHERE change_type = 'update') u
  ON h.symbol = u.symbol AND h.date = u.date
UNION ALL
SELECT symbol, date, open_price, high_price, low_price, close_price, volume,
       md5(symbol || '|' || strftime(date, '%Y-%m-%d') || '|' || strftime(updated_at, '%Y-%m-%d')) AS scd_id,
       updated_at, updated_at AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM changes
"""

SNAPSHOT_BARS_SQL = f"""
SELECT symbol, date, open_price, high_price, low_price, close_price, volume, scd_id, updated_at, valid_from, valid_to
FROM bar_history
UNION ALL
SELECT s.symbol, s.date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
       md5(strftime(s.date, '%Y-%m-%d') || '|' || strftime(s.date, '%Y-%m-%d')) AS scd_id,
       s.date AS updated_at, s.date AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM ({_STAGED_SQL}) s
WHERE s.date NOT IN (SELECT date FROM bar_history WHERE valid_to IS NULL)
"""


def run_history_as_of(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The bar history as it was valid on ``day`` (point-in-time view)."""
    h = hist.as_of(load(spark, data_dir, "bar_history"), day)
    return h.select("symbol", "date", "open_price", "high_price", "low_price", "close_price", "volume", "valid_from")


def run_history_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars the date-keyed history lost or never updated."""
    return hist.gap_audit(load(spark, data_dir, "bar_history"), stage_bars(load(spark, data_dir, "market_data")))


def run_snapshot_changes(spark: SparkSession, data_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """The change set of staged bars against their open versions, keyed by
    (symbol, date) with change time ``load_date``."""
    return hist.snapshot_changes(
        load(spark, data_dir, "bar_history"), stage_bars(load(spark, data_dir, "market_data")), load_date
    )


def run_snapshot_apply(spark: SparkSession, data_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """The bar history after applying the change set of ``load_date``; written once."""
    history = load(spark, data_dir, "bar_history")
    changes = hist.snapshot_changes(history, stage_bars(load(spark, data_dir, "market_data")), load_date)
    applied = with_schema(hist.snapshot_apply(history, changes), BAR_HISTORY)
    return spark.read.parquet(write_table(applied, work_dir(spark, "bar_history")))

