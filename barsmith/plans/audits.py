"""Audits of the landing archive: vendor revisions and fetch coverage."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import canonical_decimal_text, parse_decimal_text, parse_integer_text
from barsmith.schemas import BAR_FIELDS, PRICE_FIELDS

FIRST_RUN_DAY = dt.date(2026, 10, 1)
LAST_RUN_DAY = dt.date(2026, 12, 31)


def vendor_revisions(lookback: DataFrame) -> DataFrame:
    """(symbol, date) keys delivered with more than one distinct value tuple.

    Values compare as exact decimals as delivered (``426.50`` equals
    ``426.5000``). One shuffle on the key serves all three aggregations: per
    record to drop copies of landed responses, per value tuple, and per key.
    """
    canon = [canonical_decimal_text(F.col(c)).alias(c) for c in BAR_FIELDS]
    storable = [parse_decimal_text(F.col(c)).isNotNull() for c in PRICE_FIELDS] + [parse_integer_text(F.col("volume")).isNotNull()]
    parsed = lookback.filter(reduce(lambda a, b: a & b, storable)).select("symbol", "date", "payload_id", "pos", "fetched_at", *canon)
    per_record = parsed.repartition("symbol", "date").groupBy("symbol", "date", "payload_id", "pos").agg(
        F.first("fetched_at").alias("fetched_at"), F.first(F.struct(*BAR_FIELDS)).alias("tuple")
    )
    per_tuple = per_record.groupBy("symbol", "date", "tuple").agg(
        F.count("*").alias("n"), F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")
    )
    per_key = per_tuple.groupBy("symbol", "date").agg(
        F.count("*").alias("versions"),
        F.sum("n").alias("deliveries"),
        F.min("lo").alias("first_fetched_at"),
        F.max("hi").alias("last_fetched_at"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        "symbol", "date", F.col("versions").cast("bigint"), F.col("deliveries").cast("bigint"), "first_fetched_at", "last_fetched_at"
    )


def fetch_coverage(
    watchlist: DataFrame,
    responses: DataFrame,
    first_day: dt.date = FIRST_RUN_DAY,
    last_day: dt.date = LAST_RUN_DAY,
) -> DataFrame:
    """Tracked symbol-days with no accepted response, with what did arrive.

    Days run from the later of ``tracked_since`` and ``first_day`` to the
    earlier of ``delisted_on`` and ``last_day``, for active symbols. The
    calendar is generated per symbol with ``sequence``; attempts and last
    status come from one grouped pass over the responses.
    """
    start = F.greatest(F.col("tracked_since"), F.lit(first_day))
    stop = F.least(F.coalesce(F.col("delisted_on"), F.lit(last_day)), F.lit(last_day))
    days = watchlist.filter(F.col("active")).select(
        "symbol",
        F.explode(F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 DAY")))).alias("run_date"),
    )
    daily = responses.groupBy("symbol", F.to_date("fetched_at").alias("run_date")).agg(
        F.count_distinct("payload_id").alias("attempts"),
        F.max(F.struct("fetched_at", "payload_id", "status_code")).alias("last"),
        F.max(F.col("reason").isNull()).alias("served"),
    )
    joined = days.join(daily, ["symbol", "run_date"], "left")
    return joined.filter(F.coalesce(~F.col("served"), F.lit(True))).select(
        "symbol",
        "run_date",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status_code").alias("last_status"),
    )


def bar_coverage(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per symbol that is tracked or has bars: whether it is tracked
    and active, how many bars it has, their first and last date, and how
    many lack a close. Symbols match exactly. The bar side is aggregated
    (partially, before its shuffle) to one row per symbol before the join."""
    per_symbol = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
    )
    tracked = watchlist.select("symbol", F.lit(True).alias("tracked"), "active", "tracked_since")
    joined = tracked.join(per_symbol, "symbol", "full")
    return joined.select(
        "symbol",
        F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"),
        "active",
        "tracked_since",
        F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
        "first_date",
        "last_date",
        F.coalesce(F.col("null_closes"), F.lit(0)).cast("bigint").alias("null_closes"),
    )


BAR_COVERAGE_SQL = """
SELECT coalesce(w.symbol, b.symbol) AS symbol,
       w.symbol IS NOT NULL AS tracked, w.active, w.tracked_since,
       coalesce(b.bars, 0) AS bars, b.first_date, b.last_date, coalesce(b.null_closes, 0) AS null_closes
FROM watchlist w
FULL OUTER JOIN (SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
                        count(*) FILTER (WHERE close IS NULL) AS null_closes
                 FROM market_data GROUP BY symbol) b
  ON w.symbol = b.symbol
"""
