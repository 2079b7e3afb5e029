"""Staging, window and indicator reports over a bar table.

Each ``run_*`` function reads ``market_data`` from a data folder and returns
one report. The ``*_SQL`` constants state the same results in plain SQL over
a view named ``market_data``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import indicators as ind
from barsmith.operators import quality as qa
from barsmith.operators import windows as win
from barsmith.operators.staging import stage_bars
from barsmith.plans.inputs import load
from barsmith.session import work_dir
from barsmith.sources.tables import write_table

STAGE_BARS_SQL = """
SELECT symbol, date,
       CAST(open AS DOUBLE) AS open_price, CAST(high AS DOUBLE) AS high_price,
       CAST(low AS DOUBLE) AS low_price, CAST(close AS DOUBLE) AS close_price,
       CAST(volume AS BIGINT) AS volume
FROM market_data
"""

NULL_CLOSE_ROWS_SQL = f"""
SELECT * FROM ({STAGE_BARS_SQL}) s WHERE close_price IS NULL
"""

MOVING_AVERAGES_SQL = f"""
SELECT date, symbol, close_price,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30d
FROM ({STAGE_BARS_SQL}) s
"""

ROLLING_MEANS_SQL = f"""
SELECT symbol, date,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_20,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30
FROM ({STAGE_BARS_SQL}) s
"""

ROLLING_STDDEVS_SQL = f"""
SELECT symbol, date,
       stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd_20,
       stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd_30
FROM ({STAGE_BARS_SQL}) s
"""

EXPANDING_MEAN_SQL = f"""
SELECT symbol, date,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS expanding_mean
FROM ({STAGE_BARS_SQL}) s
"""

PRICE_CHANGE_SQL = f"""
SELECT symbol, date, close_price, prev_close, close_price - prev_close AS price_change
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
      FROM ({STAGE_BARS_SQL}) s) c
"""

GAIN_LOSS_SQL = f"""
SELECT symbol, date,
       CASE WHEN price_change > 0 THEN price_change ELSE 0.0 END AS gain,
       CASE WHEN price_change < 0 THEN -price_change ELSE 0.0 END AS loss
FROM ({PRICE_CHANGE_SQL}) p
"""

DAILY_RETURN_SQL = f"""
SELECT symbol, date,
       coalesce((close_price - prev_close) / nullif(prev_close, 0), 0.0) AS daily_return
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
      FROM ({STAGE_BARS_SQL}) s) c
"""

FILLED_CLOSES_SQL = f"""
SELECT symbol, date, close_price,
       coalesce(close_price, last_value(close_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS fill_partition,
       coalesce(close_price, last_value(close_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS fill_forward
FROM ({STAGE_BARS_SQL}) s
"""

_RAW_BANDS = f"""
SELECT date, symbol, close_price, m, m + 2 * s AS u, m - 2 * s AS l
FROM (SELECT date, symbol, close_price,
             avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
             stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s
      FROM ({STAGE_BARS_SQL}) st) b
"""

BOLLINGER_BANDS_SQL = f"""
SELECT date, symbol, close_price,
       coalesce(m, last_value(m IGNORE NULLS) OVER w) AS moving_avg_20d,
       coalesce(u, last_value(u IGNORE NULLS) OVER w) AS upper_band,
       coalesce(l, last_value(l IGNORE NULLS) OVER w) AS lower_band
FROM ({_RAW_BANDS}) r
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

BOLLINGER_BANDS_FORWARD_SQL = f"""
SELECT date, symbol, close_price,
       coalesce(m, last_value(m IGNORE NULLS) OVER w) AS moving_avg_20d,
       coalesce(u, last_value(u IGNORE NULLS) OVER w) AS upper_band,
       coalesce(l, last_value(l IGNORE NULLS) OVER w) AS lower_band
FROM ({_RAW_BANDS}) r
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_GAINS = f"""
SELECT date, symbol,
       CASE WHEN chg > 0 THEN chg ELSE 0.0 END AS gain,
       CASE WHEN chg < 0 THEN -chg ELSE 0.0 END AS loss
FROM (SELECT date, symbol, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS chg
      FROM ({STAGE_BARS_SQL}) s) c
"""

_RAW_RSI_EXPANDING = f"""
SELECT date, symbol, 100 - 100 / (1 + ag / nullif(al, 0)) AS raw
FROM (SELECT date, symbol,
             avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ag,
             avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS al
      FROM ({_GAINS}) g) a
"""

_RAW_RSI_14 = f"""
SELECT date, symbol, 100 - 100 / (1 + ag / nullif(al, 0)) AS raw
FROM (SELECT date, symbol,
             avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
             avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al
      FROM ({_GAINS}) g) a
"""

RSI_SQL = f"""
SELECT date, symbol,
       coalesce(raw, last_value(raw IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS rsi
FROM ({_RAW_RSI_EXPANDING}) r
"""

RSI_FORWARD_SQL = f"""
SELECT date, symbol,
       coalesce(raw, last_value(raw IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rsi
FROM ({_RAW_RSI_EXPANDING}) r
"""

RSI_ROLLING_14_SQL = f"""
SELECT date, symbol,
       coalesce(raw, last_value(raw IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS rsi
FROM ({_RAW_RSI_14}) r
"""

VOLATILITY_SQL = f"""
SELECT date, symbol,
       stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d
FROM ({DAILY_RETURN_SQL}) r
"""

INDICATOR_PANEL_SQL = f"""
SELECT ma.symbol, ma.date, ma.close_price, ma.moving_avg_7d, ma.moving_avg_30d,
       bb.moving_avg_20d, bb.upper_band, bb.lower_band, r.rsi, v.volatility_30d
FROM ({MOVING_AVERAGES_SQL}) ma
JOIN ({BOLLINGER_BANDS_SQL}) bb USING (symbol, date)
JOIN ({RSI_SQL}) r USING (symbol, date)
JOIN ({VOLATILITY_SQL}) v USING (symbol, date)
"""

QUALITY_SUITE_SQL = f"""
SELECT model, column_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM (
  SELECT 'stg_market_data' AS model, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM ({STAGE_BARS_SQL}) s
  UNION ALL SELECT 'stg_market_data', 'date', count(*) FILTER (WHERE date IS NULL) FROM ({STAGE_BARS_SQL}) s
  UNION ALL SELECT 'stg_market_data', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM ({STAGE_BARS_SQL}) s
  UNION ALL SELECT 'bollinger_bands', 'upper_band', count(*) FILTER (WHERE upper_band IS NULL) FROM ({BOLLINGER_BANDS_SQL}) b
  UNION ALL SELECT 'bollinger_bands', 'lower_band', count(*) FILTER (WHERE lower_band IS NULL) FROM ({BOLLINGER_BANDS_SQL}) b
  UNION ALL SELECT 'rsi_calculations', 'rsi', count(*) FILTER (WHERE rsi IS NULL) FROM ({RSI_SQL}) r
  UNION ALL SELECT 'moving_averages', 'moving_avg_30d', count(*) FILTER (WHERE moving_avg_30d IS NULL) FROM ({MOVING_AVERAGES_SQL}) m
) c
"""

RSI_NOT_NULL_CHECK_SQL = f"""
SELECT failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM (SELECT count(*) FILTER (WHERE rsi IS NULL) AS failures FROM ({RSI_SQL}) r) c
"""

FAILING_ROWS_SQL = f"""
SELECT 'stg_market_data' AS model, 'symbol' AS column_name, symbol, date FROM ({STAGE_BARS_SQL}) s WHERE symbol IS NULL
UNION ALL SELECT 'stg_market_data', 'date', symbol, date FROM ({STAGE_BARS_SQL}) s WHERE date IS NULL
UNION ALL SELECT 'stg_market_data', 'close_price', symbol, date FROM ({STAGE_BARS_SQL}) s WHERE close_price IS NULL
UNION ALL SELECT 'bollinger_bands', 'upper_band', symbol, date FROM ({BOLLINGER_BANDS_SQL}) b WHERE upper_band IS NULL
UNION ALL SELECT 'bollinger_bands', 'lower_band', symbol, date FROM ({BOLLINGER_BANDS_SQL}) b WHERE lower_band IS NULL
UNION ALL SELECT 'rsi_calculations', 'rsi', symbol, date FROM ({RSI_SQL}) r WHERE rsi IS NULL
UNION ALL SELECT 'moving_averages', 'moving_avg_30d', symbol, date FROM ({MOVING_AVERAGES_SQL}) m WHERE moving_avg_30d IS NULL
"""


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_bars(load(spark, data_dir, "market_data"))


def run_stage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with prices as double and staged names."""
    return staged(spark, data_dir)


def run_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bars whose close is NULL."""
    return qa.null_rows(staged(spark, data_dir), "close_price")


def run_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the not-null check on the relative strength index."""
    return qa.not_null_check(ind.rsi(staged(spark, data_dir)), "rsi")


def _check_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.indicator_panel(staged(spark, data_dir))


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven declared not-null checks in one pass over one panel."""
    return qa.panel_checks(_check_panel(spark, data_dir))


def run_failing_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that fails one of the seven checks, labelled by check."""
    return qa.failing_rows(_check_panel(spark, data_dir))


def replaced_table(rows: DataFrame, name: str) -> DataFrame:
    """Replace a table in full and read back what was stored."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(write_table(rows, f"{work_dir(spark, 'indicators')}/{name}"))


def run_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced_table(ind.moving_averages(staged(spark, data_dir)), "moving_averages")


def run_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced_table(ind.bollinger_bands(staged(spark, data_dir)), "bollinger_bands")


def run_bollinger_bands_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.bollinger_bands(staged(spark, data_dir), fill="forward")


def run_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced_table(ind.rsi(staged(spark, data_dir)), "rsi_calculations")


def run_rsi_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rsi(staged(spark, data_dir), fill="forward")


def run_rsi_rolling_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rsi(staged(spark, data_dir), period=14)


def run_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return replaced_table(ind.volatility(staged(spark, data_dir)), "volatility_measures")


def run_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.indicator_panel(staged(spark, data_dir))


def run_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return s.select("symbol", "date", *[win.rolling_mean("close_price", n).alias(f"mean_{n}") for n in (7, 20, 30)])


def run_rolling_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return s.select("symbol", "date", *[win.rolling_stddev("close_price", n).alias(f"sd_{n}") for n in (20, 30)])


def run_expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return s.select("symbol", "date", win.expanding_mean("close_price").alias("expanding_mean"))


def run_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.price_change(staged(spark, data_dir)).select("symbol", "date", "close_price", "prev_close", "price_change")


def run_gain_loss_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.with_gain_loss(win.price_change(staged(spark, data_dir))).select("symbol", "date", "gain", "loss")


def run_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.with_daily_return(staged(spark, data_dir)).select("symbol", "date", "daily_return")


def run_fill_last_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir)
    return s.select(
        "symbol",
        "date",
        "close_price",
        win.fill_last_non_null("close_price", "partition").alias("fill_partition"),
        win.fill_last_non_null("close_price", "forward").alias("fill_forward"),
    )

