"""Reports on the bar table for people: repeats, gaps, trades and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.operators import windows as win
from barsmith.operators.staging import stage_bars
from barsmith.plans.daily_ingest import run_coerce_bars, run_ingest_daily_bars
from barsmith.plans.inputs import load
from barsmith.schemas import BAR_FIELDS, STAGED_VALUES

#: A 7-row average must exceed the 30-row one by more than this, so that rounding makes no trade.
CROSSOVER_MARGIN = 1e-9


def repeated_keys(rows: DataFrame, relation: str, run_date: Column, values: tuple[str, ...]) -> DataFrame:
    """Keys (run date, symbol, date) held more than once, and whether their values differ."""
    stored = F.struct(*values)
    counted = rows.groupBy(run_date.alias("run_date"), "symbol", "date").agg(
        F.count("*").alias("copies"), (~F.min(stored).eqNullSafe(F.max(stored))).alias("conflicting")
    )
    return counted.filter("copies > 1").select(F.lit(relation).alias("relation"), "run_date", "symbol", "date", "copies", "conflicting")


def run_repeated_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (symbol, date) that the bar table, the open history or one run's batch holds more than once."""
    no_run = F.lit(None).cast("date")
    history = load(spark, data_dir, "bar_history").filter("valid_to is null")
    bars = repeated_keys(load(spark, data_dir, "market_data"), "market_data", no_run, BAR_FIELDS)
    versions = repeated_keys(history, "bar_history", no_run, STAGED_VALUES)
    batches = repeated_keys(run_coerce_bars(spark, data_dir), "run_batch", F.to_date("fetched_at"), BAR_FIELDS)
    return bars.unionByName(versions).unionByName(batches)


def calendar_gaps(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Days on which an active symbol has no bar while others of its exchange do.

    An exchange's trading calendar is what its symbols have bars for, so it
    needs no calendar of holidays.
    """
    held = bars.select("symbol", "date").distinct()
    calendar = held.join(watchlist.select("symbol", "exchange"), "symbol").groupBy("exchange", "date").agg(
        F.count("*").alias("peers_with_bar")
    )
    tracked = watchlist.filter("active").select("symbol", "exchange", "tracked_since", "delisted_on")
    due = tracked.join(calendar, "exchange").filter("date >= tracked_since and (delisted_on is null or date <= delisted_on)")
    return due.join(held, ["symbol", "date"], "left_anti").select("symbol", "date", "exchange", "peers_with_bar")


def run_symbol_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that tracked symbols lack after the ingest."""
    return calendar_gaps(load(spark, data_dir, "watchlist"), run_ingest_daily_bars(spark, data_dir))


def morning_report(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Each active symbol with its newest bar's close, return and indicators."""
    staged = stage_bars(bars)
    newest = lambda rows, *columns: rows.groupBy("symbol").agg(F.max_by(F.struct(*columns), "date").alias("newest"))
    panel = ind.indicator_panel(staged)
    values = [c for c in panel.columns if c not in ("symbol", "date", "close_price")]
    latest = newest(panel, F.col("date").alias("last_date"), "close_price", *values).select("symbol", "newest.*")
    returns = newest(win.with_daily_return(staged), "daily_return").select("symbol", "newest.*")
    report = watchlist.filter("active").join(latest.join(returns, "symbol"), "symbol", "left")
    return report.select("symbol", "company_name", "exchange", "last_date", "close_price", "daily_return", *values)


def run_morning_watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning review of all active symbols after the nightly ingest."""
    return morning_report(load(spark, data_dir, "watchlist"), run_ingest_daily_bars(spark, data_dir))


def crossover_trades(averages: DataFrame) -> DataFrame:
    """Trades that hold a symbol while its 7-row average is above its 30-row average.

    A trade is left at the close of the first row on which that no longer
    holds. Trades without such a row are still open.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    above = F.coalesce(F.col("moving_avg_7d") - F.col("moving_avg_30d") > CROSSOVER_MARGIN, F.lit(False))
    rows = averages.withColumns(
        {
            "above": above,
            "trade": F.count_if(~above).over(by_date),
            "next": F.lead(F.struct("date", "close_price")).over(by_date),
        }
    )
    trades = rows.filter("above").groupBy("symbol", "trade").agg(
        F.min(F.struct("date", "close_price")).alias("entry"), F.max_by("next", "date").alias("exit"), F.count("*").alias("rows_held")
    )
    return trades.select(
        "symbol",
        F.col("entry.date").alias("entry_date"),
        F.col("exit.date").alias("exit_date"),
        F.col("entry.close_price").alias("entry_close"),
        F.col("exit.close_price").alias("exit_close"),
        "rows_held",
        (F.try_divide("exit.close_price", "entry.close_price") - 1).alias("trade_return"),
    )


def run_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average crossover on the stored bars."""
    return crossover_trades(ind.moving_averages(stage_bars(load(spark, data_dir, "market_data"))))


def periodic_bars(staged: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of every symbol."""
    starts = {"week": F.date_trunc("week", "date"), "month": F.date_trunc("month", "date")}
    periods = F.array(*(F.struct(F.lit(p).alias("period"), d.cast("date").alias("period_start")) for p, d in starts.items()))
    dated = lambda column: F.when(F.col(column).isNotNull(), F.col("date"))
    return staged.select("*", F.inline(periods)).groupBy("symbol", "period", "period_start").agg(
        F.min_by("open_price", dated("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", dated("close_price")).alias("close_price"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"),
        F.count("*").alias("daily_rows"),
    )


def run_weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the stored daily bars up into weeks and months."""
    return periodic_bars(stage_bars(load(spark, data_dir, "market_data")))
