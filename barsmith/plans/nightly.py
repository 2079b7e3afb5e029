"""The nightly build: indicator tables, checks, gate and history.

Tables live under one warehouse folder, one subfolder per table (see
``sources.tables`` for the versioned layout). The four indicators are
projections of one panel, so the whole build costs one scan, one exchange on
symbol and one sort; the panel is persisted while its four projections are
written. The checks read the written tables back, so they judge what was
stored. Only the seven verdict rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


from barsmith.operators import history as hist
from barsmith.operators import indicators as ind
from barsmith.operators import quality as qa
from barsmith.operators.staging import stage_bars
from barsmith.operators.upsert import changed_keys
from barsmith.plans.daily_ingest import run_ingest, shared_frames
from barsmith.plans.indicator_reports import (
    BOLLINGER_BANDS_SQL,
    MOVING_AVERAGES_SQL,
    QUALITY_SUITE_SQL,
    RSI_SQL,
    VOLATILITY_SQL,
)
from barsmith.plans.inputs import load
from barsmith.session import work_dir
from barsmith.sources.monthly import read_bars
from barsmith.sources.tables import append_rows, read_table, table_exists, write_table

# Indicator table name -> its columns, as the nightly build writes them.
INDICATOR_TABLES = {
    "moving_averages": ("date", "symbol", "close_price", "moving_avg_7d", "moving_avg_30d"),
    "bollinger_bands": ("date", "symbol", "close_price", "moving_avg_20d", "upper_band", "lower_band"),
    "rsi_calculations": ("date", "symbol", "rsi"),
    "volatility_measures": ("date", "symbol", "volatility_30d"),
}

# History table name -> (source relation, business columns after the key).
# The volatility history keeps its established folder name.
HISTORY_TABLES = {
    "stock_data_snapshot": ("stg_market_data", ("open_price", "high_price", "low_price", "close_price", "volume")),
    "moving_averages_snapshots": ("moving_averages", ("close_price", "moving_avg_7d", "moving_avg_30d")),
    "bollinger_bands_snapshots": ("bollinger_bands", ("moving_avg_20d", "close_price", "upper_band", "lower_band")),
    "rsi_calculations_snapshots": ("rsi_calculations", ("rsi",)),
    "volaitity_measures_snapshots": ("volatility_measures", ("volatility_30d",)),
}


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables, one subfolder each."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        return table_exists(spark, self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return df.sparkSession.read.parquet(write_table(df, self.path(name)))


def _snapshot(name: str, history: DataFrame | None, source: DataFrame) -> DataFrame:
    _, values = HISTORY_TABLES[name]
    return hist.snapshot_by_date(history, source.select("symbol", "date", *values))


def snapshot_bars(history: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Date-keyed history of staged bars advanced with ``staged``."""
    return _snapshot("stock_data_snapshot", history, staged)


def snapshot_moving_averages(history: DataFrame | None, table: DataFrame) -> DataFrame:
    """Date-keyed history of the moving averages table."""
    return _snapshot("moving_averages_snapshots", history, table)


def snapshot_bollinger_bands(history: DataFrame | None, table: DataFrame) -> DataFrame:
    """Date-keyed history of the Bollinger bands table."""
    return _snapshot("bollinger_bands_snapshots", history, table)


def snapshot_rsi(history: DataFrame | None, table: DataFrame) -> DataFrame:
    """Date-keyed history of the relative strength index table."""
    return _snapshot("rsi_calculations_snapshots", history, table)


def snapshot_volatility(history: DataFrame | None, table: DataFrame) -> DataFrame:
    """Date-keyed history of the volatility table."""
    return _snapshot("volaitity_measures_snapshots", history, table)


def indicator_tables(staged: DataFrame) -> dict[str, DataFrame]:
    """The four indicator tables as projections of one panel (lazy)."""
    panel = ind.indicator_panel(staged)
    return {name: panel.select(*cols) for name, cols in INDICATOR_TABLES.items()}


def build_indicator_tables(bars: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace the four indicator tables in full; one row per table with its
    stored row count."""
    spark = bars.sparkSession
    panel = ind.indicator_panel(stage_bars(bars)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, cols in INDICATOR_TABLES.items():
            wh.write(panel.select(*cols), name)
        # Every table holds one row per panel row; the panel is cached.
        rows = panel.count()
    finally:
        panel.unpersist()
    counts = [(name, rows) for name in INDICATOR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_relations(bars: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Staged bars plus the stored indicator tables, by model name."""
    spark = bars.sparkSession
    rel = {name: wh.read(spark, name) for name in INDICATOR_TABLES}
    rel["stg_market_data"] = stage_bars(bars)
    return rel


def snapshot_all(relations: dict[str, DataFrame], wh: Warehouse, prior: dict[str, DataFrame] | None = None) -> DataFrame:
    """Advance all five date-keyed histories; one row per history with its
    row count before and the rows added. A history starts from its stored
    table, else from ``prior[name]``, else empty."""
    spark = next(iter(relations.values())).sparkSession
    prior = prior or {}
    out = []
    for name, (model, values) in HISTORY_TABLES.items():
        source = relations[model].select("symbol", "date", *values)
        if wh.exists(spark, name):
            before = wh.read(spark, name)
        else:
            before = prior.get(name)
        n_before = before.count() if before is not None else 0
        if wh.exists(spark, name):
            # Recorded dates never change, so the stored files stay as they are.
            append_rows(hist.new_dates(before, source), wh.path(name))
        else:
            wh.write(hist.snapshot_by_date(before, source), name)
        out.append((name, n_before, wh.read(spark, name).count() - n_before))
    return spark.createDataFrame(out, "history_table string, rows_before bigint, rows_added bigint")


def gated_refresh(bars: DataFrame, wh: Warehouse, prior: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the indicators, check them, and advance history only if every
    check passes. The rebuilt tables stay written either way."""
    spark = bars.sparkSession
    build_indicator_tables(bars, wh)
    relations = stored_relations(bars, wh)
    verdicts = qa.quality_suite(relations).collect()
    passed = all(r["failures"] == 0 for r in verdicts)
    if passed:
        snapshot_all(relations, wh, prior)
    rows = [(r["model"], r["column_name"], r["failures"], r["should_warn"], r["should_error"], passed) for r in verdicts]
    return spark.createDataFrame(
        rows,
        "model string, column_name string, failures bigint, should_warn boolean, should_error boolean, gate_passed boolean",
    )


def refresh_changed_symbols(bars: DataFrame, symbols: DataFrame, wh: Warehouse) -> None:
    """Recompute the four indicator tables only for ``symbols``.

    Indicators of a symbol depend on that symbol's bars alone, so the other
    symbols' stored rows are carried over unchanged and only the changed
    symbols go through the windows.
    """
    spark = bars.sparkSession
    keys = symbols.select("symbol").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    panel = ind.indicator_panel(stage_bars(bars.join(keys, "symbol", "left_semi")))
    panel = panel.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, cols in INDICATOR_TABLES.items():
            old = wh.read(spark, name)
            kept = old.join(keys, "symbol", "left_anti").select(*cols)
            wh.write(kept.unionByName(panel.select(*cols)), name)
    finally:
        panel.unpersist()
        keys.unpersist()


def panel_from_tables(wh: Warehouse, spark: SparkSession) -> DataFrame:
    """The indicator panel assembled from the four stored tables."""
    ma = wh.read(spark, "moving_averages")
    bb = wh.read(spark, "bollinger_bands").drop("close_price")
    rs = wh.read(spark, "rsi_calculations")
    vo = wh.read(spark, "volatility_measures")
    joined = ma.join(bb, ["symbol", "date"]).join(rs, ["symbol", "date"]).join(vo, ["symbol", "date"])
    return joined.select(*ind.PANEL_COLUMNS)


# Runners over a data folder ------------------------------------------------


def _history_prior(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"stock_data_snapshot": load(spark, data_dir, "bar_history")}


def run_build_indicator_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly build of the four indicator tables; row count per table."""
    return build_indicator_tables(load(spark, data_dir, "market_data"), Warehouse(work_dir(spark, "nightly")))


def run_refresh_indicators_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check, and advance the five histories only if all checks pass."""
    wh = Warehouse(work_dir(spark, "nightly"))
    return gated_refresh(load(spark, data_dir, "market_data"), wh, _history_prior(spark, data_dir))


def run_snapshot_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot run over all five histories, ungated."""
    wh = Warehouse(work_dir(spark, "nightly"))
    bars = load(spark, data_dir, "market_data")
    relations = indicator_tables(stage_bars(bars))
    relations["stg_market_data"] = stage_bars(bars)
    return snapshot_all(relations, wh, _history_prior(spark, data_dir))


def _snapshot_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model, values = HISTORY_TABLES[name]
    bars = load(spark, data_dir, "market_data")
    relations = indicator_tables(stage_bars(bars))
    relations["stg_market_data"] = stage_bars(bars)
    prior = _history_prior(spark, data_dir).get(name)
    source = relations[model].select("symbol", "date", *values)
    wh = Warehouse(work_dir(spark, "history"))
    return wh.write(hist.snapshot_by_date(prior, source), name)


def run_snapshot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the date-keyed history of staged bars."""
    return _snapshot_one(spark, data_dir, "stock_data_snapshot")


def run_snapshot_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the date-keyed history of the moving averages."""
    return _snapshot_one(spark, data_dir, "moving_averages_snapshots")


def run_snapshot_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the date-keyed history of the Bollinger bands."""
    return _snapshot_one(spark, data_dir, "bollinger_bands_snapshots")


def run_snapshot_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the date-keyed history of the relative strength index."""
    return _snapshot_one(spark, data_dir, "rsi_calculations_snapshots")


def run_snapshot_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the date-keyed history of the volatility."""
    return _snapshot_one(spark, data_dir, "volaitity_measures_snapshots")


def run_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed response, then the gated refresh on the new table."""
    wh = Warehouse(work_dir(spark, "daily"))
    run_ingest(load(spark, data_dir, "quote_payloads"), wh.path("market_data"), start=load(spark, data_dir, "market_data"))
    stored = wh.exists(spark, "market_data")
    bars = read_bars(spark, wh.path("market_data")) if stored else load(spark, data_dir, "market_data")
    return gated_refresh(bars, wh, _history_prior(spark, data_dir))


def run_incremental_indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators brought up to date after an ingest by recomputing only the
    symbols whose bars changed; returned as one panel."""
    wh = Warehouse(work_dir(spark, "incremental"))
    before = load(spark, data_dir, "market_data")
    build_indicator_tables(before, wh)
    payloads = load(spark, data_dir, "quote_payloads")
    frames = shared_frames(payloads)
    changed = changed_keys(before, frames.winners).select("symbol").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed.count()
        outcome = run_ingest(payloads, wh.path("market_data"), start=before, frames=frames)
        if outcome.wrote and not changed.isEmpty():
            refresh_changed_symbols(read_bars(spark, wh.path("market_data")), changed, wh)
    finally:
        changed.unpersist()
    return panel_from_tables(wh, spark)




def _date_versions_sql(source_sql: str, columns: str) -> str:
    return f"""
SELECT {columns},
       md5(strftime(date, '%Y-%m-%d') || '|' || strftime(date, '%Y-%m-%d')) AS scd_id,
       date AS updated_at, date AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM ({source_sql}) src
"""


SNAPSHOT_MOVING_AVERAGES_SQL = _date_versions_sql(
    MOVING_AVERAGES_SQL, "symbol, date, close_price, moving_avg_7d, moving_avg_30d"
)
SNAPSHOT_BOLLINGER_BANDS_SQL = _date_versions_sql(
    BOLLINGER_BANDS_SQL, "symbol, date, moving_avg_20d, close_price, upper_band, lower_band"
)
SNAPSHOT_RSI_SQL = _date_versions_sql(RSI_SQL, "symbol, date, rsi")
SNAPSHOT_VOLATILITY_SQL = _date_versions_sql(VOLATILITY_SQL, "symbol, date, volatility_30d")

BUILD_INDICATOR_TABLES_SQL = """
SELECT t.table_name, (SELECT count(*) FROM market_data) AS row_count
FROM (VALUES ('moving_averages'), ('bollinger_bands'), ('rsi_calculations'), ('volatility_measures')) t(table_name)
"""

REFRESH_GATED_SQL = f"""
SELECT model, column_name, failures, should_warn, should_error,
       bool_and(failures = 0) OVER () AS gate_passed
FROM ({QUALITY_SUITE_SQL}) q
"""

SNAPSHOT_ALL_HISTORY_SQL = """
SELECT 'stock_data_snapshot' AS history_table,
       (SELECT count(*) FROM bar_history) AS rows_before,
       (SELECT count(*) FROM market_data
        WHERE date NOT IN (SELECT date FROM bar_history WHERE valid_to IS NULL)) AS rows_added
UNION ALL SELECT 'moving_averages_snapshots', 0, (SELECT count(*) FROM market_data)
UNION ALL SELECT 'bollinger_bands_snapshots', 0, (SELECT count(*) FROM market_data)
UNION ALL SELECT 'rsi_calculations_snapshots', 0, (SELECT count(*) FROM market_data)
UNION ALL SELECT 'volaitity_measures_snapshots', 0, (SELECT count(*) FROM market_data)
"""
