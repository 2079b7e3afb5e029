"""Each report against its plain-SQL statement, run by DuckDB over the same files."""

import duckdb
import pytest

from barsmith.plans import audits as A
from barsmith.plans import daily_ingest as D
from barsmith.plans import history_reports as H
from barsmith.plans import indicator_reports as I
from barsmith.plans import nightly as N
from tests.conftest import data_dir

PAIRS = {
    "stage_bars": (I.run_stage_bars, I.STAGE_BARS_SQL),
    "null_rows": (I.run_null_rows, I.NULL_CLOSE_ROWS_SQL),
    "not_null_check": (I.run_not_null_check, I.RSI_NOT_NULL_CHECK_SQL),
    "quality_suite": (I.run_quality_suite, I.QUALITY_SUITE_SQL),
    "failing_rows_report": (I.run_failing_rows_report, I.FAILING_ROWS_SQL),
    "moving_averages": (I.run_moving_averages, I.MOVING_AVERAGES_SQL),
    "bollinger_bands": (I.run_bollinger_bands, I.BOLLINGER_BANDS_SQL),
    "bollinger_bands_forward_fill": (I.run_bollinger_bands_forward_fill, I.BOLLINGER_BANDS_FORWARD_SQL),
    "rsi": (I.run_rsi, I.RSI_SQL),
    "rsi_forward_fill": (I.run_rsi_forward_fill, I.RSI_FORWARD_SQL),
    "rsi_rolling_14": (I.run_rsi_rolling_14, I.RSI_ROLLING_14_SQL),
    "volatility": (I.run_volatility, I.VOLATILITY_SQL),
    "indicator_panel": (I.run_indicator_panel, I.INDICATOR_PANEL_SQL),
    "rolling_mean": (I.run_rolling_mean, I.ROLLING_MEANS_SQL),
    "rolling_stddev": (I.run_rolling_stddev, I.ROLLING_STDDEVS_SQL),
    "expanding_mean": (I.run_expanding_mean, I.EXPANDING_MEAN_SQL),
    "price_change": (I.run_price_change, I.PRICE_CHANGE_SQL),
    "gain_loss_split": (I.run_gain_loss_split, I.GAIN_LOSS_SQL),
    "daily_return": (I.run_daily_return, I.DAILY_RETURN_SQL),
    "fill_last_non_null": (I.run_fill_last_non_null, I.FILLED_CLOSES_SQL),
    "history_as_of": (H.run_history_as_of, H.HISTORY_AS_OF_SQL),
    "history_gap_audit": (H.run_history_gap_audit, H.HISTORY_GAP_AUDIT_SQL),
    "snapshot_changes": (H.run_snapshot_changes, H.SNAPSHOT_CHANGES_SQL),
    "snapshot_apply": (H.run_snapshot_apply, H.SNAPSHOT_APPLY_SQL),
    "snapshot_bars": (N.run_snapshot_bars, H.SNAPSHOT_BARS_SQL),
    "snapshot_moving_averages": (N.run_snapshot_moving_averages, N.SNAPSHOT_MOVING_AVERAGES_SQL),
    "snapshot_bollinger_bands": (N.run_snapshot_bollinger_bands, N.SNAPSHOT_BOLLINGER_BANDS_SQL),
    "snapshot_rsi": (N.run_snapshot_rsi, N.SNAPSHOT_RSI_SQL),
    "snapshot_volatility": (N.run_snapshot_volatility, N.SNAPSHOT_VOLATILITY_SQL),
    "build_indicator_tables": (N.run_build_indicator_tables, N.BUILD_INDICATOR_TABLES_SQL),
    "bar_coverage_report": (D.run_bar_coverage_report, A.BAR_COVERAGE_SQL),
    "refresh_indicators_gated": (N.run_refresh_indicators_gated, N.REFRESH_GATED_SQL),
    "snapshot_all_history": (N.run_snapshot_all_history, N.SNAPSHOT_ALL_HISTORY_SQL),
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, name, scale):
    run, sql = PAIRS[name]
    con = duckdb.connect()
    for t in ("market_data", "bar_history", "watchlist"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    df = run(spark, data_dir(scale))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got = sorted((tuple(r) for r in df.collect()), key=key)
    want = sorted(con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql}) q").fetchall(), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
