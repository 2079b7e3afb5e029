"""Indicators on hand-made series with known values, and their properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.operators import quality as qa
from barsmith.operators import windows as win
from barsmith.operators.staging import stage_bars
from barsmith.plans import nightly
from barsmith.plans.nightly import Warehouse
from tests.bars import GOLDEN_CLOSES, START, bars_frame

NULL = None

# (symbol, row): close, mean 7, mean 20, mean 30, upper, lower, rsi, return, volatility; rounded to 6 places.
GOLDEN = {
    ("MIX", 1): (10, 10, 10, 10, 16.492641, 8.007359, 64.705882, 0, NULL),
    ("MIX", 2): (12, 11, 11, 11, 13.828427, 8.171573, 64.705882, 0.2, 0.141421),
    ("MIX", 3): (11, 11, 11, 11, 13, 9, 66.666667, -0.083333, 0.145615),
    ("MIX", 4): (14, 11.75, 11.75, 11.75, 15.16565, 8.33435, 83.333333, 0.272727, 0.166751),
    ("MIX", 5): (14, 12.2, 12.2, 12.2, 15.777709, 8.622291, 83.333333, 0, 0.15083),
    ("MIX", 6): (9, 11.666667, 11.666667, 11.666667, 15.797849, 7.535484, 45.454545, -0.357143, 0.223026),
    ("MIX", 7): (13, 11.857143, 11.857143, 11.857143, 15.760743, 7.953543, 60, 0.444444, 0.262661),
    ("MIX", 8): (15, 12.571429, 12.25, 12.25, 16.492641, 8.007359, 64.705882, 0.153846, 0.245059),
    ("UP", 1): (1, 1, 1, 1, 4, 0, NULL, 0, NULL),
    ("UP", 2): (2, 1.5, 1.5, 1.5, 2.914214, 0.085786, NULL, 1, 0.707107),
    ("UP", 3): (3, 2, 2, 2, 4, 0, NULL, 0.5, 0.5),
    ("DOWN", 1): (3, 3, 3, 3, 4, 0, 0, 0, NULL),
    ("DOWN", 2): (2, 2.5, 2.5, 2.5, 3.914214, 1.085786, 0, -0.333333, 0.235702),
    ("DOWN", 3): (1, 2, 2, 2, 4, 0, 0, -0.5, 0.254588),
    ("FLAT", 1): (5, 5, 5, 5, 5, 5, NULL, 0, NULL),
    ("FLAT", 2): (5, 5, 5, 5, 5, 5, NULL, 0, 0),
    ("FLAT", 3): (5, 5, 5, 5, 5, 5, NULL, 0, 0),
    ("ONE", 1): (7, 7, 7, 7, NULL, NULL, NULL, 0, NULL),
    ("ZERO", 1): (4, 4, 4, 4, 6, -2, 33.333333, 0, NULL),
    ("ZERO", 2): (0, 2, 2, 2, 7.656854, -3.656854, 0, -1, 0.707107),
    ("ZERO", 3): (2, 2, 2, 2, 6, -2, 33.333333, 0, 0.57735),
    ("GAP", 1): (10, 10, 10, 10, 12, 4, 0, 0, NULL),
    ("GAP", 2): (NULL, 10, 10, 10, 12, 4, 0, 0, 0),
    ("GAP", 3): (8, 9, 9, 9, 11.828427, 6.171573, 0, 0, 0),
    ("GAP", 4): (6, 8, 8, 8, 12, 4, 0, -0.25, 0.125),
    ("RAMP", 1): (1, 1, 1, 1, 37.33216, 13.66784, NULL, 0, NULL),
    ("RAMP", 7): (7, 4, 4, 4, 8.320494, -0.320494, NULL, 0.166667, 0.325036),
    ("RAMP", 8): (8, 5, 4.5, 4.5, 9.398979, -0.398979, NULL, 0.142857, 0.309708),
    ("RAMP", 20): (20, 17, 10.5, 10.5, 22.33216, -1.33216, NULL, 0.052632, 0.225288),
    ("RAMP", 21): (21, 18, 11.5, 11, 23.33216, -0.33216, NULL, 0.05, 0.221336),
    ("RAMP", 30): (30, 27, 20.5, 15.5, 32.33216, 8.66784, NULL, 0.034483, 0.193683),
    ("RAMP", 31): (31, 28, 21.5, 16.5, 33.33216, 9.66784, NULL, 0.033333, 0.192994),
    ("RAMP", 35): (35, 32, 25.5, 20.5, 37.33216, 13.66784, NULL, 0.029412, 0.043278),
}


def _r(x):
    return None if x is None else round(x, 6)


@pytest.fixture(scope="module")
def golden_rows(spark):
    staged = stage_bars(bars_frame(spark))
    panel = ind.indicator_panel(staged)
    returns = win.with_daily_return(staged).select("symbol", "date", F.col("daily_return").alias("ret"))
    rows = panel.join(returns, ["symbol", "date"]).collect()
    return {(r["symbol"], (r["date"] - START).days + 1): r for r in rows}


def test_golden_series(golden_rows):
    for (symbol, row), want in GOLDEN.items():
        r = golden_rows[(symbol, row)]
        got = (
            r["close_price"], r["moving_avg_7d"], r["moving_avg_20d"], r["moving_avg_30d"], r["upper_band"],
            r["lower_band"], r["rsi"], r["ret"], r["volatility_30d"],
        )
        assert tuple(_r(g) for g in got) == tuple(_r(None if w is None else float(w)) for w in want), (symbol, row)


def test_properties(golden_rows):
    for r in golden_rows.values():
        if r["rsi"] is not None:
            assert 0 <= r["rsi"] <= 100
        if r["upper_band"] is not None:
            assert r["lower_band"] <= r["upper_band"]


def test_indicators_ignore_row_order_and_partitions(spark):
    bars = bars_frame(spark)
    a = sorted(map(tuple, ind.indicator_panel(stage_bars(bars)).collect()))
    shuffled = bars.orderBy(F.rand(7)).repartition(5)
    b = sorted(map(tuple, ind.indicator_panel(stage_bars(shuffled)).collect()))
    assert a == b


def test_forward_fill_never_rewrites_history(spark):
    short = {k: v[:-1] for k, v in GOLDEN_CLOSES.items() if len(v) > 1}
    full = {k: v for k, v in GOLDEN_CLOSES.items() if len(v) > 1}
    for fn in (lambda s: ind.bollinger_bands(s, fill="forward"), lambda s: ind.rsi(s, fill="forward")):
        before = {(r["symbol"], r["date"]): tuple(r) for r in fn(stage_bars(bars_frame(spark, short))).collect()}
        after = {(r["symbol"], r["date"]): tuple(r) for r in fn(stage_bars(bars_frame(spark, full))).collect()}
        assert all(after[k] == v for k, v in before.items())


def test_quality_suite_on_golden_series(spark):
    staged = stage_bars(bars_frame(spark))
    verdicts = {(r["model"], r["column_name"]): r["failures"] for r in qa.panel_checks(ind.indicator_panel(staged)).collect()}
    assert verdicts == {
        ("stg_market_data", "symbol"): 0,
        ("stg_market_data", "date"): 0,
        ("stg_market_data", "close_price"): 1,
        ("bollinger_bands", "upper_band"): 1,
        ("bollinger_bands", "lower_band"): 1,
        ("rsi_calculations", "rsi"): 42,
        ("moving_averages", "moving_avg_30d"): 0,
    }
    rows = qa.failing_rows(ind.indicator_panel(staged)).collect()
    assert len(rows) == 45


def test_checks_on_empty_relation(spark):
    empty = stage_bars(bars_frame(spark, {}))
    assert [tuple(r) for r in qa.not_null_check(empty, "close_price").collect()] == [(0, False, False)]
    suite = qa.quality_suite({m: ind.indicator_panel(empty) for m, _ in qa.DECLARED_CHECKS})
    assert suite.count() == 7 and all(r["failures"] == 0 for r in suite.collect())


def test_failed_gate_leaves_history_untouched(spark, scratch):
    wh = Warehouse(scratch)
    out = nightly.gated_refresh(bars_frame(spark), wh)
    assert all(not r["gate_passed"] for r in out.collect())
    assert all(wh.exists(spark, t) for t in nightly.INDICATOR_TABLES)
    assert not any(wh.exists(spark, t) for t in nightly.HISTORY_TABLES)


def test_clean_gate_advances_history(spark, scratch):
    clean = {"A": [1, 3, 2, 4], "B": [5, 4, 6, 5]}
    wh = Warehouse(scratch)
    out = nightly.gated_refresh(bars_frame(spark, clean), wh)
    assert all(r["gate_passed"] for r in out.collect())
    for t in nightly.HISTORY_TABLES:
        assert wh.read(spark, t).count() == 8


def test_indicator_plan_has_one_exchange_and_no_python(spark, scratch):
    bars_frame(spark).write.parquet(f"{scratch}/bars")
    staged = stage_bars(spark.read.parquet(f"{scratch}/bars"))
    for df in (ind.indicator_panel(staged), ind.bollinger_bands(staged), ind.rsi(staged), ind.volatility(staged)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("Sort [") == 1, plan


def test_dates_are_rows_not_calendar_days(spark):
    gappy = spark.createDataFrame(
        [("G", dt.date(2024, 1, 1), 1.0), ("G", dt.date(2024, 3, 1), 3.0)], "symbol string, date date, close_price double"
    )
    r = ind.moving_averages(gappy).orderBy("date").collect()
    assert r[1]["moving_avg_7d"] == 2.0
