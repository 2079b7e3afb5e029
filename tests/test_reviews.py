"""Reports for people, on hand-made bars."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from barsmith.operators.staging import stage_bars
from barsmith.plans.reviews import calendar_gaps, crossover_trades, morning_report, periodic_bars, repeated_keys
from barsmith.schemas import BAR_FIELDS, MARKET_DATA

DAY = dt.date(2026, 3, 30)  # a Monday


def day(n):
    return DAY + dt.timedelta(days=n)


def bars(spark, rows):
    """Rows are (symbol, day number, close); a null close makes the whole bar null."""
    full = [(s, day(n), *([None if c is None else Decimal(c)] * 4), None if c is None else 10) for s, n, c in rows]
    return spark.createDataFrame(full, MARKET_DATA)


WATCHLIST = "symbol string, company_name string, exchange string, tracked_since date, active boolean, delisted_on date"


def watchlist(spark):
    return spark.createDataFrame(
        [
            ("A", "Aye", "X", day(0), True, None),
            ("B", None, "X", day(1), True, day(2)),
            ("C", "Sea", "X", day(0), False, None),
            ("D", "Dee", None, day(0), True, None),
        ],
        WATCHLIST,
    )


def test_repeated_keys(spark):
    rows = bars(spark, [("A", 0, 1), ("A", 0, 1), ("A", 1, 1), ("B", 0, 1), ("B", 0, None), ("C", 0, None), ("C", 0, None)])
    found = repeated_keys(rows, "bars", F.lit(None).cast("date"), BAR_FIELDS).collect()
    assert sorted((r.symbol, r.date, r.copies, r.conflicting) for r in found) == [
        ("A", day(0), 2, False), ("B", day(0), 2, True), ("C", day(0), 2, False)
    ]


def test_calendar_gaps(spark):
    rows = bars(spark, [("A", 0, 1), ("C", 0, 1), ("C", 1, None), ("C", 2, 1), ("A", 2, 1), ("C", 3, 1), ("D", 4, 1), ("Z", 5, 1)])
    found = sorted((r.symbol, r.date, r.peers_with_bar) for r in calendar_gaps(watchlist(spark), rows).collect())
    assert found == [("A", day(1), 1), ("A", day(3), 1), ("B", day(1), 1), ("B", day(2), 2)]


def test_morning_report(spark):
    report = {r.symbol: r for r in morning_report(watchlist(spark), bars(spark, [("A", 0, 10), ("A", 1, 12), ("C", 0, 5)])).collect()}
    assert sorted(report) == ["A", "B", "D"]
    assert (report["A"].last_date, report["A"].close_price, report["A"].moving_avg_7d) == (day(1), 12.0, 11.0)
    assert abs(report["A"].daily_return - 0.2) < 1e-12
    assert report["B"].last_date is None and report["B"].rsi is None


def test_crossover_trades(spark):
    averages = [("A", 0, 5.0, 1, 2), ("A", 1, 8.0, 3, 2), ("A", 2, 9.0, 4, 2), ("A", 3, 6.0, 2, 2), ("A", 4, 0.0, 3, 2), ("B", 0, 1.0, None, 2)]
    rows = spark.createDataFrame(
        [(s, day(n), c, None if a is None else float(a), float(b)) for s, n, c, a, b in averages],
        "symbol string, date date, close_price double, moving_avg_7d double, moving_avg_30d double",
    )
    trades = sorted(map(tuple, crossover_trades(rows).collect()))
    assert trades == [("A", day(1), day(3), 8.0, 6.0, 2, -0.25), ("A", day(4), None, 0.0, None, 1, None)]


def test_weekly_and_monthly_bars(spark):
    rows = bars(spark, [("A", 0, None), ("A", 1, 3), ("A", 2, 7), ("A", 6, 5), ("A", 7, None)])
    found = {(r.period, r.period_start): tuple(r)[3:] for r in periodic_bars(stage_bars(rows)).collect()}
    assert found == {
        ("week", day(0)): (3.0, 7.0, 3.0, 5.0, 30, 4),
        ("week", day(7)): (None, None, None, None, None, 1),
        ("month", dt.date(2026, 3, 1)): (3.0, 3.0, 3.0, 3.0, 10, 2),
        ("month", dt.date(2026, 4, 1)): (7.0, 7.0, 5.0, 5.0, 20, 3),
    }
