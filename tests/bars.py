"""Small hand-made bar tables for tests."""

import datetime as dt
from decimal import Decimal

from barsmith.schemas import MARKET_DATA

START = dt.date(2024, 1, 1)

# Close series of the golden symbols, one row per day from START (made up for the tests).
GOLDEN_CLOSES = {
    "MIX": [10, 12, 11, 14, 14, 9, 13, 15],
    "UP": [1, 2, 3],
    "DOWN": [3, 2, 1],
    "FLAT": [5, 5, 5],
    "ONE": [7],
    "ZERO": [4, 0, 2],
    "GAP": [10, None, 8, 6],
    "RAMP": list(range(1, 36)),
}


def bar_rows(closes: dict, start: dt.date = START):
    rows = []
    for symbol, series in closes.items():
        for i, c in enumerate(series):
            price = None if c is None else Decimal(c)
            rows.append((symbol, start + dt.timedelta(days=i), price, price, price, price, 1000 + i))
    return rows


def bars_frame(spark, closes: dict = GOLDEN_CLOSES, start: dt.date = START):
    return spark.createDataFrame(bar_rows(closes, start), MARKET_DATA)
