"""Nightly values, their drift and their history against 92 rebuilds, one a night."""

import datetime as dt

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barsmith.plans import indicator_changes as C
from barsmith.plans.indicator_reports import INDICATOR_PANEL_SQL
from barsmith.plans.nightly import INDICATOR_TABLES
from barsmith.plans.replay import FIRST_RUN_DAY, LAST_RUN_DAY
from tests.brute_ingest import Ingest
from tests.conftest import data_dir

BARS = pa.schema([("symbol", pa.string()), ("date", pa.date32()), *((c, pa.decimal128(38, 0)) for c in ("open", "high", "low", "close")), ("volume", pa.int64())])


def differs(a, b):
    if a is None or b is None:
        return a is not b
    return abs(a - b) > 1e-9 and abs(a - b) > 1e-9 * max(abs(a), abs(b))


def nightly_tables(folder):
    """The bars of the night before the first run, then those of each night."""
    payloads = pq.read_table(f"{data_dir(folder)}/quote_payloads.parquet").to_pylist()
    bars = pq.read_table(f"{data_dir(folder)}/market_data.parquet").to_pylist()
    table = {(m["symbol"], m["date"]): tuple(m[c] for c in BARS.names[2:]) for m in bars}
    day = FIRST_RUN_DAY - dt.timedelta(days=1)
    while day <= LAST_RUN_DAY:
        table = table | Ingest([p for p in payloads if p["fetched_at"].date() == day], []).winners
        yield day, table
        day += dt.timedelta(days=1)


def rebuilt(table):
    """The whole indicator panel of one night, by (symbol, date)."""
    con = duckdb.connect()
    con.register("market_data", pa.Table.from_pylist([dict(zip(BARS.names, (*k, *v), strict=True)) for k, v in table.items()], BARS))
    found = con.execute(f"SELECT {', '.join(C.PANEL_COLUMNS)} FROM ({INDICATOR_PANEL_SQL}) q").fetchall()
    return {r[:2]: dict(zip(C.VALUES, r[2:], strict=True)) for r in found}


def gaps(table):
    """Columns that have no value of their own, by (symbol, date)."""
    closes, found = {}, {}
    for (symbol, date), bar in sorted(table.items()):
        closes.setdefault(symbol, []).append(bar[3])
        own = closes[symbol]
        known = sum(c is not None for c in own[-20:])
        fell = any(a is not None and b is not None and b < a for a, b in zip(own, own[1:], strict=False))
        found[symbol, date] = {"moving_avg_20d": not known, "upper_band": known < 2, "lower_band": known < 2, "rsi": not fell}
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def nights(request):
    return request.param, [(day, table, rebuilt(table)) for day, table in nightly_tables(request.param)]


def test_drift_matches_rebuilds(spark, nights):
    folder, found = nights
    want, by_symbol = {}, {}
    for (_, old_table, old), (day, table, new) in zip(found, found[1:], strict=False):
        unfilled = gaps(table)
        for c, name in C.COMPARED.items():
            changed = [k for k in old if differs(old[k][c], new[k][c])]
            for symbol in {None, *(k[0] for k in changed)}:
                mine = [k for k in changed if symbol in (None, k[0])]
                refilled = sum(new[k][c] is not None and unfilled[k].get(c, False) for k in mine)
                apart = [abs(old[k][c] - new[k][c]) for k in mine if None not in (old[k][c], new[k][c])]
                rows = sum(symbol in (None, k[0]) for k in old)
                row = (name, rows, len(mine), refilled, max(apart, default=None))
                if symbol is None:
                    want[day, c] = row
                else:
                    revised = [k[1] for k in old_table if k[0] == symbol and old_table[k][3] != table[k][3]]
                    by_symbol[day, symbol, c] = (*row, len(revised), min(revised, default=None))

    def same(got, wanted):
        assert got.keys() == wanted.keys()
        for k, row in got.items():
            assert row[:4] + row[5:] == wanted[k][:4] + wanted[k][5:], k
            assert not differs(row[4], wanted[k][4]), k

    report = C.run_indicator_drift_report(spark, data_dir(folder)).collect()
    assert len(report) == 7 * 92
    same({(r.run_date, r.column_name): (r.table_name, *r[3:]) for r in report}, want)
    report = C.run_indicator_drift_report_by_symbol(spark, data_dir(folder)).collect()
    same({(r.run_date, r.symbol, r.column_name): (r.table_name, *r[4:]) for r in report}, by_symbol)


def test_bars_unchanged_by_a_night_are_not_computed_again(spark):
    first = dt.date(2026, 10, 1)
    day = lambda n: first + dt.timedelta(days=n)
    # Five bars from the start, then one a night; on night 20 the close of bar 12 is revised.
    rows = [("A", day(n - 10), 100 - n % 3, day(n) if n >= 5 else None, day(20) if n == 12 else None, False) for n in range(30)]
    rows.append(("A", day(2), 50, day(20), None, True))
    closes = spark.createDataFrame(rows, "symbol string, date date, close int, since date, until date, revised boolean")
    series = {(r.start, r.through) for r in C.shared_series(closes, first, day(40)).collect()}
    assert series == {(first, day(19)), (day(20), day(29))}
    nights = {}
    for r in C.nightly_values(closes, first, day(40)).collect():
        nights.setdefault(r.date, []).append(r.night)
    for n in range(1, 30):  # the first bar has gaps, which every night fills anew
        assert sorted(nights[day(n - 10)]) == ([first] if n < 5 else [day(n)]) + ([day(20)] if n < 20 else []), n
    assert sorted(nights[day(-10)]) == [first, *map(day, range(5, 30))]


def literal_history(found):
    """Each night compared with the open versions."""
    versions = []
    opened = {}
    for day, _, values in found[1:]:
        for table, columns in INDICATOR_TABLES.items():
            for (symbol, date), row in values.items():
                row = {c: row[c] for c in columns if c in row}
                last = opened.get((table, symbol, date))
                if last and not any(differs(last[3][c], row[c]) for c in row):
                    continue
                if last:
                    last[5] = day
                opened[table, symbol, date] = [table, symbol, date, row, day, None]
                versions.append(opened[table, symbol, date])
    return {(*v[:3], v[4]): (v[3], v[5]) for v in versions}


def test_history_matches_rebuilds(spark, nights, scratch):
    folder, found = nights
    want = literal_history(found)
    closes = C._closes(spark, data_dir(folder), scratch)
    for last in (dt.date(2026, 11, 10), LAST_RUN_DAY, LAST_RUN_DAY):  # goes on from the stored nights; the last repeats
        C.record_nights(closes, scratch, FIRST_RUN_DAY, last)
    rows = C.value_history(spark, scratch).collect()
    got = {(r.table_name, r.symbol, r.date, r.valid_from): r for r in rows}
    assert len(rows) == len(got) == len({r.scd_id for r in rows})
    assert got.keys() == want.keys()
    for k, r in got.items():
        values, until = want[k]
        assert r.valid_to == until and r.updated_at == r.valid_from, k
        assert not any(differs(r[c], values.get(c)) for c in C.VALUES), k
