"""Loads that write only the months they change."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from barsmith.plans import nightly
from barsmith.schemas import MARKET_DATA
from barsmith.sources import monthly
from barsmith.sources.monthly import create_bars, finish_merge, forget, load_batch, merge_bars, read_bars
from barsmith.sources.tables import ensure_table
from tests.bars import bars_frame

FETCH = dt.datetime(2024, 3, 5, 2, 0)


def bar(symbol, month, day, close, fetched=None):
    price = None if close is None else Decimal(close)
    mark = None if fetched is None else (FETCH + dt.timedelta(days=fetched), 1, 0)
    return symbol, dt.date(2024, month, day), price, price, price, price, 5, mark


def frame(spark, *rows):
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MARKET_DATA.fields)
    return spark.createDataFrame(list(rows), f"{fields}, mark {monthly.MARK}")


def closes(spark, table):
    return {(r.symbol, r.date.month, r.date.day): int(r.close) for r in read_bars(spark, table).collect()}


def files(table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/bars"
    create_bars(frame(spark, bar("A", 1, 2, 1), bar("A", 2, 2, 2), bar("B", 2, 3, 3), bar("A", 3, 4, 4)), path)
    return path


def test_a_load_writes_only_the_months_it_changes(spark, table):
    before = files(table)
    done = merge_bars(frame(spark, bar("A", 2, 2, 7), bar("C", 2, 9, 8), bar("A", 3, 4, 4)), table)
    assert (done.inserted, done.changed, done.unchanged) == (1, 1, 1)
    after = files(table)
    kept = {path for path in before if before[path] == after.get(path)}
    assert {path.split("month=")[1][:7] for path in kept} == {"2024-01", "2024-03"}
    assert len({path.split("month=")[1][:7] for path in after}) == 3
    assert closes(spark, table) == {("A", 1, 2): 1, ("A", 2, 2): 7, ("B", 2, 3): 3, ("C", 2, 9): 8, ("A", 3, 4): 4}
    again = merge_bars(frame(spark, bar("A", 2, 2, 7), bar("C", 2, 9, 8)), table)
    assert (again.inserted, again.changed, again.unchanged) == (0, 0, 2)
    assert files(table) == after
    forget(spark, again)
    assert not os.path.exists(again.path)


def test_a_load_that_stopped_between_two_months_is_finished(spark, table, monkeypatch):
    class Stopped(Exception):
        pass

    def stop(spark, path):
        raise Stopped

    before = closes(spark, table)
    with monkeypatch.context() as m:
        m.setattr(monthly, "create_marker", stop)
        with pytest.raises(Stopped):
            merge_bars(frame(spark, bar("A", 1, 2, 11), bar("A", 3, 4, 14)), table, number=20240305)
    # As if January had been removed and not yet replaced.
    [lost] = [path for path in files(table) if "2024-01" in path]
    os.remove(lost)
    assert closes(spark, table).keys() < before.keys()
    finish_merge(spark, table)
    assert closes(spark, table) == before | {("A", 1, 2): 11, ("A", 3, 4): 14}
    repeated = merge_bars(frame(spark, bar("A", 1, 2, 11), bar("A", 3, 4, 14)), table, number=20240305)
    assert (repeated.inserted, repeated.changed) == (0, 2)


def test_a_load_reads_its_working_copy_only_to_overwrite_months(spark, table, monkeypatch):
    rows = [bar(None, 2, 2, 7), bar("A", 2, 2, None), bar("A", 3, 4, 4)]
    with monkeypatch.context() as m:
        # Counting over the working copy is left to loads that stopped.
        for method in ("groupBy", "agg"):
            m.setattr(type(spark.range(1)), method, None)
        done = merge_bars(frame(spark, *rows), table, number=20240305)
        nothing = merge_bars(frame(spark), table)
    assert (done.inserted, done.changed, done.unchanged) == (1, 1, 1)
    assert (nothing.inserted, nothing.changed, nothing.unchanged) == (0, 0, 0)
    assert merge_bars(frame(spark, *rows), table, number=20240305) == done
    stored = {(r.symbol, r.date.month): r.close for r in read_bars(spark, table).where("symbol is null or symbol = 'A'").collect()}
    assert stored == {("A", 1): 1, ("A", 2): None, ("A", 3): 4, (None, 2): 7}


def test_a_confirmed_bar_is_not_replaced_by_an_older_fetch(spark, scratch):
    table = f"{scratch}/bars"
    for close, fetched in ((5, 1), (5, 4), (6, 2)):
        assert load_batch(frame(spark, bar("A", 1, 2, close, fetched)), table)
    assert closes(spark, table) == {("A", 1, 2): 5}
    assert not load_batch(frame(spark), table)


def test_an_absent_table_is_created_empty_and_an_existing_one_left_alone(spark, scratch):
    assert ensure_table(spark, f"{scratch}/new").collect() == []
    create_bars(frame(spark, bar("A", 1, 2, 1)), f"{scratch}/bars")
    assert ensure_table(spark, f"{scratch}/bars").count() == 1


def test_history_is_appended_to(spark, scratch):
    wh = nightly.Warehouse(scratch)
    relations = lambda days: {n: t for n, t in _relations(bars_frame(spark, {"UP": list(range(1, days + 1))})).items()}
    first = nightly.snapshot_all(relations(3), wh)
    before = files(scratch)
    again = nightly.snapshot_all(relations(3), wh)
    assert [r.rows_added for r in first.collect()] == [3] * 5
    assert [tuple(r)[1:] for r in again.collect()] == [(3, 0)] * 5
    assert files(scratch) == before
    more = nightly.snapshot_all(relations(5), wh)
    assert [tuple(r)[1:] for r in more.collect()] == [(3, 2)] * 5
    assert files(scratch).items() > before.items()


def _relations(bars):
    staged = nightly.stage_bars(bars)
    return nightly.indicator_tables(staged) | {"stg_market_data": staged}
