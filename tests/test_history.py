"""Type-2 history in both key settings, and the upsert."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from barsmith.operators import history as hist
from barsmith.operators.upsert import upsert_bars
from barsmith.schemas import BAR_HISTORY, MARKET_DATA, STAGED_BARS

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T1, T2, T3 = dt.date(2024, 2, 1), dt.date(2024, 2, 2), dt.date(2024, 2, 3)


def staged(spark, rows):
    return spark.createDataFrame([(s, d, v, v, v, v, 1) for s, d, v in rows], STAGED_BARS)


def keyed_step(history, source, when):
    changes = hist.snapshot_changes(history, source, when)
    return hist.snapshot_apply(history, changes)


def test_history_cases_both_settings(spark):
    empty = spark.createDataFrame([], BAR_HISTORY)
    steps = [
        [("A", D1, 10.0), ("B", D1, 20.0)],
        [("A", D1, 10.0), ("B", D1, 20.0)],
        [("A", D1, 11.0), ("B", D1, 20.0)],
        [("A", D1, 11.0), ("B", D1, 20.0), ("C", D1, 30.0), ("A", D2, 12.0)],
        [("A", D1, 11.0), ("C", D1, 30.0), ("A", D2, 12.0)],
    ]
    by_date = None
    keyed = empty
    counts_date, counts_keyed = [], []
    for rows, when in zip(steps, [T1, T1, T2, T3, T3]):
        src = staged(spark, rows)
        advanced = hist.snapshot_by_date(by_date, src)
        by_date = spark.createDataFrame(advanced.collect(), advanced.schema)
        keyed = spark.createDataFrame(keyed_step(keyed, src, when).collect(), BAR_HISTORY)
        counts_date.append(by_date.count())
        counts_keyed.append(keyed.count())
    assert counts_date == [2, 2, 2, 3, 3]
    assert counts_keyed == [2, 2, 3, 5, 5]
    a = {r["date"]: r["close_price"] for r in by_date.filter("symbol = 'A'").collect()}
    assert a == {D1: 10.0, D2: 12.0}
    ids = {r["scd_id"] for r in by_date.filter(F.col("date") == D1).collect()}
    assert len(ids) == 1
    closed = keyed.filter("symbol = 'A' AND date = '2024-01-01'").orderBy("valid_from").collect()
    assert [(r["close_price"], r["valid_from"], r["valid_to"]) for r in closed] == [(10.0, T1, T2), (11.0, T2, None)]
    assert keyed.filter(F.col("valid_to").isNull()).groupBy("symbol", "date").count().filter("count > 1").count() == 0


def test_apply_is_idempotent_and_delete_closes(spark):
    history = spark.createDataFrame([], BAR_HISTORY)
    src = staged(spark, [("A", D1, 10.0), ("B", D1, 20.0)])
    once = spark.createDataFrame(keyed_step(history, src, T1).collect(), BAR_HISTORY)
    assert hist.snapshot_changes(once, src, T2).count() == 0
    delete = hist.snapshot_changes(once, src, T2).unionByName(
        src.filter("symbol = 'B'").select("*", F.lit("delete").alias("change_type"), F.lit(T2).alias("updated_at"))
    )
    after = hist.snapshot_apply(once, delete).collect()
    assert len(after) == 2
    assert {r["symbol"]: r["valid_to"] for r in after} == {"A": None, "B": T2}


def test_scd_ids_are_md5_of_key_and_time(spark):
    src = staged(spark, [("A", D1, 10.0)])
    row = hist.snapshot_by_date(None, src).collect()[0]
    assert row["scd_id"] == hashlib.md5(b"2024-01-01|2024-01-01").hexdigest()
    keyed = keyed_step(spark.createDataFrame([], BAR_HISTORY), src, T1).collect()[0]
    assert keyed["scd_id"] == hashlib.md5(b"A|2024-01-01|2024-02-01").hexdigest()


def test_upsert_overwrites_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("A", D1, Decimal(1), Decimal(1), Decimal(1), None, 5), ("B", D1, Decimal(2), Decimal(2), Decimal(2), Decimal(2), 5)],
        MARKET_DATA,
    )
    batch = spark.createDataFrame(
        [("A", D1, Decimal(3), Decimal(3), Decimal(3), Decimal(3), 7), ("C", D2, Decimal(4), Decimal(4), Decimal(4), Decimal(4), 9)],
        MARKET_DATA,
    )
    once = upsert_bars(target, batch)
    twice = upsert_bars(spark.createDataFrame(once.collect(), MARKET_DATA), batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {(r["symbol"], r["date"]): r["close"] for r in once.collect()}
    assert got == {("A", D1): Decimal(3), ("B", D1): Decimal(2), ("C", D2): Decimal(4)}


def test_as_of_view(spark):
    rows = [
        ("A", D1, 1.0, 1.0, 1.0, 1.0, 1, "x", T1, T1, T2),
        ("A", D1, 2.0, 2.0, 2.0, 2.0, 1, "y", T2, T2, None),
    ]
    h = spark.createDataFrame(rows, BAR_HISTORY)
    assert [r["close_price"] for r in hist.as_of(h, T1).collect()] == [1.0]
    assert [r["close_price"] for r in hist.as_of(h, T2).collect()] == [2.0]
    assert hist.as_of(h, dt.date(2024, 1, 15)).count() == 0


def test_strict_ingest_refuses_a_bad_batch(spark, scratch):
    import pytest
    from barsmith.plans.daily_ingest import run_ingest
    from barsmith.schemas import QUOTE_PAYLOADS
    from barsmith.sources.tables import table_exists

    # Made-up responses for the test: one good, one with a non-numeric close.
    good = '{"Time Series (Daily)": {"2024-11-13": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "426.5000", "5. volume": "10"}}}'
    bad = good.replace('"426.5000"', '"abc"')
    when = dt.datetime(2024, 11, 14, 2, 0)
    rows = [(1, "A", when, when, 200, good), (2, "B", when, when, 200, bad)]
    payloads = spark.createDataFrame(rows, QUOTE_PAYLOADS)
    with pytest.raises(ValueError):
        run_ingest(payloads, f"{scratch}/bars", strict=True)
    assert not table_exists(spark, f"{scratch}/bars")
    run_ingest(payloads.filter("payload_id = 1"), f"{scratch}/bars", strict=True)
    closes = [r["close"] for r in spark.read.parquet(f"{scratch}/bars/v000001").collect()]
    assert closes == [Decimal(427)]


def test_empty_batch_writes_nothing(spark, scratch):
    from barsmith.plans.daily_ingest import run_ingest
    from barsmith.schemas import QUOTE_PAYLOADS
    from barsmith.sources.tables import table_exists

    payloads = spark.createDataFrame([], QUOTE_PAYLOADS)
    outcome = run_ingest(payloads, f"{scratch}/bars")
    assert not outcome.wrote and not table_exists(spark, f"{scratch}/bars")
