"""Hand-made responses for each ingest rule (all made up for the test)."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from barsmith.plans import backfill
from barsmith.plans.audits import vendor_revisions
from barsmith.plans.daily_ingest import ingest_frames, release, run_ingest, shared_frames
from barsmith.schemas import QUOTE_PAYLOADS
from barsmith.sources.tables import read_table, write_table

FETCH = dt.datetime(2024, 11, 14, 2, 0)


def entry(close="10.0000", drop=None):
    e = {"1. open": "10.0000", "2. high": "11.0000", "3. low": "9.0000", "4. close": close, "5. volume": "100"}
    if drop:
        del e[drop]
    return e


def body(entries):
    inner = ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in entries)
    return '{"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": {' + inner + "}}"


CASES = [
    (1, "ERR", 500, body([("2024-11-13", entry())])),
    (2, "HTML", 200, "<html>busy</html>"),
    (3, "NOTE", 200, '{"Note": "rate limited"}'),
    (4, "EMPTY", 200, body([])),
    (5, "EDGE", 200, body([("2024-08-16", entry()), ("2024-08-17", entry()), ("2024-12-01", entry())])),
    (6, "BADKEY", 200, body([("2024-11-13", entry()), ("2024-13-01", entry())])),
    (7, "MISSNEW", 200, body([("2024-11-13", entry(drop="4. close"))])),
    (8, "MISSOLD", 200, body([("2024-11-13", entry()), ("2024-06-03", entry(drop="4. close"))])),
    (9, "ROUND", 200, body([("2024-11-12", entry("426.5000")), ("2024-11-13", entry("426.4999"))])),
    (10, "TWICE", 200, body([("2024-11-13", entry("1.0000")), ("2024-11-13", entry("2.0000"))])),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(pid, sym, FETCH, FETCH, status, text) for pid, sym, status, text in CASES]
    return ingest_frames(spark.createDataFrame(rows, QUOTE_PAYLOADS))


def test_rejected_responses(frames):
    reasons = {r["symbol"]: r["reason"] for r in frames.rejects.collect()}
    assert reasons == {"ERR": "status", "HTML": "unparsable", "NOTE": "no_series", "BADKEY": "bad_date", "MISSNEW": "missing_field"}


def test_winners(frames):
    got = {(r["symbol"], r["date"]): r["close"] for r in frames.winners.collect()}
    assert got == {
        ("EDGE", dt.date(2024, 8, 17)): Decimal(10),
        ("EDGE", dt.date(2024, 12, 1)): Decimal(10),
        ("MISSOLD", dt.date(2024, 11, 13)): Decimal(10),
        ("ROUND", dt.date(2024, 11, 12)): Decimal(427),
        ("ROUND", dt.date(2024, 11, 13)): Decimal(426),
        ("TWICE", dt.date(2024, 11, 13)): Decimal(2),
    }


def test_lookback_at_midnight_keeps_the_boundary_day(spark):
    midnight = dt.datetime(2024, 11, 14)
    rows = [(1, "EDGE", midnight, midnight, 200, body([("2024-08-16", entry())]))]
    got = [r["date"] for r in ingest_frames(spark.createDataFrame(rows, QUOTE_PAYLOADS)).winners.collect()]
    assert got == [dt.date(2024, 8, 16)]


def test_bad_value_fails_the_whole_run_and_replay_changes_nothing(spark, scratch):
    rows = [(pid, sym, FETCH, FETCH, status, text) for pid, sym, status, text in CASES]
    rows.append((11, "ABC", FETCH, FETCH, 200, body([("2024-11-13", entry("abc"))])))
    later = FETCH + dt.timedelta(days=1)
    rows.append((12, "NEXT", later, later, 200, body([("2024-11-14", entry())])))
    payloads = spark.createDataFrame(rows, QUOTE_PAYLOADS)
    run_ingest(payloads, f"{scratch}/bars")
    first = sorted(map(tuple, read_table(spark, f"{scratch}/bars").collect()))
    assert [r[0] for r in first] == ["NEXT"]
    run_ingest(payloads, f"{scratch}/bars")
    assert sorted(map(tuple, read_table(spark, f"{scratch}/bars").collect())) == first


def test_fetch_coverage_edges(spark):
    from barsmith.operators import ingest as ing
    from barsmith.plans.audits import fetch_coverage
    from barsmith.schemas import WATCHLIST

    # Made-up watchlist rows for the test.
    watch = spark.createDataFrame(
        [
            ("OFF", "Off Co", "X", "USD", dt.date(2026, 9, 1), False, None),
            ("GONE", "Gone Co", "X", "USD", dt.date(2026, 12, 20), True, dt.date(2026, 12, 10)),
            ("LATE", "Late Co", "X", "USD", dt.date(2026, 12, 30), True, None),
        ],
        WATCHLIST,
    )
    day = dt.datetime(2026, 12, 30, 2, 0)
    rows = [
        (1, "LATE", day, day, 503, None),
        (2, "LATE", day + dt.timedelta(minutes=5), day, 200, body([("2026-12-29", entry())])),
    ]
    responses = ing.responses_of(ing.response_entries(ing.classify_responses(ing.validate_payloads(spark.createDataFrame(rows, QUOTE_PAYLOADS)))))
    got = {(r["symbol"], r["run_date"]): (r["attempts"], r["last_status"]) for r in fetch_coverage(watch, responses).collect()}
    assert got == {("LATE", dt.date(2026, 12, 31)): (0, None)}


GOOD = body([("2024-11-13", entry())])


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (GOOD + " garbage", "unparsable"),
        (GOOD + GOOD, "unparsable"),
        (GOOD + "]x", "unparsable"),
        (GOOD + "],[1", "unparsable"),
        (GOOD + ",{}", "unparsable"),
        (GOOD.replace('"', "'"), "unparsable"),
        (f"[{GOOD}]", "unparsable"),
        (f" \n{GOOD}\n", None),
        ('{"Time Series (Daily)": "soon"}', "no_series"),
        (body([("2024-11-13", None)]), "missing_field"),
        (body([("2024-11-13", "n/a")]), "missing_field"),
        (body([("2024-11-13", entry()), ("2024-06-03", "n/a")]), None),
    ],
)
def test_reason_for_each_body(spark, text, reason):
    frames = ingest_frames(spark.createDataFrame([(1, "X", FETCH, FETCH, 200, text)], QUOTE_PAYLOADS))
    assert [r["reason"] for r in frames.responses.collect()] == [reason]


@pytest.mark.parametrize(("field", "value"), [("4. close", "10.5\n"), ("5. volume", "9" * 25), ("1. open", " 1"), ("2. high", None)])
def test_values_that_cannot_be_stored(spark, field, value):
    frames = ingest_frames(spark.createDataFrame([(1, "X", FETCH, FETCH, 200, body([("2024-11-13", entry() | {field: value})]))], QUOTE_PAYLOADS))
    assert [r["is_bad"] for r in frames.coerced.collect()] == [True]
    assert vendor_revisions(frames.lookback).collect() == []


def test_the_last_of_two_equal_fields_counts(spark):
    text = GOOD.replace('"4. close": "10.0000"', '"4. close": "10.0000", "4. close": "12.0000"')
    frames = ingest_frames(spark.createDataFrame([(1, "X", FETCH, FETCH, 200, text)], QUOTE_PAYLOADS))
    assert [r["close"] for r in frames.winners.collect()] == [Decimal(12)]


def test_an_older_fetch_that_lands_late_changes_nothing(spark, scratch):
    landed = lambda pid, days, close, status=200: spark.createDataFrame(
        [(pid, "X", FETCH + dt.timedelta(days=days), FETCH, status, body([("2024-11-13", entry(close))]))], QUOTE_PAYLOADS
    )
    table = f"{scratch}/bars"
    closes = []
    for payloads in (landed(1, 2, "7.0000"), landed(2, 0, "5.0000"), landed(3, 3, "8.0000"), landed(4, 4, "9.0000", 500), landed(5, 1, "6.0000")):
        outcome = run_ingest(payloads, table)
        closes.append([int(r["close"]) for r in read_table(spark, table).collect()])
    assert closes == [[7], [7], [8], [8], [8]]
    assert [r["payload_id"] for r in read_table(spark, outcome.quarantine_dir).collect()] == [4]


def stored_parts(frame):
    """Columns of every persisted frame that a new query over ``frame`` reads."""
    leaves = frame.where("true")._jdf.queryExecution().withCachedData().collectLeaves()
    parts = [leaves.apply(i) for i in range(leaves.size())]
    return [p.output().mkString(" ") if p.nodeName().startswith("InMemoryRelation") else None for p in parts]


def test_failed_runs_and_winners_come_from_one_stored_aggregate(spark):
    later = FETCH + dt.timedelta(days=1)
    rows = [(pid, sym, FETCH, FETCH, status, text) for pid, sym, status, text in CASES]
    rows += [
        rows[-1],  # a copy of a response
        (11, "ABC", later, later, 200, body([("2024-11-13", entry("abc"))])),
        (12, "EDGE", later, later, 200, body([("2024-11-13", entry())])),
        (13, None, FETCH, FETCH, 200, body([("2024-11-13", entry())])),
        (14, "NULL", FETCH, FETCH, 200, None),
    ]
    payloads = spark.createDataFrame(rows, QUOTE_PAYLOADS)
    plain, shared = ingest_frames(payloads), shared_frames(payloads)
    try:
        assert all("any_bad" in (part or "") for part in stored_parts(shared.failed))
        assert ["mark" in (part or "") for part in stored_parts(shared.winners)] == [True]
        assert [r["run_date"] for r in shared.failed.collect()] == [later.date()]
        got = {(r["symbol"], r["date"]): r for r in shared.winners.collect()}
    finally:
        release(shared)
    assert stored_parts(shared.failed) == [None]
    assert got == {(r["symbol"], r["date"]): r for r in plain.winners.collect()}
    assert (None, dt.date(2024, 11, 13)) in got and ("EDGE", dt.date(2024, 11, 13)) not in got


def test_older_bars_and_the_ingest_share_their_steps(spark, scratch, monkeypatch):
    old, recent = "2024-05-02", "2024-11-13"
    later = FETCH + dt.timedelta(days=1)
    rows = [
        (1, "A", FETCH, FETCH, 200, body([(recent, entry()), (old, entry("5.0000")), (old, entry("6.0000"))])),
        (1, "A", FETCH, FETCH, 200, body([(recent, entry()), (old, entry("5.0000")), (old, entry("6.0000"))])),
        (2, None, FETCH, FETCH, 200, body([(old, entry("7.0000"))])),
        (3, "B", later, later, 200, body([(recent, entry("abc")), (old, entry("8.0000"))])),
        (4, "C", FETCH, FETCH, 200, None),
    ]
    read, older, merge = [], backfill.older_bars, backfill.merge_bars
    monkeypatch.setattr(backfill, "older_bars", lambda frames, *args: read.append(stored_parts(frames.failed)) or older(frames, *args))
    monkeypatch.setattr(backfill, "merge_bars", lambda bars, *args: read.append(bars.is_cached) or merge(bars, *args))
    added = backfill.ingest_with_older_bars(spark.createDataFrame(rows, QUOTE_PAYLOADS), f"{scratch}/bars")
    assert "any_bad" in read[0][0] and read[1]
    found = {(r["symbol"], str(r["date"])): int(r["close"]) for r in backfill.read_bars(spark, f"{scratch}/bars").collect()}
    assert added == 2 and found == {("A", recent): 10, ("A", old): 6, (None, old): 7}


def test_versions_go_on_after_six_digits(spark, scratch):
    for n in (999_998, 999_999):
        spark.range(n, n + 1).write.parquet(f"{scratch}/table/v{n:06d}")
    write_table(spark.range(5, 6), f"{scratch}/table")
    write_table(spark.range(6, 7), f"{scratch}/table")
    assert [r["id"] for r in read_table(spark, f"{scratch}/table").collect()] == [6]
