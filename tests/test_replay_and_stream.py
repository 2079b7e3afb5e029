"""Day-by-day replay and the streaming ingest against literal models."""

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from barsmith.plans import replay as R
from barsmith.plans.daily_ingest import run_ingest_daily_bars
from barsmith.plans.inputs import load
from barsmith.schemas import MARKET_DATA, QUOTE_PAYLOADS
from barsmith.streaming.ingest_stream import StreamIngest, run_stream_ingest_payloads, start_stream_ingest, stream_table
from tests.brute_ingest import Ingest
from tests.conftest import data_dir
from tests.test_ingest_cases import body, entry

VALUES = ("open", "high", "low", "close", "volume")


def _rows(folder, table):
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()


def literal_replay(folder, first=dt.date(2026, 10, 1), last=dt.date(2026, 12, 31)):
    """Every run day applied in turn: upsert the day's winners, stage the
    whole table and version each bar that differs from its open version."""
    payloads = _rows(folder, "quote_payloads")
    table = {(m["symbol"], m["date"]): tuple(m[c] for c in VALUES) for m in _rows(folder, "market_data")}
    history = [dict(h) for h in _rows(folder, "bar_history")]
    day = first
    while day <= last:
        todays = [p for p in payloads if p["fetched_at"].date() == day]
        table.update(Ingest(todays, []).winners)
        open_rows = {}
        for h in history:
            if h["valid_to"] is None:
                open_rows.setdefault((h["symbol"], h["date"]), []).append(h)
        for key, vals in table.items():
            staged = tuple(None if v is None else float(v) for v in vals[:4]) + (vals[4],)
            current = open_rows.get(key)
            if current and all(
                tuple(h[c] for c in ("open_price", "high_price", "low_price", "close_price", "volume")) == staged
                for h in current
            ):
                continue
            for h in current or []:
                h["valid_to"] = day
            text = f"{key[0]}|{key[1].isoformat()}|{day.isoformat()}".encode()
            history.append(dict(symbol=key[0], date=key[1], open_price=staged[0], high_price=staged[1],
                                low_price=staged[2], close_price=staged[3], volume=staged[4],
                                scd_id=hashlib.md5(text).hexdigest(), updated_at=day, valid_from=day, valid_to=None))
        day += dt.timedelta(days=1)
    return table, history


def _history_set(rows):
    cols = ("symbol", "date", "open_price", "high_price", "low_price", "close_price", "volume",
            "scd_id", "updated_at", "valid_from", "valid_to")
    return sorted((tuple(r[c] for c in cols) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_day_by_day(spark, scratch, folder):
    want_table, want_history = literal_replay(folder)
    args = [load(spark, data_dir(folder), t) for t in ("quote_payloads", "market_data", "bar_history")]
    got = R.replay_daily_runs(*args, root=scratch)
    assert _history_set([r.asDict() for r in got.collect()]) == _history_set(want_history)
    bars = {(r["symbol"], r["date"]): tuple(r[c] for c in VALUES) for r in R.final_bars(spark, scratch, args[1]).collect()}
    assert bars == want_table


def test_replay_resumes_after_a_stop(spark, scratch):
    folder = "sf0.001"
    args = [load(spark, data_dir(folder), t) for t in ("quote_payloads", "market_data", "bar_history")]
    R.replay_daily_runs(*args, root=scratch, last_day=dt.date(2026, 11, 10), days_per_commit=7)
    done_before = R.completed_days(spark, scratch)
    assert max(done_before) == dt.date(2026, 11, 10)
    resumed = R.replay_daily_runs(*args, root=scratch, days_per_commit=7)
    done_after = R.completed_days(spark, scratch)
    assert done_before < done_after and max(done_after) == dt.date(2026, 12, 31)
    _, want = literal_replay(folder)
    assert _history_set([r.asDict() for r in resumed.collect()]) == _history_set(want)


def _land(table, folder, parts):
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_equals_batch_across_restarts(spark, scratch, folder):
    payloads = pq.read_table(f"{data_dir(folder)}/quote_payloads.parquet")
    model = Ingest(payloads.to_pylist(), _rows(folder, "market_data"))
    offending = {o["payload_id"] for o in model.offending}
    ids = payloads.column("payload_id").to_pylist()
    late = [i for i, p in enumerate(ids) if p in offending]
    early = [i for i, p in enumerate(ids) if p not in offending]
    ordered = payloads.take(early + late)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    half = ordered.num_rows // 2
    _land(ordered.slice(0, half), landing, 3)
    start = load(spark, data_dir(folder), "market_data")
    start_stream_ingest(spark, landing, root, start, files_per_batch=1).awaitTermination()
    later = os.path.join(scratch, "later")
    _land(ordered.slice(half), later, 3)
    for name in sorted(os.listdir(later)):
        os.rename(os.path.join(later, name), os.path.join(landing, "z-" + name))
    start_stream_ingest(spark, landing, root, start, files_per_batch=1).awaitTermination()
    got = {(r["symbol"], r["date"]): tuple(r[c] for c in VALUES) for r in stream_table(spark, root, start).collect()}
    assert got == model.table


def test_stream_reads_a_table_of_one_file_or_of_part_files(spark, scratch):
    source = data_dir("sf0.001")
    bars = load(spark, source, "market_data")
    bars.write.parquet(f"{scratch}/market_data.parquet")
    load(spark, source, "quote_payloads").repartition(3).write.parquet(f"{scratch}/quote_payloads.parquet")
    want = sorted(map(tuple, run_ingest_daily_bars(spark, source).collect()), key=str)
    for folder in (source, scratch):
        assert sorted(map(tuple, run_stream_ingest_payloads(spark, folder).collect()), key=str) == want


def _month_files(root):
    found = {}
    for folder, _, names in os.walk(f"{root}/market_data"):
        if "month=" in folder:
            found[folder.rsplit("month=", 1)[1]] = sorted(n for n in names if n.endswith(".parquet"))
    return found


def test_a_micro_batch_writes_only_its_months_and_takes_back_failed_runs(spark, scratch):
    """Responses made up for the test; the second batch makes the run of 10 March fail."""

    def responses(*rows):
        made = [(i, symbol, fetched, fetched, 200, body([(day, entry(close))])) for i, symbol, fetched, day, close in rows]
        return spark.createDataFrame(made, QUOTE_PAYLOADS)

    def closes():
        return {(r.symbol, str(r.date)): int(r.close) for r in stream_table(spark, scratch).collect()}

    march, april = dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 4, 20, 2)
    start = spark.createDataFrame([("OLD", dt.date(2020, 1, 2), 1, 1, 1, 7, 1)], "symbol string, date date, open int, high int, low int, close int, volume int")
    ingest = StreamIngest(scratch, start.select(*MARKET_DATA.names))
    ingest(responses((1, "A", march, "2024-02-28", "10"), (2, "A", april, "2024-04-19", "12")), 0)
    before = _month_files(scratch)
    assert closes() == {("OLD", "2020-01-02"): 7, ("A", "2024-02-28"): 10, ("A", "2024-04-19"): 12}

    late = responses((3, "B", march, "2024-03-08", "1e30"))
    for _ in range(2):  # a repeated batch changes nothing
        ingest(late, 1)
        assert closes() == {("OLD", "2020-01-02"): 7, ("A", "2024-04-19"): 12}
    after = _month_files(scratch)
    assert {m for m in after if after[m] != before.get(m)} == {"2024-02-01", "2024-03-01"}

    ingest(responses(), 2)
    assert _month_files(scratch) == after
