"""The ledger of runs against a model that applies them in Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from barsmith.plans.inputs import load
from barsmith.plans.run_ledger import apply_runs, bars_after_runs
from tests.brute_ingest import Ingest
from tests.conftest import data_dir

VALUES = ("open", "high", "low", "close", "volume")


def literal_ledger(folder):
    payloads = pq.read_table(f"{data_dir(folder)}/quote_payloads.parquet").to_pylist()
    bars = pq.read_table(f"{data_dir(folder)}/market_data.parquet").to_pylist()
    table = {(m["symbol"], m["date"]): tuple(m[c] for c in VALUES) for m in bars}
    ledger = []
    for day in sorted({p["fetched_at"].date() for p in payloads}):
        run = Ingest([p for p in payloads if p["fetched_at"].date() == day], [])
        inserted = sum(k not in table for k in run.winners)
        same = sum(table.get(k) == v for k, v in run.winners.items())
        ledger.append((day, len(run.payloads), len(run.rejects), day in run.failed, inserted, len(run.winners) - inserted - same, same))
        table.update(run.winners)
    return ledger, table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_matches_runs_applied_in_python(spark, scratch, folder):
    want, table = literal_ledger(folder)
    payloads, start = load(spark, data_dir(folder), "quote_payloads"), load(spark, data_dir(folder), "market_data")
    stop = want[len(want) // 2][0]
    assert sorted(map(tuple, apply_runs(payloads, start, scratch, stop).collect())) == [r for r in want if r[0] <= stop]
    for _ in range(2):  # goes on after the stop; then there is nothing left to do
        assert sorted(map(tuple, apply_runs(payloads, start, scratch).collect())) == want
    assert {(r.symbol, r.date): tuple(r[c] for c in VALUES) for r in bars_after_runs(spark, scratch).collect()} == table


def test_no_responses(spark, scratch):
    payloads, start = load(spark, data_dir("sf0.001"), "quote_payloads").limit(0), load(spark, data_dir("sf0.001"), "market_data")
    assert apply_runs(payloads, start, scratch, dt.date(2026, 12, 31)).collect() == []
    assert bars_after_runs(spark, scratch).count() == start.count()
