"""Indexes, peers, older bars and band alerts against plain-Python versions."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from barsmith.plans.backfill import ingest_with_older_bars
from barsmith.plans.inputs import load
from barsmith.plans.markets import correlated_peers, exchange_index
from barsmith.schemas import BAR_FIELDS
from barsmith.sources.monthly import read_bars
from barsmith.streaming.band_alerts import raised_alerts, start_band_alerts
from tests.brute_ingest import Ingest, to_decimal, to_volume
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 2)
RETURNS = "symbol string, date date, daily_return double"


def day(n):
    return DAY + dt.timedelta(days=n)


def test_exchange_index(spark):
    listed = [("A", "X"), ("B", "X"), ("C", "Y"), ("D", None)]
    rows = [("A", 0, 0.0), ("A", 1, 0.5), ("B", 1, 0.0), ("A", 2, -0.5), ("B", 2, -1.5), ("A", 3, -1.0), ("C", 2, 0.0), ("D", 1, 1.0), ("Z", 1, 1.0)]
    returns = spark.createDataFrame([(s, day(n), r) for s, n, r in rows], RETURNS)
    found = exchange_index(spark.createDataFrame(listed, "symbol string, exchange string"), returns)
    assert sorted(map(tuple, found.collect())) == [
        ("X", day(0), 1, 0, 0, 0.0, 100.0),
        ("X", day(1), 2, 1, 0, 0.25, 125.0),
        ("X", day(2), 2, 0, 2, -1.0, 0.0),
        ("X", day(3), 1, 0, 1, -1.0, 0.0),
        ("Y", day(2), 1, 0, 0, 0.0, 100.0),
    ]


def literal_peers(series):
    found = {}
    for a in series:
        peers = []
        for b in series:
            shared = sorted(series[a].keys() & series[b].keys())
            x, y = [series[a][d] for d in shared], [series[b][d] for d in shared]
            if a != b and len(shared) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                peers.append((-round(statistics.correlation(x, y), 6), b, len(shared)))
        for rank, (r, b, n) in enumerate(sorted(peers)[:5], 1):
            found[a, rank] = b, -r, n
    return found


@pytest.mark.parametrize("block_symbols", [3, 100])
def test_peers_equal_those_of_all_pairs(spark, block_symbols):
    rng = random.Random(1)
    market = [rng.gauss(0, 0.02) for _ in range(60)]
    series = {}
    for i in range(14):
        days = range(rng.randint(0, 20), 60)
        series[f"S{i}"] = {d: market[d] * (i % 3 - 1) + rng.gauss(0, 0.01) for d in days if rng.random() < 0.95}
    series["S1 twin"] = dict(series["S1"])  # ties
    series["flat"] = dict.fromkeys(range(60), 0.0)
    series["flat at last"] = {d: 0.3 if d == 0 else 0.1 for d in range(60)}
    series["late"] = {d: float(d % 3) for d in range(1, 60)}  # shares only equal returns with the one above
    series["short"] = {d: market[d] for d in range(29)}
    rows = [(s, day(d), r) for s, values in series.items() for d, r in values.items()]
    found = correlated_peers(spark.createDataFrame(rows, RETURNS), block_symbols=block_symbols).collect()
    want = literal_peers(series)
    assert {(r.symbol, r.peer_rank): (r.peer_symbol, r.shared_days) for r in found} == {k: (v[0], v[2]) for k, v in want.items()}
    assert np.allclose([r.correlation for r in found], [want[r.symbol, r.peer_rank][1] for r in found], atol=1.1e-6)


def test_no_returns_have_no_peers(spark):
    assert correlated_peers(spark.createDataFrame([], RETURNS)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_older_bars_fill_only_absent_keys(spark, scratch, name):
    payloads, bars = load(spark, data_dir(name), "quote_payloads"), load(spark, data_dir(name), "market_data")
    model = Ingest([r.asDict() for r in payloads.collect()], [r.asDict() for r in bars.collect()])
    kept = {(r["payload_id"], r["pos"]) for r in model.lookback}
    best = {}
    for r in model.records:
        values = tuple(to_volume(r[c]) if c == "volume" else to_decimal(r[c], 0) for c in BAR_FIELDS)
        key, order = (r["symbol"], r["date"]), (r["fetched_at"], r["payload_id"], r["pos"])
        if (r["payload_id"], r["pos"]) in kept or r["fetched_at"].date() in model.failed or None in values or key in model.table:
            continue
        best[key] = max(best.get(key, (order, values)), (order, values))
    assert best
    added = ingest_with_older_bars(payloads, f"{scratch}/bars", bars)
    assert added == len(best)
    want = model.table | {key: values for key, (_, values) in best.items()}
    read = lambda: {(r.symbol, r.date): tuple(r)[2:] for r in read_bars(spark, f"{scratch}/bars").collect()}
    assert read() == want
    assert ingest_with_older_bars(payloads, f"{scratch}/bars", bars) == 0
    assert read() == want


def literal_alerts(payloads):
    model, series, found = Ingest(payloads, []), {}, {}
    for r in model.records:
        if to_decimal(r["close"], 0) is not None:
            series.setdefault((r["fetched_at"], r["payload_id"], r["symbol"]), {})[r["date"]] = float(r["close"])
    for (fetched, payload, symbol), closes in sorted(series.items()):
        dates = sorted(closes)[-20:]
        values = [closes[d] for d in dates]
        if len(values) > 1:
            mean, width = statistics.fmean(values), 2 * statistics.stdev(values)
            for side, band, past in (("above", mean + width, values[-1] - mean - width), ("below", mean - width, mean - width - values[-1])):
                if past > 1e-9:
                    key = symbol, dates[-1], side
                    first = found.get(key, (fetched, values[-1], band, 0))
                    found[key] = (*first[:3], first[3] + 1)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_band_alerts_over_several_starts(spark, scratch, name):
    payloads = load(spark, data_dir(name), "quote_payloads")
    payloads.repartition(3).write.parquet(f"{scratch}/landing")
    for _ in range(2):  # a second start finds nothing new
        start_band_alerts(spark, f"{scratch}/landing", f"{scratch}/watch", files_per_batch=1).awaitTermination()
    want = literal_alerts([r.asDict() for r in payloads.collect()])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in raised_alerts(spark, f"{scratch}/watch").collect()}
    assert want and found.keys() == want.keys()
    for key, (fetched, close, band, responses) in want.items():
        assert found[key][0] == fetched and found[key][3] == responses
        assert found[key][1] == close and math.isclose(found[key][2], band, rel_tol=1e-9)
