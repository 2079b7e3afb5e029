"""The ingest jobs against a row-by-row statement of the same rules."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from barsmith.plans import daily_ingest as D
from tests.brute_ingest import Ingest
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"] + [s for s in os.environ.get("EXTRA_SCALES", "").split(",") if s]


def _rows(folder, table):
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()


_MODELS = {}


def model(folder, scale=0, through=None, start=True):
    key = (folder, scale, through, start)
    if key not in _MODELS:
        payloads = _rows(folder, "quote_payloads")
        if through is not None:
            payloads = [p for p in payloads if p["fetched_at"].date() <= through]
        _MODELS[key] = Ingest(payloads, _rows(folder, "market_data") if start else [], price_scale=scale)
    return _MODELS[key]


def by_key(rows, key, cols):
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        out.setdefault(k, []).append(tuple(r[c] for c in cols))
    return out


def spark_by_key(df, key, cols):
    return by_key([r.asDict() for r in df.collect()], key, cols)


@pytest.mark.parametrize("folder", SCALES)
def test_validate_payloads(spark, folder):
    m = model(folder)
    want = {(p["payload_id"],): [(ok, reason)] for p, ok, reason in m.validated}
    got = spark_by_key(D.run_validate_payloads(spark, data_dir(folder)), ["payload_id"], ["is_valid", "reason"])
    assert got == want


@pytest.mark.parametrize("folder", SCALES)
def test_payload_rejects(spark, folder):
    m = model(folder)
    cols = ["symbol", "fetched_at", "status_code", "reason"]
    want = by_key(m.rejects, ["payload_id"], cols)
    assert spark_by_key(D.run_payload_rejects(spark, data_dir(folder)), ["payload_id"], cols) == want


@pytest.mark.parametrize("folder", SCALES)
def test_flatten_daily_series(spark, folder):
    m = model(folder)
    cols = ["symbol", "fetched_at", "date_key", "open", "high", "low", "close", "volume", "missing"]
    want = by_key(m.flat, ["payload_id", "pos"], cols)
    got = spark_by_key(D.run_flatten_daily_series(spark, data_dir(folder)), ["payload_id", "pos"], cols)
    assert got == want


@pytest.mark.parametrize("folder", SCALES)
def test_isolate_and_lookback(spark, folder):
    m = model(folder)
    cols = ["symbol", "fetched_at", "date_key", "open", "high", "low", "close", "volume", "date"]
    assert spark_by_key(D.run_isolate_failed_symbols(spark, data_dir(folder)), ["payload_id", "pos"], cols) == by_key(
        m.records, ["payload_id", "pos"], cols
    )
    assert spark_by_key(D.run_lookback_filter(spark, data_dir(folder)), ["payload_id", "pos"], cols) == by_key(
        m.lookback, ["payload_id", "pos"], cols
    )


@pytest.mark.parametrize("folder", SCALES)
def test_coerce_bars(spark, folder):
    m = model(folder)
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "is_bad"]
    assert spark_by_key(D.run_coerce_bars(spark, data_dir(folder)), ["payload_id", "pos"], cols) == by_key(
        m.coerced, ["payload_id", "pos"], cols
    )


@pytest.mark.parametrize("folder", SCALES)
def test_failed_runs_report(spark, folder):
    m = model(folder)
    cols = ["run_date", "symbol", "entry_date", "raw_value"]
    want = by_key(m.offending, ["payload_id", "pos", "field"], cols)
    got = spark_by_key(D.run_failed_runs_report(spark, data_dir(folder)), ["payload_id", "pos", "field"], cols)
    assert got == want
    assert {r[0] for v in got.values() for r in v} == m.failed


def _table_rows(df):
    return {(r["symbol"], r["date"]): (r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in df.collect()}


@pytest.mark.parametrize("folder", SCALES)
def test_ingest_daily_bars(spark, folder):
    df = D.run_ingest_daily_bars(spark, data_dir(folder))
    assert df.count() == len(model(folder).table)
    assert _table_rows(df) == model(folder).table


@pytest.mark.parametrize("folder", SCALES)
def test_ingest_daily_bars_cents(spark, folder):
    df = D.run_ingest_daily_bars_cents(spark, data_dir(folder))
    assert [f.dataType.simpleString() for f in df.schema.fields][2:6] == ["decimal(38,4)"] * 4
    assert _table_rows(df) == model(folder, scale=4).table


@pytest.mark.parametrize("folder", SCALES)
def test_market_data_as_of(spark, folder):
    df = D.run_market_data_as_of(spark, data_dir(folder))
    assert _table_rows(df) == model(folder, through=dt.date(2026, 11, 15)).table


@pytest.mark.parametrize("folder", SCALES)
def test_rebuild_bars_from_landing(spark, folder):
    df = D.run_rebuild_bars_from_landing(spark, data_dir(folder))
    assert _table_rows(df) == model(folder, start=False).table


@pytest.mark.parametrize("folder", SCALES)
def test_upsert_change_summary(spark, folder):
    got = {(r["symbol"], r["date"]): (r["change"], r["old_close"], r["new_close"])
           for r in D.run_upsert_change_summary(spark, data_dir(folder)).collect()}
    assert got == model(folder).change_summary()


@pytest.mark.parametrize("folder", SCALES)
def test_vendor_revisions(spark, folder):
    got = {(r["symbol"], r["date"]): (r["versions"], r["deliveries"], r["first_fetched_at"], r["last_fetched_at"])
           for r in D.run_vendor_revisions(spark, data_dir(folder)).collect()}
    assert got == model(folder).vendor_revisions()


@pytest.mark.parametrize("folder", SCALES)
def test_fetch_coverage_report(spark, folder):
    got = {(r["symbol"], r["run_date"]): (r["attempts"], r["last_status"])
           for r in D.run_fetch_coverage_report(spark, data_dir(folder)).collect()}
    assert got == model(folder).fetch_coverage(_rows(folder, "watchlist"))


@pytest.mark.parametrize("folder", SCALES)
def test_upsert_bars_one_run(spark, folder):
    day = dt.date(2026, 10, 15)
    m = model(folder)
    best = {}
    for c in m.coerced:
        if c["fetched_at"].date() == day:
            k = (c["symbol"], c["date"])
            order = (c["fetched_at"], c["payload_id"], c["pos"])
            if k not in best or order > best[k][0]:
                best[k] = (order, tuple(c[f] for f in ("open", "high", "low", "close", "volume")))
    want = dict(m.start)
    want.update({k: v for k, (_, v) in best.items()})
    assert _table_rows(D.run_upsert_bars(spark, data_dir(folder))) == want


def test_ingest_ignores_landing_order_and_partitions(spark):
    from pyspark.sql import functions as F

    from barsmith.plans.inputs import load

    payloads = load(spark, data_dir("odd"), "quote_payloads")
    base = D.ingest_frames(payloads).winners
    shuffled = D.ingest_frames(payloads.orderBy(F.rand(11)).repartition(5)).winners
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))
