import datetime as dt
from decimal import Decimal

from barsmith.plans.inputs import load
from barsmith.plans.restore import bars_of_history, union_feeds
from barsmith.schemas import BAR_HISTORY, MARKET_DATA
from barsmith.streaming.fetch_health import fetch_health, start_fetch_health
from tests.brute_ingest import Ingest
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 30)


def test_newest_open_version_and_first_feed_win(spark):
    def version(symbol, close, valid_from, valid_to=None):
        start = dt.date(2026, 4, valid_from)
        return symbol, DAY, close, 426.5, float("nan"), 1e39, 7, "id", start, start, valid_to

    history = [version("A", 1.5, 1, DAY), version("A", 2.5, 2), version("A", 3.4, 3), version("B", None, 1), version("C", 1.0, 1, DAY)]
    restored = bars_of_history(spark.createDataFrame(history, BAR_HISTORY))
    assert sorted(map(tuple, restored.collect())) == [
        ("A", DAY, Decimal(3), Decimal(427), None, None, 7),
        ("B", DAY, None, Decimal(427), None, None, 7),
    ]
    landed = spark.createDataFrame([("B", DAY, None, None, None, Decimal(9), 1), ("D", DAY, None, None, None, None, None)], MARKET_DATA)
    closes = {r.symbol: (r.close, r.volume) for r in union_feeds(landed, restored).collect()}
    assert closes == {"A": (None, 7), "B": (Decimal(9), 1), "D": (None, None)}


def test_counts_of_the_stream_equal_those_of_the_table(spark, scratch):
    payloads = load(spark, data_dir("sf0.001"), "quote_payloads")
    payloads.repartition(4).write.parquet(f"{scratch}/landing")
    for _ in range(2):  # a second start finds nothing new
        start_fetch_health(spark, f"{scratch}/landing", f"{scratch}/health", files_per_batch=1).awaitTermination()
    want = {}
    for p, _, reason in Ingest([r.asDict() for r in payloads.collect()], []).validated:
        key = p["fetched_at"].replace(minute=0, second=0, microsecond=0), p["status_code"], reason
        count, last = want.get(key, (0, dt.datetime.min))
        want[key] = count + 1, max(last, p["landed_at"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in fetch_health(spark, f"{scratch}/health").collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}
    assert all(found[k][1] >= want[k][1] for k in want)
