"""Replay archived daily runs, with type-2 history keyed by (symbol, date).

The archive is parsed once into each run day's winning bars (the greatest
(fetched_at, payload_id, pos) per key among that day's responses, nothing
from a failed run), written as a table partitioned by run date. Run days are
then applied in order, a batch of consecutive days per commit. A commit is
one write of the batch's run log, partitioned by run date, holding for every
day of the batch:

* ``bar`` rows: the day's winning bars, which the upsert puts in the table;
* ``version`` rows: the new versions the day's staged bars need;
* one ``done`` row, so that a day without bars still counts as finished.

Within a batch the days are applied set-wise instead of one job per day: per
(symbol, date) the batch's deliveries form a short event sequence (one event
per run day at most), and a window over that sequence compares each event
with the value before it, which is exactly the open version a day-by-day
apply compares against. On the very first day every staged bar takes part,
so bars the history lost are inserted. The table after any day is the given
table with the latest logged bar per key applied; the history is the given
history plus the logged versions, each closed by the next version of its
key. A batch counts once its log is committed (``_SUCCESS``), so a stopped
replay resumes at the first unfinished day and a half-written batch is
written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.columns import md5_version_id
from barsmith.operators import history as hist
from barsmith.operators import ingest as ing
from barsmith.operators.staging import stage_bars
from barsmith.operators.upsert import upsert_bars
from barsmith.plans.daily_ingest import ingest_frames
from barsmith.plans.inputs import load
from barsmith.schemas import BAR_FIELDS, BAR_HISTORY, MARKET_DATA, STAGED_VALUES
from barsmith.session import work_dir
from barsmith.sources.tables import path_exists, with_schema, write_table

KEYS = ["symbol", "date"]
FIRST_RUN_DAY = dt.date(2026, 10, 1)
LAST_RUN_DAY = dt.date(2026, 12, 31)
DAYS_PER_COMMIT = 31

DAILY_WINNERS = T.StructType(MARKET_DATA.fields + [T.StructField("run_date", T.DateType())])
RUN_LOG = T.StructType(
    [T.StructField("kind", T.StringType())]
    + MARKET_DATA.fields
    + [f for f in BAR_HISTORY.fields if f.name not in ("symbol", "date", "volume")]
    + [T.StructField("run_date", T.DateType())]
)


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Group rows by run date before a write partitioned by it; adaptive
    execution splits a run date that is too large for one task."""
    return df.hint("rebalance", "run_date")


def daily_winners(daily: DataFrame) -> DataFrame:
    """Per run day and key, the winning bar of that day's run, from the
    per-day aggregate of ``ing.daily_best``; failed runs give nothing."""
    kept = daily.join(F.broadcast(ing.failed_days(daily)), "run_date", "left_anti")
    return kept.select("run_date", *KEYS, *[F.col("w")[c].alias(c) for c in BAR_FIELDS])


def archive_winners(payloads: DataFrame, root: str) -> DataFrame:
    """Parse the archive once into daily winners, partitioned by run date.

    The per-day aggregate is persisted while it is written, so the failed
    days and the winners both come from one parse of the bodies.
    """
    spark = payloads.sparkSession
    path = f"{root}/daily_winners"
    if not path_exists(spark, path + "/_SUCCESS"):
        daily = ing.daily_best(ingest_frames(payloads).coerced).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out = _rebalance_by_day(daily_winners(daily).select(*DAILY_WINNERS.fieldNames()))
            out.write.mode("overwrite").partitionBy("run_date").parquet(path)
        finally:
            daily.unpersist()
    return spark.read.schema(DAILY_WINNERS).parquet(path)


def _batch_dirs(spark: SparkSession, root: str) -> list[str]:
    path = f"{root}/run_log"
    if not path_exists(spark, path):
        return []
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fsys = fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fsys.listStatus(fs)]
    return sorted(
        f"{path}/{n}" for n in names if n.startswith("batch=") and path_exists(spark, f"{path}/{n}/_SUCCESS")
    )


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """Every committed batch's log rows."""
    dirs = _batch_dirs(spark, root)
    if not dirs:
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).option("basePath", f"{root}/run_log").parquet(*dirs).select(*RUN_LOG.fieldNames())


def completed_days(spark: SparkSession, root: str) -> set[dt.date]:
    """Run days of the committed batches (a handful of rows per day)."""
    done = run_log(spark, root).filter(F.col("kind") == "done").select("run_date").distinct()
    return {r["run_date"] for r in done.collect()}


def market_log(log: DataFrame) -> DataFrame:
    return log.filter(F.col("kind") == "bar").select(*MARKET_DATA.fieldNames(), "run_date")


def history_log(log: DataFrame) -> DataFrame:
    return log.filter(F.col("kind") == "version").select(*BAR_HISTORY.fieldNames())


def current_bars(start: DataFrame, bars_log: DataFrame) -> DataFrame:
    """The table after all logged runs: the latest logged bar per key wins."""
    latest = bars_log.groupBy(*KEYS).agg(F.max(F.struct("run_date", *BAR_FIELDS)).alias("w"))
    latest = latest.select(*KEYS, *[F.col("w")[c].alias(c) for c in BAR_FIELDS])
    return upsert_bars(start, latest)


def history_after(history: DataFrame, versions_log: DataFrame) -> DataFrame:
    """The given history plus the logged versions, each open version closed
    by the next version of its key."""
    cols = BAR_HISTORY.fieldNames()
    logged = versions_log.select(*cols)
    starts = logged.select(*KEYS, "valid_from").distinct()
    nxt = starts.withColumn("_next", F.lead("valid_from").over(Window.partitionBy(*KEYS).orderBy("valid_from")))
    first_logged = starts.groupBy(*KEYS).agg(F.min("valid_from").alias("_first"))
    base = history.join(first_logged, KEYS, "left").select(
        *[c for c in cols if c != "valid_to"],
        F.when(F.col("valid_to").isNull() & F.col("_first").isNotNull(), F.col("_first"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    new = logged.drop("valid_to").join(nxt, KEYS + ["valid_from"], "left").withColumnRenamed("_next", "valid_to")
    return base.select(*cols).unionByName(new.select(*cols))


def batch_versions(events: DataFrame, open_before: DataFrame) -> DataFrame:
    """New versions for a batch of per-key staged events.

    ``events`` holds (run_date, symbol, date, staged values), one per key and
    day. The first event of a key is compared with the key's open version
    before the batch; each later one with the event before it.
    """
    w = Window.partitionBy(*KEYS).orderBy("run_date")
    prior = open_before.select(*KEYS, *[F.col(c).alias(f"o_{c}") for c in STAGED_VALUES], F.lit(True).alias("_open"))
    seq = events.join(prior, KEYS, "left").select(
        "*",
        F.row_number().over(w).alias("_k"),
        *[F.lag(c).over(w).alias(f"p_{c}") for c in STAGED_VALUES],
    )
    diff_open = None
    diff_prev = None
    for c in STAGED_VALUES:
        a = ~F.col(c).eqNullSafe(F.col(f"o_{c}"))
        b = ~F.col(c).eqNullSafe(F.col(f"p_{c}"))
        diff_open = a if diff_open is None else diff_open | a
        diff_prev = b if diff_prev is None else diff_prev | b
    is_new = F.when(F.col("_k") == 1, F.col("_open").isNull() | diff_open).otherwise(diff_prev)
    day = F.col("run_date")
    return seq.filter(is_new).select(
        *KEYS,
        *STAGED_VALUES,
        md5_version_id(F.col("symbol"), F.date_format("date", "yyyy-MM-dd"), F.date_format(day, "yyyy-MM-dd")).alias("scd_id"),
        day.alias("updated_at"),
        day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        day.alias("run_date"),
    )


def run_batch(
    spark: SparkSession,
    root: str,
    days: list[dt.date],
    winners: DataFrame,
    start_bars: DataFrame,
    start_history: DataFrame,
    first: bool,
) -> None:
    """Apply a batch of consecutive run days and commit its log."""
    in_batch = winners.filter(F.col("run_date").isin(days))
    log = run_log(spark, root)
    events = in_batch.select(
        "run_date", *KEYS, *[F.col(c).cast("double").alias(f"{c}_price") for c in BAR_FIELDS[:4]], "volume"
    )
    if first:
        # The first day also versions every stored bar the day did not deliver.
        state = stage_bars(current_bars(start_bars, market_log(log)))
        untouched = state.join(events.filter(F.col("run_date") == F.lit(days[0])).select(*KEYS), KEYS, "left_anti")
        events = events.unionByName(untouched.withColumn("run_date", F.lit(days[0])))
    open_before = hist.open_versions(history_after(start_history, history_log(log)))
    versions = batch_versions(events, open_before)
    bar_rows = in_batch.select(F.lit("bar").alias("kind"), *MARKET_DATA.fieldNames(), "run_date")
    version_rows = versions.select(
        F.lit("version").alias("kind"),
        *BAR_HISTORY.fieldNames(),
        "run_date",
    )
    done_rows = spark.createDataFrame([("done", d) for d in days], "kind string, run_date date")
    rows = bar_rows.unionByName(version_rows, allowMissingColumns=True).unionByName(done_rows, allowMissingColumns=True)
    out = _rebalance_by_day(with_schema(rows, RUN_LOG))
    out.write.mode("overwrite").partitionBy("run_date").parquet(f"{root}/run_log/batch={days[0].isoformat()}")


def replay_daily_runs(
    payloads: DataFrame,
    start_bars: DataFrame,
    start_history: DataFrame,
    root: str,
    first_day: dt.date = FIRST_RUN_DAY,
    last_day: dt.date = LAST_RUN_DAY,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Replay every run day in order, resuming at the first unfinished day.

    When every day is done, the bar table and the history are also written
    in full (``<root>/market_data`` and ``<root>/bar_history``, versioned
    tables); the stored history is returned.
    """
    spark = payloads.sparkSession
    winners = archive_winners(payloads, root)
    finished = completed_days(spark, root)
    first = not finished
    day = first_day
    while day <= last_day:
        if day in finished:
            day += dt.timedelta(days=1)
            continue
        days = [day]
        while len(days) < days_per_commit and days[-1] < last_day and days[-1] + dt.timedelta(days=1) not in finished:
            days.append(days[-1] + dt.timedelta(days=1))
        run_batch(spark, root, days, winners, start_bars, start_history, first)
        first = False
        day = days[-1] + dt.timedelta(days=1)
    log = run_log(spark, root)
    write_table(with_schema(current_bars(start_bars, market_log(log)), MARKET_DATA), f"{root}/market_data")
    stored = write_table(with_schema(history_after(start_history, history_log(log)), BAR_HISTORY), f"{root}/bar_history")
    return spark.read.parquet(stored)


def final_bars(spark: SparkSession, root: str, start_bars: DataFrame) -> DataFrame:
    """The bar table after every finished run day."""
    return with_schema(current_bars(start_bars, market_log(run_log(spark, root))), MARKET_DATA)


def run_replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived runs day by day into type-2 history."""
    return replay_daily_runs(
        load(spark, data_dir, "quote_payloads"),
        load(spark, data_dir, "market_data"),
        load(spark, data_dir, "bar_history"),
        work_dir(spark, "replay"),
    )
