"""The daily ingest: landed responses folded into the raw bar table.

The plan is lazy end to end: scan, parse and classify (one projection),
explode, lookback filter, type, drop failed runs (broadcast of at most one
row per calendar day), pick one winner per (symbol, date) with partial
aggregation, anti-join and union with the table. No bar passes through the
driver; only the emptiness and failure guards are actions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import ingest as ing
from barsmith.operators.upsert import change_summary, upsert_bars
from barsmith.plans.inputs import load
from barsmith.schemas import bar_schema
from barsmith.sources.monthly import load_batch, read_bars
from barsmith.sources.tables import append_rows, read_table, table_exists, with_schema, write_table
from barsmith.session import checkpoint_root, work_dir


@dataclass
class IngestFrames:
    """Every intermediate of one ingest, all lazy."""

    entries: DataFrame
    responses: DataFrame
    rejects: DataFrame
    records: DataFrame
    lookback: DataFrame
    coerced: DataFrame
    daily: DataFrame
    failed: DataFrame
    offending: DataFrame
    winners: DataFrame


def ingest_frames(
    payloads: DataFrame, days: int = 90, price_scale: int = 0, persist: bool = False, keep_older: bool = False
) -> IngestFrames:
    """Build the ingest plan for a set of landed responses.

    With ``persist`` the parsed entries are kept for the results that share
    them; those older than the lookback only with ``keep_older``.
    """
    classified = ing.classify_responses(ing.validate_payloads(payloads), days)
    entries = ing.response_entries(classified)
    if persist:
        # Of a response's whole history, only its first row and the entries that can be stored are read again.
        date = F.try_to_date("date_key", "yyyy-MM-dd")
        first = F.col("pos").isNull() | (F.col("pos") == 0)
        wanted = F.lit(True) if keep_older else ing.in_lookback(date, F.col("fetched_at"), days)
        entries = entries.filter(first | (F.col("reason").isNull() & wanted))
        entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    responses = ing.responses_of(entries)
    rejects = responses.filter(F.col("reason").isNotNull()).dropDuplicates(["payload_id"])
    records = ing.accepted_records(entries)
    lookback = ing.lookback_filter(records, days)
    coerced = ing.coerce_bars(lookback, price_scale)
    daily = ing.daily_best(coerced)
    failed = ing.failed_days(daily)
    offending = ing.offending_values(lookback, price_scale).dropDuplicates(["payload_id", "pos", "field"])
    winners = ing.winners_from_daily(daily)
    return IngestFrames(entries, responses, rejects, records, lookback, coerced, daily, failed, offending, winners)


def shared_frames(payloads: DataFrame, days: int = 90, price_scale: int = 0, keep_older: bool = False) -> IngestFrames:
    """``ingest_frames`` for several results of one load, with the steps they share computed once.

    The failed runs and the winners both read the per-day aggregate, each more
    than once. It is filled by a job of its own: a plan that reads a persisted
    frame in several places before it is filled computes it in each of them.
    """
    frames = ingest_frames(payloads, days, price_scale, persist=True, keep_older=keep_older)
    frames.daily.persist(StorageLevel.MEMORY_AND_DISK).count()
    frames.winners = frames.winners.persist(StorageLevel.MEMORY_AND_DISK)
    return frames


def release(frames: IngestFrames) -> None:
    """Give up what ``shared_frames`` keeps."""
    for frame in (frames.winners, frames.daily, frames.entries):
        frame.unpersist()


def fetched_through(payloads: DataFrame, run_date: dt.date) -> DataFrame:
    """Responses fetched on or before ``run_date`` (pushed to the scan)."""
    return payloads.filter(F.col("fetched_at") < F.lit(run_date + dt.timedelta(days=1)).cast("timestamp_ntz"))


def fetched_on(payloads: DataFrame, run_date: dt.date) -> DataFrame:
    start = F.lit(run_date).cast("timestamp_ntz")
    end = F.lit(run_date + dt.timedelta(days=1)).cast("timestamp_ntz")
    return payloads.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))


@dataclass
class IngestOutcome:
    table_dir: str
    wrote: bool
    quarantine_dir: str
    failed_runs_dir: str


def add_reports(rows: DataFrame, table_dir: str, keys: list[str]) -> None:
    """Add the rows that a report table does not have yet."""
    spark = rows.sparkSession
    if table_exists(spark, table_dir):
        rows = rows.join(read_table(spark, table_dir).select(*keys), keys, "left_anti")
    append_rows(rows, table_dir)


def run_ingest(
    payloads: DataFrame,
    table_dir: str,
    start: DataFrame | None = None,
    days: int = 90,
    price_scale: int = 0,
    frames: IngestFrames | None = None,
    strict: bool = False,
) -> IngestOutcome:
    """Fold landed responses into the bar table under ``table_dir``.

    A new table starts from ``start``, or empty, and is written whole. From then on only the
    months that a load changes are written (see ``sources.monthly``), and a
    rerun on the same input writes none. The fetch that each bar came from is
    kept, so an older fetch that lands late never replaces a newer value.

    Rejected responses and the offending values of failed runs are added to
    tables of their own beside it, also when there is nothing to write to the
    bar table. ``frames`` may carry the ``shared_frames`` of the same payloads,
    so that callers can read further results from them; they are released at
    the end either way. With ``strict`` a value that cannot be stored refuses the
    whole batch with an error instead of dropping its run, and nothing is written.
    """
    spark = payloads.sparkSession
    if frames is None:
        frames = shared_frames(payloads, days, price_scale)
    quarantine_dir, failed_dir = f"{table_dir}_rejects", f"{table_dir}_failed_runs"
    try:
        offending = frames.offending.join(F.broadcast(frames.failed), "run_date", "left_semi")
        if not strict:
            add_reports(frames.rejects, quarantine_dir, ["payload_id"])
            add_reports(offending, failed_dir, ["payload_id", "pos", "field"])
        wrote = load_batch(frames.winners, table_dir, start, offending if strict else None, price_scale)
        return IngestOutcome(table_dir, wrote, quarantine_dir, failed_dir)
    finally:
        release(frames)


# Runners over a data folder ------------------------------------------------


def _frames(spark: SparkSession, data_dir: str, price_scale: int = 0, through: dt.date | None = None) -> IngestFrames:
    payloads = load(spark, data_dir, "quote_payloads")
    if through is not None:
        payloads = fetched_through(payloads, through)
    return ingest_frames(payloads, price_scale=price_scale)


def run_validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed response classified as usable or not, with why."""
    v = ing.validate_payloads(load(spark, data_dir, "quote_payloads"))
    return v.select("payload_id", "symbol", "fetched_at", "status_code", "is_valid", "reason").dropDuplicates(["payload_id"])


def run_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: every response that contributes no rows, with why."""
    return _frames(spark, data_dir).rejects.select("payload_id", "symbol", "fetched_at", "status_code", "reason")


def run_flatten_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text record per dated entry of every valid response.

    Copies of a landed response are dropped after flattening, on the narrow
    records keyed by (payload_id, pos), so the raw bodies never shuffle.
    """
    v = ing.validate_payloads(load(spark, data_dir, "quote_payloads"))
    return ing.flatten_daily_series(v).dropDuplicates(["payload_id", "pos"])


def run_isolate_failed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the responses that pass every response-level check."""
    return _frames(spark, data_dir).records.dropDuplicates(["payload_id", "pos"])


def run_lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records inside each response's 90-day lookback."""
    return _frames(spark, data_dir).lookback.dropDuplicates(["payload_id", "pos"])


def run_coerce_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback records typed into the raw table's types, bad values flagged."""
    return _frames(spark, data_dir).coerced.dropDuplicates(["payload_id", "pos"])


def run_failed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value that makes its whole daily run fail."""
    f = _frames(spark, data_dir)
    return f.offending.select("run_date", "payload_id", "symbol", "entry_date", "pos", "field", "raw_value")


UPSERT_RUN_DATE = dt.date(2026, 10, 15)


def run_upsert_bars(spark: SparkSession, data_dir: str, run_date: dt.date = UPSERT_RUN_DATE) -> DataFrame:
    """One daily run's typed batch merged into the bar table, written once."""
    f = ingest_frames(fetched_on(load(spark, data_dir, "quote_payloads"), run_date))
    batch = ing.pick_winners(f.coerced).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = with_schema(upsert_bars(load(spark, data_dir, "market_data"), batch), bar_schema(0))
        stored = write_table(merged, work_dir(spark, "upsert_bars"))
    finally:
        batch.unpersist()
    return spark.read.parquet(stored)


def run_upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each winning bar: inserted, changed or left as it was.

    The narrow per-day aggregate is checkpointed to the shared checkpoint
    folder, so the failed days and the winners come from one parse.
    """
    checkpoint_root(spark)
    daily = ing.daily_best(_frames(spark, data_dir).coerced).checkpoint(eager=True)
    return change_summary(load(spark, data_dir, "market_data"), ing.winners_from_daily(daily))


def run_vendor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered with more than one distinct set of values over time."""
    from barsmith.plans.audits import vendor_revisions

    return vendor_revisions(_frames(spark, data_dir).lookback)


def run_fetch_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked symbol-days without a usable response, with what did arrive."""
    from barsmith.plans.audits import fetch_coverage

    f = _frames(spark, data_dir)
    return fetch_coverage(load(spark, data_dir, "watchlist"), f.responses)


def _ingest_to_work(spark: SparkSession, data_dir: str, label: str, price_scale: int = 0, through=None, start=True) -> DataFrame:
    payloads = load(spark, data_dir, "quote_payloads")
    if through is not None:
        payloads = fetched_through(payloads, through)
    table_dir = work_dir(spark, label)
    begin = load(spark, data_dir, "market_data") if start else None
    outcome = run_ingest(payloads, table_dir, start=begin, price_scale=price_scale)
    if not outcome.wrote:
        if begin is not None:
            return with_schema(begin, bar_schema(price_scale))
        return spark.createDataFrame([], bar_schema(price_scale))
    return read_bars(spark, table_dir)


def run_ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table after folding in every landed response."""
    return _ingest_to_work(spark, data_dir, "market_data")


def run_ingest_daily_bars_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ingest with prices kept to four decimal places."""
    return _ingest_to_work(spark, data_dir, "market_data_cents", price_scale=4)


MARKET_AS_OF = dt.date(2026, 11, 15)


def run_market_data_as_of(spark: SparkSession, data_dir: str, run_date: dt.date = MARKET_AS_OF) -> DataFrame:
    """The bar table as it stood after the run of ``run_date``."""
    return _ingest_to_work(spark, data_dir, "market_data_as_of", through=run_date)


def run_rebuild_bars_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table recovered from the landing archive alone."""
    return _ingest_to_work(spark, data_dir, "market_data_rebuilt", start=False)


def run_bar_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: tracked or not, and the span and count of its stored bars."""
    from barsmith.plans.audits import bar_coverage

    return bar_coverage(load(spark, data_dir, "watchlist"), load(spark, data_dir, "market_data"))
