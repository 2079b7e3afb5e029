"""Raise an alert when the newest price of a landed response leaves its Bollinger bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import parse_decimal_text
from barsmith.operators.ingest import classify_responses, validate_payloads
from barsmith.session import work_dir
from barsmith.sources.payloads import read_payload_stream

BAND_DAYS = 20
#: A price must pass its band by more than this, so that rounding raises no alert.
MARGIN = 1e-9


def _newest_closes(series: Column, days: int) -> Column:
    """Closes of the newest ``days`` dates of a response's series, newest first, as (date, pos, close)."""

    def close_of(entry: Column) -> Column:
        # The last one where the field is written twice.
        return F.element_at(F.filter(F.map_entries(entry), lambda field: field["key"] == "4. close"), -1)["value"]

    def read(item: Column, pos: Column) -> Column:
        text = F.when(F.size(F.filter(F.map_keys(item["value"]), lambda k: k == "4. close")) > 0, close_of(item["value"]))
        close = F.when(parse_decimal_text(text).isNotNull(), text.try_cast("double"))
        return F.struct(F.to_date(item["key"], "yyyy-MM-dd").alias("date"), pos.alias("pos"), close.alias("close"))

    def add(kept: Column, item: Column) -> Column:
        repeated = (F.size(kept) > 0) & F.coalesce(F.get(kept, F.size(kept) - 1)["date"] == item["date"], F.lit(False))
        return F.when(repeated | (F.size(kept) >= days), kept).otherwise(F.concat(kept, F.array(item)))

    entries = F.filter(F.transform(F.map_entries(series), read), lambda item: item["close"].isNotNull())
    none = F.array().cast("array<struct<date: date, pos: int, close: double>>")
    return F.aggregate(F.sort_array(entries, asc=False), none, add)


def _bands(closes: Column) -> Column:
    """Mean and twice the sample deviation of some closes, in one pass over them."""

    def add(sums: Column, item: Column) -> Column:
        n, off = sums["n"] + 1, item["close"] - sums["mean"]
        mean = sums["mean"] + off / n
        return F.struct(n.alias("n"), mean.alias("mean"), (sums["squares"] + off * (item["close"] - mean)).alias("squares"))

    none = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    width = lambda sums: 2 * F.sqrt(F.try_divide(sums["squares"], sums["n"] - 1))
    return F.aggregate(closes, none, add, lambda sums: F.struct(sums["mean"].alias("mean"), width(sums).alias("width")))


def band_alerts(payloads: DataFrame, days: int = BAND_DAYS) -> DataFrame:
    """One row for each response whose newest close lies outside the bands of its own series.

    All of it happens within the response's row, so nothing is shuffled.
    """
    # Generators of one row each: a filter moves below a plain projection, and would parse the body again there.
    once = lambda value: F.explode_outer(F.array(value))
    accepted = F.when(F.col("accepted"), F.col("series"))
    judged = classify_responses(validate_payloads(payloads)).select(
        "payload_id", "symbol", "fetched_at", once(_newest_closes(accepted, days)).alias("closes")
    )
    judged = judged.select("*", once(_bands(F.col("closes"))).alias("bands"))
    newest = F.get("closes", F.lit(0))
    x, upper, lower = newest["close"], F.col("bands.mean") + F.col("bands.width"), F.col("bands.mean") - F.col("bands.width")
    side = F.when(x - upper > MARGIN, F.lit("above")).when(lower - x > MARGIN, F.lit("below"))
    return judged.select(
        "symbol",
        newest["date"].alias("date"),
        side.alias("side"),
        "fetched_at",
        "payload_id",
        x.alias("close_price"),
        F.when(side == "above", upper).otherwise(lower).alias("band"),
    ).where("side is not null")


def start_band_alerts(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the watch; returns the running query.

    Each micro-batch logs its alerts under its batch id, so a batch that runs
    again after a stop replaces its own. Progress is kept in ``<root>/checkpoint``.
    """

    def log(batch: DataFrame, batch_id: int) -> None:
        band_alerts(batch).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    writer = read_payload_stream(spark, landing, files_per_batch).writeStream.foreachBatch(log)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each symbol, day and side, as its earliest fetch raised it."""
    first = F.min(F.struct("fetched_at", "payload_id", "close_price", "band")).alias("first")
    alerts = spark.read.parquet(f"{root}/alerts").groupBy("symbol", "date", "side").agg(
        first, F.count_distinct("payload_id").alias("responses")
    )
    found = [F.col("first.fetched_at").alias("first_fetched_at"), "first.close_price", "first.band"]
    return alerts.select("symbol", "date", "side", *found, "responses")


def run_stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses and return the alerts they raise."""
    root = work_dir(spark, "band-alerts")
    start_band_alerts(spark, f"{data_dir.rstrip('/')}/quote_payloads.parque[t]", root).awaitTermination()
    return raised_alerts(spark, root)
