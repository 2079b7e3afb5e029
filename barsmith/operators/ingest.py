"""From landed responses to typed bar records.

The body is parsed once per response, inside the scan's projection. Every
response-level decision (status, parse, series present, bad date keys,
missing recent fields) is a higher-order function over the parsed series of
that one row, so no rejection needs a shuffle. The series is then exploded
into one record per dated entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import is_iso_date, parse_decimal_text, parse_integer_text
from barsmith.schemas import BAR_FIELDS, BODY_SCHEMA, FIELD_KEYS, LOOSE_BODY_SCHEMA, PRICE_FIELDS, SERIES_KEY

ENVELOPE = ("payload_id", "symbol", "fetched_at", "status_code")
RECORD_COLUMNS = ("payload_id", "symbol", "fetched_at", "pos", "date_key") + BAR_FIELDS

# Reasons a response contributes no rows, in the order they are tested.
REJECT_REASONS = ("status", "unparsable", "no_series", "bad_date", "missing_field")


def lookback_start(fetched_at: Column, days: int) -> Column:
    """The earliest instant a record's midnight may have: fetch time minus days."""
    return fetched_at - F.make_dt_interval(days=F.lit(days))


def in_lookback(date: Column, fetched_at: Column, days: int) -> Column:
    """The date's midnight is at or after the fetch time minus ``days`` days."""
    return date.cast("timestamp_ntz") >= lookback_start(fetched_at, days)


def _missing_fields(entry: Column) -> Column:
    """Names of the five entry fields absent from one entry, in field order.

    An entry that is no object lacks all five.
    """
    return F.filter(F.array(*[F.lit(k) for k in FIELD_KEYS]), lambda k: ~F.coalesce(F.map_contains_key(entry, k), F.lit(False)))


def _field(key: str) -> Column:
    """Value of a field of ``entry``; the last one where the field is written twice.

    An entry that has more than the five fields, less those ``missing``, is
    searched from its end; others are the rule and take a plain look-up.
    """
    entry = F.col("entry")
    last = F.get(F.filter(F.reverse(F.map_entries(entry)), lambda e: e["key"] == key), F.lit(0))["value"]
    return F.when(F.size(entry) + F.size("missing") > len(FIELD_KEYS), last).otherwise(entry[key])


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body once and classify the response.

    Adds ``series`` (the parsed date map), ``is_valid`` and ``reason``
    (``status``, ``unparsable`` or ``no_series``; NULL when valid). A body is
    usable when the status is 200 and it is one JSON object, with nothing
    before or after it, whose series member is an object. An empty series is
    valid, and so is one with entries that are no objects.
    """
    # An element after the body: text that closes the array early leaves it out.
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit(",{}]"))
    parse = lambda schema: F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})
    objects = F.col("objects")
    loose = F.get(parse(LOOSE_BODY_SCHEMA), F.lit(0))[SERIES_KEY]
    loose = F.transform_values(loose, lambda _, entry: F.from_json(entry, "map<string,string>"))
    series = F.when(F.size(objects) == 2, F.coalesce(F.get(objects, F.lit(0))[SERIES_KEY], loose))
    is_object = (F.size(objects) == 2) & F.json_object_keys("body").isNotNull()
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("status"))
        .when(F.col("series").isNotNull(), F.lit(None).cast("string"))
        .when(F.coalesce(is_object, F.lit(False)), F.lit("no_series"))
        .otherwise(F.lit("unparsable"))
    )
    return (
        payloads.withColumn("objects", parse(BODY_SCHEMA))
        .withColumn("series", series)
        .withColumn("reason", reason)
        .withColumn("is_valid", F.col("reason").isNull())
        .drop("objects")
    )


def classify_responses(validated: DataFrame, days: int = 90) -> DataFrame:
    """Extend ``reason`` with the two series-level rejections.

    ``bad_date``: some date key is not a real date written yyyy-MM-dd.
    ``missing_field``: an entry inside the lookback lacks one of the five fields.
    ``accepted`` is true when no reason applies.
    """
    series = F.col("series")
    bad_date = F.exists(F.map_keys(series), lambda k: ~is_iso_date(k))
    missing_recent = F.exists(
        F.map_entries(series),
        lambda e: in_lookback(F.try_to_date(e["key"], "yyyy-MM-dd"), F.col("fetched_at"), days)
        & (F.size(_missing_fields(e["value"])) > 0),
    )
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(bad_date, F.lit("bad_date"))
        .when(missing_recent, F.lit("missing_field"))
    )
    return validated.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def flatten_daily_series(validated: DataFrame) -> DataFrame:
    """One record per entry of each valid response's series, repeated date
    keys included. ``pos`` is the entry's position in the body text; the five
    fields stay text (NULL when absent or JSON null); ``missing`` lists the
    absent field names."""
    # A condition inside the generator, not a filter, which would parse the body a second time.
    series = F.when(F.col("is_valid"), F.col("series"))
    exploded = validated.select(
        "payload_id", "symbol", "fetched_at", F.posexplode(series).alias("pos", "date_key", "entry")
    )
    exploded = exploded.withColumn("missing", _missing_fields(F.col("entry")))
    return exploded.select(
        "payload_id",
        "symbol",
        "fetched_at",
        "pos",
        "date_key",
        *[_field(k).alias(name) for k, name in zip(FIELD_KEYS, BAR_FIELDS)],
        "missing",
    )


def isolate_failed_symbols(validated: DataFrame, days: int = 90) -> DataFrame:
    """Records of the responses that pass every response-level check.

    A bad date key anywhere, or a missing field inside the lookback, drops the
    whole response; other responses are unaffected. All dates are kept and
    ``date`` is parsed from ``date_key``.
    """
    classified = validated if "accepted" in validated.columns else classify_responses(validated, days)
    kept = classified.filter(F.col("accepted"))
    return flatten_daily_series(kept).select(
        *RECORD_COLUMNS, F.to_date(F.col("date_key"), "yyyy-MM-dd").alias("date")
    )


def lookback_filter(records: DataFrame, days: int = 90) -> DataFrame:
    """Keep records whose date's midnight is at or after their own fetch time
    minus ``days`` days. There is no upper bound."""
    return records.filter(in_lookback(F.col("date"), F.col("fetched_at"), days))


def coerce_bars(records: DataFrame, price_scale: int = 0) -> DataFrame:
    """Type the five text fields into the raw table's types.

    Prices become decimal(38, price_scale) rounded half away from zero and
    volume a bigint. Text that is not plain decimal (or does not fit) gives
    NULL and sets ``is_bad``.
    """
    typed = [parse_decimal_text(F.col(c), price_scale).alias(c) for c in PRICE_FIELDS]
    typed.append(parse_integer_text(F.col("volume")).alias("volume"))
    out = records.select("payload_id", "symbol", "fetched_at", "pos", "date", *typed)
    return out.withColumn("is_bad", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in BAR_FIELDS]))


def offending_values(records: DataFrame, price_scale: int = 0) -> DataFrame:
    """One row per field of a record that cannot be stored, with its raw text."""
    checks = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(c).alias("raw_value"),
            (parse_decimal_text(F.col(c), price_scale) if c != "volume" else parse_integer_text(F.col(c)))
            .isNull()
            .alias("bad"),
        )
        for c in BAR_FIELDS
    ]
    return (
        records.select("payload_id", "symbol", "fetched_at", "pos", "date", F.explode(F.array(*checks)).alias("f"))
        .filter(F.col("f.bad"))
        .select(
            F.to_date("fetched_at").alias("run_date"),
            "payload_id",
            "symbol",
            F.col("date").alias("entry_date"),
            "pos",
            F.col("f.field").alias("field"),
            F.col("f.raw_value").alias("raw_value"),
        )
    )


def pick_winners(coerced: DataFrame, keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """Per key, the record with the greatest (fetched_at, payload_id, pos).

    A grouped max over a struct: partial aggregation runs before the shuffle,
    so a symbol polled many times a day is reduced on the map side. Copies of
    a response give identical records and so cannot change the winner.
    """
    order = F.struct("fetched_at", "payload_id", "pos", *BAR_FIELDS)
    best = coerced.groupBy(*keys).agg(F.max(order).alias("w"))
    return best.select(*keys, *[F.col("w")[c].alias(c) for c in BAR_FIELDS])


def daily_best(coerced: DataFrame) -> DataFrame:
    """Per run day and key: the day's best record and whether the day's run
    holds any record that cannot be stored for that key.

    Partial aggregation collapses repeated polls of one key on the map side.
    Both the failed runs and the winners are read from this one aggregate,
    so its shuffle is planned once and reused.
    """
    order = F.struct("fetched_at", "payload_id", "pos", *BAR_FIELDS)
    return coerced.groupBy(F.to_date("fetched_at").alias("run_date"), "symbol", "date").agg(
        F.max(order).alias("w"), F.max("is_bad").alias("any_bad")
    )


def failed_days(daily: DataFrame) -> DataFrame:
    """Run dates with a value that cannot be stored; one row per day at most."""
    return daily.filter(F.col("any_bad")).select("run_date").distinct()


def winners_from_daily(daily: DataFrame, keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """Per key, the greatest (fetched_at, payload_id, pos) among runs that did
    not fail. ``mark`` holds that triple. The failed days are one row per
    calendar day and broadcast."""
    kept = daily.join(F.broadcast(failed_days(daily)), "run_date", "left_anti")
    best = kept.groupBy(*keys).agg(F.max("w").alias("w"))
    mark = F.struct(*[F.col("w")[c].alias(c) for c in ("fetched_at", "payload_id", "pos")])
    return best.select(*keys, *[F.col("w")[c].alias(c) for c in BAR_FIELDS], mark.alias("mark"))


def response_entries(classified: DataFrame) -> DataFrame:
    """One row per series entry of every response, and one row with NULL
    ``pos`` for a response without entries. Each row carries the response's
    envelope and ``reason``; the body is not kept. Response-level rows are
    those with ``pos`` NULL or 0, so no grouping is needed to get them back.

    ``reason`` travels inside the generated rows, so later filters on it stay
    above the generator instead of being pushed below it, where they would
    parse the body a second time.
    """
    series = F.when(F.col("reason").isNull() | F.col("reason").isin("bad_date", "missing_field"), F.col("series"))
    entry_rows = F.transform(
        F.map_entries(series),
        lambda e, i: F.struct(
            F.col("reason").alias("reason"), i.alias("pos"), e["key"].alias("date_key"), e["value"].alias("entry")
        ),
    )
    no_entry = F.array(
        F.struct(
            F.col("reason").alias("reason"),
            F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("date_key"),
            F.lit(None).cast("map<string,string>").alias("entry"),
        )
    )
    rows = F.when(F.coalesce(F.size(series), F.lit(0)) > 0, entry_rows).otherwise(no_entry)
    exploded = classified.select(*ENVELOPE, F.inline(rows))
    exploded = exploded.withColumn("missing", F.when(F.col("pos").isNotNull(), _missing_fields(F.col("entry"))))
    return exploded.select(
        *ENVELOPE,
        "reason",
        "pos",
        "date_key",
        *[_field(k).alias(name) for k, name in zip(FIELD_KEYS, BAR_FIELDS)],
        "missing",
    )


def responses_of(entries: DataFrame) -> DataFrame:
    """One row per response (per copy of a landed response) from its entries."""
    return entries.filter(F.col("pos").isNull() | (F.col("pos") == 0)).select(*ENVELOPE, "reason")


def accepted_records(entries: DataFrame) -> DataFrame:
    """Records of accepted responses, all dates, with ``date`` parsed."""
    return entries.filter(F.col("reason").isNull() & F.col("pos").isNotNull()).select(
        *RECORD_COLUMNS, F.to_date(F.col("date_key"), "yyyy-MM-dd").alias("date")
    )
