"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

SERIES_KEY = "Time Series (Daily)"

# Field names of one daily entry in a quote response, in their natural order.
FIELD_KEYS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
# Bar column that each entry field lands in, same order as FIELD_KEYS.
BAR_FIELDS = ("open", "high", "low", "close", "volume")
PRICE_FIELDS = ("open", "high", "low", "close")

def _body_schema(entry: T.DataType) -> T.ArrayType:
    series = T.MapType(T.StringType(), entry)
    return T.ArrayType(T.StructType([T.StructField(SERIES_KEY, series)]))


# The body, wrapped in brackets, parsed only as far as the series: a map keeps
# repeated date keys in text order, and an inner map tells an absent field
# from a JSON null.
BODY_SCHEMA = _body_schema(T.MapType(T.StringType(), T.StringType()))
# The same for a series in which some entry is not an object.
LOOSE_BODY_SCHEMA = _body_schema(T.StringType())

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def bar_schema(price_scale: int = 0) -> T.StructType:
    """Raw bar table: prices as decimal(38, price_scale), volume as bigint."""
    price = T.DecimalType(38, price_scale)
    return T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("open", price),
            T.StructField("high", price),
            T.StructField("low", price),
            T.StructField("close", price),
            T.StructField("volume", T.LongType()),
        ]
    )


MARKET_DATA = bar_schema(0)

STAGED_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")

STAGED_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")

BAR_HISTORY = T.StructType(
    STAGED_BARS.fields
    + [
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.DateType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tracked_since", T.DateType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

CHECK_RESULT = T.StructType(
    [
        T.StructField("failures", T.LongType()),
        T.StructField("should_warn", T.BooleanType()),
        T.StructField("should_error", T.BooleanType()),
    ]
)
