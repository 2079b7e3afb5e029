"""Input tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import BAR_HISTORY, MARKET_DATA, QUOTE_PAYLOADS, WATCHLIST

DECLARED = {
    "quote_payloads": QUOTE_PAYLOADS,
    "market_data": MARKET_DATA,
    "bar_history": BAR_HISTORY,
    "watchlist": WATCHLIST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
