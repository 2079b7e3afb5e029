"""Staging: the raw bars as the analytics layer sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import PRICE_FIELDS


def stage_bars(bars: DataFrame) -> DataFrame:
    """Prices cast to double and renamed ``<field>_price``; nothing dropped."""
    return bars.select(
        "symbol",
        "date",
        *[F.col(c).cast("double").alias(f"{c}_price") for c in PRICE_FIELDS],
        F.col("volume").cast("bigint").alias("volume"),
    )
