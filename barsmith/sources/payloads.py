"""Landed quote responses.

Instead of calling the quote service once per symbol, the responses are landed
as files (one row per response: envelope plus body text) and read as a
parallel scan with a declared schema, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import QUOTE_PAYLOADS


def read_payload_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Open landed response files as an unbounded stream.

    ``landing`` is a folder, or a pattern that matches files and folders of
    files. Files are picked up oldest first, so the stream follows landing
    order.
    """
    reader = spark.readStream.schema(QUOTE_PAYLOADS).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)
