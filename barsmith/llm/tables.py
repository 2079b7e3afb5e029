"""Working tables and batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.session import work_dir

SLICE_ROWS = 256
SLICE_TEXT_BYTES = 4 << 20


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the step it was working on.
    """
    path = work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut batches into slices of a few megabytes of text, with the text as UTF-8 bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and (held + size > SLICE_TEXT_BYTES or row - start == SLICE_ROWS):
                yield _slice(batch, column, start, row)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield _slice(batch, column, start, len(sizes))


def _slice(batch: pa.RecordBatch, column: str, start: int, end: int) -> tuple[pa.RecordBatch, list[bytes | None]]:
    part = batch.slice(start, end - start)
    texts = part.column(column)
    binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return part, texts.cast(binary).to_pylist()


def rows_with_text(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Pack the columns to carry into a struct ``row`` beside a ``text`` column.

    New columns can then stand next to ``row`` whatever the input's columns
    are called. All columns are carried unless ``carry`` names some.
    """
    return docs.select(F.struct(*(carry or docs.columns)).alias("row"), docs["text"].alias("text"))


def row_schema(rows: DataFrame, added: str) -> StructType:
    """Schema of ``row`` followed by the columns declared in ``added``."""
    return StructType([rows.schema["row"], *StructType.fromDDL(added)])


def batch(row: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([row, *columns.values()], ["row", *columns])
