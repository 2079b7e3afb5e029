"""Bar tables on Parquet.

A table is a folder holding numbered versions (``v000001``, ``v000002``, ...).
Each write goes to a fresh version folder through Spark's commit protocol and
counts only once its ``_SUCCESS`` marker exists, so a write is all-or-nothing,
a table can be replaced while it is being read, and a failed write leaves the
previous version in force. Only the Hadoop FileSystem API is used, so the same
code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import MARKET_DATA

_VERSION = re.compile(r"v(\d{6,})")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a table, oldest first."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _VERSION.fullmatch(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    return bool(versions(spark, table_dir))


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    found = versions(spark, table_dir)
    return f"{table_dir}/v{found[-1]:06d}" if found else None


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Latest committed version of a table."""
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


_WRITTEN: set[str] = set()


def write_table(df: DataFrame, table_dir: str, partition_by: Iterable[str] = (), number: int | None = None) -> str:
    """Replace a table in full with ``df``: one new committed version, by default the next one."""
    spark = df.sparkSession
    if number is None:
        number = max(versions(spark, table_dir), default=0) + 1
    path = f"{table_dir}/v{number:06d}"
    if not path_exists(spark, path):
        _WRITTEN.add(path)
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, table_dir: str) -> None:
    """Add rows to a table; files that it already has stay as they are."""
    path = current_path(df.sparkSession, table_dir)
    if path is None:
        write_table(df, table_dir)
    elif not df.isEmpty():
        df.write.mode("append").parquet(path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a version folder, but only one that this process wrote itself."""
    if path in _WRITTEN:
        fs, jpath = _fs(spark, path)
        fs.delete(jpath, True)
        _WRITTEN.remove(path)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, table_dir: str, schema: T.StructType = MARKET_DATA) -> DataFrame:
    """Create a typed, empty table if absent; leave an existing one alone."""
    if not table_exists(spark, table_dir):
        write_table(empty_frame(spark, schema), table_dir)
    return read_table(spark, table_dir)


def refuse_bad_rows(bad_rows: DataFrame) -> None:
    """Stop with an error when a batch holds any row that cannot be stored."""
    sample = [r.asDict() for r in bad_rows.limit(5).collect()]
    if sample:
        raise ValueError(f"batch refused, values cannot be stored: {sample}")


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to exactly the columns of ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
