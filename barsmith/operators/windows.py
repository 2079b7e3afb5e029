"""Per-symbol window building blocks.

Every window is partitioned by symbol and ordered by date, and every frame is
a ROWS frame, so Catalyst plans any combination of these as one exchange on
symbol and one sort, followed by window nodes. A symbol's rows are bounded by
its trading calendar because (symbol, date) is unique in the bar table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import (
    by_symbol,
    cumulative,
    daily_return,
    gain_loss_split,
    last_n_rows,
    whole_partition,
)

FILL_MODES = ("partition", "forward", "none")


def rolling_mean(column: str, n: int, key: str = "symbol", order: str = "date") -> Column:
    """Mean of the non-null values in the last ``n`` rows; short frames count."""
    return F.avg(column).over(last_n_rows(n, key, order))


def rolling_stddev(column: str, n: int, key: str = "symbol", order: str = "date") -> Column:
    """Sample deviation of the last ``n`` rows; NULL with fewer than two values."""
    return F.stddev_samp(column).over(last_n_rows(n, key, order))


def expanding_mean(column: str, key: str = "symbol", order: str = "date") -> Column:
    """Mean from the symbol's first row to the current one."""
    return F.avg(column).over(cumulative(key, order))


def previous(column: str, key: str = "symbol", order: str = "date") -> Column:
    """The previous row's value (NULL on the first row)."""
    return F.lag(column).over(by_symbol(key, order))


def fill_last_non_null(column: Column | str, fill: str = "partition", key: str = "symbol", order: str = "date") -> Column:
    """Replace NULL with the last non-null value of the symbol.

    ``partition`` looks over the whole symbol (a leading NULL takes the latest
    value, looking ahead); ``forward`` looks only at rows up to the current
    one; ``none`` leaves NULLs alone.
    """
    c = F.col(column) if isinstance(column, str) else column
    if fill == "none":
        return c
    if fill == "partition":
        frame = whole_partition(key, order)
    elif fill == "forward":
        frame = cumulative(key, order)
    else:
        raise ValueError(f"fill must be one of {FILL_MODES}, not {fill!r}")
    return F.coalesce(c, F.last(c, ignorenulls=True).over(frame))


def price_change(staged: DataFrame, column: str = "close_price") -> DataFrame:
    """Adds ``prev_close`` (previous row's close, NULL on the first) and
    ``price_change`` (NULL when either close is NULL)."""
    return staged.withColumn("prev_close", previous(column)).withColumn(
        "price_change", F.col(column) - F.col("prev_close")
    )


def with_gain_loss(changed: DataFrame, change: str = "price_change") -> DataFrame:
    """Adds non-negative ``gain`` and ``loss`` columns from a change column."""
    gain, loss = gain_loss_split(F.col(change))
    return changed.withColumn("gain", gain).withColumn("loss", loss)


def with_daily_return(staged: DataFrame, column: str = "close_price") -> DataFrame:
    """Adds ``daily_return``: 0 on the first row, for NULL closes and zero prev."""
    return staged.withColumn("daily_return", daily_return(F.col(column), previous(column)))
