"""Column expressions used across the library.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# A date key written as four-digit year, two-digit month, two-digit day.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def by_symbol(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one symbol in date order."""
    return Window.partitionBy(key).orderBy(order)


def last_n_rows(n: int, key: str = "symbol", order: str = "date") -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it (a ROWS frame)."""
    return by_symbol(key, order).rowsBetween(-(n - 1), Window.currentRow)


def cumulative(key: str = "symbol", order: str = "date") -> WindowSpec:
    """From the symbol's first row up to and including the current row."""
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_partition(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Every row of the symbol, before and after the current one."""
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is a real calendar date written yyyy-MM-dd."""
    return F.coalesce(text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_decimal_text(text: Column, scale: int = 0) -> Column:
    """Plain decimal text as decimal(38, scale), halves rounded away from zero.

    Anything that is not plain decimal text, or does not fit, gives NULL.
    """
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal(38,{scale})"))


def parse_integer_text(text: Column) -> Column:
    """Plain decimal text as a bigint (rounded half away from zero); else NULL."""
    return parse_decimal_text(text, 0).try_cast("bigint")


def canonical_decimal_text(text: Column) -> Column:
    """Exact canonical spelling of plain decimal text: ``"426.50"`` and
    ``"+426.5000"`` both give ``"426.5"``. NULL for other text."""
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    int_part = F.regexp_extract(text, r"^[+-]?0*([0-9]*?)(\.|$)", 1)
    frac_part = F.regexp_extract(text, r"\.([0-9]*?)0*$", 1)
    int_part = F.when(int_part == "", F.lit("0")).otherwise(int_part)
    is_zero = (int_part == "0") & (frac_part == "")
    body = F.when(frac_part == "", int_part).otherwise(F.concat(int_part, F.lit("."), frac_part))
    signed = F.when((sign == "-") & ~is_zero, F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(is_plain_decimal(text), signed)


def gain_loss_split(change: Column) -> tuple[Column, Column]:
    """Non-negative gain and loss of a change; a zero or NULL change gives (0, 0)."""
    gain = F.when(change > 0, change).otherwise(F.lit(0.0))
    loss = F.when(change < 0, -change).otherwise(F.lit(0.0))
    return gain, loss


def daily_return(close: Column, prev_close: Column) -> Column:
    """(close - prev) / prev; 0 when either is NULL or prev is 0. Never NULL."""
    return F.coalesce(F.try_divide(close - prev_close, prev_close), F.lit(0.0))


def md5_version_id(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined with ``|``; dates as yyyy-MM-dd."""
    return F.md5(F.concat_ws("|", *parts))
