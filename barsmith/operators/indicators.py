"""The four indicator tables, and a panel with all of them side by side.

Each takes staged bars and returns one row per input row. Lengths, the
band width, the RSI frame and the fill mode are arguments; the defaults give
the nightly tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import cumulative, last_n_rows
from barsmith.functions.columns import daily_return, gain_loss_split
from barsmith.operators.windows import (
    fill_last_non_null,
    previous,
    rolling_mean,
    rolling_stddev,
    with_daily_return,
)


def moving_averages(staged: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Row-count means of the close, one column ``moving_avg_<n>d`` per length."""
    return staged.select(
        "date",
        "symbol",
        "close_price",
        *[rolling_mean("close_price", n).alias(f"moving_avg_{n}d") for n in windows],
    )


def _band_columns(n: int, k: float) -> list[Column]:
    mean = rolling_mean("close_price", n)
    dev = rolling_stddev("close_price", n)
    return [
        mean.alias("_m"),
        (mean + F.lit(k) * dev).alias("_u"),
        (mean - F.lit(k) * dev).alias("_l"),
    ]


def bollinger_bands(staged: DataFrame, n: int = 20, k: float = 2.0, fill: str = "partition") -> DataFrame:
    """``n``-row mean plus and minus ``k`` sample deviations; NULLs filled by ``fill``."""
    raw = staged.select("date", "symbol", "close_price", *_band_columns(n, k))
    return raw.select(
        "date",
        "symbol",
        "close_price",
        fill_last_non_null("_m", fill).alias(f"moving_avg_{n}d"),
        fill_last_non_null("_u", fill).alias("upper_band"),
        fill_last_non_null("_l", fill).alias("lower_band"),
    )


def _raw_rsi(period: int | None) -> Column:
    change = F.col("close_price") - previous("close_price")
    gain, loss = gain_loss_split(change)
    frame = cumulative() if period is None else last_n_rows(period)
    avg_gain = F.avg(gain).over(frame)
    avg_loss = F.avg(loss).over(frame)
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(avg_gain, avg_loss))


def rsi(staged: DataFrame, period: int | None = None, fill: str = "partition") -> DataFrame:
    """Relative strength index: 100 - 100 / (1 + avg_gain / avg_loss).

    ``period=None`` averages over all rows so far; an integer uses that many
    rows. NULL while the average loss is 0, then filled by ``fill``.
    """
    raw = staged.select("date", "symbol", _raw_rsi(period).alias("_rsi"))
    return raw.select("date", "symbol", fill_last_non_null("_rsi", fill).alias("rsi"))


def volatility(staged: DataFrame, n: int = 30) -> DataFrame:
    """``n``-row sample deviation of the daily return; not annualised, not filled."""
    returns = with_daily_return(staged)
    return returns.select(
        "date", "symbol", rolling_stddev("daily_return", n).alias(f"volatility_{n}d")
    )


PANEL_COLUMNS = (
    "symbol",
    "date",
    "close_price",
    "moving_avg_7d",
    "moving_avg_30d",
    "moving_avg_20d",
    "upper_band",
    "lower_band",
    "rsi",
    "volatility_30d",
)


# Panel columns whose gaps are filled, and their values before that.
FILLED_COLUMNS = {"moving_avg_20d": "_m", "upper_band": "_u", "lower_band": "_l", "rsi": "_rsi"}


def indicator_panel(
    staged: DataFrame, fill: str = "partition", extra: tuple[str, ...] = (), mark_filled: bool = False
) -> DataFrame:
    """All four nightly indicators in one row per staged row.

    Every column shares one window partitioning and ordering, so the plan has
    a single exchange and a single sort for the whole panel. ``extra`` keeps
    further staged columns (for instance all of them, for the checks).
    ``mark_filled`` adds ``filled``: the names of the columns whose value is a fill.
    """
    prev = previous("close_price")
    change = F.col("close_price") - prev
    gain, loss = gain_loss_split(change)
    first = staged.select(
        "symbol",
        "date",
        "close_price",
        *extra,
        rolling_mean("close_price", 7).alias("moving_avg_7d"),
        rolling_mean("close_price", 30).alias("moving_avg_30d"),
        *_band_columns(20, 2.0),
        gain.alias("_gain"),
        loss.alias("_loss"),
        daily_return(F.col("close_price"), prev).alias("_ret"),
    )
    second = first.select(
        "*",
        (
            F.lit(100.0)
            - F.lit(100.0)
            / (F.lit(1.0) + F.try_divide(F.avg("_gain").over(cumulative()), F.avg("_loss").over(cumulative())))
        ).alias("_rsi"),
        rolling_stddev("_ret", 30).alias("volatility_30d"),
    )
    gaps = F.array_compact(F.array(*[F.when(F.col(raw).isNull(), F.lit(c)) for c, raw in FILLED_COLUMNS.items()]))
    return second.select(
        "symbol",
        "date",
        "close_price",
        *extra,
        "moving_avg_7d",
        "moving_avg_30d",
        *[fill_last_non_null(raw, fill).alias(c) for c, raw in FILLED_COLUMNS.items()],
        "volatility_30d",
        *([gaps.alias("filled")] if mark_filled else []),
    )
