"""Compare symbols with each other: an index for each exchange, and the closest peers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import windows as win
from barsmith.operators.staging import stage_bars
from barsmith.plans.daily_ingest import run_ingest
from barsmith.plans.inputs import load
from barsmith.schemas import bar_schema
from barsmith.session import work_dir
from barsmith.sources.monthly import read_bars

#: Symbols that one task compares with as many others; their returns fill two matrices.
BLOCK_SYMBOLS = 256
MIN_SHARED_DAYS = 30


def landed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of all landed bars. Prices keep four decimals, since whole units would distort them."""
    table_dir = work_dir(spark, "landed_bars")
    wrote = run_ingest(load(spark, data_dir, "quote_payloads"), table_dir, price_scale=4).wrote
    bars = read_bars(spark, table_dir) if wrote else spark.createDataFrame([], bar_schema(4))
    return win.with_daily_return(stage_bars(bars)).select("symbol", "date", "daily_return")


def exchange_index(watchlist: DataFrame, returns: DataFrame) -> DataFrame:
    """Equally weighted index of each exchange, 100 on its first date.

    All listed symbols count, so that those dropped later do not flatter the
    past. The running product needs one row for each date of an exchange.
    """
    members = watchlist.where("exchange is not null").select("symbol", "exchange")
    days = returns.join(members, "symbol").groupBy("exchange", "date").agg(
        F.count("*").alias("members"),
        F.count_if(F.col("daily_return") > 0).alias("rising"),
        F.count_if(F.col("daily_return") < 0).alias("falling"),
        F.avg("daily_return").alias("mean_return"),
    )
    so_far = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_level", 100 * F.product(1 + F.col("mean_return")).over(so_far))


def run_exchange_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index of every exchange on the watchlist, from the landed bars."""
    return exchange_index(load(spark, data_dir, "watchlist"), landed_returns(spark, data_dir))


def _matrix(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, zero where there is none, and where there is one."""
    returns, held = np.zeros((2, len(series), len(days)))
    for i, (at, values) in enumerate(zip(series["days"], series["returns"], strict=True)):
        places = np.searchsorted(days, at)
        returns[i, places], held[i, places] = values, 1.0
    return returns, held


def correlations(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of all pairs over their shared days, NaN where there is none, and the number of those days."""
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, in_x), (y, in_y) = _matrix(left, days), _matrix(right, days)
    # The correlation does not change when a symbol's mean is taken away first, but its sums lose fewer digits.
    centred = lambda values, held: (values - values.sum(1, keepdims=True) / held.sum(1, keepdims=True)) * held
    cx, cy = centred(x, in_x), centred(y, in_y)
    shared = in_x @ in_y.T
    n = np.maximum(shared, 1)
    sum_x, sum_y, squares_x, squares_y = cx @ in_y.T, in_x @ cy.T, cx**2 @ in_y.T, in_x @ (cy**2).T
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (cx @ cy.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    constant = lambda series: np.array([min(v) == max(v) for v in series["returns"]])
    none = (shared < MIN_SHARED_DAYS) | constant(left)[:, None] | constant(right)[None, :]
    # Returns that hardly differ on the shared days: rounding decides above, so these few pairs are computed one by one.
    doubtful = ~none & ((spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y))
    for i, j in np.argwhere(doubtful):
        both = (in_x[i] * in_y[j]) > 0
        a, b = x[i, both], y[j, both]
        found[i, j] = math.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    found[none] = math.nan
    return found, shared


def _closest(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, shared: np.ndarray, n: int) -> pd.DataFrame:
    """The ``n`` closest peers of each symbol; ``peers`` are in order, which settles ties."""
    rounded = np.round(found, 6) + 0.0
    order = np.argsort(-rounded, axis=1, kind="stable")[:, :n]  # NaN comes last
    rows = np.repeat(np.arange(len(symbols)), order.shape[1])
    columns = order.ravel()
    best = pd.DataFrame(
        {
            "symbol": symbols[rows],
            "peer_symbol": peers[columns],
            "correlation": rounded[rows, columns],
            "shared_days": shared[rows, columns].astype("int64"),
        }
    )
    return best[best["correlation"].notna()]


def correlated_peers(returns: DataFrame, n: int = 5, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """The ``n`` symbols whose daily returns move most closely with each symbol's own.

    Symbols are dealt into blocks, and each pair of blocks is one task that
    compares all their symbols by matrix products and passes on only the ``n``
    best for each. A symbol's series is sent once for each block, and no row
    is made for a pair. ``returns`` has one row for each symbol and date.
    """
    symbols = returns.select("symbol").distinct().count()
    blocks = max(1, math.ceil(symbols / block_symbols))
    by_day = F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return")))
    series = returns.groupBy("symbol").agg(by_day.alias("series")).select(
        "symbol",
        F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"),
        F.col("series.day").alias("days"),
        F.col("series.daily_return").alias("returns"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    tiles = series.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, high = key
        rows = pd.concat(rows).sort_values("symbol")
        left, right = rows[rows["block"] == low], rows[rows["block"] == high]
        if len(left) and len(right):
            found, shared = correlations(left, right)
            names, peers = left["symbol"].to_numpy(), right["symbol"].to_numpy()
            if low == high:
                np.fill_diagonal(found, math.nan)
            else:
                yield _closest(peers, names, found.T, shared.T, n)
            yield _closest(names, peers, found, shared, n)

    columns = "symbol string, peer_symbol string, correlation double, shared_days long"
    best = tiles.groupBy("low", "high").applyInPandas(compare, columns)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer_symbol"))
    return best.withColumn("peer_rank", rank).where(F.col("peer_rank") <= n).select(
        "symbol", "peer_rank", "peer_symbol", "correlation", "shared_days"
    )


def run_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest peers of every symbol, from the landed bars."""
    return correlated_peers(landed_returns(spark, data_dir))
