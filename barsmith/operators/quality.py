"""Not-null checks.

A check counts the rows of a relation whose column is NULL; it warns and
errors when that count is not 0, so an empty relation passes. Checks on the
same relation are fused into one aggregate, which Spark computes partially
on every partition before a single-row final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The seven declared checks as (model, column), in their declared order.
DECLARED_CHECKS = (
    ("stg_market_data", "symbol"),
    ("stg_market_data", "date"),
    ("stg_market_data", "close_price"),
    ("bollinger_bands", "upper_band"),
    ("bollinger_bands", "lower_band"),
    ("rsi_calculations", "rsi"),
    ("moving_averages", "moving_avg_30d"),
)


def null_rows(relation: DataFrame, column: str) -> DataFrame:
    """The rows that break the not-null rule on ``column``."""
    return relation.filter(F.col(column).isNull())


def _verdicts(failures: str = "failures"):
    return [
        F.col(failures).cast("bigint").alias("failures"),
        (F.col(failures) != 0).alias("should_warn"),
        (F.col(failures) != 0).alias("should_error"),
    ]


def not_null_check(relation: DataFrame, column: str) -> DataFrame:
    """One row: ``failures``, ``should_warn``, ``should_error``."""
    counted = relation.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    return counted.select(*_verdicts())


def quality_suite(relations: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One verdict row per (model, column) check; one aggregate per relation."""
    parts = []
    for model in dict.fromkeys(m for m, _ in checks):
        cols = [c for m, c in checks if m == model]
        counted = relations[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
        )
        stacked = counted.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"))
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("v")
        ).select("v.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", *_verdicts())


def panel_checks(panel: DataFrame, checks=DECLARED_CHECKS) -> DataFrame:
    """All checks over one wide frame holding every checked column.

    Used when staged bars and indicators are computed together: one pass and
    one aggregate for all seven verdicts.
    """
    counted = panel.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, (_, c) in enumerate(checks)])
    stacked = counted.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"))
                    for i, (m, c) in enumerate(checks)
                ]
            )
        ).alias("v")
    ).select("v.*")
    return stacked.select("model", "column_name", *_verdicts())


def failing_rows(panel: DataFrame, checks=DECLARED_CHECKS) -> DataFrame:
    """Every (check, row) that fails, labelled by model and column, with the
    row's symbol and date. Computed in one pass over a wide frame."""
    labels = F.array(
        *[
            F.when(F.col(c).isNull(), F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name")))
            for m, c in checks
        ]
    )
    return (
        panel.select("symbol", "date", F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("chk"))
        .select("chk.model", "chk.column_name", "symbol", "date")
    )
