"""How indicator values change from night to night as bars arrive and are corrected.

Every night the indicators are rebuilt over the bar table of that night. A
symbol's values depend on its own closes alone, so only the symbols whose
closes changed since the night before are computed again. Nights that only add
bars after a symbol's newest one leave the values before them alone, but for
gaps filled from the latest value; such nights share one series. All series are
computed in one plan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import md5_version_id
from barsmith.operators.indicators import FILLED_COLUMNS, PANEL_COLUMNS, indicator_panel
from barsmith.plans.inputs import load
from barsmith.plans.nightly import INDICATOR_TABLES
from barsmith.plans.replay import FIRST_RUN_DAY, LAST_RUN_DAY
from barsmith.plans.run_ledger import parse_archive
from barsmith.session import work_dir
from barsmith.sources.tables import current_path, versions, write_table

KEYS = ["symbol", "date"]
VALUES = PANEL_COLUMNS[2:]
#: Values closer than this, absolutely or relatively, are the same.
TOLERANCE = 1e-9

# Indicator table of each compared column.
COMPARED = {c: table for table, columns in INDICATOR_TABLES.items() for c in columns if c not in ("date", "symbol", "close_price")}


def close_versions(start: DataFrame, winners: DataFrame) -> DataFrame:
    """Each bar's closes over time: ``since`` (null for a close held from the start) and ``until`` (null while it holds).

    ``winners`` has each run's winning bars by ``run_date``.
    """
    events = start.select(*KEYS, "close", F.lit(None).cast("date").alias("since"))
    events = events.unionByName(winners.select(*KEYS, "close", F.col("run_date").alias("since")))
    by_key = Window.partitionBy(*KEYS).orderBy("since")
    events = events.select("*", F.row_number().over(by_key).alias("place"), F.lag("close").over(by_key).alias("previous"))
    changes = events.where((F.col("place") == 1) | ~F.col("close").eqNullSafe(F.col("previous")))
    return changes.select(*KEYS, "close", "since", F.lead("since").over(by_key).alias("until"), (F.col("place") > 1).alias("revised"))


def shared_series(closes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of nights that only add bars after a symbol's newest one: ``symbol``, and the nights ``start`` and ``through``.

    A night that revises a close, or brings an older bar, starts a new run.
    """
    nights = closes.select("symbol", "date", F.greatest("since", F.lit(first)).alias("night")).where(F.col("night") <= last)
    nights = nights.groupBy("symbol", "night").agg(F.min("date").alias("oldest"), F.max("date").alias("newest"))
    by_night = Window.partitionBy("symbol").orderBy("night")
    newest_before = F.max("newest").over(by_night.rowsBetween(Window.unboundedPreceding, -1))
    nights = nights.withColumn("adds", F.coalesce(F.col("oldest") > newest_before, F.lit(False)))
    start = F.last(F.when(~F.col("adds"), F.col("night")), ignorenulls=True).over(by_night)
    return nights.withColumn("start", start).groupBy("symbol", "start").agg(F.max("night").alias("through"))


def nightly_values(closes: DataFrame, first: dt.date, last: dt.date, mark_filled: bool = False) -> DataFrame:
    """Indicators of every bar on ``first``, and on each later night up to ``last`` that may change them.

    On nights without a row, a bar has the values of its night before.
    """
    night = F.greatest("since", F.lit(first))
    held = (night <= F.col("through")) & (F.col("until").isNull() | (F.col("until") > F.col("through")))
    series = closes.join(shared_series(closes, first, last), "symbol").where(held)
    staged = series.select(
        F.struct("symbol", "start").alias("symbol"), "date", F.col("close").cast("double").alias("close_price"),
        F.greatest(night, "start").alias("night"),
    )
    panel = indicator_panel(staged, fill="forward", extra=("night",), mark_filled=True)
    # The newest bar of a night has the latest values, with which that night fills all gaps.
    latest = panel.groupBy("symbol", "night").agg(F.max_by(F.struct(*FILLED_COLUMNS), "date").alias("latest"))
    gaps = panel.where(F.size("filled") > 0).withColumnRenamed("night", "came").join(latest, "symbol").where("night >= came")
    fills = {c: F.when(F.array_contains("filled", c), F.col(f"latest.{c}")).otherwise(F.col(c)) for c in FILLED_COLUMNS}
    found = panel.where(F.size("filled") == 0).unionByName(gaps.withColumns(fills).drop("came", "latest"))
    return found.select("symbol.symbol", "night", *PANEL_COLUMNS[1:], *(["filled"] if mark_filled else []))


def _differs(a: Column, b: Column) -> Column:
    apart = F.abs(a - b)
    near = (apart <= TOLERANCE) | (apart <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)))
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(~near)


# Drift of published values --------------------------------------------------


def symbol_drift(closes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per night, symbol and compared column with changed values: how many, and by how much.

    A bar's values are compared with those of the symbol's night before; bars
    new on a night do not count. ``closes_revised`` and ``first_revised`` tell
    how many of the symbol's closes changed that night, and the earliest.
    """
    values = nightly_values(closes, first - dt.timedelta(days=1), last, mark_filled=True)
    by_night = Window.partitionBy(*KEYS).orderBy("night")
    before = F.lag(F.struct(*COMPARED)).over(by_night).alias("before")
    pairs = values.select("symbol", "night", "filled", *COMPARED, before).where("before is not null")
    measures = []
    for c, table in COMPARED.items():
        old, new = F.col(f"before.{c}"), F.col(c)
        changed = _differs(new, old)
        refilled = changed & new.isNotNull() & F.array_contains("filled", c)
        measures.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.count_if(changed).alias("rows_changed"),
                F.count_if(refilled).alias("rows_refilled"),
                F.max(F.when(changed, F.abs(new - old))).alias("max_change"),
            )
        )
    found = pairs.groupBy("night", "symbol").agg(F.array(*measures).alias("columns"))
    found = found.select(F.col("night").alias("run_date"), "symbol", F.inline("columns")).where("rows_changed > 0")
    bars = closes.groupBy(F.greatest("since", F.lit(first - dt.timedelta(days=1))).alias("run_date"), "symbol").agg(
        F.count_if(~F.col("revised")).alias("came"), F.count_if("revised").alias("closes_revised"),
        F.min(F.when(F.col("revised"), F.col("date"))).alias("first_revised"),
    )
    earlier = Window.partitionBy("symbol").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    return found.join(bars.withColumn("rows_before", F.sum("came").over(earlier)), ["run_date", "symbol"]).select(
        "run_date", "symbol", "table_name", "column_name", "rows_before", "rows_changed", "rows_refilled", "max_change",
        "closes_revised", "first_revised",
    )


def drift(closes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per night and compared column, changed or not: how many values a rebuild changes, and by how much."""
    spark = closes.sparkSession
    changed = symbol_drift(closes, first, last).groupBy("run_date", "column_name").agg(
        F.sum("rows_changed").alias("rows_changed"), F.sum("rows_refilled").alias("rows_refilled"), F.max("max_change").alias("max_change")
    )
    # Bars by the day they came, at most one row a day; those held from the start come before the first night.
    came = closes.where(~F.col("revised")).groupBy(F.coalesce("since", F.lit(first - dt.timedelta(days=1))).alias("run_date")).count()
    days = spark.range((last - first).days + 2).select(F.date_add(F.lit(first), F.col("id").cast("int") - 1).alias("run_date"))
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.join(came, "run_date", "left").select("run_date", F.sum(F.coalesce("count", F.lit(0))).over(earlier).alias("rows_before"))
    names = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for c, t in COMPARED.items()])
    grid = totals.where(F.col("run_date") >= first).select("*", F.inline(names))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return grid.join(changed, ["run_date", "column_name"], "left").select(
        "run_date", "table_name", "column_name", "rows_before", none("rows_changed"), none("rows_refilled"), "max_change"
    )


# History of indicator values ------------------------------------------------


def value_versions(values: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """Versions of each table's values over the nights of ``values``, by (table, symbol, date).

    A night's values open a new version when they differ from the open one; the
    versions of a bar are at most as many as the nights. With ``open_versions``
    the history goes on from there, and those come back, open or closed.
    """
    seen = values.select(*KEYS, F.struct(F.col("night").alias("valid_from"), *VALUES).alias("v"))
    if open_versions is None:
        tables = F.explode(F.array(*map(F.lit, INDICATOR_TABLES)))
        seen = seen.groupBy(*KEYS).agg(F.array_sort(F.collect_list("v")).alias("nights")).select(tables.alias("table_name"), "*")
    else:
        tables = F.explode(F.array(*map(F.lit, INDICATOR_TABLES)))
        stored = open_versions.select("table_name", *KEYS, F.struct("valid_from", *VALUES).alias("v"))
        seen = seen.select(tables.alias("table_name"), "*").unionByName(stored)
        seen = seen.groupBy("table_name", *KEYS).agg(F.array_sort(F.collect_list("v")).alias("nights"))

    def differs(a: Column, b: Column) -> Column:
        found = F.lit(False)
        for table, columns in INDICATOR_TABLES.items():
            compared = reduce(Column.__or__, [_differs(a[c], b[c]) for c in columns if c not in KEYS])
            found = F.when(F.col("table_name") == table, compared).otherwise(found)
        return found

    first = F.slice("nights", 1, 1)
    kept = F.aggregate(
        F.slice("nights", 2, F.greatest(F.size("nights") - 1, F.lit(0))),
        first,
        lambda found, night: F.when(differs(F.element_at(found, -1), night), F.concat(found, F.array(night))).otherwise(found),
    )
    found = seen.select("table_name", *KEYS, kept.alias("kept"))
    ends = F.transform("kept", lambda v, i: F.struct(v.alias("v"), F.get(F.col("kept"), i + 1)["valid_from"].alias("valid_to")))
    found = found.select("table_name", *KEYS, F.inline(ends))
    own = {c: [t for t, columns in INDICATOR_TABLES.items() if c in columns] for c in VALUES}
    columns = [F.when(F.col("table_name").isin(own[c]), F.col(f"v.{c}")).alias(c) for c in VALUES]
    text = [F.col("table_name"), F.col("symbol"), F.col("date").cast("string"), F.col("v.valid_from").cast("string")]
    return found.select(
        "table_name", *KEYS, *columns, md5_version_id(*text).alias("scd_id"),
        F.col("v.valid_from").alias("updated_at"), "v.valid_from", "valid_to",
    )


def record_nights(closes: DataFrame, root: str, first: dt.date, last: dt.date) -> None:
    """Bring the history under ``root`` up to the night ``last``; nights it has are left alone.

    Open versions are one table and closed ones another, each partitioned by
    indicator table. Closed versions are only ever added, and never read here.
    """
    spark = closes.sparkSession
    number = int(f"{last:%Y%m%d}")
    done = max(versions(spark, f"{root}/open"), default=0)
    if done >= number:
        return
    before = None
    if done:
        before = spark.read.parquet(current_path(spark, f"{root}/open"))
        first = dt.datetime.strptime(str(done), "%Y%m%d").date() + dt.timedelta(days=1)
    values = nightly_values(closes, first, last)
    found = value_versions(values, before).persist()
    try:
        # Closed versions first: after a stop they are written again under the same number.
        write_table(found.where("valid_to is not null"), f"{root}/closed", ["table_name"], number)
        write_table(found.where("valid_to is null"), f"{root}/open", ["table_name"], number)
    finally:
        found.unpersist()


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions, open and closed."""
    opened = spark.read.parquet(current_path(spark, f"{root}/open"))
    closed = [f"{root}/closed/v{n:06d}" for n in versions(spark, f"{root}/closed")]
    parts = [opened, *(spark.read.schema(opened.schema).parquet(path) for path in closed)]
    names = ["table_name", *KEYS, *VALUES, "scd_id", "updated_at", "valid_from", "valid_to"]
    return reduce(DataFrame.unionByName, parts).select(*names)


# Runners over a data folder ------------------------------------------------


def _closes(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    parse_archive(load(spark, data_dir, "quote_payloads"), root)
    winners = spark.read.parquet(f"{root}/winners")
    write_table(close_versions(load(spark, data_dir, "market_data"), winners), f"{root}/closes")
    return spark.read.parquet(current_path(spark, f"{root}/closes"))


def run_indicator_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many published indicator values each nightly rebuild changes."""
    return drift(_closes(spark, data_dir, work_dir(spark, "drift")), FIRST_RUN_DAY, LAST_RUN_DAY)


def run_indicator_drift_report_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which symbols the changes of published indicator values come from."""
    return symbol_drift(_closes(spark, data_dir, work_dir(spark, "drift")), FIRST_RUN_DAY, LAST_RUN_DAY)


def run_keyed_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the four indicator tables over all nights."""
    root = work_dir(spark, "indicator-history")
    record_nights(_closes(spark, data_dir, root), root, FIRST_RUN_DAY, LAST_RUN_DAY)
    return value_history(spark, root)
