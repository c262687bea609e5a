"""Reports: KPI cards and the all-panels sales report of one selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.dates import month_start
from salesframe.functions.kpis import KPI_COLUMNS, kpi_partials, kpi_values, merge_partials
from salesframe.functions.labels import count_label, money_label
from salesframe.operators.metrics import kpi_summary

# Report sections and the columns each one groups by.
REPORT_SECTIONS = (
    ("total", ()),
    ("region", ("region",)),
    ("category", ("category",)),
    ("month", ("month",)),
    ("quarter", ("quarter",)),
    ("category_region", ("category", "region")),
)
REPORT_KEYS = ("region", "category", "month", "quarter")
REPORT_COLUMNS = ("section", *REPORT_KEYS, *KPI_COLUMNS)


def kpi_card_rows(kpis: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """KPI columns (one row per key group) as card rows (metric, value, label)."""
    cards = kpis.unpivot(
        ids=list(keys), values=list(KPI_COLUMNS), variableColumnName="metric", valueColumnName="value"
    )
    label = F.when(F.col("metric") == "total_quantity", count_label(F.col("value"))).otherwise(
        money_label(F.col("value"))
    )
    return cards.select(*keys, "metric", F.col("value").cast("double").alias("value"), label.alias("label"))


def kpi_cards(df: DataFrame) -> DataFrame:
    """The four KPIs as rows with compact labels ('$1.25M', '1.25K', '—')."""
    return kpi_card_rows(kpi_summary(df))


def _section_of(gid) -> F.Column:
    # grouping_id bits, high to low: region, category, month, quarter (1 = rolled up).
    return (
        F.when(gid == 15, "total")
        .when(gid == 7, "region")
        .when(gid == 11, "category")
        .when(gid == 13, "month")
        .when(gid == 14, "quarter")
        .when(gid == 3, "category_region")
    )


def report_partials(df: DataFrame, keys: tuple[str, ...] = (), merged: bool = False) -> DataFrame:
    """KPI partial sums per report section and group, for every ``keys`` group.

    One scan: grouping sets expand each row once per section before the
    map-side partial aggregation. Sections whose column the source lacks are
    left out; the month section drops undated rows. With ``merged`` the input
    already holds KPI partials (and a ``month`` column) and they are summed.
    """
    src = df
    if not merged:
        for m in ("sales", "profit", "quantity"):
            if m not in src.columns:
                src = src.withColumn(m, F.lit(None).cast("double"))
        if "order_date" in src.columns:
            src = src.withColumn("month", month_start(F.col("order_date")))
    present = set(src.columns)
    for k in REPORT_KEYS:
        if k not in src.columns:
            src = src.withColumn(k, F.lit(None).cast("date" if k == "month" else "string"))
    sets = [list(keys) + list(cols) for _, cols in REPORT_SECTIONS if set(cols) <= present]
    aggs = merge_partials() if merged else kpi_partials()
    grouped = src.groupingSets(sets, *keys, *REPORT_KEYS).agg(*aggs, F.grouping_id(*keys, *REPORT_KEYS).alias("_gid"))
    out = grouped.withColumn("section", _section_of(F.col("_gid")))
    out = out.where(~((F.col("section") == "month") & F.col("month").isNull())).drop("_gid")
    return out.select(*keys, "section", *REPORT_KEYS, "_sales_sum", "_sales_n", "_profit_sum", "_quantity_sum")


def zero_total(spark, keys_df: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """A total-section row of empty partial sums, one per key group of ``keys_df``."""
    base = keys_df.select(*keys) if keys_df is not None else spark.range(1).select()
    return base.select(
        *keys,
        F.lit("total").alias("section"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("string").alias("quarter"),
        F.lit(None).cast("double").alias("_sales_sum"),
        F.lit(0).cast("long").alias("_sales_n"),
        F.lit(None).cast("double").alias("_profit_sum"),
        F.lit(None).cast("double").alias("_quantity_sum"),
    )


def finish_report(partials: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge partial rows of equal (keys, section, group) and compute the KPIs."""
    return (
        partials.groupBy(*keys, "section", *REPORT_KEYS)
        .agg(*merge_partials())
        .select(*keys, "section", *REPORT_KEYS, *kpi_values())
    )


def sales_report(df: DataFrame) -> DataFrame:
    """Every dashboard total of one (already filtered) selection in one table.

    Sections: 'total' (always present; 0, 0, null, 0 over no rows), 'region',
    'category', 'month' (dated rows only), 'quarter' and 'category_region'.
    Columns outside a section's grouping are null; null values are groups.
    Without a quantity column the quantity is null.
    """
    report = finish_report(report_partials(df).unionByName(zero_total(df.sparkSession)))
    if "quantity" not in df.columns:
        report = report.withColumn("total_quantity", F.lit(None).cast("double"))
    return report
