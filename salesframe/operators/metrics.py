"""Dashboard aggregations over prepared (and usually filtered) rows.

All sums skip nulls and are 0 over no non-null value; null dimension values
form their own group. Every aggregation is a hash aggregate with a map-side
partial step, so a hot key (one region holding a third of the rows) is
combined inside each task before the shuffle. Share windows run only on
aggregated rows, never on the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.dates import month_start
from salesframe.functions.kpis import kpi_partials, kpi_values, sum0


def require_columns(df: DataFrame, *roles: str) -> None:
    """Raise ``ValueError`` naming the first role the source lacks."""
    for role in roles:
        if role not in df.columns:
            raise ValueError(f"the source has no {role} column")


def kpi_summary(df: DataFrame) -> DataFrame:
    """Total sales, total profit, average sales per line with sales, total quantity.

    One row, also for empty input. Without a quantity column the quantity is null.
    """
    has_quantity = "quantity" in df.columns
    src = df if has_quantity else df.withColumn("quantity", F.lit(None).cast("double"))
    out = src.agg(*kpi_partials()).select(*kpi_values())
    if not has_quantity:
        out = out.withColumn("total_quantity", F.lit(None).cast("double"))
    return out


def kpis_by(df: DataFrame, *keys: str) -> DataFrame:
    """The four KPIs for each group of ``keys`` (null keys are groups)."""
    require_columns(df, *keys)
    return df.groupBy(*keys).agg(*kpi_partials()).select(*keys, *kpi_values())


def sales_by(df: DataFrame, *keys: str, measure: str = "sales") -> DataFrame:
    """Sum of ``measure`` per group of ``keys``."""
    require_columns(df, *keys)
    return df.groupBy(*keys).agg(sum0(measure).alias(measure))


def _largest_first(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(k) for k in keys])


def sales_by_region(df: DataFrame) -> DataFrame:
    """Sales per region, largest first (ties by region, null last)."""
    return _largest_first(sales_by(df, "region"), "sales", "region")


def sales_by_category(df: DataFrame) -> DataFrame:
    """Sales per category, largest first (ties by category, null last)."""
    return _largest_first(sales_by(df, "category"), "sales", "category")


def sales_by_category_region(df: DataFrame) -> DataFrame:
    """Sales per observed (category, region) pair, largest first."""
    return _largest_first(sales_by(df, "category", "region"), "sales", "category", "region")


def sales_by_quarter(df: DataFrame) -> DataFrame:
    """Sales per source quarter label, pooled across years, ascending with null last."""
    return sales_by(df, "quarter").orderBy(F.asc_nulls_last("quarter"))


def with_share(df: DataFrame, measure: str = "sales", within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``share`` = measure / sum of measure over rows with equal ``within``
    keys; signed, null when that sum is 0. Only for aggregated rows."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn("share", F.try_divide(F.col(measure), F.sum(measure).over(w)))


def region_share(df: DataFrame) -> DataFrame:
    """Each region's fraction of the selection's sales, as the region pie shows it."""
    return with_share(sales_by(df, "region")).orderBy(F.desc("sales"), F.asc_nulls_last("region"))


def monthly(df: DataFrame, measure: str) -> DataFrame:
    """``measure`` per calendar month of the order date, oldest first; undated
    rows are left out and months without rows are absent.

    Undated rows are dropped as one group after the aggregation rather than
    filtered before it: a filter on the parsed date would be pushed below the
    projection and parse every date twice.
    """
    require_columns(df, "order_date")
    return (
        df.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(sum0(measure).alias(measure))
        .where(F.col("month").isNotNull())
        .orderBy("month")
    )


def monthly_sales(df: DataFrame) -> DataFrame:
    return monthly(df, "sales")


def monthly_profit(df: DataFrame) -> DataFrame:
    return monthly(df, "profit")


def monthly_by(df: DataFrame, key: str) -> DataFrame:
    """Monthly sales and profit for every value of ``key`` in one pass."""
    require_columns(df, key, "order_date")
    return (
        df.groupBy(F.col(key), month_start(F.col("order_date")).alias("month"))
        .agg(sum0("sales").alias("sales"), sum0("profit").alias("profit"))
        .where(F.col("month").isNotNull())
    )


HIERARCHY_COLUMNS = ("level", "category", "region", "sales", "share")


def category_share(df: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One-level tree: category totals and their share of all categories' sales."""
    require_columns(df, "category", *within)
    cats = df.groupBy(*within, "category").agg(sum0("sales").alias("sales"))
    return with_share(cats, within=within).select(
        *within, F.lit(1).alias("level"), "category", F.lit(None).cast("string").alias("region"), "sales", "share"
    )


def category_hierarchy(df: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Two-level category -> region tree with each node's share of its parent.

    Level 1 rows are category totals (region null) with their share of all
    categories; level 2 rows are observed (category, region) pairs with their
    share of the category. No grand-total row. Falls back to ``category_share``
    when the source has no region column. Both levels come from one grouping-
    sets aggregation (one scan, one shuffle); ``grouping_id`` tells a category
    total from a pair whose region is null.
    """
    if "region" not in df.columns:
        return category_share(df, within)
    require_columns(df, "category", *within)
    keys = [*within, "category", "region"]
    sets = [[*within, "category", "region"], [*within, "category"]]
    grouped = df.groupingSets(sets, *keys).agg(
        F.sum("sales").alias("_s"), F.grouping_id(*keys).alias("_gid")
    )
    tree = grouped.select(
        *within,
        F.when(F.col("_gid") == 0, F.lit(2)).otherwise(F.lit(1)).alias("level"),
        "category", "region",
        F.coalesce(F.col("_s"), F.lit(0.0)).alias("sales"),
    )
    parent = F.when(
        F.col("level") == 1, F.sum("sales").over(Window.partitionBy(*within, "level"))
    ).otherwise(F.sum("sales").over(Window.partitionBy(*within, "level", "category")))
    return tree.withColumn("share", F.try_divide(F.col("sales"), parent)).select(*within, *HIERARCHY_COLUMNS)


def returns_by(df: DataFrame, *keys: str) -> DataFrame:
    """Returns (lines with negative quantity) per group of ``keys``.

    lines: lines with a quantity; return_lines: those below 0; return_share:
    their fraction (null without lines); returned_sales: sales of the return
    lines (negative, 0 when none).
    """
    require_columns(df, "quantity", *keys)
    is_return = F.col("quantity") < 0
    grouped = df.groupBy(*keys).agg(
        F.count("quantity").alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, F.col("sales"))).alias("_returned"),
    )
    return grouped.select(
        *keys, "lines", "return_lines",
        F.try_divide(F.col("return_lines").cast("double"), F.col("lines").cast("double")).alias("return_share"),
        F.coalesce(F.col("_returned"), F.lit(0.0)).alias("returned_sales"),
    )


def margins_by(df: DataFrame, *keys: str) -> DataFrame:
    """Profit margin per group of ``keys`` over lines that have both sales and profit.

    sales and profit are those lines' sums (0 when none); margin = profit /
    sales, signed, null when sales is 0.
    """
    require_columns(df, *keys)
    both = F.col("sales").isNotNull() & F.col("profit").isNotNull()
    grouped = df.groupBy(*keys).agg(
        F.sum(F.when(both, F.col("sales"))).alias("_s"), F.sum(F.when(both, F.col("profit"))).alias("_p")
    )
    sales = F.coalesce(F.col("_s"), F.lit(0.0))
    profit = F.coalesce(F.col("_p"), F.lit(0.0))
    return grouped.select(*keys, sales.alias("sales"), profit.alias("profit"), F.try_divide(profit, sales).alias("margin"))
