"""The four headline KPIs as decomposable sums, so they pre-aggregate and merge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COLUMNS = ("total_sales", "total_profit", "avg_sales", "total_quantity")


def kpi_partials(sales: str = "sales", profit: str = "profit", quantity: str = "quantity") -> list[Column]:
    """Partial sums of a group: they add up across groups, unlike an average."""
    return [
        F.sum(sales).alias("_sales_sum"),
        F.count(sales).alias("_sales_n"),
        F.sum(profit).alias("_profit_sum"),
        F.sum(quantity).alias("_quantity_sum"),
    ]


def merge_partials() -> list[Column]:
    """Aggregates that combine rows of ``kpi_partials`` into coarser groups."""
    return [
        F.sum("_sales_sum").alias("_sales_sum"),
        F.sum("_sales_n").alias("_sales_n"),
        F.sum("_profit_sum").alias("_profit_sum"),
        F.sum("_quantity_sum").alias("_quantity_sum"),
    ]


def kpi_values() -> list[Column]:
    """Final KPI columns from partials: sums default to 0, the average to null."""
    total_sales = F.coalesce(F.col("_sales_sum"), F.lit(0.0))
    return [
        total_sales.alias("total_sales"),
        F.coalesce(F.col("_profit_sum"), F.lit(0.0)).alias("total_profit"),
        F.try_divide(total_sales, F.col("_sales_n").cast("double")).alias("avg_sales"),
        F.coalesce(F.col("_quantity_sum").cast("double"), F.lit(0.0)).alias("total_quantity"),
    ]


def sum0(column: str) -> Column:
    """Sum that skips nulls and is 0 over no non-null value."""
    return F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
