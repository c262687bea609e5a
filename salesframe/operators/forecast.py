"""Monthly sales forecasts per category: a straight trend with a seasonal swing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.dates import month_start
from salesframe.functions.kpis import sum0

# A forecast's range spans this many standard deviations of past misses on either side.
RANGE_WIDTH = 1.96


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def forecast_sales(df: DataFrame, months: int = 6) -> DataFrame:
    """Expected sales per category (null is one) for the ``months`` months after the last complete one.

    The month of the latest order is taken as incomplete and left out. Months
    without sales count as 0 from a category's first month on. The forecast is
    the least-squares line through a category's months plus the mean distance
    from it of the same calendar month. ``low`` and ``high`` bound the usual miss.
    Categories with fewer than two complete months get no forecast.
    """
    monthly = df.groupBy("category", month_start(F.col("order_date")).alias("month")).agg(sum0("sales").alias("sales"))
    monthly = monthly.where("month is not null")
    end = F.max("month").over(Window.partitionBy())
    sold = monthly.withColumn("_end", end).where(F.col("month") < F.col("_end"))

    # all further steps work on category-month rows only
    first = sold.groupBy("category").agg(F.min("month").alias("_first"), F.max("_end").alias("_end"))
    to_come = F.add_months("_end", months - 1)
    calendar = first.select("category", "_end", F.explode(F.sequence("_first", to_come, F.expr("interval 1 month"))).alias("month"))
    sales = monthly.toDF("_of", "_in", "sales")
    series = calendar.join(sales, F.col("category").eqNullSafe(F.col("_of")) & (F.col("month") == F.col("_in")), "left").select(
        "category", "month", (F.col("month") < F.col("_end")).alias("_past"), _month_index(F.col("month")).alias("_at"),
        F.when(F.col("month") < F.col("_end"), F.coalesce("sales", F.lit(0.0))).alias("sales"),
    )
    category = Window.partitionBy("category")
    known = F.when(F.col("_past"), F.col("_at"))
    trend = F.regr_intercept("sales", known).over(category) + F.regr_slope("sales", known).over(category) * F.col("_at")
    swing = F.coalesce(F.avg("_miss").over(Window.partitionBy("category", F.month("month"))), F.lit(0.0))
    fitted = series.withColumn("_trend", trend).withColumn("_miss", F.col("sales") - F.col("_trend")).withColumn(
        "forecast", F.col("_trend") + swing
    )
    spread = RANGE_WIDTH * F.coalesce(F.stddev_pop(F.col("sales") - F.col("forecast")).over(category), F.lit(0.0))
    return fitted.withColumn("_spread", spread).where("not _past and forecast is not null").select(
        "category", "month", "forecast", (F.col("forecast") - F.col("_spread")).alias("low"),
        (F.col("forecast") + F.col("_spread")).alias("high"),
    )
