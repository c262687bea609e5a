"""How sales figures came about: late arrivals, past states of a month, customer cohorts.

Rows are exports of sale lines: ``line_id`` names a line, ``exported_at`` its
version and ``ingested_at`` the time it landed. Every function shuffles only the
few columns it needs by line, then works on grouped months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.dates import month_start
from salesframe.functions.kpis import sum0
from salesframe.operators.quality import keep_latest

MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def late_arrivals(df: DataFrame, days: int = 7) -> DataFrame:
    """Lines per month of arrival, and those that landed over ``days`` days after their order date.

    A line arrives once, with its first landing; later exports of it are no
    arrivals. Undated lines are counted but never late.
    """
    first = df.repartition("line_id").groupBy("line_id").agg(
        F.min(F.struct("ingested_at", "exported_at", "order_date", "sales")).alias("_first")
    ).select("_first.*")
    delay = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("ingested_at")) / MICROSECONDS_PER_DAY
    late = F.col("ingested_at") > F.col("order_date") + F.make_dt_interval(F.lit(days))
    arrived = first.select(
        month_start(F.col("ingested_at")).alias("arrival_month"), "order_date",
        F.coalesce(late, F.lit(False)).alias("_late"), F.when(late, F.col("sales")).alias("_late_sales"),
        F.when(late, delay).alias("_delay"),
    )
    return arrived.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_date").isNull()).alias("undated_lines"),
        F.count_if("_late").alias("late_lines"),
        F.try_divide(F.count_if("_late"), F.count("order_date")).alias("late_share"),
        sum0("_late_sales").alias("late_sales"),
        F.avg("_delay").alias("avg_delay_days"),
    )


def sales_as_reported(df: DataFrame) -> DataFrame:
    """Sales of each order month as they stood at the end of each month in which rows landed.

    Of every line, the version with the greatest ``exported_at`` among the rows
    landed so far counts. Each version is given the span of landing months in
    which it was the current one; the spans are summed by their bounds before
    they are spread over the months, so no line is repeated per month.
    """
    landings = Window.partitionBy("line_id").orderBy("as_of_month")
    landed = df.repartition("line_id").groupBy("line_id", month_start(F.col("ingested_at")).alias("as_of_month")).agg(
        F.max(F.struct("exported_at", "order_date", "sales")).alias("_version")
    )
    newest_before = F.max("_version.exported_at").over(landings.rowsBetween(Window.unboundedPreceding, -1))
    current = landed.withColumn("_before", newest_before).where(
        F.col("_before").isNull() | (F.col("_version.exported_at") > F.col("_before"))
    )
    spans = current.withColumn("_until", F.lead("as_of_month").over(landings)).groupBy(
        month_start(F.col("_version.order_date")).alias("order_month"), F.col("as_of_month").alias("_from"), "_until"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("_version.sales").alias("sales")).where("order_month is not null")

    months = df.select(month_start(F.col("ingested_at")).alias("as_of_month")).distinct()
    months = months.withColumn("_preceding", F.lag("as_of_month").over(Window.orderBy("as_of_month")))
    last = F.coalesce(F.add_months("_until", -1), months.select(F.max("as_of_month")).scalar())
    stood = spans.withColumn("as_of_month", F.explode(F.sequence("_from", last, F.expr("interval 1 month"))))
    report = stood.join(months, "as_of_month").groupBy("as_of_month", "order_month", "_preceding").agg(
        F.sum("lines").alias("lines"), sum0("sales").alias("sales")
    )
    earlier = Window.partitionBy("order_month").orderBy("as_of_month")
    previous = F.when(F.lag("as_of_month").over(earlier) == F.col("_preceding"), F.lag("sales").over(earlier))
    return report.select("as_of_month", "order_month", "lines", "sales", previous.alias("previous_sales"))


def cohort_retention(df: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again in each later month.

    Only the latest version of a line counts, and only if it has a customer, a
    date and a quantity above 0 (returns are no purchases).
    """
    latest = keep_latest(df.select("line_id", "exported_at", "customer", "order_date", "quantity", "sales"))
    bought = latest.where("customer is not null and order_date is not null and quantity > 0")
    monthly = bought.groupBy("customer", month_start(F.col("order_date")).alias("month")).agg(F.sum("sales").alias("sales"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    later = F.months_between("month", "cohort_month").cast("int")
    groups = placed.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), sum0("sales").alias("sales")
    )
    # everybody in a cohort buys in its first month, which has the most customers
    everybody = F.max("customers").over(Window.partitionBy("cohort_month"))
    return groups.select("cohort_month", "months_later", "customers", (F.col("customers") / everybody).alias("retention"), "sales")
