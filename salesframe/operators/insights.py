"""Automatic findings on prepared sales rows, worded as short sentences.

Each finding is a plain statistic computed with aggregations (no model):
leaders by sales, the month-on-month change of the latest month, months that
stand out from the monthly average, loss-making category-region pairs,
category margins and return rates. Every finding comes from grouped sums, so
the job reads the rows once per finding family and never collects them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.dates import month_start
from salesframe.functions.labels import money_label

INSIGHT_COLUMNS = ("kind", "subject", "metric", "value", "baseline", "text")

# A month stands out when its sales lie this many standard deviations from the mean.
OUTLIER_Z = 2.0


def _pct(c: Column) -> Column:
    return F.format_number(c * 100, 1)


def _label(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("(none)"))


def _rows(df: DataFrame, kind: str, subject: Column, metric: str, value: Column, baseline: Column,
          text: Column) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"), subject.cast("string").alias("subject"), F.lit(metric).alias("metric"),
        value.cast("double").alias("value"), baseline.cast("double").alias("baseline"), text.alias("text"),
    )


def _leader(df: DataFrame, key: str) -> DataFrame:
    sums = df.groupBy(key).agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
    ranked = sums.withColumn("_total", F.sum("sales").over(Window.partitionBy())).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.desc("sales"), F.asc_nulls_last(key)))
    )
    top = ranked.where(F.col("_rank") == 1)
    share = F.try_divide(F.col("sales"), F.col("_total"))
    text = F.concat(_label(F.col(key)), F.lit(f" leads {key.replace('_', ' ')} sales with "),
                    money_label(F.col("sales")), F.lit(" ("), F.coalesce(_pct(share), F.lit("n/a")),
                    F.lit("% of the total)."))
    return _rows(top, f"top_{key}", F.col(key), "sales", F.col("sales"), F.col("_total"), text)


def _monthly_sales(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
        .where(F.col("month").isNotNull())
    )


def _latest_month_change(df: DataFrame) -> DataFrame:
    monthly = _monthly_sales(df)
    w = Window.orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    with_prev = monthly.withColumn("_prev", F.when(follows, F.lag("sales").over(w))).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.desc("month")))
    )
    latest = with_prev.where((F.col("_rank") == 1) & F.col("_prev").isNotNull())
    change = F.try_divide(F.col("sales") - F.col("_prev"), F.abs(F.col("_prev")))
    text = F.concat(F.lit("Sales in "), F.date_format("month", "yyyy-MM"), F.lit(" were "),
                    money_label(F.col("sales")), F.lit(", "), F.coalesce(_pct(change), F.lit("n/a")),
                    F.lit("% against the month before ("), money_label(F.col("_prev")), F.lit(")."))
    return _rows(latest, "latest_month_change", F.date_format("month", "yyyy-MM"), "sales",
                 F.col("sales"), F.col("_prev"), text)


def _month_outliers(df: DataFrame) -> DataFrame:
    monthly = _monthly_sales(df)
    all_months = Window.partitionBy()
    scored = monthly.withColumn("_mean", F.avg("sales").over(all_months)).withColumn(
        "_sd", F.stddev_samp("sales").over(all_months)
    ).withColumn("_z", F.try_divide(F.col("sales") - F.col("_mean"), F.col("_sd")))
    out = scored.where(F.abs(F.col("_z")) >= OUTLIER_Z)
    text = F.concat(F.lit("Sales in "), F.date_format("month", "yyyy-MM"), F.lit(" ("), money_label(F.col("sales")),
                    F.lit(") are "), F.format_number(F.abs(F.col("_z")), 1), F.lit(" standard deviations "),
                    F.when(F.col("_z") > 0, F.lit("above")).otherwise(F.lit("below")),
                    F.lit(" the monthly average ("), money_label(F.col("_mean")), F.lit(")."))
    return _rows(out, "month_outlier", F.date_format("month", "yyyy-MM"), "sales", F.col("sales"), F.col("_mean"), text)


def _loss_pairs(df: DataFrame) -> DataFrame:
    pairs = df.groupBy("category", "region").agg(
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
    )
    losing = pairs.where(F.col("profit") < 0)
    subject = F.concat(_label(F.col("category")), F.lit(" / "), _label(F.col("region")))
    text = F.concat(F.lit("Category "), _label(F.col("category")), F.lit(" loses money in region "),
                    _label(F.col("region")), F.lit(": profit "), money_label(F.col("profit")),
                    F.lit(" on sales of "), money_label(F.col("sales")), F.lit("."))
    return _rows(losing, "loss_making_pair", subject, "profit", F.col("profit"), F.col("sales"), text)


def _margins(df: DataFrame) -> DataFrame:
    cats = df.groupBy("category").agg(
        F.sum("profit").alias("profit"), F.sum(F.when(F.col("profit").isNotNull(), F.col("sales"))).alias("sales")
    ).withColumn("_margin", F.try_divide(F.col("profit"), F.col("sales"))).where(F.col("_margin").isNotNull())
    overall = F.try_divide(F.sum("profit").over(Window.partitionBy()), F.sum("sales").over(Window.partitionBy()))
    ranked = cats.withColumn("_overall", overall).withColumn(
        "_hi", F.row_number().over(Window.orderBy(F.desc("_margin"), F.asc_nulls_last("category")))
    ).withColumn("_lo", F.row_number().over(Window.orderBy(F.asc("_margin"), F.asc_nulls_last("category"))))
    pick = ranked.where((F.col("_hi") == 1) | (F.col("_lo") == 1))
    kind = F.when(F.col("_hi") == 1, F.lit("highest_margin")).otherwise(F.lit("lowest_margin"))
    text = F.concat(_label(F.col("category")), F.lit(" has the "),
                    F.when(F.col("_hi") == 1, F.lit("highest")).otherwise(F.lit("lowest")),
                    F.lit(" profit margin: "), _pct(F.col("_margin")), F.lit("% against "),
                    F.coalesce(_pct(F.col("_overall")), F.lit("n/a")), F.lit("% overall."))
    return pick.select(
        kind.alias("kind"), F.col("category").cast("string").alias("subject"), F.lit("margin").alias("metric"),
        F.col("_margin").cast("double").alias("value"), F.col("_overall").cast("double").alias("baseline"),
        text.alias("text"),
    )


def _return_rates(df: DataFrame) -> DataFrame:
    cats = df.where(F.col("quantity").isNotNull()).groupBy("category").agg(
        F.count_if(F.col("quantity") < 0).alias("_returns"), F.count(F.lit(1)).alias("_lines")
    ).withColumn("_rate", F.col("_returns") / F.col("_lines"))
    overall = F.sum("_returns").over(Window.partitionBy()) / F.sum("_lines").over(Window.partitionBy())
    ranked = cats.withColumn("_overall", overall).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.desc("_rate"), F.asc_nulls_last("category")))
    )
    top = ranked.where((F.col("_rank") == 1) & (F.col("_returns") > 0))
    text = F.concat(_label(F.col("category")), F.lit(" has the highest return rate: "), _pct(F.col("_rate")),
                    F.lit("% of its lines are returns, against "), _pct(F.col("_overall")), F.lit("% overall."))
    return _rows(top, "highest_return_rate", F.col("category"), "return_rate", F.col("_rate"), F.col("_overall"), text)


def sales_insights(df: DataFrame) -> DataFrame:
    """Findings as (kind, subject, metric, value, baseline, text) rows.

    Window functions here run on aggregated rows only (regions, categories,
    months, category-region pairs), never on the fact rows.
    """
    parts = [
        _leader(df, "region"),
        _leader(df, "category"),
        _leader(df, "payment_mode"),
        _latest_month_change(df),
        _month_outliers(df),
        _loss_pairs(df),
        _margins(df),
        _return_rates(df),
    ]
    return reduce(DataFrame.unionByName, parts)
