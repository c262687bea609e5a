"""Jobs that explain how the text export's figures came about and where they are heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import history
from salesframe.operators.channels import kpis_by_channel
from salesframe.operators.forecast import forecast_sales
from salesframe.operators.quality import keep_latest
from salesframe.plans.sql_common import kpi_sql, with_prepared_text
from salesframe.plans.text_export import prepared_text
from salesframe.sources.tables import read_table


def late_arrivals_report(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Lines that land long after their order date, per month of arrival."""
    return history.late_arrivals(prepared_text(spark, tables_dir), days)


LATE_ARRIVALS_SQL = with_prepared_text("""
, first AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at, exported_at) = 1
), timed AS (
  SELECT *, coalesce(ingested_at > order_date + INTERVAL 168 HOUR, FALSE) AS late,
         epoch(ingested_at - order_date) / 86400 AS delay FROM first
)
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS arrival_month, count(*) AS lines,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_lines, count(*) FILTER (WHERE late) AS late_lines,
       CASE WHEN count(order_date) > 0 THEN count(*) FILTER (WHERE late) / count(order_date) END AS late_share,
       coalesce(sum(sales) FILTER (WHERE late), 0) AS late_sales, avg(delay) FILTER (WHERE late) AS avg_delay_days
FROM timed GROUP BY 1
""".lstrip("\n"))


def sales_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order month's sales as they stood at every month end."""
    return history.sales_as_reported(prepared_text(spark, tables_dir))


SALES_AS_REPORTED_SQL = with_prepared_text("""
, months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS preceding
  FROM (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM prepared)
), known AS (
  SELECT month, preceding, line_id, order_date, sales FROM months
  JOIN prepared ON date_trunc('month', ingested_at) <= month
  QUALIFY row_number() OVER (PARTITION BY month, line_id ORDER BY exported_at DESC) = 1
), stood AS (
  SELECT month AS as_of_month, preceding, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         count(*) AS lines, coalesce(sum(sales), 0) AS sales
  FROM known WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT s.as_of_month, s.order_month, s.lines, s.sales, p.sales AS previous_sales
FROM stood s LEFT JOIN stood p ON p.as_of_month = s.preceding AND p.order_month = s.order_month
""".lstrip("\n"))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, and for how much."""
    return history.cohort_retention(prepared_text(spark, tables_dir))


COHORT_RETENTION_SQL = with_prepared_text("""
, latest AS (
  SELECT * FROM prepared QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1
), bought AS (
  SELECT customer, sales, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer)) AS DATE) AS cohort_month
  FROM latest WHERE customer IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
), sizes AS (SELECT cohort_month, count(DISTINCT customer) AS size FROM bought GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(DISTINCT customer) AS customers,
       count(DISTINCT customer) / any_value(size) AS retention, coalesce(sum(sales), 0) AS sales
FROM bought JOIN sizes USING (cohort_month) GROUP BY 1, 2
""".lstrip("\n"))


def sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPIs per sales channel, as the store register stood when each line was sold."""
    return kpis_by_channel(prepared_text(spark, tables_dir), read_table(spark, tables_dir, "stores"))


SALES_BY_CHANNEL_SQL = with_prepared_text(f"""
, sold AS (
  SELECT *, nullif(regexp_extract(export_file, '_([^_]*)\\.csv$', 1), '') AS code, coalesce(order_date, exported_at) AS sold_at,
         row_number() OVER () AS n
  FROM prepared
), placed AS (
  SELECT sold.*, channel FROM sold LEFT JOIN stores ON store_code = code AND valid_from <= sold_at
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY valid_from DESC, store_row_id DESC) = 1
), kpis AS (SELECT channel, {kpi_sql()} FROM placed GROUP BY channel)
SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) AS share FROM kpis
""".lstrip("\n"))


def sales_forecast(spark: SparkSession, tables_dir: str, months: int = 6) -> DataFrame:
    """Expected sales per category for the months after the last complete one.

    Each line counts once, as last exported. Order dates after the line landed are
    typing errors and left out, since one of them would move the last month.
    """
    rows = prepared_text(spark, tables_dir).select("line_id", "exported_at", "ingested_at", "order_date", "category", "sales")
    return forecast_sales(keep_latest(rows).where("order_date <= ingested_at"), months)
