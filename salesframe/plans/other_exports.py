"""Jobs over the summarised export and the typed point-of-sale feed, and over all
three export shapes combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.dates import month_number as month_number_expr
from salesframe.functions.kpis import kpi_partials, kpi_values, merge_partials
from salesframe.operators import reports
from salesframe.operators.conform import conform_columns
from salesframe.operators.prepare import prepare_feed_export, prepare_summary_export
from salesframe.plans.panels import report_sql
from salesframe.plans.sql_common import kpi_sql, with_prepared_text
from salesframe.plans.text_export import prepared_text
from salesframe.sources.tables import new_output_dir, read_table, write_table

SUMMARY_EXPORT = "txn_summary_export"
FEED_EXPORT = "txn_feed_export"
_KPIS = kpi_sql()


def prepared_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_summary_export(read_table(spark, tables_dir, SUMMARY_EXPORT))


def prepared_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_feed_export(read_table(spark, tables_dir, FEED_EXPORT))


def prepare_summary_export_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the summarised export (date from year, month name and day) and store it."""
    return write_table(prepared_summary(spark, tables_dir), output_dir or new_output_dir(spark, "prepared_summary_export"))


def prepare_feed_export_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the point-of-sale feed (supplied revenue and profit reported) and store it."""
    return write_table(prepared_feed(spark, tables_dir), output_dir or new_output_dir(spark, "prepared_feed_export"))


_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
           "October", "November", "December")
_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_TRIMMED_MONTH = "regexp_replace(month, '^\\s+|\\s+$', '', 'g')"
MONTH_NUM_SQL_EXPR = (
    f"CASE WHEN {_TRIMMED_MONTH} = '' THEN 0 "
    + " ".join(f"WHEN {_TRIMMED_MONTH} = '{n}' THEN {i}" for i, n in enumerate(_MONTHS, 1))
    + " "
    + " ".join(f"WHEN {_TRIMMED_MONTH} = '{n}' THEN {i}" for i, n in enumerate(_ABBR, 1))
    + " ELSE 13 END"
)

PREPARED_SUMMARY_SQL = f"""
SELECT row_no, CAST(year AS INTEGER) AS year, quarter, month AS month_name, month_num, CAST(day AS INTEGER) AS day,
       order_date, coalesce(strftime(order_date, '%Y-%m'), 'Unknown') AS month_label, region, category,
       quantity, unit_price, cost_price, quantity * unit_price AS line_sales,
       quantity * unit_price - cost_price * quantity AS line_profit, total_sales AS sales,
       quantity * unit_price - cost_price * quantity AS profit
FROM (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month_num, day) AS TIMESTAMP) AS order_date
  FROM (
    SELECT *, {MONTH_NUM_SQL_EXPR} AS month_num,
           CASE WHEN isnan(sum_quantity) THEN NULL ELSE sum_quantity END AS quantity,
           CASE WHEN isnan(sum_unit_price) THEN NULL ELSE sum_unit_price END AS unit_price,
           CASE WHEN isnan(sum_cost_price) THEN NULL ELSE sum_cost_price END AS cost_price
    FROM txn_summary_export
  )
)
"""
PREPARE_SUMMARY_EXPORT_SQL = PREPARED_SUMMARY_SQL


def month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month names of the summarised export as numbers (13 = not recognised)."""
    src = read_table(spark, tables_dir, SUMMARY_EXPORT)
    return src.select("row_no", F.col("month").alias("month_name"), month_number_expr(F.col("month")).alias("month_num"))


MONTH_NUMBER_SQL = f"SELECT row_no, month AS month_name, {MONTH_NUM_SQL_EXPR} AS month_num FROM txn_summary_export"


def date_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates of the summarised export built from year, month name and day."""
    return prepared_summary(spark, tables_dir).select("row_no", "year", "month_num", "day", "order_date")


DATE_FROM_PARTS_SQL = f"SELECT row_no, year, month_num, day, order_date FROM ({PREPARED_SUMMARY_SQL})"

PREPARED_FEED_SQL = """
SELECT receipt_line_id, received_at, order_date, coalesce(strftime(order_date, '%Y-%m'), 'Unknown') AS month_label,
       year, quarter, region, category, payment_mode, customer, quantity, unit_price, cost_price,
       quantity * unit_price AS line_sales, quantity * unit_price - cost_price * quantity AS line_profit,
       sales, profit
FROM (
  SELECT receipt_line_id, received_at, order_date, year, quarter, region, category, payment_mode,
         customer_name AS customer, CAST(quantity AS DOUBLE) AS quantity,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         CASE WHEN isnan(cost_price) THEN NULL ELSE cost_price END AS cost_price,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS sales,
         CASE WHEN isnan(total_profit) THEN NULL ELSE total_profit END AS profit
  FROM txn_feed_export
)
"""
PREPARE_FEED_EXPORT_SQL = PREPARED_FEED_SQL


def conform_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with its columns bound to canonical roles; values untouched."""
    return conform_columns(read_table(spark, tables_dir, FEED_EXPORT))


CONFORM_COLUMNS_SQL = (
    "SELECT receipt_line_id, received_at, order_date, year, quarter, region, category, payment_mode, "
    "customer_name AS customer, quantity, unit_price, cost_price, revenue AS sales, total_profit AS profit "
    "FROM txn_feed_export"
)


def resolve_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line measures of the feed next to the reported (supplied) sales and profit."""
    return prepared_feed(spark, tables_dir).select("receipt_line_id", "line_sales", "line_profit", "sales", "profit")


RESOLVE_MEASURES_SQL = f"SELECT receipt_line_id, line_sales, line_profit, sales, profit FROM ({PREPARED_FEED_SQL})"


def summary_export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard totals of the summarised export."""
    return reports.sales_report(prepared_summary(spark, tables_dir))


SUMMARY_EXPORT_REPORT_SQL = f"WITH s AS ({PREPARED_SUMMARY_SQL})" + report_sql("s")


def feed_export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard totals of the point-of-sale feed, redelivered lines counted as they come."""
    return reports.sales_report(prepared_feed(spark, tables_dir))


FEED_EXPORT_REPORT_SQL = f"WITH f AS ({PREPARED_FEED_SQL})" + report_sql("f")

COMBINED_COLUMNS = ("order_date", "month_label", "year", "quarter", "region", "category", "quantity",
                    "unit_price", "cost_price", "line_sales", "line_profit", "sales", "profit")


def combined_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three export shapes prepared and stacked by canonical columns, with a ``source`` column."""
    parts = [
        ("text", prepared_text(spark, tables_dir)),
        ("summary", prepared_summary(spark, tables_dir)),
        ("feed", prepared_feed(spark, tables_dir)),
    ]
    out = None
    for name, df in parts:
        cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in COMBINED_COLUMNS]
        part = df.select(F.lit(name).alias("source"), *cols,
                         (F.col("payment_mode") if "payment_mode" in df.columns else F.lit(None).cast("string")).alias("payment_mode"))
        out = part if out is None else out.unionByName(part)
    return out


def combined_sources_kpis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Headline KPIs per export shape and over all of them, from one stored combined table."""
    combined = write_table(combined_prepared(spark, tables_dir),
                           output_dir or new_output_dir(spark, "combined_prepared"), partition_by=["source"])
    per_source = combined.groupBy("source").agg(*kpi_partials())
    total = per_source.groupBy().agg(*merge_partials()).select(F.lit("all").alias("source"), "*")
    return per_source.unionByName(total).select("source", *kpi_values())


COMBINED_SOURCES_KPIS_SQL = with_prepared_text(f"""
, s AS ({PREPARED_SUMMARY_SQL}), f AS ({PREPARED_FEED_SQL}),
u AS (SELECT 'text' AS source, sales, profit, quantity FROM prepared
      UNION ALL SELECT 'summary', sales, profit, quantity FROM s
      UNION ALL SELECT 'feed', sales, profit, quantity FROM f)
SELECT source, {_KPIS} FROM u GROUP BY source
UNION ALL SELECT 'all', {_KPIS} FROM u
""")
