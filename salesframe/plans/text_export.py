"""Jobs over the all-text point-of-sale export (``txn_export``).

The prepared rows are a narrow projection of the source table, recomputed
inside each job's plan so that Catalyst prunes columns and pushes filters down
to the Parquet scan; ``prepare_text_export_job`` stores them as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.dates import date_text, month_label, parse_date_text
from salesframe.operators.prepare import prepare_text_export
from salesframe.plans.sql_common import TEXT_CELLS_SQL, with_prepared_text
from salesframe.sources.tables import new_output_dir, read_table, spread_small_input, write_table

TEXT_EXPORT = "txn_export"


def prepared_text(spark: SparkSession, tables_dir: str, selection=None, spread: bool = False) -> DataFrame:
    """Prepared rows of the text export (lazy; no action), optionally of one selection
    whose text picks are pushed down to the scan.

    ``spread`` is for jobs that clean every column: a source read by fewer
    tasks than there are cores is spread over all cores before cleaning (a
    no-op for large inputs).
    """
    raw = read_table(spark, tables_dir, TEXT_EXPORT)
    return prepare_text_export(spread_small_input(raw) if spread else raw, selection)


def prepare_text_export_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the text export and write it as a Parquet table; returns the stored table.

    One row per source row, repeats kept. The write is narrow (no shuffle):
    each task writes the prepared rows of its own input split, and Parquet
    column statistics let later picks on month or region skip row groups.
    """
    out = output_dir or new_output_dir(spark, "prepared_text_export")
    return write_table(prepared_text(spark, tables_dir, spread=True), out)


PREPARE_TEXT_EXPORT_SQL = with_prepared_text("SELECT * FROM prepared")


def parsed_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-date text and its parsed timestamp for every export row."""
    src = read_table(spark, tables_dir, TEXT_EXPORT)
    staged = src.select(
        "line_id", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
        F.col("order_date").alias("order_date_raw"), date_text(F.col("order_date")).alias("_date_text"),
    )
    return staged.select("line_id", "exported_at", "order_date_raw", parse_date_text(F.col("_date_text")).alias("order_date"))


PARSED_ORDER_DATE_SQL = (
    f"SELECT line_id, exported_at, src_order_date AS order_date_raw, order_date FROM ({TEXT_CELLS_SQL})"
)


def month_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order date and its ``yyyy-MM`` label ('Unknown' when undated)."""
    dated = parsed_order_date(spark, tables_dir)
    return dated.select("line_id", "exported_at", "order_date", month_label(F.col("order_date")).alias("month_label"))


MONTH_LABEL_SQL = with_prepared_text("SELECT line_id, exported_at, order_date, month_label FROM prepared")


def coerce_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, unit price and cost as numbers; cells that are not plain numbers are null."""
    return prepared_text(spark, tables_dir).select("line_id", "exported_at", "quantity", "unit_price", "cost_price")


COERCE_MEASURES_SQL = with_prepared_text("SELECT line_id, exported_at, quantity, unit_price, cost_price FROM prepared")


def line_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line sales = quantity x unit price for every export row."""
    return prepared_text(spark, tables_dir).select("line_id", "exported_at", "quantity", "unit_price", "line_sales")


LINE_SALES_SQL = with_prepared_text("SELECT line_id, exported_at, quantity, unit_price, line_sales FROM prepared")


def line_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line profit = line sales - cost x quantity for every export row."""
    return prepared_text(spark, tables_dir).select("line_id", "exported_at", "line_sales", "cost_price", "quantity", "line_profit")


LINE_PROFIT_SQL = with_prepared_text("SELECT line_id, exported_at, line_sales, cost_price, quantity, line_profit FROM prepared")


def require_rows(df: DataFrame, source: str = "source") -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` when it holds no rows.

    Meant for a run's source; an empty filter result later is not an error.
    """
    if df.isEmpty():
        raise ValueError(f"the {source} holds no rows")
    return df


def require_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the text export; fails naming the source when it is empty."""
    src = require_rows(read_table(spark, tables_dir, TEXT_EXPORT), TEXT_EXPORT)
    return src.agg(F.count(F.lit(1)).alias("source_rows"))


REQUIRE_ROWS_SQL = "SELECT count(*) AS source_rows FROM txn_export"
