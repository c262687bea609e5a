"""Repairs of prepared tables: dates in further layouts, and one spelling for each label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.date_layouts import parse_layouts
from salesframe.functions.dates import month_label
from salesframe.operators.labels import label_spellings, use_labels
from salesframe.plans.text_export import prepared_text
from salesframe.sources.paths import join_path
from salesframe.sources.tables import new_output_dir, write_table
from salesframe.streaming.ingest import committed_attempts, write_attempt

#: Layouts that cash registers of some stores write.
FURTHER_LAYOUTS = ("dd.MM.yyyy", "dd-MMM-yyyy")


def store_with_quarantine(spark: SparkSession, tables_dir: str, table_dir: str) -> None:
    """Store the prepared text export in ``table_dir`` with the rows of unreadable dates kept apart."""
    rows = prepared_text(spark, tables_dir, spread=True)
    unread = F.col("order_date").isNull() & F.col("order_date_raw").isNotNull()
    write_table(rows.where(~unread), join_path(table_dir, "readable"))
    write_table(rows.where(unread), join_path(table_dir, "quarantined"))


def _quarantined(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """The rows of unreadable dates with what earlier repairs made of them, and how many repairs there were."""
    repairs = committed_attempts(spark, join_path(table_dir, "repairs"))
    if repairs:
        return spark.read.parquet(repairs[max(repairs)]), max(repairs) + 1
    return spark.read.parquet(join_path(table_dir, "quarantined")), 0


def reread_dates(spark: SparkSession, table_dir: str, layouts: tuple[str, ...]) -> DataFrame:
    """Read the dates that are still unreadable in ``table_dir`` with ``layouts``; returns all rows once quarantined.

    Only those rows are read and written. Dates that are known never change.
    """
    rows, number = _quarantined(spark, table_dir)
    order_date = F.coalesce("order_date", parse_layouts(F.col("order_date_raw"), layouts))
    repaired = rows.withColumn("order_date", order_date).withColumn("month_label", month_label(F.col("order_date")))
    write_attempt(repaired, join_path(table_dir, "repairs"), number)
    return _quarantined(spark, table_dir)[0]


def read_repaired(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole prepared table with all repaired dates."""
    return spark.read.parquet(join_path(table_dir, "readable")).unionByName(_quarantined(spark, table_dir)[0])


def recover_quarantined_dates(spark: SparkSession, tables_dir: str, layouts: tuple[str, ...] = FURTHER_LAYOUTS,
                              table_dir: str | None = None) -> DataFrame:
    """Read the order dates that no default layout reads with the caller's ``layouts``, and repair the prepared table.

    One row per row with an unreadable date: line_id, exported_at, order_date_raw,
    and order_date (null if still unreadable) with its month_label.
    """
    table_dir = table_dir or new_output_dir(spark, "repaired_text_export")
    store_with_quarantine(spark, tables_dir, table_dir)
    return reread_dates(spark, table_dir, layouts).select("line_id", "exported_at", "order_date_raw", "order_date", "month_label")


def merge_label_spellings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Give all spellings of a region, category or payment mode the most frequent one.

    Stores ``spellings``, which is returned (dimension, value, label, value_rows),
    and ``rows``, the prepared table with every value replaced by its label.
    """
    out = output_dir or new_output_dir(spark, "merged_labels")
    rows = prepared_text(spark, tables_dir)
    spellings = write_table(label_spellings(rows), join_path(out, "spellings"))
    write_table(use_labels(prepared_text(spark, tables_dir, spread=True), spellings), join_path(out, "rows"))
    return spellings
