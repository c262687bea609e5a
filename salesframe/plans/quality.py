"""Load-quality jobs over the text export and the keep-latest upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import quality
from salesframe.plans.sql_common import TEXT_CELLS_SQL, TOKENS_SQL, with_prepared_text
from salesframe.plans.text_export import TEXT_EXPORT, prepared_text
from salesframe.sources.bucket_table import merge_latest, read_merged
from salesframe.sources.tables import new_output_dir, read_table, spread_small_input, write_table


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checked source column: rows, missing cells and unreadable cells."""
    return quality.export_quality(spread_small_input(read_table(spark, tables_dir, TEXT_EXPORT)))


def _present(c: str) -> str:
    return f"(src_{c} IS NOT NULL AND src_{c} NOT IN ({TOKENS_SQL}))"


# Per checked column: the condition that a present cell was turned into null.
_UNREADABLE_SQL = {
    "order_date": f"{_present('order_date')} AND order_date IS NULL",
    "year": f"{_present('year')} AND year IS NULL",
    "qty": f"{_present('qty')} AND quantity IS NULL",
    "price": f"{_present('price')} AND unit_price IS NULL",
    "cost": f"{_present('cost')} AND cost_price IS NULL",
}

EXPORT_QUALITY_REPORT_SQL = f"WITH cells AS ({TEXT_CELLS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE NOT {_present(c)}) AS missing_cells, "
    f"count(*) FILTER (WHERE {_UNREADABLE_SQL.get(c, 'FALSE')}) AS unreadable_cells FROM cells"
    for c in quality.CHECKED_COLUMNS
)


def quarantine_unparsed_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows with an unreadable date or measure, stored in their own table.

    The prepared table keeps these rows; this is a copy for upstream correction.
    """
    bad = quality.unparsed_rows(read_table(spark, tables_dir, TEXT_EXPORT))
    return write_table(bad, output_dir or new_output_dir(spark, "quarantined_export_rows"))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exact copies in the text export and how many rows each holds."""
    return quality.exact_copies(read_table(spark, tables_dir, TEXT_EXPORT))


DUPLICATE_ROW_REPORT_SQL = (
    "SELECT line_id, exported_at, count(*) AS copies FROM txn_export "
    "GROUP BY ALL HAVING count(*) > 1"
).replace("GROUP BY ALL", "GROUP BY line_id, export_file, exported_at, ingested_at, order_date, year, quarter, "
          "region, category, payment_mode, customer, qty, price, cost, notes")


def reexported_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines exported more than once, with their number of versions and export times."""
    return quality.reexported_lines(read_table(spark, tables_dir, TEXT_EXPORT))


REEXPORTED_LINES_SQL = (
    "SELECT line_id, count(DISTINCT exported_at) AS versions, min(exported_at) AS first_exported_at, "
    "max(exported_at) AS last_exported_at FROM txn_export GROUP BY line_id HAVING count(DISTINCT exported_at) >= 2"
)


def latest_line_versions(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the prepared export into the keep-latest table in ``table_dir``, keyed by ``line_id``.

    Lines lie in hash buckets, and a run rewrites only those that its export
    touches. A failed run changes nothing. Without a folder the export alone
    forms a new table.
    """
    table_dir = table_dir or new_output_dir(spark, "latest_line_versions")
    rows = prepared_text(spark, tables_dir, spread=True)
    merge_latest(rows, table_dir)
    return read_merged(spark, table_dir, rows.schema)


LATEST_LINE_VERSIONS_SQL = with_prepared_text(
    "SELECT * FROM prepared QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1"
)

QUARANTINE_UNPARSED_ROWS_SQL = (
    f"WITH cells AS ({TEXT_CELLS_SQL}), f AS (SELECT line_id, exported_at, export_file, "
    f"{_UNREADABLE_SQL['order_date']} AS bad_date, {_UNREADABLE_SQL['qty']} AS bad_quantity, "
    f"{_UNREADABLE_SQL['price']} AS bad_price, {_UNREADABLE_SQL['cost']} AS bad_cost FROM cells) "
    "SELECT * FROM f WHERE bad_date OR bad_quantity OR bad_price OR bad_cost"
)
