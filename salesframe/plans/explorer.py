"""Row-explorer jobs over the prepared text export: picks, search and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import filters
from salesframe.operators.filters import Selection
from salesframe.plans.sql_common import with_prepared_text
from salesframe.plans.text_export import prepared_text


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable values of each filter and breakdown dimension of the whole export."""
    return filters.filter_options(prepared_text(spark, tables_dir))


FILTER_OPTIONS_SQL = with_prepared_text(" UNION ".join(
    f"SELECT DISTINCT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value FROM prepared WHERE {d} IS NOT NULL"
    for d in filters.OPTION_DIMENSIONS
))


def filter_sales(spark: SparkSession, tables_dir: str, region: str | None = "West",
                 category: str | None = None, payment_mode: str | None = "Card",
                 year: int | None = 2024, month_label: str | None = None) -> DataFrame:
    """Identifiers of the rows of one selection (default: West, Card, 2024)."""
    sel = Selection(region, category, payment_mode, year, month_label)
    return prepared_text(spark, tables_dir, sel).select("line_id", "exported_at")


FILTER_SALES_SQL = with_prepared_text(
    "SELECT line_id, exported_at FROM prepared WHERE region = 'West' AND payment_mode = 'Card' AND year = 2024"
)


def search_text(spark: SparkSession, tables_dir: str, query: str = " Refund|PROMO ", regex: bool = True) -> DataFrame:
    """Identifiers of rows whose text matches the search (default: refunds or promotions)."""
    return filters.search_text(prepared_text(spark, tables_dir), query, regex).select("line_id", "exported_at")


SEARCHED_COLUMNS = ("export_file", "order_date_raw", "month_label", "quarter", "region", "category",
                    "payment_mode", "customer", "notes")

SEARCH_TEXT_SQL = with_prepared_text(
    "SELECT line_id, exported_at FROM prepared WHERE "
    + " OR ".join(f"regexp_matches(lower({c}), 'refund|promo')" for c in SEARCHED_COLUMNS)
)


def numeric_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of every numeric column of the whole export."""
    return filters.numeric_bounds(prepared_text(spark, tables_dir))


NUMERIC_BOUNDS_SQL = with_prepared_text(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM prepared"
    for c in filters.RANGE_COLUMNS
))


def filter_range(spark: SparkSession, tables_dir: str, column: str = "quantity",
                 lo: float | None = 2, hi: float | None = 10) -> DataFrame:
    """Rows whose quantity (by default) lies in [2, 10]; nulls drop out."""
    rows = filters.filter_range(prepared_text(spark, tables_dir), column, lo, hi)
    return rows.select("line_id", "exported_at", column)


FILTER_RANGE_SQL = with_prepared_text(
    "SELECT line_id, exported_at, quantity FROM prepared WHERE quantity BETWEEN 2 AND 10"
)


def explore_rows(spark: SparkSession, tables_dir: str, region: str | None = "East", query: str | None = "gift",
                 regex: bool = True, column: str | None = "unit_price", lo: float | None = None,
                 hi: float | None = 50) -> DataFrame:
    """The explorer's listing for one request (default: East, 'gift', unit price up to 50)."""
    sel = Selection(region=region)
    rows = filters.explore_rows(prepared_text(spark, tables_dir, sel), sel, query, regex, column, lo, hi)
    return rows.select("line_id", "exported_at")


EXPLORE_ROWS_SQL = with_prepared_text(
    ", sel AS (SELECT * FROM prepared WHERE region = 'East') "
    "SELECT line_id, exported_at FROM sel WHERE ("
    + " OR ".join(f"regexp_matches(lower({c}), 'gift')" for c in SEARCHED_COLUMNS)
    + ") AND unit_price BETWEEN (SELECT min(unit_price) FROM sel) AND 50"
)
