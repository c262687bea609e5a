"""Conforming and preparing CSV records whose header differs from file to file.

Role binding is computed once per file from its header (first alias present,
exact and case-sensitive) as field positions; each record then picks its
fields by position. The cleaning rules are those of the text export; files
without a date column build the date from year, month name and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.cells import null_missing, plain_number, whole_number
from salesframe.functions.dates import date_from_parts, date_text, month_label, month_number, parse_date_text
from salesframe.operators.conform import EXPORT_HEADER_ALIASES, LINE_PROFIT_SOURCE, LINE_SALES_SOURCE

PREPARED_CSV_COLUMNS = (
    "order_date", "month_label", "year", "quarter", "region", "category", "payment_mode", "customer",
    "quantity", "unit_price", "cost_price", "line_sales", "line_profit", "sales", "profit",
)


def role_positions(headers: DataFrame, aliases=EXPORT_HEADER_ALIASES) -> DataFrame:
    """Per file: the 1-based header position of each role (null when unbound)."""
    cols = []
    for role, names in aliases.items():
        positions = [F.when(F.array_position("names", n) > 0, F.array_position("names", n)) for n in names]
        cols.append(F.coalesce(*positions).cast("int").alias(f"_at_{role}"))
    return headers.select(
        "file_path", *cols,
        F.array_contains("names", LINE_SALES_SOURCE).alias("_has_line_sales"),
        F.array_contains("names", LINE_PROFIT_SOURCE).alias("_has_line_profit"),
    )


def roles_in(headers: DataFrame) -> set[str]:
    """The roles that at least one file's header has; a date may also come in parts."""
    row = role_positions(headers).agg(
        *[F.count(f"_at_{r}").alias(r) for r in EXPORT_HEADER_ALIASES],
        F.count_if(F.expr("_at_year + _at_month + _at_day is not null")).alias("_date_parts"),
    ).first().asDict()
    row["order_date"] += row.pop("_date_parts")
    return {role for role, files in row.items() if files}


def _cell(role: str) -> Column:
    # Cells follow read_sales_csv: missing-value tokens are null.
    return null_missing(F.try_element_at(F.col("fields"), F.col(f"_at_{role}")))


def _c(role: str) -> Column:
    return F.col(f"_c_{role}")


def prepare_csv_rows(headers: DataFrame, rows: DataFrame, keys=("file_path", "line_no")) -> DataFrame:
    """Prepared rows of CSV records, with ``keys`` kept in front.

    Cells are first staged as columns, then cleaned, so every cell is looked
    up once however many rules read it.
    """
    bound = rows.join(role_positions(headers), "file_path")
    cells = bound.select(
        *keys, *[_cell(r).alias(f"_c_{r}") for r in EXPORT_HEADER_ALIASES],
        date_text(_cell("order_date")).alias("_date_text"),
        "_has_line_sales", "_has_line_profit",
        *[F.col(f"_at_{r}") for r in ("order_date", "year", "month", "day", "sales", "profit")],
    )
    numbers = cells.select(
        *keys, "_date_text", "_has_line_sales", "_has_line_profit",
        *[F.col(f"_at_{r}") for r in ("order_date", "year", "month", "day", "sales", "profit")],
        *[_c(r) for r in ("quarter", "region", "category", "payment_mode", "customer", "month")],
        whole_number(_c("year")).alias("year"), whole_number(_c("day")).alias("_day"),
        *[plain_number(_c(r)).alias(r) for r in ("quantity", "unit_price", "cost_price")],
        plain_number(_c("sales")).alias("_sales_number"), plain_number(_c("profit")).alias("_profit_number"),
    )
    line_sales = F.when(F.col("_has_line_sales"), F.col("_sales_number")).otherwise(F.col("quantity") * F.col("unit_price"))
    dated = numbers.select(
        "*",
        F.when(F.col("_at_order_date").isNotNull(), parse_date_text(F.col("_date_text")))
        .when(
            F.col("_at_year").isNotNull() & F.col("_at_month").isNotNull() & F.col("_at_day").isNotNull(),
            date_from_parts(F.col("year"), month_number(_c("month")), F.col("_day")),
        ).alias("order_date"),
        line_sales.alias("line_sales"),
    )
    line_profit = F.when(F.col("_has_line_profit"), F.col("_profit_number")).otherwise(
        F.col("line_sales") - F.col("cost_price") * F.col("quantity")
    )
    with_profit = dated.withColumn("line_profit", line_profit)
    return with_profit.select(
        *keys,
        "order_date", month_label(F.col("order_date")).alias("month_label"), "year",
        *[_c(r).alias(r) for r in ("quarter", "region", "category", "payment_mode", "customer")],
        "quantity", "unit_price", "cost_price", "line_sales", "line_profit",
        F.when(F.col("_at_sales").isNotNull(), F.col("_sales_number")).otherwise(F.col("line_sales")).alias("sales"),
        F.when(F.col("_at_profit").isNotNull(), F.col("_profit_number")).otherwise(F.col("line_profit")).alias("profit"),
    )
