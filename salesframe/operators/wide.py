"""One wide typed table from CSV files whose headers differ.

The table has the prepared columns and, beside them, every column that any file
names, typed by what its cells hold over all files. Header names are exact and
case-sensitive, while Spark compares names without case; so each column also has a
name under which it is stored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from salesframe.functions.cells import null_missing, plain_number
from salesframe.operators.filters import filter_range, search_text
from salesframe.operators.ingest import PREPARED_CSV_COLUMNS, prepare_csv_rows
from salesframe.sources.csv_files import table_cells

PREPARED, SOURCE = "prepared", "source"
FLAGS = ("true", "false")


class WideColumn(NamedTuple):
    """A column of a wide table: ``data_type`` is number, flag, text or time."""

    origin: str
    column_name: str
    data_type: str
    stored_as: str


def distinct_names(names: Column) -> Column:
    """Header names with repeats numbered: the second ``Qty`` is ``Qty.1``, unless the header has that name itself."""
    numbers = F.sequence(F.lit(1), 2 * F.size(names))

    def named(name: Column, place: Column) -> Column:
        before = F.size(F.filter(F.slice(names, 1, place), lambda other: other == name))
        free = F.filter(F.transform(numbers, lambda n: F.concat_ws(".", name, n)), lambda new: ~F.array_contains(names, new))
        return F.when(before == 0, name).otherwise(F.try_element_at(free, before))

    return F.transform(names, named)


def source_columns(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """What the cells of each header name hold over all files, in one pass.

    Columns: column_name, data_type (number if all cells are plain numbers or there
    are none, flag if all are true or false in any case, else text), filled_rows,
    min_value and max_value (flags as 1 and 0, null for text).
    """
    value, number = F.col("value"), plain_number(F.col("value"))
    flag = F.when(F.lower(value).isin(*FLAGS), (F.lower(value) == FLAGS[0]).cast("double"))
    held = table_cells(headers, rows).groupBy("column_name").agg(
        F.count(value).alias("filled_rows"), F.count(number).alias("numbers"), F.count(flag).alias("flags"),
        *[f(c).alias(f"{name}_{kind}") for kind, c in (("number", number), ("flag", flag)) for name, f in (("min", F.min), ("max", F.max))],
    )
    named = headers.select(F.explode("names").alias("column_name")).distinct().join(held, "column_name", "left")
    filled = F.coalesce("filled_rows", F.lit(0)).cast("long")
    kind = F.when((filled == 0) | (F.col("numbers") == filled), "number").when(F.col("flags") == filled, "flag").otherwise("text")
    bound = lambda name: F.when(kind == "number", F.col(f"{name}_number")).when(kind == "flag", F.col(f"{name}_flag"))
    return named.select(
        "column_name", kind.alias("data_type"), filled.alias("filled_rows"),
        bound("min").alias("min_value"), bound("max").alias("max_value"),
    )


def wide_columns(source: list[tuple[str, str]]) -> list[WideColumn]:
    """All columns of the wide table, given the names and types of the source columns."""
    number = {"order_date": "time"} | dict.fromkeys(PREPARED_CSV_COLUMNS[7:], "number") | {"year": "number", "month_label": "text"}
    text = ("quarter", "region", "category", "payment_mode", "customer")
    columns = [WideColumn(PREPARED, c, "text" if c in text else number[c], c) for c in PREPARED_CSV_COLUMNS]
    taken = {"file_path", "line_no", *PREPARED_CSV_COLUMNS}
    for name, kind in sorted(source):
        base = stored = name.replace("`", "'") or "unnamed"
        k = 1
        while stored.lower() in taken:
            k += 1
            stored = f"{base}_{k}"
        taken.add(stored.lower())
        columns.append(WideColumn(SOURCE, name, kind, stored))
    return columns


def wide_rows(headers: DataFrame, rows: DataFrame, columns: list[WideColumn]) -> DataFrame:
    """One row per record: file_path, line_no and ``columns`` under their stored names.

    Where each file has a column is looked up once per file, not per row.
    """
    source = [c for c in columns if c.origin == SOURCE]
    wanted = F.array(*[F.lit(c.column_name) for c in source]).cast("array<string>")
    places = headers.select("file_path", F.transform(wanted, lambda n: F.array_position("names", n).cast("int")).alias("_places"))
    keys = ("file_path", "line_no", "fields", "_places")
    prepared = prepare_csv_rows(headers, rows.join(places, "file_path"), keys)

    def cell(k: int, kind: str) -> Column:
        place = F.col("_places")[k]
        value = null_missing(F.when(place > 0, F.try_element_at("fields", place)))
        return plain_number(value) if kind == "number" else F.lower(value) == FLAGS[0] if kind == "flag" else value

    return prepared.select(
        "file_path", "line_no", *PREPARED_CSV_COLUMNS, *[cell(k, c.data_type).alias(c.stored_as) for k, c in enumerate(source)]
    )


def prepared_ranges(table: DataFrame) -> DataFrame:
    """For each prepared column of a wide table: column_name, filled_rows, and the bounds of its numbers."""
    number = lambda c: F.col(c).cast("double") if isinstance(table.schema[c].dataType, NumericType) else F.lit(None).cast("double")
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_rows"), F.min(number(c)).alias("min_value"), F.max(number(c)).alias("max_value"))
        for c in PREPARED_CSV_COLUMNS
    ]
    return table.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def explore_wide(table: DataFrame, columns: list[WideColumn], query: str | None = None, column: str | None = None,
                 lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows with a match of ``query`` in any text column, then those whose source column ``column`` lies in a range.

    The query is a regular expression; see ``search_text`` and ``filter_range``. A
    range on a column that no file has, or that is not numeric, keeps every row.
    """
    texts = [c.stored_as for c in columns if isinstance(table.schema[c.stored_as].dataType, StringType)]
    found = search_text(table, query, columns=texts)
    ranged = [c.stored_as for c in columns if c.origin == SOURCE and c.column_name == column and c.data_type in ("number", "flag")]
    return filter_range(found, ranged[0], lo, hi, bounds_from=table) if ranged else found
