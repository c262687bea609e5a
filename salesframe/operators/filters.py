"""Selections, text search and numeric ranges over prepared rows.

A selection is up to five single-value picks (region, category, payment mode,
year, month label). An unset pick filters nothing, a null row value never
matches a set pick, and 'All' or 'Unknown' are ordinary values.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

# The dashboard's filter dimensions, in the order the page shows them.
PICK_DIMENSIONS = ("region", "category", "payment_mode", "year", "month_label")

# Dimensions whose values the page lists; quarter is listed but not a filter.
OPTION_DIMENSIONS = ("region", "category", "payment_mode", "year", "quarter", "month_label")

# Prepared numeric columns offered to the row explorer's range slider.
RANGE_COLUMNS = ("year", "quantity", "unit_price", "cost_price", "line_sales", "line_profit", "sales", "profit")


@dataclass(frozen=True)
class Selection:
    """Picks of one dashboard selection; ``None`` means no filter on that dimension."""

    region: str | None = None
    category: str | None = None
    payment_mode: str | None = None
    year: int | None = None
    month_label: str | None = None

    def picks(self) -> dict[str, object]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


def selection_predicate(df: DataFrame, selection: Selection) -> Column | None:
    """AND of one equality per set pick whose column exists; None when nothing is set."""
    cond = None
    for name, value in selection.picks().items():
        if name not in df.columns:
            continue
        term = F.col(name) == (F.lit(int(value)) if name == "year" else F.lit(str(value)))
        cond = term if cond is None else cond & term
    return cond


def filter_sales(df: DataFrame, selection: Selection | None = None, **picks) -> DataFrame:
    """Rows matching every set pick exactly (text: case, spaces and Unicode form
    matter; year as integer). Repeated rows stay. Equalities reach the Parquet
    scan as pushed filters when ``df`` reads a stored prepared table."""
    selection = selection or Selection(**picks)
    cond = selection_predicate(df, selection)
    return df if cond is None else df.where(cond)


def filter_options(df: DataFrame, dimensions=OPTION_DIMENSIONS) -> DataFrame:
    """(dimension, value) for each distinct non-null value of each dimension.

    Taken from the whole table, so the lists do not cascade with the picks.
    Values are text; years are written as plain digits.
    """
    dims = [d for d in dimensions if d in df.columns]
    stacked = df.select(*[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        ids=[], values=dims, variableColumnName="dimension", valueColumnName="value"
    )
    return stacked.where(F.col("value").isNotNull()).distinct()


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


# Characters with a meaning in Java regular expressions; a pattern without any
# of them matches exactly where its text occurs.
REGEX_METACHARACTERS = set("\\^$.|?*+()[]{}")


def is_plain_text(pattern: str) -> bool:
    """Whether a regular expression is literal text (so ``find`` = substring search)."""
    return not any(ch in REGEX_METACHARACTERS for ch in pattern)


def pattern_match(text: Column, pattern: str, regex: bool) -> Column:
    """Whether ``text`` contains a match of ``pattern``; literal patterns use a
    substring search, which gives the same answer without the regex engine."""
    if regex and not is_plain_text(pattern):
        return text.rlike(pattern)
    return text.contains(pattern)


def normalise_query(query: str | None) -> str:
    """Search text as the explorer uses it: surrounding white space removed, lower case."""
    return (query or "").strip().lower()


def regex_is_valid(spark, pattern: str) -> bool:
    """Whether the JVM can compile ``pattern`` (Java regular-expression syntax)."""
    checked = spark.range(1).select(
        F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), F.lit(pattern)).alias("ok")
    ).first()
    return checked["ok"] is not None


def search_text(df: DataFrame, query: str | None, regex: bool = True, columns=None) -> DataFrame:
    """Rows where any text column contains the trimmed, lower-cased query.

    With ``regex`` the query is a Java regular expression searched anywhere in
    each lower-cased value; otherwise it is plain text. Null cells never match.
    A blank query, or a table without text columns, keeps every row; an invalid
    pattern raises ``ValueError``.
    """
    q = normalise_query(query)
    cols = columns or text_columns(df)
    if not q or not cols:
        return df
    if regex and not is_plain_text(q) and not regex_is_valid(df.sparkSession, q):
        raise ValueError(f"invalid search pattern: {q!r}")
    terms = [pattern_match(F.lower(F.col(f"`{c}`")), q, regex) for c in cols]
    return df.where(F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False)))


def numeric_columns(df: DataFrame, candidates=RANGE_COLUMNS) -> list[str]:
    """Range-slider columns present in ``df`` with a numeric or boolean type."""
    out = []
    for name in candidates:
        if name in df.columns and isinstance(df.schema[name].dataType, (NumericType, BooleanType)):
            out.append(name)
    return out


def _as_double(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, BooleanType):
        c = c.cast("int")
    return c.cast("double")


def numeric_bounds(df: DataFrame, columns=None) -> DataFrame:
    """(column_name, min_value, max_value) of each numeric column in one pass;
    both bounds are null for a column without any non-null value."""
    cols = columns or numeric_columns(df)
    aggs = []
    for c in cols:
        v = _as_double(df, c)
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def filter_range(df: DataFrame, column: str, lo: float | None = None, hi: float | None = None,
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """Rows whose ``column`` lies in [lo, hi]; rows with a null there drop out.

    An omitted bound is the column's minimum or maximum over ``bounds_from``
    (default: the input), so a full range still drops nulls. A column without
    any non-null value disables the filter; lo above hi keeps nothing.
    """
    src = bounds_from if bounds_from is not None else df
    v = _as_double(src, column)
    if lo is None or hi is None:
        row = src.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
        if row["lo"] is None:
            return df
        lo = row["lo"] if lo is None else lo
        hi = row["hi"] if hi is None else hi
    elif src.where(v.isNotNull()).isEmpty():  # ends at the first value found
        return df
    return df.where(_as_double(df, column).between(F.lit(float(lo)), F.lit(float(hi))))


def explore_rows(df: DataFrame, selection: Selection | None = None, query: str | None = None,
                 regex: bool = True, column: str | None = None, lo: float | None = None,
                 hi: float | None = None) -> DataFrame:
    """The row explorer: picks, then text search, then a numeric range.

    Range bounds left open come from the selection before the search. Every
    surviving row and column is returned, without a limit.
    """
    selected = filter_sales(df, selection)
    searched = search_text(selected, query, regex)
    if column is None:
        return searched
    return filter_range(searched, column, lo, hi, bounds_from=selected)
