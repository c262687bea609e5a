"""Preparing conformed sales rows: dates, month keys, numbers, line sales and profit.

Every step is a narrow projection: no shuffle, one output row per input row.
``prepare_sales`` runs the whole job for any source schema; the
``prepare_*_export`` functions fix the output columns of the three export shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from salesframe.functions.cells import MISSING_TOKENS, as_measure, null_missing, whole_number
from salesframe.functions.dates import date_from_parts, date_text, month_label, month_number, parse_date_text, parse_order_date
from salesframe.operators.conform import conform_columns

MEASURES = ("quantity", "unit_price", "cost_price")


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn cells that are exactly a missing-value token into null, in text columns."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    return df.withColumns({c: null_missing(F.col(f"`{c}`")) for c in targets})


def _type_of(df: DataFrame, name: str):
    return df.schema[name].dataType


def with_order_date(df: DataFrame) -> DataFrame:
    """Add ``order_date`` (timestamp_ntz).

    A text date column is parsed (its text kept as ``order_date_raw``); a
    timestamp column is kept as wall-clock time. Without a date column the date
    is built from year, month name and day (``month_num`` is added); without
    those too, every date is null. A failed parse never falls back to the parts.
    """
    cols = set(df.columns)
    if "order_date" in cols:
        t = _type_of(df, "order_date")
        if isinstance(t, StringType):
            staged = df.withColumns({"order_date_raw": F.col("order_date"), "_date_text": date_text(F.col("order_date"))})
            return staged.withColumn("order_date", parse_date_text(F.col("_date_text"))).drop("_date_text")
        if isinstance(t, (TimestampNTZType, TimestampType)):
            return df.withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
        return df.withColumn("order_date", F.col("order_date").cast("string").transform(parse_order_date))
    if {"year", "month", "day"} <= cols:
        df = df.withColumn("month_num", month_number(F.col("month")))
        return df.withColumn(
            "order_date",
            date_from_parts(
                whole_number(F.col("year"), _type_of(df, "year")),
                F.col("month_num"),
                whole_number(F.col("day"), _type_of(df, "day")),
            ),
        )
    return df.withColumn("order_date", F.lit(None).cast("timestamp_ntz"))


def with_month_label(df: DataFrame) -> DataFrame:
    return df.withColumn("month_label", month_label(F.col("order_date")))


def coerce_measures(df: DataFrame) -> DataFrame:
    """Quantity, prices and supplied sales and profit as double; bad cells become null."""
    targets = [c for c in (*MEASURES, "sales", "profit", "line_sales", "line_profit") if c in df.columns]
    # whole numbers are read from text once, here: their checks below refer to the value several times
    targets += [c for c in ("year", "day") if c in df.columns and isinstance(_type_of(df, c), StringType)]
    out = df.withColumns({c: as_measure(F.col(c), _type_of(df, c)) for c in targets})
    if "year" in out.columns:
        out = out.withColumn("year", whole_number(F.col("year"), _type_of(out, "year")))
    if "day" in out.columns:
        out = out.withColumn("day", whole_number(F.col("day"), _type_of(out, "day")))
    return out


def with_line_measures(df: DataFrame) -> DataFrame:
    """``line_sales`` = quantity x unit price and ``line_profit`` = line sales -
    cost x quantity, unless the source supplied them; null operands give null.
    Profit starts from the line sales, never from a supplied sales column."""
    cols = set(df.columns)
    null = F.lit(None).cast("double")
    out = df
    if "line_sales" not in cols:
        if {"quantity", "unit_price"} <= cols:
            out = out.withColumn("line_sales", F.col("quantity") * F.col("unit_price"))
        else:
            out = out.withColumn("line_sales", null)
    if "line_profit" not in cols:
        if {"cost_price", "quantity"} <= cols:
            out = out.withColumn("line_profit", F.col("line_sales") - F.col("cost_price") * F.col("quantity"))
        else:
            out = out.withColumn("line_profit", null)
    return out


def resolve_measures(df: DataFrame) -> DataFrame:
    """Reported ``sales``/``profit``: the supplied column when the source has one,
    else the line value. The choice is per column; single null cells of a
    supplied column are never filled from the line values."""
    out = df
    if "sales" not in df.columns:
        out = out.withColumn("sales", F.col("line_sales"))
    if "profit" not in df.columns:
        out = out.withColumn("profit", F.col("line_profit"))
    return out


def prepare_sales(df: DataFrame, aliases=None, null_tokens: bool = False) -> DataFrame:
    """The whole cleaning job for any source schema: conform, date, month key,
    numbers, line measures, reported measures. Row count is unchanged."""
    out = conform_columns(df, aliases)
    if null_tokens:
        out = null_missing_tokens(out)
    return (
        out.transform(with_order_date)
        .transform(with_month_label)
        .transform(coerce_measures)
        .transform(with_line_measures)
        .transform(resolve_measures)
    )


TEXT_EXPORT_COLUMNS = (
    "line_id", "export_file", "exported_at", "ingested_at", "order_date_raw", "order_date",
    "month_label", "year", "quarter", "region", "category", "payment_mode", "customer",
    "notes", "quantity", "unit_price", "cost_price", "line_sales", "line_profit", "sales", "profit",
)

SUMMARY_EXPORT_COLUMNS = (
    "row_no", "year", "quarter", "month_name", "month_num", "day", "order_date", "month_label",
    "region", "category", "quantity", "unit_price", "cost_price", "line_sales", "line_profit",
    "sales", "profit",
)

FEED_EXPORT_COLUMNS = (
    "receipt_line_id", "received_at", "order_date", "month_label", "year", "quarter", "region",
    "category", "payment_mode", "customer", "quantity", "unit_price", "cost_price",
    "line_sales", "line_profit", "sales", "profit",
)


# Text picks that can be applied to the source cells before cleaning.
SOURCE_TEXT_PICKS = ("region", "category", "payment_mode")


def prefilter_text_picks(conformed: DataFrame, selection) -> DataFrame:
    """Apply text picks to conformed source cells, before missing tokens are nulled.

    For a pick that is not a missing token, ``cell = pick`` selects exactly
    the rows whose cleaned value equals the pick, and unlike a comparison on
    the cleaned value it is pushed down to the Parquet scan. A pick that is a
    missing token can match nothing, since such cells become null.
    """
    cond = None
    for name in SOURCE_TEXT_PICKS:
        value = getattr(selection, name, None)
        if value is None or name not in conformed.columns:
            continue
        term = F.lit(False) if value in MISSING_TOKENS else F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return conformed if cond is None else conformed.where(cond)


def prepare_text_export(raw: DataFrame, selection=None) -> DataFrame:
    """Prepare the all-text point-of-sale export (every cell as read from CSV).

    Missing-value tokens become null first; text dimensions pass through
    unchanged (case, spaces and Unicode form are kept); the order date is parsed
    from its text, which stays available as ``order_date_raw``. With a
    ``selection``, only its rows are prepared: text picks are applied to the
    source cells (so they reach the scan) and every pick is applied exactly
    to the prepared rows.
    """
    if selection is not None:
        from salesframe.operators.filters import filter_sales

        conformed = prefilter_text_picks(conform_columns(raw), selection)
        return filter_sales(prepare_text_export(conformed), selection)
    out = prepare_sales(raw, null_tokens=True)
    return out.select(*[
        F.col(c).cast("timestamp_ntz").alias(c) if c in ("exported_at", "ingested_at") else F.col(c)
        for c in TEXT_EXPORT_COLUMNS
    ])


def prepare_summary_export(raw: DataFrame) -> DataFrame:
    """Prepare the summarised export whose date comes as year, month name and day.

    Its supplied total sales are reported as ``sales`` (nulls stay null);
    ``profit`` is derived from the line sales.
    """
    out = prepare_sales(raw)
    return out.withColumnRenamed("month", "month_name").select(*SUMMARY_EXPORT_COLUMNS)


def prepare_feed_export(raw: DataFrame) -> DataFrame:
    """Prepare the typed point-of-sale feed; its revenue and total profit are reported."""
    out = prepare_sales(raw)
    return out.select(
        F.col("receipt_line_id"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        *[F.col(c) for c in FEED_EXPORT_COLUMNS[2:]],
    )
