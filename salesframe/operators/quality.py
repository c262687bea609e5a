"""Load checks of the text export: missing and unreadable cells, exact copies,
re-exported lines and the latest version of each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.cells import MISSING_TOKENS, plain_number, whole_number
from salesframe.functions.dates import date_text, parse_date_text

# Staged, trimmed order-date text (see ``with_date_text``).
DATE_TEXT = "_date_text"

# Source columns of the text export that the load check covers.
CHECKED_COLUMNS = ("order_date", "year", "quarter", "region", "category", "payment_mode", "customer",
                   "qty", "price", "cost", "notes")


def is_missing(c: Column) -> Column:
    """Null, or exactly a missing-value token."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_unreadable(name: str) -> Column:
    """A present cell that preparation nonetheless turns into null."""
    c = F.col(name)
    if name == "order_date":
        failed = parse_date_text(F.col(DATE_TEXT)).isNull()
    elif name == "year":
        failed = whole_number(c).isNull()
    elif name in ("qty", "price", "cost"):
        failed = plain_number(c).isNull()
    else:
        return F.lit(False)
    return ~is_missing(c) & failed


def with_date_text(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE_TEXT, date_text(F.col("order_date")))


def export_quality(df: DataFrame, columns=CHECKED_COLUMNS) -> DataFrame:
    """(column_name, total_rows, missing_cells, unreadable_cells) in one pass over the export."""
    cols = [c for c in columns if c in df.columns]
    df = with_date_text(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [
            F.count_if(is_missing(F.col(c))).alias(f"_m_{c}"),
            F.count_if(is_unreadable(c)).alias(f"_u_{c}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("total_rows"),
                 F.col(f"_m_{c}").alias("missing_cells"), F.col(f"_u_{c}").alias("unreadable_cells"))
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def unparsed_rows(df: DataFrame) -> DataFrame:
    """Rows with an unreadable date or measure, one flag per failed field; repeats kept."""
    flags = {
        "bad_date": is_unreadable("order_date"),
        "bad_quantity": is_unreadable("qty"),
        "bad_price": is_unreadable("price"),
        "bad_cost": is_unreadable("cost"),
    }
    flagged = with_date_text(df).select("line_id", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"), "export_file",
                        *[v.alias(k) for k, v in flags.items()])
    return flagged.where(F.col("bad_date") | F.col("bad_quantity") | F.col("bad_price") | F.col("bad_cost"))


def row_fingerprint(df: DataFrame) -> Column:
    """64-bit hash of a whole row, with null markers so (a, null) and (null, a) differ."""
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return F.xxhash64(*parts)


def exact_copies(df: DataFrame, keys=("line_id", "exported_at")) -> DataFrame:
    """Groups of rows equal in every column that occur more than once.

    Rows are grouped by their identifying keys plus a whole-row hash, so only
    three narrow columns are shuffled instead of every text column.
    """
    grouped = df.groupBy(*keys, row_fingerprint(df).alias("_row")).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(*keys, "copies")


def reexported_lines(df: DataFrame) -> DataFrame:
    """Lines with two or more distinct export times: versions, first and last export."""
    versions = df.select("line_id", F.col("exported_at").cast("timestamp_ntz").alias("exported_at")).distinct()
    per_line = versions.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return per_line.where(F.col("versions") >= 2)


def keep_latest(df: DataFrame, key: str = "line_id", version: str = "exported_at", bucket: str | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``.

    Implemented as ``max`` over a struct led by the version, which is
    deterministic: equal versions are identical copies, and any remaining tie is
    broken by the other columns. Rows are shuffled by ``key`` first, so that
    whole rows are sorted once, not before and after the shuffle. If ``bucket``
    names a column that follows from the key, they are shuffled by it instead,
    so that each bucket ends in one task.
    """
    keys = [bucket, key] if bucket else [key]
    others = [c for c in df.columns if c not in (*keys, version)]
    best = df.repartition(keys[0]).groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("_best"))
    return best.select(*keys, "_best.*").select(*df.columns)
