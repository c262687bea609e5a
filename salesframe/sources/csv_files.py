"""Reading folders of headed sales CSV files whose headers differ per file.

Spark's CSV reader assumes one header for all files, skips empty lines
(so record numbers are lost) and, for quoted line breaks, needs ``multiLine``,
which reads each file in a single task. This reader keeps every file's own
header and record numbers while staying splittable:

1. Physical lines are read with the text source and stored once. The lines of a
   file split have consecutive ids, so a line's number follows from its id and
   the small table of splits.
2. A line starts a new record unless it stands inside a quoted field. A quote
   opens a field only at the field's start; elsewhere it is ordinary text. Each
   line alone tells where it ends if it starts outside or inside a quoted
   field. Lines with quotes, in files where a field spans lines at all, are then
   combined in order to find the records that span lines.
3. A table with one row per run of ``RUN_LINES`` lines of those files says how far
   record numbers lag behind line numbers. Ordinary lines look it up and never
   shuffle while it is small; only records that span lines are regrouped.
4. Fields are split by Spark's own CSV parser.

No file is ever gathered into a single row, task or group: what is ordered by
file are line numbers of multi-line records and of runs of lines, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.cells import null_missing
from salesframe.sources.tables import broadcast_if_small, new_output_dir, write_table

END_OF_HEADER = "\x1f"
#: Lines that share one row of the table of record numbers.
RUN_LINES = 1024
#: A quoted field over more lines than this is taken for one that is never closed.
MOST_RECORD_LINES = 100_000
BYTE_ORDER_MARK = "﻿"


def _ends_inside(line: F.Column, starts_inside: bool) -> F.Column:
    """1 if a quoted field is still open at the end of ``line``, else 0.

    Walks over the texts between quote characters with one of four states.
    """
    start, plain, quoted, closing = (F.lit(k) for k in range(4))

    def after(text: F.Column) -> F.Column:
        return F.when(text.endswith(","), start).otherwise(plain)

    def step(state: F.Column, text: F.Column) -> F.Column:
        return (
            F.when((state == start) | (state == closing), quoted)  # opens a field, or doubles the quote before
            .when((state == quoted) & (text == ""), closing)
            .when((state == plain) & (text == ""), plain)
            .otherwise(after(text))
        )

    parts = F.split(line, '"', -1)
    first = quoted if starts_inside else F.when(parts[0] == "", start).otherwise(after(parts[0]))
    end = F.aggregate(F.slice(parts, 2, F.size(parts)), first, step)
    return F.when(line.contains('"'), (end == quoted).cast("int")).otherwise(int(starts_inside))


def _split_prefix(lines: DataFrame, sums: dict[str, str]) -> DataFrame:
    """For each ``value -> out`` in ``sums``, add ``out`` = sum of ``value`` over
    all earlier lines of the same file.

    Earlier lines of the same split are summed with a window bounded to the
    split; earlier splits are summed on the small table of splits (one row per
    file split) and joined back. Adaptive execution broadcasts that table
    when its runtime size is small and shuffles it otherwise.
    """
    split = Window.partitionBy("file_path", "block_start").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    per_split = lines.groupBy("file_path", "block_start").agg(*[F.sum(v).alias(f"_in_{v}") for v in sums])
    before = per_split.select(
        "file_path", "block_start",
        *[F.coalesce(F.sum(f"_in_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in sums],
    )
    joined = lines.join(before, ["file_path", "block_start"])
    return joined.select(
        *lines.columns,
        *[(F.col(f"_before_{v}") + F.coalesce(F.sum(v).over(split), F.lit(0))).alias(out) for v, out in sums.items()],
    )


def _split_latest(lines: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` among all earlier lines of the same file."""
    split = Window.partitionBy("file_path", "block_start").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    per_split = lines.where(F.col(value).isNotNull()).groupBy("file_path", "block_start").agg(F.max_by(value, "_seq").alias("_last"))
    every = lines.select("file_path", "block_start").distinct().join(per_split, ["file_path", "block_start"], "left")
    before = every.select("file_path", "block_start", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    joined = lines.join(before, ["file_path", "block_start"])
    latest = F.coalesce(F.last(value, ignorenulls=True).over(split), F.col("_before"))
    return joined.select(*lines.columns, latest.alias(out))


def numbered_lines(spark: SparkSession, path: str, text: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Physical lines of every file under ``path``, stored and numbered within their file, and its splits.

    Lines: file_path, block_start, _seq, value, line_index (1-based) and whether a
    quoted field is open at the end if the line starts outside one
    (``_from_outside``) or inside one (``_from_inside``), as 0 or 1. Splits:
    file_path, block_start, _offset, _lines of the whole file.
    """
    src = text if text is not None else spark.read.option("lineSep", "\n").text(path)
    lines = write_table(
        src.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("_seq"),
            "value",
            _ends_inside(F.col("value"), False).alias("_from_outside"),
            _ends_inside(F.col("value"), True).alias("_from_inside"),
        ),
        new_output_dir(spark, "csv_lines"),
    )
    whole = Window.partitionBy("file_path")
    earlier = whole.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "block_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = splits.select(
        "file_path", "block_start",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
        F.sum("_n").over(whole).alias("_lines"),
    )
    splits = write_table(splits, new_output_dir(spark, "csv_splits"))
    numbered = lines.join(broadcast_if_small(splits.drop("_lines")), ["file_path", "block_start"])
    return numbered.withColumn("line_index", F.col("_seq") + F.col("_offset")).drop("_offset"), splits


def _spanning_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """First and last line of every record that spans lines: (file_path, start, end)."""
    spark = lines.sparkSession
    quotes = lines.where("_from_outside = 1 or _from_inside = 0").drop("value")
    opening = quotes.where("_from_outside = 1").select("file_path").distinct()
    quotes = write_table(quotes.join(opening, "file_path", "left_semi"), new_output_dir(spark, "csv_quotes"))
    # A line keeps the state, toggles it, or sets it whatever came before. The
    # state is that of the last line that set it, and the toggles since then.
    toggles = (F.col("_from_outside") == 1) & (F.col("_from_inside") == 0)
    quotes = _split_prefix(quotes.withColumn("_toggle", toggles.cast("int")), {"_toggle": "_toggles_before"})
    sets = F.when(F.col("_from_outside") == F.col("_from_inside"), (F.col("_from_outside") + F.col("_toggles_before")) % 2)
    quotes = _split_latest(quotes.withColumn("_sets", sets), "_sets", "_set_before")
    inside = (F.coalesce("_set_before", F.lit(0)) + F.col("_toggles_before")) % 2 == 1
    changes = quotes.withColumn("opens", ~inside).where(
        (F.col("opens") & (F.col("_from_outside") == 1)) | (~F.col("opens") & (F.col("_from_inside") == 0))
    )
    following = F.lead("line_index").over(Window.partitionBy("file_path").orderBy("line_index"))
    records = changes.select("file_path", "opens", F.col("line_index").alias("start"), following.alias("end")).where("opens")
    length = splits.select("file_path", "_lines").distinct()
    end = F.coalesce("end", "_lines")
    message = F.concat(F.col("file_path"), F.lit(": the quoted field that opens in line "), F.col("start"), F.lit(" is never closed"))
    checked = F.when(end - F.col("start") >= MOST_RECORD_LINES, F.raise_error(message).cast("long")).otherwise(end)
    return records.join(length, "file_path").select("file_path", "start", checked.alias("end"))


def _record_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """For every run of lines of files with spanning records: (file_path, run, _before, _spans).

    ``_before`` is how far record numbers lag behind line numbers when the run
    begins; ``_spans`` are the spanning records that have lines in it.
    """
    run_of = lambda line: F.floor((line - 1) / RUN_LINES)
    records = write_table(_spanning_records(lines, splits), new_output_dir(lines.sparkSession, "csv_spanning_records"))
    begins = F.col("run") * RUN_LINES
    parts = records.withColumn("run", F.explode(F.sequence(run_of(F.col("start")), run_of(F.col("end")))))
    parts = parts.groupBy("file_path", "run").agg(
        F.sum(F.least("end", begins + RUN_LINES) - F.greatest("start", begins)).alias("_more"),
        F.collect_list(F.struct("start", "end")).alias("_spans"),
    )
    files = splits.select("file_path", "_lines").distinct().join(records.select("file_path").distinct(), "file_path", "left_semi")
    runs = files.select("file_path", F.explode(F.sequence(F.lit(0).cast("long"), run_of(F.col("_lines")))).alias("run"))
    earlier = Window.partitionBy("file_path").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.join(parts, ["file_path", "run"], "left")
    return runs.select("file_path", "run", F.coalesce(F.sum("_more").over(earlier), F.lit(0)).alias("_before"), "_spans")


def csv_records(spark: SparkSession, path: str, text: DataFrame | None = None) -> DataFrame:
    """Records of every CSV file under ``path``: (file_path, record_no, record).

    ``record_no`` counts records from 1 in file order, empty lines included;
    a record may span several lines when a quoted field holds line breaks. A
    carriage return is dropped at the end of a record only. A quoted field that
    is not closed within ``MOST_RECORD_LINES`` lines raises an error naming its file
    and line; a shorter one at the end of a file goes on to that end.
    """
    lines, splits = numbered_lines(spark, path, text)
    numbers = write_table(_record_numbers(lines, splits), new_output_dir(spark, "csv_record_numbers"))
    line = F.col("line_index")
    lines = lines.withColumn("run", F.floor((line - 1) / RUN_LINES))
    lines = lines.join(broadcast_if_small(numbers), ["file_path", "run"], "left")
    later = F.aggregate(
        "_spans", F.lit(0).cast("long"),
        lambda n, s: n + F.greatest(F.lit(0), F.least(s["end"], line) - F.greatest(s["start"], F.col("run") * RUN_LINES)),
    )
    lag = F.coalesce("_before", F.lit(0)) + F.coalesce(later, F.lit(0))
    within = F.coalesce(F.exists("_spans", lambda s: line.between(s["start"], s["end"])), F.lit(False))
    lines = lines.select("file_path", "line_index", "value", (line - lag).alias("record_no"), within.alias("_within"))
    single = lines.where(~F.col("_within")).select("file_path", "record_no", F.col("value").alias("record"))
    spanning = (
        lines.where("_within")
        .groupBy("file_path", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("line_index", "value"))).alias("_parts"))
        .select("file_path", "record_no", F.array_join(F.col("_parts.value"), "\n").alias("record"))
    )
    records = single.unionByName(spanning)
    return records.withColumn("record", F.regexp_replace("record", "\r$", ""))


def with_fields(records: DataFrame, width: int) -> DataFrame:
    """``records`` with ``fields``: the first ``width`` fields of each record, null where missing or empty."""
    names = [f"_{k}" for k in range(width)]
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxColumns": str(max(20480, width + 1))}
    parsed = records.withColumn("_parsed", F.from_csv("record", ", ".join(f"{n} string" for n in names), options))
    return parsed.withColumn("fields", F.array(*(F.col("_parsed")[n] for n in names))).drop("_parsed", "record")


def csv_tables(spark: SparkSession, path: str, text: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(headers, rows) of every CSV file under ``path``.

    headers: file_path, names (header fields, byte-order mark dropped).
    rows: file_path, line_no (record number, header = 1), fields (raw texts).
    Empty records are skipped; the first record of a file is its header.
    """
    records = csv_records(spark, path, text)
    first = records.where(F.col("record_no") == 1).withColumn("record", F.regexp_replace("record", "^" + BYTE_ORDER_MARK, ""))
    width = first.agg(F.max(F.size(F.split("record", ",", -1)))).first()[0] or 1
    # a last field of its own shows how many names a header has, empty ones included
    marked = with_fields(first.withColumn("record", F.concat("record", F.lit("," + END_OF_HEADER))), width + 1)
    names = F.slice("fields", 1, F.greatest(F.array_position("fields", END_OF_HEADER) - 1, F.lit(0)).cast("int"))
    headers = marked.select("file_path", F.transform(names, lambda n: F.coalesce(n, F.lit(""))).alias("names"))
    rows = records.where((F.col("record_no") > 1) & (F.col("record") != "")).withColumnRenamed("record_no", "line_no")
    rows = with_fields(rows, width).select("file_path", "line_no", "fields")
    return headers, rows


def table_cells(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per record of ``csv_tables`` and header field; see ``read_sales_csv``."""
    cells = rows.join(headers, "file_path").select(
        "file_path", "line_no", F.posexplode("names").alias("_pos", "column_name"), "fields"
    )
    return cells.select(
        "file_path", "line_no", (F.col("_pos") + 1).cast("int").alias("column_index"), "column_name",
        null_missing(F.try_element_at(F.col("fields"), F.col("_pos") + 1)).alias("value"),
    )


def read_sales_csv(spark: SparkSession, path: str, text: DataFrame | None = None) -> DataFrame:
    """Cells of every CSV file under ``path``, one row per data record and header field.

    Columns: file_path, line_no, column_index (1-based), column_name, value.
    Names stay exact and case-sensitive. A short record gives null for its
    missing fields, extra fields are dropped, and cells that are exactly a
    missing-value token are null. Header-only files give no rows.
    """
    return table_cells(*csv_tables(spark, path, text))
