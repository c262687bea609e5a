"""The sales report of the text export, kept current while lines and corrections land.

Each line counts once, in its newest version. A batch is compared with the versions
known before: a newer version adds its own amounts and takes back those of the one
it replaces; copies and older versions change nothing. Only the totals per region,
category, month and quarter are carried on from batch to batch, as exact decimals, so
neither batch sizes nor stops leave a trace in the result.

Every batch stores what it changed. Every ``FULL_EVERY`` batches the known versions are
merged into one table, from which later batches start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesframe.functions.dates import month_start
from salesframe.operators.prepare import prepare_text_export
from salesframe.operators.quality import keep_latest
from salesframe.operators.reports import REPORT_KEYS, finish_report, report_partials, zero_total
from salesframe.sources.paths import join_path
from salesframe.streaming.ingest import committed_attempts, limited, write_attempt

FULL_EVERY = 16
#: Amounts are added up to 12 decimal places; a single one beyond 26 digits counts as missing.
AMOUNT = "decimal(38, 12)"
MEASURES = ("sales", "profit", "quantity")
TOTALS = ("lines", "sales_n", *MEASURES)


def line_amounts(prepared: DataFrame) -> DataFrame:
    """What each line adds to the report: its groups and exact amounts."""
    month = month_start(F.col("order_date")).alias("month")
    return prepared.select(
        "line_id", "exported_at", *[month if k == "month" else F.col(k) for k in REPORT_KEYS],
        *[F.col(m).try_cast(AMOUNT).alias(m) for m in MEASURES],
    )


def _stored(spark: SparkSession, table_dir: str, name: str, before: int) -> dict[int, str]:
    """Folders of the completed attempts at the batches before number ``before``."""
    return {k: f for k, f in committed_attempts(spark, join_path(table_dir, name)).items() if k < before}


def known_versions(spark: SparkSession, table_dir: str, before: int) -> DataFrame | None:
    """All line versions that may be current before batch ``before``: the last merged table and later changes."""
    full, changes = _stored(spark, table_dir, "full", before), _stored(spark, table_dir, "changes", before)
    start = max(full, default=-1)
    folders = [full[start]] if full else []
    folders += [f for k, f in changes.items() if k > start]
    return spark.read.parquet(*folders) if folders else None


def changed_totals(changes: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """Sums per group: new versions add to them, replaced ones are taken back."""
    signed = changes.withColumn("sign", F.lit(1))
    if replaced is not None:
        signed = signed.unionByName(replaced.withColumn("sign", F.lit(-1)))
    sign = F.col("sign")
    return signed.groupBy(*REPORT_KEYS).agg(
        F.sum(sign).alias("lines"), F.sum(F.when(F.col("sales").isNotNull(), sign)).alias("sales_n"),
        *[F.sum(F.when(sign > 0, F.col(m)).otherwise(-F.col(m))).cast(AMOUNT).alias(m) for m in MEASURES],
    )


def apply_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Bring the stored report up to date with one batch of prepared lines.

    The report is written last. A batch whose report is stored is skipped, and one
    that was cut off starts again from what the batches before it left.
    """
    spark = batch.sparkSession
    if committed_attempts(spark, join_path(table_dir, "report"), batch_id):
        return
    incoming, known = keep_latest(line_amounts(batch)), known_versions(spark, table_dir, batch_id)
    if known is not None:
        ids = incoming.select("line_id", F.col("exported_at").alias("newer"))
        current = keep_latest(known.join(ids.select("line_id"), "line_id", "left_semi"))
        seen = current.select("line_id", F.col("exported_at").alias("older"))
        incoming = incoming.join(seen, "line_id", "left").where("older is null or exported_at > older").drop("older")
    write_attempt(incoming, join_path(table_dir, "changes"), batch_id)
    changes = spark.read.parquet(committed_attempts(spark, join_path(table_dir, "changes"), batch_id)[batch_id])
    replaced = None if known is None else keep_latest(known.join(changes.select("line_id"), "line_id", "left_semi"))
    totals, before = changed_totals(changes, replaced), _stored(spark, table_dir, "totals", batch_id)
    if before:
        totals = totals.unionByName(spark.read.parquet(before[max(before)]))
        totals = totals.groupBy(*REPORT_KEYS).agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in TOTALS])
    write_attempt(totals.where("lines > 0"), join_path(table_dir, "totals"), batch_id)
    if batch_id % FULL_EVERY == FULL_EVERY - 1:
        everything = changes if known is None else keep_latest(known.unionByName(changes))
        write_attempt(everything, join_path(table_dir, "full"), batch_id)
    totals = spark.read.parquet(committed_attempts(spark, join_path(table_dir, "totals"), batch_id)[batch_id])
    write_attempt(report_of(totals).coalesce(1), join_path(table_dir, "report"), batch_id)


def report_of(totals: DataFrame) -> DataFrame:
    """The sections of ``sales_report`` from stored totals, added up as decimals so that their order leaves no trace."""
    partials = totals.select(
        *REPORT_KEYS, F.col("sales_n").alias("_sales_n"), *[F.col(m).alias(f"_{m}_sum") for m in MEASURES]
    )
    return finish_report(report_partials(partials, merged=True).unionByName(zero_total(totals.sparkSession)))


def start_live_report(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, schema: StructType,
                      max_files_per_batch: int | None = None, available_now: bool = True,
                      interval: str | None = None, max_bytes_per_batch: int | None = None) -> StreamingQuery:
    """Keep the sales report of the export files in ``landing_dir`` current in ``table_dir``.

    Read it with ``read_latest(spark, table_dir + "/report")``. Late lines always count.
    """
    reader = limited(spark.readStream.schema(schema), max_files_per_batch, max_bytes_per_batch)
    writer = prepare_text_export(reader.parquet(landing_dir)).writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()
