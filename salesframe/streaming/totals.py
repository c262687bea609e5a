"""Running KPIs and monthly totals of the point-of-sale feed as streams.

Redelivered receipt lines are dropped across batches with streaming
deduplication on ``receipt_line_id`` (state kept in the checkpoint; a
watermark may bound it when redeliveries are known to arrive within a delay).
Late lines are never dropped: the aggregates have no watermark and are
emitted in complete mode, whose result is small (one row, or one row per
month); each batch stores it as a new snapshot folder ``batch=<id>`` and
``read_latest`` returns the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesframe.functions.dates import month_start
from salesframe.functions.kpis import kpi_partials, kpi_values
from salesframe.operators.prepare import prepare_feed_export
from salesframe.streaming.ingest import committed_attempts, limited, write_attempt


def distinct_feed_lines(spark: SparkSession, landing_dir: str, schema: StructType,
                        max_files_per_batch: int | None = None, dedup_delay: str | None = None,
                        max_bytes_per_batch: int | None = None) -> DataFrame:
    """Prepared feed lines as a stream, each ``receipt_line_id`` once."""
    reader = limited(spark.readStream.schema(schema), max_files_per_batch, max_bytes_per_batch)
    lines = prepare_feed_export(reader.parquet(landing_dir))
    if dedup_delay:
        return lines.withWatermark("received_at", dedup_delay).dropDuplicatesWithinWatermark(["receipt_line_id"])
    return lines.dropDuplicates(["receipt_line_id"])


def _snapshot_to(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if not committed_attempts(batch.sparkSession, table_dir, batch_id):
            write_attempt(batch, table_dir, batch_id)

    return write


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest snapshot written by a running-total stream."""
    snapshots = committed_attempts(spark, table_dir)
    return spark.read.parquet(snapshots[max(snapshots)])


def _start(result: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_to(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def start_feed_kpis(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    schema: StructType, max_files_per_batch: int | None = None,
                    dedup_delay: str | None = None, available_now: bool = True,
                    interval: str | None = None, max_bytes_per_batch: int | None = None) -> StreamingQuery:
    """Keep the four headline KPIs of the distinct feed lines current in ``table_dir``."""
    lines = distinct_feed_lines(spark, landing_dir, schema, max_files_per_batch, dedup_delay, max_bytes_per_batch)
    kpis = lines.agg(*kpi_partials()).select(*kpi_values())
    return _start(kpis, table_dir, checkpoint_dir, available_now, interval)


def start_monthly_feed_sales(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                             schema: StructType, max_files_per_batch: int | None = None,
                             dedup_delay: str | None = None, available_now: bool = True,
                             interval: str | None = None, max_bytes_per_batch: int | None = None) -> StreamingQuery:
    """Keep monthly sales and profit of the distinct feed lines current in ``table_dir``.

    Undated lines are left out; a late line updates its month.
    """
    lines = distinct_feed_lines(spark, landing_dir, schema, max_files_per_batch, dedup_delay, max_bytes_per_batch)
    monthly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p"))
        .select("month", F.coalesce(F.col("_s"), F.lit(0.0)).alias("sales"),
                F.coalesce(F.col("_p"), F.lit(0.0)).alias("profit"))
    )
    return _start(monthly, table_dir, checkpoint_dir, available_now, interval)
