"""Continuous ingest of sales exports into prepared tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from salesframe.operators.ingest import prepare_csv_rows
from salesframe.operators.prepare import prepare_text_export
from salesframe.sources.csv_files import csv_tables
from salesframe.sources.paths import join_path


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def limited(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """``reader`` with batches of at most so many files, or of about so many bytes.

    A batch has costs of its own. Where many small files land, bytes keep the number
    of batches in line with the amount of data.
    """
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def start_text_export_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                             schema: StructType, max_files_per_batch: int | None = None,
                             available_now: bool = True, interval: str | None = None,
                             max_bytes_per_batch: int | None = None) -> StreamingQuery:
    """Prepare text-export Parquet files as they land and append them to ``table_dir``.

    Every source row is appended once, repeats as repeats; late rows (old
    order dates) are kept, since no watermark drops anything. The file sink's
    log plus the checkpoint make restarts exactly-once.
    """
    reader = limited(spark.readStream.schema(schema), max_files_per_batch, max_bytes_per_batch)
    prepared = prepare_text_export(reader.parquet(landing_dir))
    writer = (
        prepared.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def start_csv_file_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_batch: int | None = None, available_now: bool = True,
                          interval: str | None = None, max_bytes_per_batch: int | None = None) -> StreamingQuery:
    """Conform and prepare each new CSV file in ``landing_dir`` once and append it.

    The file source hands every file to exactly one micro-batch and records
    it in the checkpoint. Each batch is parsed with the per-file-header CSV
    reader and stored with ``write_attempt``, so a batch that is replayed after
    a stop is neither lost nor stored twice.
    """
    reader = limited(spark.readStream.option("lineSep", "\n"), max_files_per_batch, max_bytes_per_batch)
    lines = reader.text(landing_dir).select("value", "_metadata")

    def process(batch: DataFrame, batch_id: int) -> None:
        if committed_attempts(batch.sparkSession, table_dir, batch_id):
            return  # replay of a batch that is already stored
        headers, rows = csv_tables(batch.sparkSession, landing_dir, text=batch)
        write_attempt(prepare_csv_rows(headers, rows), table_dir, batch_id)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def write_attempt(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one attempt at a micro-batch in a folder of its own.

    An attempt that a stop cuts off has no success marker. Readers pass it over,
    and the replayed batch is written to another folder.
    """
    batch.write.mode("errorifexists").parquet(join_path(table_dir, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}"))


def committed_attempts(spark: SparkSession, table_dir: str, batch_id: int | str = "*") -> dict[int, str]:
    """The folder of the completed attempt at each stored batch, or at ``batch_id``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(join_path(table_dir, f"batch={batch_id}", "attempt=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(str(f.getPath().getParent()) for f in found)
    return {int(re.search(r"/batch=(\d+)/attempt=[^/]*$", f)[1]): f for f in folders}


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table written by ``start_csv_file_ingest``: the completed attempt of every batch."""
    return spark.read.parquet(*committed_attempts(spark, table_dir).values())
