"""A stored table that holds the newest version of each key, in hash buckets.

Each merge writes new files for the buckets that its rows fall into, then a new
list of the folder that holds each bucket. A merge that is cut off leaves no
list, so readers and the next merge go on from the one before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesframe.operators.quality import keep_latest
from salesframe.sources.paths import join_path
from salesframe.streaming.ingest import committed_attempts, write_attempt

#: A new table has at least so many buckets, and one for each split of its first load beyond that.
MIN_BUCKETS = 16

_LIST_SCHEMA = "bucket long, folder string, buckets long"


def bucket_folders(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], int | None, int]:
    """The folder of each bucket that has rows, the number of buckets, and the number of merges so far."""
    lists = committed_attempts(spark, join_path(table_dir, "versions"))
    if not lists:
        return {}, None, 0
    rows = spark.read.schema(_LIST_SCHEMA).parquet(lists[max(lists)]).collect()  # one short row per bucket
    return {r.bucket: r.folder for r in rows}, rows[0].buckets if rows else None, max(lists) + 1


def merge_latest(incoming: DataFrame, table_dir: str, key: str = "line_id", version: str = "exported_at") -> None:
    """Merge ``incoming`` into the table in ``table_dir``; of each ``key`` the greatest ``version`` stays.

    Only buckets that receive rows are read and written. Merging the same rows
    again, or in another order, gives the same table. Rows need a key.
    """
    spark = incoming.sparkSession
    folders, buckets, merges = bucket_folders(spark, table_dir)
    buckets = buckets or max(MIN_BUCKETS, incoming.rdd.getNumPartitions())
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    held = [folders[b] for b in touched if b in folders]
    rows = incoming.unionByName(spark.read.schema(incoming.schema).parquet(*held)) if held else incoming
    data = join_path(table_dir, "data", uuid.uuid4().hex)
    latest = keep_latest(rows.withColumn("_bucket", bucket), key, version, bucket="_bucket")
    latest.write.mode("errorifexists").partitionBy("_bucket").parquet(data)
    folders |= {b: join_path(data, f"_bucket={b}") for b in touched}
    listed = spark.createDataFrame([(b, folder, buckets) for b, folder in folders.items()], _LIST_SCHEMA)
    write_attempt(listed.coalesce(1), join_path(table_dir, "versions"), merges)


def read_merged(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table as the last complete merge left it."""
    folders = bucket_folders(spark, table_dir)[0]
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)
