"""Bounded samples of labelled documents for training on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = 64


def held_out(doc_id: Column | None = None) -> Column:
    """One document in five is kept for testing: by the checksum of its id as text."""
    return F.crc32((F.col("doc_id") if doc_id is None else doc_id).cast("string")) % 5 == 0


def sample_ids(docs: DataFrame, by: str, size: int) -> DataFrame:
    """At most ``size`` doc_id per value of ``by``, in the order of a hash of the id; one row per id."""
    drawn = docs.where("doc_id is not null").select("doc_id", by).distinct()
    # a frequent value is first cut down in parts, so no task orders all of its ids
    for keys in ([by, F.pmod(F.hash("doc_id"), F.lit(_PARTS))], [by]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        drawn = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).drop("rank")
    return drawn


def with_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` for a bounded table of ids, found without moving the other rows."""
    return docs.join(F.broadcast(ids), "doc_id")
