"""Exact deduplication by a 128-bit content hash, with the texts themselves compared.

Texts are grouped by hash and bytes, which merges copies inside each task before
anything is shuffled, so a text with a billion copies is no hot key. If two texts
ever share a hash, their rows are told apart by the text as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.sources.tables import new_output_dir, write_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def content_groups(docs: DataFrame, keep: str = "smallest", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which row of each group of equal texts stays.

    ``keep`` is ``smallest`` or ``largest``: the doc_id that stays. Returns one
    row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and
    text_sha256 of the normalised text. Null and empty texts are equal. A row
    without doc_id is kept only if no row of its group has one; rows that repeat
    a text and its doc_id are one document and share the decision.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content")).withColumn("hash", content_hash(F.col("content")))
    classes = write_table(
        texts.groupBy("hash", "content")
        .agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("content", 256).alias("sha"), "keep_id", "group_size"),
        new_output_dir(docs.sparkSession, "exact_dedup"),
    )
    clashes = classes.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash")
    rows = texts.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    if clashes.isEmpty():
        found = rows.join(classes.drop("sha"), "hash")
    else:
        found = rows.join(classes.withColumnRenamed("sha", "text_sha256"), ["hash", "text_sha256"])
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that ``content_groups`` keeps, all columns, each text once.

    Of rows that repeat a kept doc_id with the same text, one stays.
    """
    # the rows are held as one value, so that no name of theirs can clash
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.sha2(normalised(F.col("text")), 256).alias("sha"))
    groups = content_groups(docs, keep).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("times"))
    groups = write_table(groups, new_output_dir(docs.sparkSession, "exact_dedup_kept")).toDF("kept_id", "kept_sha", "times")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha"))
    kept = rows.join(groups.where("times = 1"), same, "left_semi")
    repeated = groups.where("times > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "sha"]))
    return kept.select("row.*")
