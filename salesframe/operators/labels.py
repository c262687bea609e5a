"""Pooling spellings of one label that differ only in case, outer white space or Unicode form."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.sources.tables import broadcast_if_small

LABEL_DIMENSIONS = ("region", "category", "payment_mode")
# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"


def spelling_key(value: str | None) -> str | None:
    """What all spellings of a label have in common."""
    if value is None:
        return None
    return "".join(c.lower() for c in unicodedata.normalize("NFC", value).strip(WHITE_SPACE))


def label_spellings(df: DataFrame, dimensions=LABEL_DIMENSIONS) -> DataFrame:
    """(dimension, value, label, value_rows) for each distinct non-null value of each dimension.

    The label is the spelling with the most rows, ties to the smallest by code
    points. Rows are counted per value first, so only distinct values are compared.
    """
    values = df.select(*dimensions).unpivot(
        ids=[], values=list(dimensions), variableColumnName="dimension", valueColumnName="value"
    )
    counts = values.where("value is not null").groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("value_rows"))
    keyed = counts.withColumn("key", F.udf(lambda value: spelling_key(value), "string")("value"))
    best = F.min(F.struct(-F.col("value_rows"), "value"))["value"].alias("label")
    return keyed.join(keyed.groupBy("dimension", "key").agg(best), ["dimension", "key"]).select(
        "dimension", "value", "label", "value_rows"
    )


def use_labels(df: DataFrame, spellings: DataFrame, dimensions=LABEL_DIMENSIONS) -> DataFrame:
    """``df`` with every value of ``dimensions`` replaced by its label; nulls stay."""
    changed = spellings.where("value <> label")
    out = df
    for name in dimensions:
        new = changed.where(F.col("dimension") == name).select(F.col("value").alias(name), F.col("label").alias("_label"))
        out = out.join(broadcast_if_small(new), name, "left").withColumn(name, F.coalesce("_label", name)).drop("_label")
    return out.select(*df.columns)
