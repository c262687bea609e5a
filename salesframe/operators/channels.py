"""Sales by channel, looked up in a store register that changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.kpis import kpi_partials, kpi_values, merge_partials

# The store code in an export's file name: what stands between the last '_' and the final '.csv'.
STORE_CODE_IN_FILE = r"_([^_]*)\.csv\z"


def store_code(export_file: Column) -> Column:
    """The store code of an export file, null when its name has none."""
    return F.when(export_file.rlike(STORE_CODE_IN_FILE), F.regexp_extract(export_file, STORE_CODE_IN_FILE, 1))


def register_spans(stores: DataFrame) -> DataFrame:
    """Each register entry with the time at which the store's next one replaces it."""
    entries = stores.groupBy("store_code", F.col("valid_from").cast("timestamp_ntz").alias("valid_from")).agg(
        F.max(F.struct("store_row_id", "channel"))["channel"].alias("channel")
    )
    return entries.withColumn("valid_until", F.lead("valid_from").over(Window.partitionBy("store_code").orderBy("valid_from")))


def kpis_by_channel(df: DataFrame, stores: DataFrame) -> DataFrame:
    """The four KPIs and the share of all sales per channel.

    A line belongs to the channel that its store had when the line was sold
    (when it was exported, if undated); lines without a store entry or channel
    form the null channel. Lines are summed per store and time before the
    lookup, so a busy store does not burden the join.
    """
    per_store = df.groupBy(
        store_code(F.col("export_file")).alias("store_code"), F.coalesce("order_date", "exported_at").alias("sold_at")
    ).agg(*kpi_partials())
    spans = register_spans(stores)
    in_force = (
        (per_store["store_code"] == spans["store_code"]) & (F.col("valid_from") <= F.col("sold_at"))
        & (F.col("valid_until").isNull() | (F.col("sold_at") < F.col("valid_until")))
    )
    kpis = per_store.join(spans, in_force, "left").groupBy("channel").agg(*merge_partials()).select("channel", *kpi_values())
    return kpis.withColumn("share", F.try_divide("total_sales", F.sum("total_sales").over(Window.partitionBy())))
