"""Automatic sales findings over the prepared text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import insights
from salesframe.plans.text_export import prepared_text


def sales_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders, latest-month change, outlier months, loss-making pairs, margins
    and return rates of the whole export, as short sentences."""
    return insights.sales_insights(prepared_text(spark, tables_dir))
