"""The dashboard page as one batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators.filters import filter_options
from salesframe.operators.prepare import prepare_text_export
from salesframe.operators.reports import sales_report
from salesframe.plans.panels import report_sql
from salesframe.plans.sql_common import with_prepared_text
from salesframe.plans.text_export import TEXT_EXPORT, require_rows
from salesframe.sources.paths import join_path
from salesframe.sources.tables import new_output_dir, read_table, spread_small_input, write_table


def dashboard_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw export -> stored prepared table -> filter lists (side table) and the
    unfiltered sales report (returned, also stored).

    Fails with ``ValueError`` when the export has no rows. The prepared table
    is written once and both outputs read it, so the text cleaning runs once.
    """
    out = output_dir or new_output_dir(spark, "dashboard")
    src = require_rows(read_table(spark, tables_dir, TEXT_EXPORT), TEXT_EXPORT)
    prepared = write_table(prepare_text_export(spread_small_input(src)), join_path(out, "prepared"))
    write_table(filter_options(prepared), join_path(out, "filter_options"))
    return write_table(sales_report(prepared), join_path(out, "report"))


DASHBOARD_REPORT_SQL = with_prepared_text(report_sql("prepared"))
