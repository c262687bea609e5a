"""Physical plans: pushdown, pruning, no Python in the hot path, one scan per report."""

import re

from salesframe.operators.filters import Selection
from salesframe.operators.prepare import prepare_text_export
from salesframe.operators.reports import sales_report
from salesframe.plans import panels
from salesframe.plans.text_export import prepared_text


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_workers_in_any_panel(spark, small_tables):
    for job in (panels.sales_report, panels.category_hierarchy, panels.kpi_cards, panels.region_share):
        p = plan(job(spark, small_tables))
        assert "PythonUDF" not in p and "EvalPython" not in p and "PythonRunner" not in p


def test_picks_reach_the_parquet_scan(spark, small_tables):
    p = plan(prepared_text(spark, small_tables, Selection(region="West", payment_mode="Card")))
    pushed = p[p.index("PushedFilters"):].split("]")[0]
    assert "EqualTo(region,West)" in pushed and "EqualTo(payment_mode,Card)" in pushed


def test_scan_reads_only_needed_columns(spark, small_tables):
    p = plan(panels.sales_by_category(spark, small_tables))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "category" in schema and "notes" not in schema and "customer" not in schema


def test_sales_report_scans_once(spark, small_tables):
    p = plan(sales_report(prepared_text(spark, small_tables, Selection(region="East"))))
    assert p.count("FileScan parquet") == 1
    assert "Expand" in p


def test_text_preparation_compiles_to_methods_that_the_jvm_optimises(spark, capsys):
    """HotSpot only interprets methods of more than 8000 bytes, which made each row cost twice the time."""
    schema = ("line_id long, export_file string, exported_at timestamp_ntz, ingested_at timestamp_ntz, order_date string, "
              "year string, quarter string, region string, category string, payment_mode string, customer string, "
              "notes string, quantity string, unit_price string, cost_price string")
    prepare_text_export(spark.createDataFrame([(1, *[None] * 14)], schema)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
