import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import by_id, dirty_raw, parts_raw, prepared_dirty, prepared_parts
from salesframe.operators.conform import bind_roles, conform_columns
from salesframe.operators.metrics import kpi_summary, monthly_sales, sales_by_quarter
from salesframe.operators.prepare import prepare_sales
from salesframe.plans.text_export import require_rows


def test_dirty_export_measures(spark):
    df = prepared_dirty(spark)
    assert by_id(df, "sales") == [20, 50, 100, 30, 40, None, -25]
    assert by_id(df, "profit") == [8, -5, 20, None, 20, None, -5]
    assert by_id(df, "month_label") == ["2024-01", "2024-01", "2024-03", "2023-02", "Unknown", "2024-04", "2024-04"]
    assert df.count() == 7


def test_missing_tokens_become_null(spark):
    df = prepared_dirty(spark)
    assert by_id(df, "payment_mode")[4] is None  # 'N/A'
    assert by_id(df, "region")[3] is None  # empty cell
    assert by_id(df, "customer")[5] == "Nan"  # not a token: kept


def test_dates_from_parts_and_month_numbers(spark):
    df = prepared_parts(spark)
    assert by_id(df, "month_num") == [1, 2, 2, 13, 13, 13]
    assert by_id(df, "order_date") == [dt.datetime(2024, 1, 15), dt.datetime(2024, 2, 29), None, None, None, None]


def test_supplied_sales_and_derived_profit(spark):
    df = prepared_parts(spark)
    first = df.where("id = 1").first()
    assert (first["sales"], first["line_sales"], first["profit"]) == (18, 20, 8)
    k = kpi_summary(df).first()
    assert (k.total_sales, k.total_profit, k.avg_sales, k.total_quantity) == (108, 32, 18, 7)


def one_row(spark, columns, values, types=None):
    types = types or ["string"] * len(columns)
    schema = ", ".join(f"`{c}` {t}" for c, t in zip(columns, types))
    return prepare_sales(spark.createDataFrame([tuple(values)], schema), null_tokens=True)


def test_sales_alias_priority_and_pass_through(spark):
    df = one_row(spark, ["Revenue", "Sales"], ["9", "7"])
    assert df.first()["sales"] == 7 and "Revenue" in df.columns


def test_profit_starts_from_line_sales_not_supplied_sales(spark):
    df = one_row(spark, ["Revenue", "Qty", "Cost"], ["30", "2", "5"])
    assert df.first()["profit"] is None
    assert kpi_summary(df).first().total_profit == 0


def test_supplied_sales_column_is_line_sales(spark):
    assert one_row(spark, ["Sales_Column", "Qty", "Cost"], ["30", "2", "5"]).first()["profit"] == 20


def test_supplied_null_sales_is_not_filled(spark):
    assert one_row(spark, ["Sales", "Qty", "Price"], [None, "2", "5"]).first()["sales"] is None


def test_case_collision_keeps_both_profit_columns(spark):
    row = one_row(spark, ["Profit", "profit"], ["1", "2"]).first()
    assert row["profit"] == 2 and row["src_Profit"] == "1"


def test_failed_date_does_not_fall_back_to_parts(spark):
    df = one_row(spark, ["Date", "Year", "Month", "Day"], ["junk", "2024", "January", "5"])
    assert df.first()["order_date"] is None


def test_null_year_part_gives_null_date(spark):
    df = one_row(spark, ["Year", "Month", "Day"], [None, "January", "5"])
    assert df.first()["order_date"] is None


def test_us_and_iso_dates_agree(spark):
    raw = spark.createDataFrame([("1/2/2024",), ("2024-01-02",)], "Date string")
    dates = {r[0] for r in prepare_sales(raw, null_tokens=True).select("order_date").collect()}
    assert dates == {dt.datetime(2024, 1, 2)}


def test_no_date_at_all(spark):
    df = one_row(spark, ["Region", "Qty", "Price"], ["East", "1", "2"])
    assert df.first()["month_label"] == "Unknown"
    assert monthly_sales(df).count() == 0


def test_quarter_breakdown_needs_its_column(spark):
    df = one_row(spark, ["Date", "Qty", "Price"], ["2024-01-02", "1", "2"])
    with pytest.raises(ValueError, match="quarter"):
        sales_by_quarter(df)


def test_quantity_absent_or_all_null(spark):
    absent = one_row(spark, ["Sales"], ["5"])
    assert kpi_summary(absent).first().total_quantity is None
    all_null = one_row(spark, ["Sales", "Qty"], ["5", None])
    assert kpi_summary(all_null).first().total_quantity == 0


def test_empty_source_stops_the_run(spark):
    empty = dirty_raw(spark).limit(0)
    with pytest.raises(ValueError):
        require_rows(empty)


def test_empty_filter_result_is_not_an_error(spark):
    rows = prepared_dirty(spark).where(F.col("region") == "Nowhere")
    assert kpi_summary(rows).first().total_sales == 0


def test_conform_binds_first_alias_and_keeps_values(spark):
    assert bind_roles(["Qty", "Quantity", "Customer Name", "Buyer"]) == {"quantity": "Quantity", "customer": "Customer Name"}
    raw = parts_raw(spark)
    conformed = conform_columns(raw)
    assert conformed.count() == raw.count()
    assert "quantity" in conformed.columns and "sales" in conformed.columns


def test_preparation_adds_no_shuffle(spark):
    plan = prepared_dirty(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_source_prefilter_equals_filter_on_clean_values(spark, small_tables):
    from collections import Counter

    from salesframe.operators.filters import Selection, filter_sales
    from salesframe.plans.text_export import prepared_text

    for sel in (Selection(region="East"), Selection(region="NA"), Selection(region="All", category="Toys"),
                Selection(payment_mode="Card", year=2024), Selection(region="East ")):
        pushed = Counter(tuple(r) for r in prepared_text(spark, small_tables, sel).select("line_id", "exported_at").collect())
        plain = Counter(tuple(r) for r in filter_sales(prepared_text(spark, small_tables), sel)
                        .select("line_id", "exported_at").collect())
        assert pushed == plain
