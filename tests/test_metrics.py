import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import prepared_dirty
from salesframe.operators import metrics, reports
from salesframe.operators.filters import Selection, filter_sales


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpis(spark):
    k = metrics.kpi_summary(prepared_dirty(spark)).first()
    assert (k.total_sales, k.total_profit, k.total_quantity) == (215, 38, 14)
    assert k.avg_sales == pytest.approx(215 / 6)


def test_kpis_of_an_empty_selection(spark):
    k = metrics.kpi_summary(filter_sales(prepared_dirty(spark), Selection(region="Nowhere"))).first()
    assert (k.total_sales, k.total_profit, k.avg_sales, k.total_quantity) == (0, 0, None, 0)


def test_sales_by_region_largest_first_with_null_group(spark):
    assert rows(metrics.sales_by_region(prepared_dirty(spark))) == [
        ("East", 120), ("West", 90), (None, 30), ("North", 0), ("All", -25)]


def test_sales_by_category(spark):
    assert rows(metrics.sales_by_category(prepared_dirty(spark))) == [("Books", 125), ("Toys", 90)]


def test_monthly_series(spark):
    df = prepared_dirty(spark)
    months = [dt.date(2023, 2, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    assert rows(metrics.monthly_profit(df)) == list(zip(months, [0, 3, 20, -5]))
    assert rows(metrics.monthly_sales(df)) == list(zip(months, [30, 70, 100, -25]))


def test_quarters_ascending_null_last(spark):
    assert rows(metrics.sales_by_quarter(prepared_dirty(spark))) == [("Qtr 1", 200), ("Qtr 2", -25), (None, 40)]


def test_hierarchy(spark):
    tree = metrics.category_hierarchy(prepared_dirty(spark))
    assert tree.where("level = 1").count() == 2 and tree.where("level = 2").count() == 7
    leaf = tree.where("level = 2 AND category = 'Toys' AND region IS NULL").first()
    assert leaf.sales == 30 and leaf.share == pytest.approx(30 / 90)
    assert tree.where("level = 1 AND category = 'Toys'").first().sales == 90
    sums = {r.category: r.s for r in tree.where("level = 2").groupBy("category").agg(F.sum("sales").alias("s")).collect()}
    assert sums == {r.category: r.sales for r in tree.where("level = 1").collect()}


def test_hierarchy_without_region_is_category_share(spark):
    tree = metrics.category_hierarchy(prepared_dirty(spark).drop("region"))
    assert {r.category: r.share for r in tree.collect()} == pytest.approx({"Books": 125 / 215, "Toys": 90 / 215})
    with pytest.raises(ValueError, match="region"):
        metrics.sales_by_region(prepared_dirty(spark).drop("region"))


def test_region_shares_add_up(spark):
    shares = metrics.region_share(prepared_dirty(spark))
    assert sum(r.share for r in shares.collect()) == pytest.approx(1.0)


def test_share_is_null_when_parent_is_zero(spark):
    zero = prepared_dirty(spark).where(F.col("id") == "6")
    assert metrics.region_share(zero).first().share is None


def test_breakdowns_add_up_to_total(spark):
    df = prepared_dirty(spark)
    total = metrics.kpi_summary(df).first().total_sales
    for fn in (metrics.sales_by_region, metrics.sales_by_category, metrics.sales_by_quarter):
        assert sum(r.sales for r in fn(df).collect()) == pytest.approx(total)
    undated = df.where(F.col("order_date").isNull()).agg(F.sum("sales")).first()[0] or 0
    assert sum(r.sales for r in metrics.monthly_sales(df).collect()) + undated == pytest.approx(total)


def test_report_sections(spark):
    report = reports.sales_report(prepared_dirty(spark))
    counts = {r.section: r["count"] for r in report.groupBy("section").count().collect()}
    assert counts == {"total": 1, "region": 5, "category": 2, "month": 4, "quarter": 3, "category_region": 7}
    assert report.count() == 22


def test_report_agrees_with_single_panels(spark):
    df = prepared_dirty(spark)
    report = reports.sales_report(df)
    by_region = {r.region: r.total_sales for r in report.where("section = 'region'").collect()}
    assert by_region == {r.region: r.sales for r in metrics.sales_by_region(df).collect()}
    total = report.where("section = 'total'").first()
    k = metrics.kpi_summary(df).first()
    assert (total.total_sales, total.total_profit, total.total_quantity) == (k.total_sales, k.total_profit, k.total_quantity)


def test_report_of_empty_selection_is_the_total_row(spark):
    report = reports.sales_report(filter_sales(prepared_dirty(spark), Selection(region="Nowhere")))
    assert rows(report.select("section", "total_sales", "total_profit", "avg_sales", "total_quantity")) == [
        ("total", 0, 0, None, 0)]


def test_kpi_cards(spark):
    cards = {r.metric: r.label for r in reports.kpi_cards(prepared_dirty(spark)).collect()}
    assert cards == {"total_sales": "$215", "total_profit": "$38", "avg_sales": "$36", "total_quantity": "14"}


def test_repartitioning_changes_nothing(spark):
    df = prepared_dirty(spark)
    a = sorted(rows(metrics.sales_by_category_region(df)), key=str)
    b = sorted(rows(metrics.sales_by_category_region(df.repartition(5))), key=str)
    assert a == b


def test_report_without_quantities_has_none(spark):
    rows = spark.createDataFrame([("East", 5.0, 2.0)], "region string, sales double, profit double")
    rows = rows.selectExpr("*", "'Toys' AS category", "'Qtr 1' AS quarter", "timestamp '2024-01-05' AS order_date")
    assert {r.total_quantity for r in reports.sales_report(rows).collect()} == {None}
