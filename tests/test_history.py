"""Figures over time, worked out by hand; all rows are made up for the tests."""

from datetime import date, datetime

import pytest

from salesframe.operators import history
from salesframe.operators.channels import kpis_by_channel
from salesframe.operators.forecast import forecast_sales
from salesframe.operators.quality import keep_latest
from salesframe.plans import quality
from salesframe.sources.bucket_table import bucket_folders, merge_latest, read_merged

LINES = "line_id long, exported_at timestamp_ntz, ingested_at timestamp_ntz, order_date timestamp_ntz, sales double"


def day(month, d, hour=0):
    return datetime(2024, month, d, hour)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([
        (1, day(1, 5), day(1, 6), day(1, 4), 10.0),
        (1, day(1, 5), day(1, 6), day(1, 4), 10.0),     # copy
        (1, day(3, 1), day(3, 2), day(1, 4), 12.0),     # corrected in March
        (2, day(2, 1), day(2, 9, 1), day(2, 2), 5.0),   # 7 days and 1 hour late
        (3, day(2, 1), day(2, 9), day(2, 2), 7.0),      # exactly 7 days
        (4, day(2, 1), day(2, 9), None, 8.0),
        (3, day(1, 1), day(3, 9), day(1, 1), 99.0),     # an older version that lands later
    ], LINES)


def test_late_arrivals(lines):
    got = {r.arrival_month: tuple(r)[1:] for r in history.late_arrivals(lines).collect()}
    assert got == {
        date(2024, 1, 1): (1, 0, 0, 0.0, 0.0, None),
        date(2024, 2, 1): (3, 1, 1, 0.5, 5.0, 7 + 1 / 24),
    }


def test_sales_as_reported(lines):
    got = sorted(tuple(r) for r in history.sales_as_reported(lines).collect())
    jan, feb, mar = (date(2024, m, 1) for m in (1, 2, 3))
    assert got == [
        (jan, jan, 1, 10.0, None), (feb, jan, 1, 10.0, 10.0), (feb, feb, 2, 12.0, None),
        (mar, jan, 1, 12.0, 10.0), (mar, feb, 2, 12.0, 12.0),
    ]


def test_cohorts_leave_returns_out(spark):
    rows = spark.createDataFrame([
        (1, day(1, 1), "Ada", day(1, 1), 1.0, 10.0), (2, day(1, 1), "Bo", day(1, 9), 1.0, 5.0),
        (3, day(3, 1), "Ada", day(3, 1), 2.0, None), (4, day(2, 1), "Bo", day(2, 1), -1.0, -5.0),
        (5, day(2, 1), None, day(2, 1), 1.0, 3.0),
    ], "line_id long, exported_at timestamp_ntz, customer string, order_date timestamp_ntz, quantity double, sales double")
    got = sorted(tuple(r)[1:] for r in history.cohort_retention(rows).collect())
    assert got == [(0, 2, 1.0, 15.0), (2, 1, 0.5, 0.0)]


def test_channel_is_the_one_at_the_time_of_sale(spark):
    stores = spark.createDataFrame([
        (1, "s1", day(1, 1), "Online"), (2, "s1", day(2, 1), "Outlet"), (3, "s1", day(2, 1), "Kiosk"), (4, "s2", day(1, 1), None),
    ], "store_row_id long, store_code string, valid_from timestamp_ntz, channel string")
    sold = spark.createDataFrame([
        ("a_s1.csv", day(1, 31), 1.0), ("a_s1.csv", day(2, 1), 2.0), ("a_s1.csv", None, 4.0), ("a_s2.csv", day(1, 2), 8.0),
        ("s1.csv", day(1, 2), 16.0), ("a_s1.csv", datetime(2023, 1, 1), 32.0), ("a_s1.csv.txt", day(1, 2), 1.0),
    ], "export_file string, order_date timestamp_ntz, sales double").selectExpr(
        "*", "timestamp_ntz'2024-03-01' exported_at", "sales profit", "1D quantity"
    )
    got = {r.channel: (r.total_sales, r.share) for r in kpis_by_channel(sold, stores).collect()}
    assert got == {"Online": (1.0, 1 / 64), "Kiosk": (6.0, 6 / 64), None: (57.0, 57 / 64)}


def test_forecast_continues_a_straight_line(spark):
    rows = spark.createDataFrame(
        [("Toys", datetime(2023 + m // 12, m % 12 + 1, 1), 100.0 + 10 * m) for m in range(18)]
        + [("New", datetime(2024, 5, 1), 1.0), (None, datetime(2024, 3, 1), 5.0)],
        "category string, order_date timestamp_ntz, sales double",
    )
    got = {(r.category, r.month): r.forecast for r in forecast_sales(rows, months=2).collect()}
    assert got[("Toys", date(2024, 6, 1))] == pytest.approx(270)
    assert got[("Toys", date(2024, 7, 1))] == pytest.approx(280)
    assert {c for c, _ in got} == {"Toys", None}


def test_latest_versions_merge_in_any_order(spark, small_tables, workdir):
    export = spark.read.parquet(f"{small_tables}/txn_export.parquet")
    middle = export.selectExpr("percentile_approx(exported_at, 0.5)").first()[0]
    old, new = f"{workdir}/old", f"{workdir}/new"
    export.where(export.exported_at <= middle).write.parquet(f"{old}/txn_export.parquet")
    export.where(export.exported_at > middle).write.parquet(f"{new}/txn_export.parquet")
    expected = quality.latest_line_versions(spark, small_tables)
    for name, parts in {"in_order": (old, new, new), "late": (new, old)}.items():
        for part in parts:
            merged = quality.latest_line_versions(spark, part, f"{workdir}/{name}")
        assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()


def test_a_small_export_rewrites_only_its_buckets(spark, workdir):
    schema = "line_id long, exported_at timestamp_ntz, sales double"
    lines = spark.createDataFrame([(i, day(1, 1), float(i)) for i in range(200)], schema)
    merge_latest(lines, workdir)
    before = bucket_folders(spark, workdir)[0]
    merge_latest(spark.createDataFrame([(7, day(1, 2), 70.0), (7, day(1, 3), 71.0), (8, datetime(2020, 1, 1), 80.0)], schema), workdir)
    after = bucket_folders(spark, workdir)[0]
    assert len(before) > 8 and set(before) == set(after)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    got = {r.line_id: r.sales for r in read_merged(spark, workdir, lines.schema).collect()}
    assert got == {i: 71.0 if i == 7 else float(i) for i in range(200)}


def test_merging_nothing_gives_an_empty_table(spark, workdir):
    nothing = spark.createDataFrame([], "line_id long, exported_at timestamp_ntz")
    merge_latest(nothing, workdir)
    assert read_merged(spark, workdir, nothing.schema).isEmpty()
    merge_latest(spark.createDataFrame([(1, day(1, 1))], nothing.schema), workdir)
    assert read_merged(spark, workdir, nothing.schema).count() == 1


def test_keep_latest_sorts_whole_rows_once(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/txn_export.parquet")
    plan = keep_latest(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
