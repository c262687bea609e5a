"""Findings on a few rows made up for the test."""

from datetime import datetime

import pytest

from salesframe.operators.insights import sales_insights


@pytest.mark.parametrize("month,found", [(2, [(30.0, 10.0)]), (3, [])])
def test_latest_month_is_compared_with_the_calendar_month_before(spark, month, found):
    rows = spark.createDataFrame(
        [("East", "Toys", "Cash", datetime(2024, 1, 5), 10.0, 1.0, 1.0), ("East", "Toys", "Cash", datetime(2024, month, 5), 30.0, 1.0, 1.0)],
        "region string, category string, payment_mode string, order_date timestamp_ntz, sales double, profit double, quantity double",
    )
    got = sales_insights(rows).where("kind = 'latest_month_change'").collect()
    assert [(r.value, r.baseline) for r in got] == found
