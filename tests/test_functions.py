import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesframe.functions.cells import MISSING_TOKENS, plain_number, whole_number
from salesframe.functions.dates import month_number, parse_order_date
from salesframe.functions.labels import count_label, money_label


def values(spark, data, expr, schema="v string"):
    df = spark.createDataFrame([(x,) for x in data], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_numbers(spark):
    got = values(spark, [" 12 ", "1e3", "-2", "3.0", "1,200", "$5", "1d", "NaN", "Infinity", "x", "", None, "1e1"],
                 plain_number)
    assert got == [12.0, 1000.0, -2.0, 3.0, None, None, None, None, None, None, None, None, 10.0]


def test_whole_numbers(spark):
    assert values(spark, ["2024", "2024.0", "2024.5", " 2025 ", "abc", None], whole_number) == [
        2024, 2024, None, 2025, None, None]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("2024-01-05 9:05", dt.datetime(2024, 1, 5, 9, 5)),
    ("2024-01-05T10:11:12+05:30", dt.datetime(2024, 1, 5, 10, 11, 12)),
    ("2024-01-05 10:11:12.250", dt.datetime(2024, 1, 5, 10, 11, 12, 250000)),
    ("  2024-12-04  ", dt.datetime(2024, 12, 4)),
    ("1/10/2022", dt.datetime(2022, 1, 10)),
    ("1/2/2024", dt.datetime(2024, 1, 2)),
    ("1/10/2024 17:43", dt.datetime(2024, 1, 10, 17, 43)),
    ("1/5/2024 8:20:33", dt.datetime(2024, 1, 5, 8, 20, 33)),
    ("1/5/24", dt.datetime(2024, 1, 5)),
    ("2021/4/20", dt.datetime(2021, 4, 20)),
    ("20210509", dt.datetime(2021, 5, 9)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2024-02-30", None),
    ("2023-13-01", None),
    ("0000-00-00", None),
    ("13/45/2023", None),
    ("05-Jan-2024", None),
    ("31.12.2023", None),
    ("2024", None),
    ("2024-1-5", None),
    ("TBD", None),
    ("NaT", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_order_date_layouts(spark, text, expected):
    assert values(spark, [text], parse_order_date) == [expected]


def test_month_numbers(spark):
    got = values(spark, ["January", " Feb ", "\tMar\t", "May", "march", "3", "Mrach", "", "  ", None, "Sept", "DEC"],
                 month_number)
    assert got == [1, 2, 3, 5, 13, 13, 13, 0, 0, 13, 13, 13]


def test_missing_tokens_are_the_documented_nineteen():
    assert len(MISSING_TOKENS) == 19 and len(set(MISSING_TOKENS)) == 19
    assert {"", "NA", "N/A", "nan", "-1.#QNAN", "#N/A N/A"} <= set(MISSING_TOKENS)


LABELS = [
    (None, "—", "—"),
    (0.0, "$0", "0"),
    (2.5, "$2", "2"),
    (-0.4, "$-0", "-0"),
    (999.5, "$1,000", "1,000"),
    (1000.0, "$1.00K", "1.00K"),
    (1125.0, "$1.12K", "1.12K"),
    (-1500.0, "$-1.50K", "-1.50K"),
    (999999.0, "$1,000.00K", "1,000.00K"),
    (1000000.0, "$1.00M", "1.00M"),
    (2500000000.0, "$2.50B", "2,500.00M"),
]


def test_kpi_labels(spark):
    data = [v for v, _, _ in LABELS]
    assert values(spark, data, money_label, "v double") == [m for _, m, _ in LABELS]
    assert values(spark, data, count_label, "v double") == [c for _, _, c in LABELS]
