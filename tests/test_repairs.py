"""Dates in further layouts and pooled labels, on values worked out by hand."""

import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesframe.functions.date_layouts import compile_layout, parse_layouts
from salesframe.operators.labels import label_spellings, use_labels
from salesframe.plans import repairs
from test_streaming import TEXT_SCHEMA


def parsed(spark, texts, *layouts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.d for r in df.select("i", parse_layouts(F.col("t"), layouts).alias("d")).orderBy("i").collect()]


def test_layouts_read_whole_existing_dates_only(spark):
    day = datetime(2024, 1, 5)
    texts = ["05.01.2024", "　 05.01.2024\t", "5.1.2024", "05.01.2024 x", "31.02.2024", "05x01x2024", "05-JAN-2024", "05-Jän-2024", "", None]
    assert parsed(spark, texts, *repairs.FURTHER_LAYOUTS) == [day, day, None, None, None, None, day, None, None, None]
    assert parsed(spark, ["Jan"]) == [None]
    assert parsed(spark, ["on 5 january 24 7:08:09"], "'on' d MMMM yy H:mm:ss") == [datetime(2024, 1, 5, 7, 8, 9)]


@pytest.mark.parametrize("layout", ["dd.MM", "dd.MM.yyyy dd", "dd.MM.yyyyy", "QQ dd.MM.yyyy", ""])
def test_layouts_that_make_no_sense(layout):
    with pytest.raises(ValueError):
        compile_layout(layout)


def export(spark, folder, rows):
    """Rows (line_id, order_date, region) of a text export, made up for the test."""
    full = [(i, "f.csv", datetime(2024, 6, 1), None, date, None, None, region, "Toys", None, None, "1", "2", "1", None) for i, date, region in rows]
    spark.createDataFrame(full, TEXT_SCHEMA).write.parquet(f"{folder}/txn_export.parquet")


def test_repairs_go_into_the_prepared_table_and_add_up(spark, workdir):
    export(spark, workdir, [(1, "2024-03-01", "East"), (2, "31.12.2023", "East"), (2, "31.12.2023", "East"), (3, "05-jan-2024", None), (4, "TBD", None), (5, "NA", None)])
    table = f"{workdir}/table"
    first = repairs.recover_quarantined_dates(spark, workdir, ("dd.MM.yyyy",), table).collect()
    assert sorted((r.line_id, r.month_label) for r in first) == [(2, "2023-12"), (2, "2023-12"), (3, "Unknown"), (4, "Unknown")]
    repairs.reread_dates(spark, table, ("dd-MMM-yyyy", "yyyy.MM.dd"))
    rows = repairs.read_repaired(spark, table).collect()
    assert sorted((r.line_id, r.order_date_raw, r.month_label) for r in rows) == [
        (1, "2024-03-01", "2024-03"), (2, "31.12.2023", "2023-12"), (2, "31.12.2023", "2023-12"), (3, "05-jan-2024", "2024-01"), (4, "TBD", "Unknown"), (5, None, "Unknown"),
    ]
    assert all(r.order_date is None for r in repairs.recover_quarantined_dates(spark, workdir, ()).collect())


def test_spellings_are_pooled_once(spark, workdir):
    cafe = "Café & Bakery"
    split = unicodedata.normalize("NFD", cafe)
    regions = ["East"] * 3 + ["East ", "east", "\xa0EAST", cafe, split, "Cafe & Bakery", "Ea st", None, " west", "West", "ΟΔΟΣ", "οδοσ"]
    export(spark, workdir, [(i, None, r) for i, r in enumerate(regions)])
    found = repairs.merge_label_spellings(spark, workdir, f"{workdir}/out")
    labels = {r.value: (r.label, r.value_rows) for r in found.where("dimension = 'region'").collect()}
    assert labels == {
        "East": ("East", 3), "East ": ("East", 1), "east": ("East", 1), "\xa0EAST": ("East", 1), cafe: (split, 1), split: (split, 1),
        "Cafe & Bakery": ("Cafe & Bakery", 1), "Ea st": ("Ea st", 1), " west": (" west", 1), "West": (" west", 1), "ΟΔΟΣ": ("ΟΔΟΣ", 1), "οδοσ": ("ΟΔΟΣ", 1),
    }
    rows = spark.read.parquet(f"{workdir}/out/rows")
    assert rows.count() == len(regions) and rows.where("region is null").count() == 1
    assert label_spellings(rows).where("value <> label").count() == 0
    assert use_labels(rows, label_spellings(rows)).exceptAll(rows).count() == 0
