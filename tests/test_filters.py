import pytest
from pyspark.sql import functions as F

from fixtures import prepared_dirty
from salesframe.operators import filters
from salesframe.operators.filters import Selection


def ids(df):
    return sorted(int(r["id"]) for r in df.select("id").collect())


def test_filter_options_from_whole_table(spark):
    opts = filters.filter_options(prepared_dirty(spark))
    assert sorted(r.value for r in opts.where("dimension = 'payment_mode'").collect()) == ["Card", "Cash"]
    assert "Unknown" in [r.value for r in opts.where("dimension = 'month_label'").collect()]
    assert sorted(r.value for r in opts.where("dimension = 'year'").collect()) == ["2023", "2024"]


def test_unknown_month_and_literal_all_are_values(spark):
    df = prepared_dirty(spark)
    assert ids(filters.filter_sales(df, Selection(month_label="Unknown"))) == [5]
    assert ids(filters.filter_sales(df, Selection(region="All"))) == [7]
    assert ids(filters.filter_sales(df, Selection(year=2023))) == [4]
    assert ids(filters.filter_sales(df)) == [1, 2, 3, 4, 5, 6, 7]


def test_search_regex_and_plain(spark):
    df = prepared_dirty(spark)
    assert ids(filters.search_text(df, "A.C")) == [3, 4]
    assert ids(filters.search_text(df, "A.C", regex=False)) == [3]
    assert ids(filters.search_text(df, "nan")) == [6]
    assert ids(filters.search_text(df, "   ")) == [1, 2, 3, 4, 5, 6, 7]


def test_invalid_pattern_raises(spark):
    with pytest.raises(ValueError):
        filters.search_text(prepared_dirty(spark), "[unclosed")


def test_numeric_bounds(spark):
    bounds = {r.column_name: (r.min_value, r.max_value) for r in filters.numeric_bounds(prepared_dirty(spark)).collect()}
    assert bounds["quantity"] == (-1, 5)


def test_range_is_inclusive_and_drops_nulls(spark):
    df = prepared_dirty(spark)
    assert ids(filters.filter_range(df, "quantity", 2, 4)) == [1, 3, 4]
    assert ids(filters.filter_range(df, "quantity")) == [1, 2, 3, 4, 5, 7]
    assert ids(filters.filter_range(df, "quantity", 4, 2)) == []


def test_all_null_range_column_keeps_every_row(spark):
    df = prepared_dirty(spark).withColumn("quantity", F.lit(None).cast("double"))
    assert filters.filter_range(df, "quantity", 1, 2).count() == 7


def test_explorer_bounds_come_before_search(spark):
    df = prepared_dirty(spark)
    got = filters.explore_rows(df, Selection(region="East"), "books", column="unit_price", hi=30)
    assert ids(got) == [3]


def test_literal_patterns_use_substring_search():
    assert filters.is_plain_text("gift card") and filters.is_plain_text("café")
    assert not filters.is_plain_text("a.c") and not filters.is_plain_text("son$")
