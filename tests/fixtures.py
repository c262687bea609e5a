"""Small hand-made sales tables; every value is invented for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Dirty transactions with a date column, every cell as text as a CSV read gives it.
DIRTY_COLUMNS = ["id", "Order Date", "Year", "Quarter", "Region", "Category", "Payment Mode", "Customer",
                 "Qty", "Price", "Cost"]
DIRTY_ROWS = [
    ("1", "2024-01-05", "2024", "Qtr 1", "East", "Toys", "Cash", "Ada", "2", "10", "6"),
    ("2", "2024-01-20", "2024", "Qtr 1", "West", "Books", "Card", 'Bo "B", Jr', "1", "50", "55"),
    ("3", "2024-03-02", "2024", "Qtr 1", "East", "Books", "Card", "a.c", "4", "25", "20"),
    ("4", "2023-02-11", "2023", "Qtr 1", "", "Toys", "Cash", "abc", "3", "10", ""),
    ("5", "not-a-date", "2024", "", "West", "Toys", "N/A", "", "5", "8", "4"),
    ("6", "2024-04-30", "2024", "Qtr 2", "North", "Toys", "Cash", "Nan", "x", "10", "6"),
    ("7", "2024-04-01", "2024", "Qtr 2", "All", "Books", "Card", "Cy", "-1", "25", "20"),
]

# Summarised export whose date comes as year, month name and day, with supplied sales.
PARTS_COLUMNS = ["id", "Year", "Quarter", "Month", "Day", "Region", "Category", "Sum of Quantity",
                 "Sum of UnitPrice", "Sum of CostPrice", "total sales (SUMX)"]
PARTS_ROWS = [
    (1, 2024, "Qtr 1", "January", 15, "East", "Toys", 2, 10, 6, 18),
    (2, 2024, "Qtr 1", " Feb ", 29, "West", "Toys", 1, 10, 6, 10),
    (3, 2023, "Qtr 1", "February", 29, "West", "Books", 1, 20, 15, 20),
    (4, 2024, "Qtr 1", "march", 1, "East", "Books", 1, 20, 15, 20),
    (5, 2024, "Qtr 1", "3", 1, "East", "Books", 1, 20, 15, 20),
    (6, 2024, "Qtr 1", None, 1, "East", "Books", 1, 20, 15, 20),
]


def dirty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DIRTY_ROWS, DIRTY_COLUMNS)


def parts_raw(spark: SparkSession) -> DataFrame:
    schema = ", ".join(
        f"`{c}` {'string' if c in ('Quarter', 'Month', 'Region', 'Category') else 'bigint'}" for c in PARTS_COLUMNS
    )
    return spark.createDataFrame(PARTS_ROWS, schema)


def prepared_dirty(spark: SparkSession) -> DataFrame:
    from salesframe.operators.prepare import prepare_sales

    return prepare_sales(dirty_raw(spark), null_tokens=True)


def prepared_parts(spark: SparkSession) -> DataFrame:
    from salesframe.operators.prepare import prepare_sales

    return prepare_sales(parts_raw(spark))


def by_id(df: DataFrame, column: str) -> list:
    return [r[column] for r in df.orderBy(df["id"].cast("int")).select("id", column).collect()]
