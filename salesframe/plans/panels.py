"""Dashboard panels over the prepared text export, one job per panel.

Each job takes the whole export (no selection) unless a parameter says
otherwise; the ``*_by_*`` jobs compute a panel for every value of a pick in
one pass instead of once per pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import metrics, reports
from salesframe.operators.filters import Selection
from salesframe.plans.sql_common import kpi_sql, with_prepared_text
from salesframe.plans.text_export import prepared_text

_KPIS = kpi_sql()


def region_sales_in_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """What each region sold in one source year, largest first.

    The year is the export's own year column, never the order date.
    """
    return metrics.sales_by_region(prepared_text(spark, tables_dir, Selection(year=year)))


REGION_SALES_IN_YEAR_SQL = with_prepared_text(
    "SELECT region, coalesce(sum(sales), 0) AS sales FROM prepared WHERE year = 2024 "
    "GROUP BY region ORDER BY sales DESC, region ASC NULLS LAST"
)


def region_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per (source year, region) pair: the entry question for every year at once."""
    return metrics.sales_by(prepared_text(spark, tables_dir), "year", "region")


REGION_SALES_BY_YEAR_SQL = with_prepared_text(
    "SELECT year, region, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY year, region"
)


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sales_by_region(prepared_text(spark, tables_dir))


SALES_BY_REGION_SQL = with_prepared_text(
    "SELECT region, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY region"
)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sales_by_category(prepared_text(spark, tables_dir))


SALES_BY_CATEGORY_SQL = with_prepared_text(
    "SELECT category, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY category"
)


def sales_by_category_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sales_by_category_region(prepared_text(spark, tables_dir))


SALES_BY_CATEGORY_REGION_SQL = with_prepared_text(
    "SELECT category, region, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY category, region"
)


def sales_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sales_by_quarter(prepared_text(spark, tables_dir))


SALES_BY_QUARTER_SQL = with_prepared_text(
    "SELECT quarter, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY quarter"
)


def sales_by_year_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per (source year, quarter label), so quarters of different years do not pool."""
    return metrics.sales_by(prepared_text(spark, tables_dir), "year", "quarter")


SALES_BY_YEAR_QUARTER_SQL = with_prepared_text(
    "SELECT year, quarter, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY year, quarter"
)


def region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.region_share(prepared_text(spark, tables_dir))


REGION_SHARE_SQL = with_prepared_text(
    "SELECT region, sales, CASE WHEN sum(sales) OVER () = 0 THEN NULL ELSE sales / sum(sales) OVER () END AS share "
    "FROM (SELECT region, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY region)"
)


def region_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's share of its source year's sales, for every year."""
    pairs = metrics.sales_by(prepared_text(spark, tables_dir), "year", "region")
    return metrics.with_share(pairs, within=("year",))


REGION_SHARE_BY_YEAR_SQL = with_prepared_text(
    "SELECT year, region, sales, CASE WHEN sum(sales) OVER (PARTITION BY year) = 0 THEN NULL "
    "ELSE sales / sum(sales) OVER (PARTITION BY year) END AS share "
    "FROM (SELECT year, region, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY year, region)"
)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_sales(prepared_text(spark, tables_dir))


MONTHLY_SALES_SQL = with_prepared_text(
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(sales), 0) AS sales "
    "FROM prepared WHERE order_date IS NOT NULL GROUP BY 1"
)


def monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_profit(prepared_text(spark, tables_dir))


MONTHLY_PROFIT_SQL = with_prepared_text(
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(profit), 0) AS profit "
    "FROM prepared WHERE order_date IS NOT NULL GROUP BY 1"
)


def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_by(prepared_text(spark, tables_dir), "region")


MONTHLY_SALES_BY_REGION_SQL = with_prepared_text(
    "SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(sales), 0) AS sales, "
    "coalesce(sum(profit), 0) AS profit FROM prepared WHERE order_date IS NOT NULL GROUP BY 1, 2"
)


def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_by(prepared_text(spark, tables_dir), "category")


MONTHLY_SALES_BY_CATEGORY_SQL = with_prepared_text(
    "SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(sales), 0) AS sales, "
    "coalesce(sum(profit), 0) AS profit FROM prepared WHERE order_date IS NOT NULL GROUP BY 1, 2"
)

_HIERARCHY_BODY = """
pairs AS (SELECT {w} category, region, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY {w} category, region),
cats AS (SELECT {w} category, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY {w} category)
SELECT {w} 1 AS level, category, CAST(NULL AS VARCHAR) AS region, sales,
       CASE WHEN sum(sales) OVER ({p}) = 0 THEN NULL ELSE sales / sum(sales) OVER ({p}) END AS share FROM cats
UNION ALL
SELECT {w} 2 AS level, category, region, sales,
       CASE WHEN sum(sales) OVER (PARTITION BY {w} category) = 0 THEN NULL
            ELSE sales / sum(sales) OVER (PARTITION BY {w} category) END AS share FROM pairs
"""


def category_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_hierarchy(prepared_text(spark, tables_dir))


CATEGORY_HIERARCHY_SQL = with_prepared_text(", " + _HIERARCHY_BODY.format(w="", p="")).replace(
    "prepared AS (", "prepared AS (", 1
)


def category_hierarchy_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category -> region tree with parent shares for every source year."""
    return metrics.category_hierarchy(prepared_text(spark, tables_dir), within=("year",))


CATEGORY_HIERARCHY_BY_YEAR_SQL = with_prepared_text(", " + _HIERARCHY_BODY.format(w="year,", p="PARTITION BY year"))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-level category tree (region ignored), as for a source without regions."""
    return metrics.category_share(prepared_text(spark, tables_dir).drop("region"))


CATEGORY_SHARE_SQL = with_prepared_text(
    "SELECT 1 AS level, category, CAST(NULL AS VARCHAR) AS region, sales, "
    "CASE WHEN sum(sales) OVER () = 0 THEN NULL ELSE sales / sum(sales) OVER () END AS share "
    "FROM (SELECT category, coalesce(sum(sales), 0) AS sales FROM prepared GROUP BY category)"
)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_summary(prepared_text(spark, tables_dir))


KPI_SUMMARY_SQL = with_prepared_text(f"SELECT {_KPIS} FROM prepared")


def _kpis_by(key: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return metrics.kpis_by(prepared_text(spark, tables_dir), key)

    job.__name__ = f"kpis_by_{key}"
    job.__doc__ = f"The four headline KPIs for each {key.replace('_', ' ')} value (null is a group)."
    return job


kpis_by_region = _kpis_by("region")
kpis_by_category = _kpis_by("category")
kpis_by_payment_mode = _kpis_by("payment_mode")
kpis_by_year = _kpis_by("year")
kpis_by_month_label = _kpis_by("month_label")

KPIS_BY_REGION_SQL = with_prepared_text(f"SELECT region, {_KPIS} FROM prepared GROUP BY region")
KPIS_BY_CATEGORY_SQL = with_prepared_text(f"SELECT category, {_KPIS} FROM prepared GROUP BY category")
KPIS_BY_PAYMENT_MODE_SQL = with_prepared_text(f"SELECT payment_mode, {_KPIS} FROM prepared GROUP BY payment_mode")
KPIS_BY_YEAR_SQL = with_prepared_text(f"SELECT year, {_KPIS} FROM prepared GROUP BY year")
KPIS_BY_MONTH_LABEL_SQL = with_prepared_text(f"SELECT month_label, {_KPIS} FROM prepared GROUP BY month_label")


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KPIs of the whole export as labelled cards."""
    return reports.kpi_cards(prepared_text(spark, tables_dir))


def _label_sql(v: str, money: bool) -> str:
    p = "'$' || " if money else ""
    tiers = [(1e9, "B"), (1e6, "M"), (1e3, "K")] if money else [(1e6, "M"), (1e3, "K")]
    whens = " ".join(
        f"WHEN abs({v}) >= {b:.0f} THEN {p}format('{{:,.2f}}', {v} / {b:.0f}) || '{s}'" for b, s in tiers
    )
    return f"CASE WHEN {v} IS NULL THEN '—' {whens} ELSE {p}format('{{:,.0f}}', {v}) END"


def kpi_cards_sql(kpi_source: str, keys: str = "") -> str:
    """Card rows (metric, value, label) from a relation holding the KPI columns."""
    parts = []
    for m in ("total_sales", "total_profit", "avg_sales", "total_quantity"):
        parts.append(
            f"SELECT {keys} '{m}' AS metric, {m} AS value, {_label_sql(m, m != 'total_quantity')} AS label FROM {kpi_source}"
        )
    return " UNION ALL ".join(parts)


KPI_CARDS_SQL = with_prepared_text(
    f", k AS (SELECT {_KPIS} FROM prepared) " + kpi_cards_sql("k")
).replace("WITH prepared AS", "WITH prepared AS", 1)


def sales_report(spark: SparkSession, tables_dir: str, region: str | None = "East",
                 year: int | None = 2025) -> DataFrame:
    """All panel totals of one selection (default: region 'East', year 2025)."""
    return reports.sales_report(prepared_text(spark, tables_dir, Selection(region=region, year=year)))


def report_sql(source: str, where: str = "TRUE") -> str:
    """Sections of the sales report over relation ``source`` (DuckDB)."""
    return f"""
, sel AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM {source} WHERE {where}),
g AS (
  SELECT CASE grouping(region, category, month, quarter)
           WHEN 15 THEN 'total' WHEN 7 THEN 'region' WHEN 11 THEN 'category'
           WHEN 13 THEN 'month' WHEN 14 THEN 'quarter' WHEN 3 THEN 'category_region' END AS section,
         region, category, month, quarter, {_KPIS}
  FROM sel
  GROUP BY GROUPING SETS ((), (region), (category), (month), (quarter), (category, region))
)
SELECT * FROM g WHERE NOT (section = 'month' AND month IS NULL) AND section <> 'total'
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, {_KPIS} FROM sel
"""


SALES_REPORT_SQL = with_prepared_text(report_sql("prepared", "region = 'East' AND year = 2025"))


def returns_by_category_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines (negative quantity), their share of lines and the sales they
    give back, per observed (category, region) pair."""
    return metrics.returns_by(prepared_text(spark, tables_dir), "category", "region")


RETURNS_BY_CATEGORY_REGION_SQL = with_prepared_text(
    "SELECT category, region, count(quantity) AS lines, count(*) FILTER (WHERE quantity < 0) AS return_lines, "
    "CASE WHEN count(quantity) = 0 THEN NULL ELSE (count(*) FILTER (WHERE quantity < 0)) / count(quantity) END "
    "AS return_share, coalesce(sum(sales) FILTER (WHERE quantity < 0), 0) AS returned_sales "
    "FROM prepared GROUP BY category, region"
)


def margin_by_category_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit margin per observed (category, region) pair, over lines with sales and profit."""
    return metrics.margins_by(prepared_text(spark, tables_dir), "category", "region")


MARGIN_BY_CATEGORY_REGION_SQL = with_prepared_text(
    "SELECT category, region, coalesce(sum(sales) FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL), 0) AS sales, "
    "coalesce(sum(profit) FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL), 0) AS profit, "
    "CASE WHEN coalesce(sum(sales) FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL), 0) = 0 THEN NULL "
    "ELSE coalesce(sum(profit) FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL), 0) "
    "/ sum(sales) FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL) END AS margin "
    "FROM prepared GROUP BY category, region"
)
