"""Reference SQL (DuckDB dialect) for the prepared text export.

Used by the test suite to check the Spark jobs against an independent
statement of the same rules. ``txn_export`` is a view over the source table.
"""

TOKENS_SQL = (
    "'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', "
    "'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _ts(y: str, m: str, d: str, hh: str = "0", mi: str = "0", ss: str = "'00'") -> str:
    return (
        f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:', CAST({y} AS INTEGER), CAST({m} AS INTEGER), "
        f"CAST({d} AS INTEGER), CAST({hh} AS INTEGER), CAST({mi} AS INTEGER)) || {ss} AS TIMESTAMP)"
    )


def _x(pattern: str, g: int, default: str = "0") -> str:
    return f"coalesce(nullif(regexp_extract(d, '{pattern}', {g}), ''), '{default}')"


ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
MDYY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
YMD_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"

ORDER_DATE_SQL = f"""CASE
  WHEN regexp_full_match(d, '{ISO}') THEN {_ts(_x(ISO, 1), _x(ISO, 2), _x(ISO, 3), _x(ISO, 4), _x(ISO, 5), _x(ISO, 6, '00'))}
  WHEN regexp_full_match(d, '{MDY}') THEN {_ts(_x(MDY, 3), _x(MDY, 1), _x(MDY, 2), _x(MDY, 4), _x(MDY, 5), _x(MDY, 6, '00'))}
  WHEN regexp_full_match(d, '{MDYY}') THEN {_ts('2000 + CAST(' + _x(MDYY, 3) + ' AS INTEGER)', _x(MDYY, 1), _x(MDYY, 2))}
  WHEN regexp_full_match(d, '{YMD_SLASH}') THEN {_ts(_x(YMD_SLASH, 1), _x(YMD_SLASH, 2), _x(YMD_SLASH, 3))}
  WHEN regexp_full_match(d, '{YMD_COMPACT}') THEN {_ts(_x(YMD_COMPACT, 1), _x(YMD_COMPACT, 2), _x(YMD_COMPACT, 3))}
END"""

TEXT_COLS = ("order_date", "year", "quarter", "region", "category", "payment_mode", "customer", "qty", "price", "cost", "notes")

_PREPARED_TEXT_TEMPLATE = f"""
WITH tok AS (
  SELECT line_id, export_file, exported_at, ingested_at, {', '.join(_tok(c) for c in TEXT_COLS)},
         {', '.join(f"{c} AS src_{c}" for c in TEXT_COLS)}
  FROM txn_export
), parsed AS (
  SELECT *, regexp_replace(order_date, '^\\s+|\\s+$', '', 'g') AS d,
         {_num('qty')} AS quantity, {_num('price')} AS unit_price, {_num('cost')} AS cost_price,
         {_num('year')} AS year_num
  FROM tok
), dated AS (
  SELECT *, {ORDER_DATE_SQL} AS order_date_ts FROM parsed
)
SELECT {{cells}}line_id, export_file, exported_at, ingested_at, order_date AS order_date_raw,
       order_date_ts AS order_date,
       coalesce(strftime(order_date_ts, '%Y-%m'), 'Unknown') AS month_label,
       CASE WHEN year_num = floor(year_num) AND abs(year_num) < 2147483648 THEN CAST(year_num AS INTEGER) END AS year,
       quarter, region, category, payment_mode, customer, notes, quantity, unit_price, cost_price,
       quantity * unit_price AS line_sales,
       quantity * unit_price - cost_price * quantity AS line_profit,
       quantity * unit_price AS sales,
       quantity * unit_price - cost_price * quantity AS profit
FROM dated
"""


PREPARED_TEXT_EXPORT_SQL = _PREPARED_TEXT_TEMPLATE.replace("{cells}", "")

# The prepared rows with the untouched source cells beside them (``src_<column>``).
TEXT_CELLS_SQL = _PREPARED_TEXT_TEMPLATE.replace(
    "{cells}", "".join(f"src_{c}, " for c in TEXT_COLS) + "year_num, "
)


def with_prepared_text(select_sql: str) -> str:
    """A statement over ``prepared`` (the prepared text export) as one SQL text."""
    return f"WITH prepared AS ({PREPARED_TEXT_EXPORT_SQL})\n{select_sql}"


def kpi_sql(where: str = "") -> str:
    return (
        "coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit, "
        "CASE WHEN count(sales) = 0 THEN NULL ELSE coalesce(sum(sales), 0) / count(sales) END AS avg_sales, "
        "coalesce(sum(quantity), 0) AS total_quantity"
    )
