"""Binding source columns to canonical roles by alias.

Each role takes the first alias in list order that the source has, compared
exactly and case-sensitively. Columns that bind to no role pass through under
their own name, prefixed with ``src_`` when that name would clash with a
canonical one (Spark resolves names case-insensitively, so ``Profit`` and
``profit`` cannot live side by side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Source header aliases per canonical role, highest priority first, as the
# dashboard accepts them in CSV exports.
EXPORT_HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "region": ("Region", "region"),
    "category": ("Category", "category"),
    "payment_mode": ("Payment Mode", "PaymentMode", "Payment_Mode", "payment_mode", "Pay Mode", "Mode of Payment"),
    "customer": ("Customer", "Customer Name", "CustomerName", "customer_name", "Client", "Buyer"),
    "quantity": ("Quantity", "Sum of Quantity", "Qty", "Order Quantity"),
    "unit_price": ("UnitPrice", "Sum of UnitPrice", "Unit Price", "Price"),
    "cost_price": ("CostPrice", "Sum of CostPrice", "Cost Price", "Cost"),
    "sales": ("Sales_Column", "Sales", "total sales (SUMX)", "Total Sales", "Revenue"),
    "profit": ("profit", "Profit", "Sum of profit", "Total Profit"),
    "year": ("Year", "year"),
    "month": ("Month", "month"),
    "day": ("Day", "day"),
    "order_date": ("Order Date", "OrderDate", "Date", "date"),
    "quarter": ("Quarter", "quarter"),
}

# Lower snake case spellings of the same headers, as warehouse copies of the
# exports name their columns; tried after the export spellings.
WAREHOUSE_ALIASES: dict[str, tuple[str, ...]] = {
    "customer": ("customer",),
    "quantity": ("quantity", "qty", "sum_quantity", "sum_of_quantity", "order_quantity"),
    "unit_price": ("unit_price", "price", "sum_unit_price", "sum_of_unitprice"),
    "cost_price": ("cost_price", "cost", "sum_cost_price", "sum_of_costprice"),
    "sales": ("sales_column", "sales", "total_sales", "revenue"),
    "profit": ("total_profit", "sum_of_profit"),
    "order_date": ("order_date",),
}

# A supplied column under these exact names is also the line-level measure.
LINE_SALES_SOURCE = "Sales_Column"
LINE_PROFIT_SOURCE = "profit"

ROLES = tuple(EXPORT_HEADER_ALIASES)


def all_aliases(include_warehouse: bool = True) -> dict[str, tuple[str, ...]]:
    if not include_warehouse:
        return dict(EXPORT_HEADER_ALIASES)
    return {
        role: aliases + WAREHOUSE_ALIASES.get(role, ())
        for role, aliases in EXPORT_HEADER_ALIASES.items()
    }


def bind_roles(columns: list[str], aliases: dict[str, tuple[str, ...]] | None = None) -> dict[str, str]:
    """Role -> source column name, for the roles that some alias binds."""
    aliases = aliases or all_aliases()
    present = set(columns)
    bound: dict[str, str] = {}
    taken: set[str] = set()
    for role, names in aliases.items():
        for name in names:
            if name in present and name not in taken:
                bound[role] = name
                taken.add(name)
                break
    return bound


def conform_columns(df: DataFrame, aliases: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Rename bound columns to their roles and keep every other column, values unchanged.

    The rename is positional (``toDF``), so no value is touched and the column
    order of the source is kept. A source ``Sales_Column`` or lower-case
    ``profit`` is also copied to ``line_sales`` / ``line_profit``.
    """
    bound = bind_roles(df.columns, aliases)
    role_of = {src: role for role, src in bound.items()}
    canonical = {r.lower() for r in ROLES} | {"line_sales", "line_profit", "order_date_raw", "month_label", "month_num"}
    names = []
    for c in df.columns:
        if c in role_of:
            names.append(role_of[c])
        elif c.lower() in canonical or c.lower() in {n.lower() for n in names}:
            names.append(f"src_{c}")
        else:
            names.append(c)
    out = df.toDF(*names)
    if bound.get("sales") == LINE_SALES_SOURCE:
        out = out.withColumn("line_sales", out["sales"])
    if bound.get("profit") == LINE_PROFIT_SOURCE:
        out = out.withColumn("line_profit", out["profit"])
    return out
