"""Compact KPI labels: '$1.25M' for money and '1.25M' for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"


def _compact(value: Column, prefix: str, tiers: tuple[tuple[float, str], ...]) -> Column:
    a = F.abs(value)
    out = None
    for bound, suffix in tiers:
        text = F.concat(F.lit(prefix), F.format_number(value / F.lit(bound), 2), F.lit(suffix))
        out = F.when(a >= F.lit(bound), text) if out is None else out.when(a >= F.lit(bound), text)
    plain = F.concat(F.lit(prefix), F.format_number(value, 0))
    return F.when(value.isNull(), F.lit(DASH)).otherwise(out.otherwise(plain))


def money_label(value: Column) -> Column:
    """'$' plus B, M or K tiers with two decimals, chosen on the absolute value
    before rounding; smaller amounts have no decimals; null gives a dash.
    ``format_number`` rounds exact halves to even, as the dashboard does."""
    return _compact(value, "$", ((1e9, "B"), (1e6, "M"), (1e3, "K")))


def count_label(value: Column) -> Column:
    """As ``money_label`` without '$' and without the B tier."""
    return _compact(value, "", ((1e6, "M"), (1e3, "K")))
