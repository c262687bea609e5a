"""Cell-level cleaning: missing-value tokens, white space and lenient numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a default pandas CSV read turns into missing values; exports
# produced by the dashboard's users carry them, so every text read nulls them.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A plain decimal number: optional sign, digits, optional fraction, optional exponent; white space around it.
PLAIN_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# ASCII white space (space, tab, line breaks, form feed).
SPACE = " \t\n\x0b\f\r"


def null_missing(c: Column) -> Column:
    """The cell, or null when it is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_space(c: Column) -> Column:
    """The text without surrounding white space (tabs and line breaks included)."""
    return F.btrim(c, F.lit(SPACE))


def plain_number(c: Column) -> Column:
    """Text read as a double only when it is a plain decimal number, else null.

    Thousands separators, currency signs, type suffixes ('1d'), words, NaN and
    infinity give null; surrounding white space is ignored. Missing tokens are
    not numbers, so they give null as well.
    """
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null, so it cannot poison sums."""
    return F.when(~F.isnan(c), c)


def as_measure(c: Column, data_type) -> Column:
    """Any measure column as double: text through ``plain_number``, numbers cast."""
    from pyspark.sql.types import StringType

    if isinstance(data_type, StringType):
        return plain_number(c)
    return nan_to_null(c.cast("double"))


def whole_number(c: Column, data_type=None) -> Column:
    """A whole number as int: '2024' and '2024.0' give 2024; fractions and text give null."""
    from pyspark.sql.types import StringType

    if data_type is not None and not isinstance(data_type, StringType):
        d = nan_to_null(c.cast("double"))
    else:
        d = plain_number(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < 2147483648), d.cast("int"))
