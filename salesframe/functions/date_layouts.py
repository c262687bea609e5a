"""Date layouts given as patterns, turned into native column expressions.

A layout names its parts as ``yyyy``, ``yy`` (of this century), ``MM``, ``dd``, ``HH``, ``mm`` and
``ss`` (two digits), ``M``, ``d`` and ``H`` (one or two), ``MMM`` (three-letter English month
in any case) and ``MMMM`` (full month name). Text in single quotes and all other
characters but letters stand for themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES

# Each part of a layout: the date field it fills and the text it stands for.
PARTS = {
    "yyyy": ("year", "[0-9]{4}"), "yy": ("year", "[0-9]{2}"),
    "MMMM": ("month", "|".join(MONTH_NAMES)), "MMM": ("month", "|".join(MONTH_ABBREVIATIONS)),
    "MM": ("month", "[0-9]{2}"), "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"), "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"), "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"), "ss": ("second", "[0-9]{2}"),
}
FIELDS = ("year", "month", "day", "hour", "minute", "second")
# White space at both ends, other than ASCII too.
EDGES = r"(?U)^\s+|\s+\z"


def compile_layout(layout: str) -> tuple[str, list[str]]:
    """A regular expression for whole texts in ``layout``, and the part of each of its groups.

    Raises ``ValueError`` for unknown or repeated parts, and if year, month or day is missing.
    """
    pattern, parts = "", []
    for token in re.findall(r"([A-Za-z])(\1*)|'([^']*)'|([^A-Za-z'])|(')", layout):
        letters, quoted, other = token[0] + token[1], token[2], token[3]
        if letters:
            if letters not in PARTS or PARTS[letters][0] in [PARTS[p][0] for p in parts]:
                raise ValueError(f"{letters!r} cannot stand in the date layout {layout!r}")
            pattern += f"({PARTS[letters][1]})"
            parts.append(letters)
        else:
            pattern += "".join(f"\\x{{{ord(c):x}}}" for c in quoted or other or token[4])
    if not {"year", "month", "day"} <= {PARTS[p][0] for p in parts}:
        raise ValueError(f"the date layout {layout!r} needs a year, a month and a day")
    return rf"(?i)\A{pattern}\z", parts


def parse_layout(text: Column, layout: str) -> Column:
    """``text`` without outer white space as timestamp_ntz if it fits ``layout`` as a whole and the date exists, else null."""
    pattern, parts = compile_layout(layout)
    stripped = F.regexp_replace(text, EDGES, "")
    values = dict.fromkeys(FIELDS, F.lit(0))
    for k, part in enumerate(parts, start=1):
        found = F.regexp_extract(stripped, pattern, k)
        if part in ("MMM", "MMMM"):
            names = MONTH_NAMES if part == "MMMM" else MONTH_ABBREVIATIONS
            number = F.array_position(F.array(*[F.lit(n.lower()) for n in names]), F.lower(found)).cast("int")
        else:
            number = found.try_cast("int") + (2000 if part == "yy" else 0)
        values[PARTS[part][0]] = number
    return F.when(stripped.rlike(pattern), F.try_make_timestamp_ntz(*values.values()))


def parse_layouts(text: Column, layouts: tuple[str, ...]) -> Column:
    """The date of the first of ``layouts`` that reads ``text``."""
    return F.coalesce(*[parse_layout(text, x) for x in layouts], F.lit(None).cast("timestamp_ntz"))
