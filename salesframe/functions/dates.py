"""Date expressions: order-date parsing, month names, date parts and month keys.

Parsing uses regular expressions to pick the layout and
``try_make_timestamp_ntz`` to build the value, so results depend neither on the
session time zone nor on the datetime parser policy, and impossible dates
(30 February, month 13) give null instead of rolling into another month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.functions.cells import null_missing, strip_space

# ISO date, optional time with optional fraction, optional ignored zone offset.
ISO_DATE_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}(?:\.[0-9]+)?))?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)

# The other accepted layouts, tried in this order after the ISO form.
MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"   # M/d/yyyy[ H:mm[:ss]]
MDYY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"                                     # M/d/yy
YMD_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"                                # yyyy/M/d
YMD_COMPACT = r"^[0-9]{8}$"                                                     # yyyyMMdd

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

UNKNOWN_MONTH = "Unknown"


def _int(c: Column) -> Column:
    return c.cast("int")


def _at(parts: Column, i: int) -> Column:
    return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("0"))


def date_text(raw: Column) -> Column:
    """The text that ``parse_date_text`` reads: missing tokens null, white space trimmed."""
    return strip_space(null_missing(raw))


def parse_date_text(s: Column) -> Column:
    """Parse already trimmed order-date text; see ``parse_order_date``.

    Pass a column reference (not a long expression): the text is read by
    several branches, and a reference keeps the generated code small.
    """
    iso = F.when(
        s.rlike(ISO_DATE_TIME),
        F.regexp_replace(s, r"(Z|[+-][0-9]{2}:?[0-9]{2})$", "").try_cast("timestamp_ntz"),
    )
    fields = F.split(s, "[/ :]")

    def ymd(y, m, d, hh=None, mi=None, ss=None):
        zero = F.lit(0)
        return F.try_make_timestamp_ntz(
            _int(y), _int(m), _int(d),
            _int(hh) if hh is not None else zero,
            _int(mi) if mi is not None else zero,
            _int(ss).cast("decimal(16,6)") if ss is not None else zero,
        )

    return F.coalesce(
        iso,
        F.when(s.rlike(MDY), ymd(F.element_at(fields, 3), F.element_at(fields, 1), F.element_at(fields, 2),
                                 _at(fields, 4), _at(fields, 5), _at(fields, 6))),
        F.when(s.rlike(MDYY), ymd(F.element_at(fields, 3).cast("int") + 2000, F.element_at(fields, 1),
                                  F.element_at(fields, 2))),
        F.when(s.rlike(YMD_SLASH), ymd(F.element_at(fields, 1), F.element_at(fields, 2), F.element_at(fields, 3))),
        F.when(s.rlike(YMD_COMPACT), ymd(F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))),
    )


def parse_order_date(raw: Column) -> Column:
    """Order-date text as timestamp_ntz, or null when no accepted layout reads it.

    Accepted, after trimming: ``yyyy-MM-dd`` optionally followed by ``T`` or a
    space and ``H:mm``, ``H:mm:ss`` or ``H:mm:ss.fraction`` with an optional
    zone offset that is ignored (wall-clock time is kept); else ``M/d/yyyy``,
    ``M/d/yyyy H:mm``, ``M/d/yyyy H:mm:ss``, ``M/d/yy``, ``yyyy/M/d`` and
    ``yyyyMMdd``. Each row is parsed on its own. For wide projections prefer
    staging ``date_text`` as a column and calling ``parse_date_text`` on it.
    """
    return parse_date_text(date_text(raw))


def _month_lookup() -> Column:
    numbers: dict[str, int] = {}
    for i, name in enumerate(MONTH_NAMES, start=1):
        numbers.setdefault(name, i)
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        numbers.setdefault(name, i)
    pairs = []
    for name, i in numbers.items():
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def month_number(month: Column) -> Column:
    """Month name to 1-12; blank text to 0; anything else, null included, to 13.

    Names are compared case-sensitively after removing surrounding white
    space: full English names first, then three-letter abbreviations. Numeric
    months ('3') and lower-case names are not recognised, so such rows get no
    date when the date is built from parts.
    """
    s = strip_space(month.cast("string"))
    return F.coalesce(
        F.when(s == "", F.lit(0)),
        F.try_element_at(_month_lookup(), s),
        F.lit(13),
    ).cast("int")


def date_from_parts(year: Column, month_num: Column, day: Column) -> Column:
    """Midnight of (year, month, day) when all are set and the date exists, else null."""
    return F.try_make_timestamp_ntz(
        year.cast("int"), month_num.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )


def month_label(order_date: Column) -> Column:
    """The ``yyyy-MM`` key of the month filter, 'Unknown' for undated rows."""
    return F.coalesce(F.date_format(order_date, "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def month_start(order_date: Column) -> Column:
    """First day of the order date's calendar month, as a date."""
    return F.trunc(order_date.cast("date"), "month")
