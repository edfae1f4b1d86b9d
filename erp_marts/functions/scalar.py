"""Column expressions shared by the marts.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from erp_marts.schemas import TOTAL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: str | Column) -> Column:
    """Remove tab, line feed and carriage return; NULL stays NULL."""
    return F.translate(col(c), "\t\n\r", "")


def trim_ws(c: str | Column) -> Column:
    """Trim any white space (not only blanks) from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def squeeze_name(c: str | Column) -> Column:
    """Trimmed name with inner runs of white space reduced to one space."""
    return F.regexp_replace(trim_ws(c), r"\s+", " ")


def clean_email(c: str | Column) -> Column:
    """Trimmed, lower-cased address; NULL when missing or blank."""
    v = F.lower(trim_ws(c))
    return F.when(v != "", v)


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when empty after trimming."""
    v = trim_ws(c)
    return F.when(v != "", v)


def day(c: str | Column) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def to_total(c: str | Column) -> Column:
    """Cast to the mart money type ``decimal(38,6)``."""
    return col(c).cast(TOTAL)


def sum_total(c: str | Column) -> Column:
    """Exact sum of a money expression as ``decimal(38,6)``; 0 when empty."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(TOTAL)


def pct(numer: str | Column, denom: str | Column) -> Column:
    """``100 * numer / denom`` as a double; NULL when the divisor is 0 or NULL."""
    n = col(numer).cast("double")
    d = col(denom).cast("double")
    return F.when(d != 0, F.lit(100.0) * n / d)


def safe_ratio(numer: str | Column, denom: str | Column) -> Column:
    """``numer / denom`` as a double; NULL when the divisor is 0 or NULL."""
    n = col(numer).cast("double")
    d = col(denom).cast("double")
    return F.when(d != 0, n / d)


def first_flag(c: str | Column, flag: str = "Y") -> Column:
    """1-based position of the first ``flag`` in an array, NULL when absent."""
    pos = F.array_position(col(c), flag)
    return F.when(pos > 0, pos.cast("int"))


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def ts_lit(value: dt.datetime | dt.date) -> Column:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift, clamped to the end of the target month."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def first_of_month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def first_of_quarter(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def month_end(d: dt.date) -> dt.date:
    return add_months(first_of_month(d), 1) - dt.timedelta(days=1)


#: Vietnamese weekday labels, Monday first, as printed on timesheets.
WEEKDAY_LABELS_MONDAY_FIRST = ["Hai", "Ba", "Tư", "Năm", "Sáu", "Bảy", "Chủ Nhật"]


def weekday_label(c: str | Column, labels: list[str] = WEEKDAY_LABELS_MONDAY_FIRST) -> Column:
    """Localised weekday name; ``labels`` run Monday to Sunday."""
    # dayofweek: Sunday = 1 ... Saturday = 7; shift so Monday = 1.
    monday_based = (F.dayofweek(col(c)) + 5) % 7 + 1
    return F.element_at(F.array(*[F.lit(x) for x in labels]), monday_based)


def sunday_week(c: str | Column) -> Column:
    """Week number 0-53 with weeks starting on Sunday (week 0 before the first Sunday)."""
    d = col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def quarter_label(c: str | Column) -> Column:
    """``2024Q2`` style label."""
    return F.concat(F.year(col(c)).cast("string"), F.lit("Q"), F.quarter(col(c)).cast("string"))


def compact_number(c: str | Column) -> Column:
    """From 1e9 ``x.xx B``, from 1e6 ``x.xx M``, anything else the plain number.

    Rounding is half to even, as the report's charting code does.
    """
    v = col(c).cast("double")
    plain = F.regexp_replace(F.regexp_replace(col(c).cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return (F.when(v >= 1e9, F.concat(F.format_string("%.2f", F.bround(v / 1e9, 2)), F.lit(" B")))
            .when(v >= 1e6, F.concat(F.format_string("%.2f", F.bround(v / 1e6, 2)), F.lit(" M")))
            .otherwise(plain))


def attainment_band(c: str | Column) -> Column:
    """Three bands of an attainment rate: at least 100, above 60, the rest."""
    r = col(c)
    return F.when(r >= 100, "top").when(r > 60, "middle").otherwise("bottom")


def html_escape(c: str | Column) -> Column:
    """Escape text for an HTML body; NULL becomes an empty cell."""
    v = F.coalesce(col(c).cast("string"), F.lit(""))
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        v = F.replace(v, F.lit(raw), F.lit(esc))
    return v


def thousands(c: str | Column) -> Column:
    """Whole number with comma thousands separators (half away from zero)."""
    return F.format_number(F.round(col(c).cast("double"), 0), 0)
