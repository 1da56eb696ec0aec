"""Period parsing: every accepted period layout becomes the first day of its month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.config import PERIOD_FORMATS
from wellspark.functions.text import strip_ws

# Shape each layout must have before it is parsed, so that a lenient parse can
# never accept trailing text.
_LAYOUT_SHAPES: dict[str, str] = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyyMM": r"^[0-9]{6}$",
    "yyyy-M": r"^[0-9]{4}-[0-9]{1,2}$",
    "yyyy/M": r"^[0-9]{4}/[0-9]{1,2}$",
    "yyyy-MM": r"^[0-9]{4}-[0-9]{2}$",
}


def parse_layout(text: Column, layout: str) -> Column:
    """Parse text in one layout to a date truncated to the month; NULL if it does not read."""
    shape = _LAYOUT_SHAPES[layout]
    if "HH" in layout:
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(layout)))
    else:
        parsed = F.try_to_date(text, layout)
    return F.when(text.rlike(shape), F.trunc(parsed, "month"))


def parse_free_period(col: Column, formats: tuple[str, ...] = PERIOD_FORMATS) -> Column:
    """First layout of the list that reads the stripped text; impossible dates give NULL."""
    text = strip_ws(col)
    return F.coalesce(*[parse_layout(text, fmt) for fmt in formats])


def date_from_year_month(year: Column, month: Column) -> Column:
    """First day of (year, month); NULL when either is NULL or the month is not 1-12."""
    y = year.cast("int")
    m = month.cast("int")
    ok = y.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def month_label(date: Column) -> Column:
    """'yyyy-MM' of a date, or 'NaT' when the date is missing."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("NaT"))


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Whole calendar months from earlier to later: 12 * dYear + dMonth."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
