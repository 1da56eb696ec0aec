"""Numeric expressions: half-to-even rounding, measure parsing, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.text import strip_ws

# A measure cell counts only when it is an optional sign, digits and an
# optional point with digits, after stripping white space.
_NUMERIC_TEXT = r"^[+-]?[0-9]+(?:\.[0-9]+)?$"


def round_half_even(col: Column, places: int = 0) -> Column:
    """Round half to even after scaling, as NumPy does: rint(x * 10^d) / 10^d.

    Adding 0.0 turns a negative zero into 0.
    """
    if places == 0:
        return F.rint(col) + F.lit(0.0)
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def parse_measure_text(col: Column) -> Column:
    """Volume from a text cell: a plain decimal number, else 0 (junk and NULL).

    '1,5', 'NaN', 'abc', '1d', 'NA' and blanks become 0; negatives stay.
    """
    number = strip_ws(col)
    return F.when(number.rlike(_NUMERIC_TEXT), number.cast("double")).otherwise(F.lit(0.0))


def measure_or_zero(col: Column) -> Column:
    """Volume from a typed numeric cell: NULL and NaN become 0."""
    as_double = col.cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))


# Volumes are summed as decimals: a double sum depends on the order of its
# terms (so on partitioning), and a rounded result can flip at a .x5 tie.
EXACT = "decimal(38,10)"


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double column (as a decimal; NULL when all are NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT))


def exact_avg(col: Column | str) -> Column:
    """Order-independent mean of a double column (as a decimal)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast(EXACT))


def round_exact(col: Column, places: int) -> Column:
    """Half-to-even rounding of an exact decimal, returned as a double."""
    return F.bround(col, places).cast("double") + F.lit(0.0)


def as_double(col: Column) -> Column:
    return col.cast("double")
