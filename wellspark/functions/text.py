"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.config import MISSING_TEXT

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space. (`trim` alone only removes ASCII spaces.)
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_dimension(col: Column) -> Column:
    """Canonical spelling of a text dimension: stripped, upper case, NULL as 'NAN'.

    Only use on a column the source actually has; an absent column stays NULL.
    """
    return F.upper(strip_ws(F.coalesce(col.cast("string"), F.lit("NAN"))))


def is_missing_text(col: Column) -> Column:
    """True for NULL or a cleaned 'no value' spelling ('', 'NAN', 'NONE')."""
    return col.isNull() | col.isin(*MISSING_TEXT)


def canonical_well_id(col: Column) -> Column:
    """Well id as text: numeric-looking ids become plain digits.

    '0123', ' 123 ' and '123.0' all give '123'; other values stay exactly as
    given; NULL or blank gives NULL.
    """
    text = col.cast("string")
    trimmed = strip_ws(text)
    digits = F.regexp_extract(trimmed, r"^([0-9]+)(?:\.0)?$", 1)
    plain = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return (
        F.when(text.rlike("^[1-9][0-9]*\\z"), text)  # plain digits already, as most ids are
        .when(text.isNull() | (trimmed == ""), F.lit(None).cast("string"))
        .when(digits != "", plain)
        .otherwise(text)
    )
