"""Operator name -> parent holding, as one native CASE expression.

The rule set is configuration (tens of patterns), so it is read once into an
ordered list and compiled into a `when` chain that runs inside whole-stage
codegen; no join or Python call per row is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.config import DEFAULT_HOLDING_RULES, OTHER_HOLDING

Rule = tuple[str, str]  # (pattern, holding), in match order


def rules_from_defaults(
    groups: Sequence[tuple[str, Sequence[str]]] = DEFAULT_HOLDING_RULES,
) -> list[Rule]:
    """Flatten (holding, patterns) groups into ordered (pattern, holding) pairs."""
    return [(pattern, holding) for holding, patterns in groups for pattern in patterns]


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Ordered (pattern, holding) pairs of a rule table.

    The table has pattern_id, rule_order, holding and pattern; lower
    rule_order matches first, pattern_id breaks ties.
    """
    rows = (
        rules.select("rule_order", "pattern_id", "pattern", "holding")
        .orderBy("rule_order", "pattern_id")
        .collect()
    )
    return [(r["pattern"], r["holding"]) for r in rows if r["pattern"] is not None]


def first_word_capitalized(name: Column) -> Column:
    """First run of non-space characters, first letter upper and the rest lower."""
    word = F.regexp_extract(name, r"(?U)\S+", 0)
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30)))


def holding_of(name: Column, rules: Iterable[Rule], other: str = OTHER_HOLDING) -> Column:
    """Holding of a cleaned operator name.

    The first rule whose pattern occurs in the name wins (plain substring,
    case and accents as written). Without a match: the first word
    capitalized; a blank name gives `other`. NULL is read as 'NAN'.
    """
    text = F.coalesce(name, F.lit("NAN"))
    fallback = F.when(F.regexp_extract(text, r"(?U)\S+", 0) == "", F.lit(other)).otherwise(
        first_word_capitalized(text)
    )
    expr = None
    for pattern, holding in rules:
        cond = text.contains(F.lit(pattern))
        expr = F.when(cond, F.lit(holding)) if expr is None else expr.when(cond, F.lit(holding))
    return fallback if expr is None else expr.otherwise(fallback)
