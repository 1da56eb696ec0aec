"""Column expressions shared by the operators: text, numbers, dates and holdings."""

from wellspark.functions.dates import (
    date_from_year_month,
    month_label,
    months_between_whole,
    parse_free_period,
)
from wellspark.functions.holdings import holding_of, rules_from_defaults, rules_from_table
from wellspark.functions.numbers import (
    measure_or_zero,
    parse_measure_text,
    round_half_even,
)
from wellspark.functions.text import canonical_well_id, clean_dimension, is_missing_text, strip_ws

__all__ = [
    "canonical_well_id",
    "clean_dimension",
    "date_from_year_month",
    "holding_of",
    "is_missing_text",
    "measure_or_zero",
    "month_label",
    "months_between_whole",
    "parse_free_period",
    "parse_measure_text",
    "round_half_even",
    "rules_from_defaults",
    "rules_from_table",
    "strip_ws",
]
