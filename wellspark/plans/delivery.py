"""The fact table of a folder of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wellspark.config import PlayRules
from wellspark.functions.holdings import Rule
from wellspark.plans.fact import CSV_FACT_COLUMNS, FactPlan, plan_from_canonical
from wellspark.sources.csv_files import read_delivery, scan_delivery


def plan_delivery(spark: SparkSession, folder: str, rules: list[Rule], play: PlayRules = PlayRules()) -> FactPlan:
    """The consolidation of a folder of CSV files: read, map, normalize, filter, dedup, enrich.

    The published fact table gets every column without a canonical name as a column of its own.
    """
    delivery = scan_delivery(spark, folder)
    canonical = read_delivery(spark, delivery)
    taken = {name.lower() for name in CSV_FACT_COLUMNS}
    others = [F.col("otros")[name].alias(f"{name}_original" if name in taken else name) for name in delivery.other_columns()]
    return plan_from_canonical(
        canonical, rules, play=play, has_field=any("yacimiento" in layout.origins() for layout in delivery.layouts),
        published=(*CSV_FACT_COLUMNS, *others), problems=delivery.skipped,
    )
