"""How complete recent production is: what was known of each month as its reports came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.holdings import Rule
from wellspark.functions.numbers import as_double, exact_sum
from wellspark.operators.consolidate import KEY, enrich

#: Months after a month's end at which its production is looked at.
DELAYS = 12
_DAY = 86_400_000_000


def reporting_triangle(kept: DataFrame, rules: list[Rule], until: int, delays: int = DELAYS) -> DataFrame:
    """BOE and wells of every month as known 1 to `delays` months after its end, beside `until`.

    `kept` are the rows of the play, repeats included; until is in microseconds since the epoch, and
    later loads do not count. Every well and month keeps one row per delay that brought it a report,
    and the best one so far wins, so a later revision replaces the former volumes. Months without any row by then are
    left out, and so are times after `until`.
    """
    loaded = F.unix_micros("cargado")
    rows = enrich(kept.where((loaded <= until) & F.col("fecha").isNotNull()), rules)
    # The first delay at which a row is known; delays + 1 if only `until` comes late enough.
    since = sum((F.when(loaded > _seen_at(delay), 1).otherwise(0) for delay in range(1, delays + 1)), F.lit(1))
    row = F.struct(F.col("prioridad").isNull().alias("last"), "prioridad", "fila", "boe")
    narrow = rows.select(*KEY, since.alias("_since"), row.alias("_row"))
    first = narrow.groupBy(*KEY, "_since").agg(F.min("_row").alias("_row"))
    # A row wins from its delay on, until a delay brings rows again.
    later = Window.partitionBy(*KEY).orderBy("_since")
    won = first.select(
        *KEY, "_since", F.min("_row").over(later)["boe"].alias("boe"), F.lead("_since", 1, delays + 2).over(later).alias("_next")
    )
    names = [f"_{delay}" for delay in range(1, delays + 1)]

    def known(delay: int, name: str) -> Column:
        wins = (F.col("_since") <= delay) & (F.col("_next") > delay)
        boe = F.coalesce(as_double(exact_sum(F.when(wins, F.col("boe")))), F.lit(0.0))
        return F.struct(boe.alias("boe"), F.count(F.when(wins, F.col("pozo_id"))).alias("pozos")).alias(name)

    months = won.groupBy("fecha").agg(*(known(delay, name) for delay, name in enumerate([*names, "_final"], 1)))
    final = F.col("_final.boe")
    return (
        months.select("fecha", final.alias("boe_final"), F.posexplode(F.array(*names)).alias("_at", "_known"))
        .select("fecha", (F.col("_at") + 1).alias("demora"), "_known.boe", "_known.pozos", "boe_final")
        .where(_seen_at(F.col("demora")) <= until)
        .withColumn("completo_pct", F.when(F.col("boe_final") > 0, F.col("boe") / F.col("boe_final") * F.lit(100.0)))
    )


def _seen_at(delay: int | Column) -> Column:
    """Midnight UTC of the first day that lies `delay` months after the end of the month."""
    return F.unix_date(F.add_months("fecha", delay + 1)).cast("long") * _DAY


def recent_months_nowcast(triangle: DataFrame, delays: int = DELAYS) -> DataFrame:
    """What months that are still filling up will come to, by how earlier ones filled up.

    triangle: a stored `reporting_triangle`, a row per month and delay. Months seen at the last delay
    are complete; their growth from a delay to the last one is applied to months that have only
    come to that delay.
    """
    newest = triangle.groupBy("fecha").agg(F.max("demora").alias("demora"), F.max_by("boe", "demora").alias("boe_informado"))
    complete = triangle.join(newest.where(F.col("demora") == delays).select("fecha"), "fecha", "left_semi")
    # A row for each delay.
    filled = complete.groupBy("demora").agg(as_double(exact_sum("boe")).alias("boe"))
    full = F.max(F.when(F.col("demora") == delays, F.col("boe"))).over(Window.partitionBy(F.lit(0)))
    factors = filled.withColumn("_full", full).select("demora", F.when(F.col("boe") > 0, F.col("_full") / F.col("boe")).alias("factor"))
    return newest.where(F.col("demora") < delays).join(factors, "demora", "left").select(
        "fecha", "demora", "boe_informado", "factor", (F.col("boe_informado") * F.col("factor")).alias("boe_estimado")
    )
