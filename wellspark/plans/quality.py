"""Data-quality rules over the fact table. They only count; no row is changed.

Six row rules are evaluated in a single aggregate pass; the monthly-jump rule
needs the month totals and runs on the (tiny) per-month aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.config import QUALITY_RULES, Limits
from wellspark.functions.numbers import round_half_even
from wellspark.functions.text import is_missing_text


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def negative_cells(fact: DataFrame) -> Column:
    return (
        F.count_if(F.col("petroleo_m3") < 0)
        + F.count_if(F.col("gas_mm3") < 0)
        + F.count_if(F.col("agua_m3") < 0)
    )


def water_cut_out_of_range(col: Column) -> Column:
    return (col < 0) | (col > 100)


ROW_RULES = (
    "produccion_negativa", "fecha_futura", "fecha_invalida", "sin_empresa", "sin_pozo_id",
    "water_cut_invalido",
)


def _row_rule_aggregates(fact: DataFrame, as_of) -> list[Column]:
    return [
        negative_cells(fact).alias("produccion_negativa"),
        F.count_if(F.col("fecha") > _as_of(as_of)).alias("fecha_futura"),
        F.count_if(F.col("fecha").isNull()).alias("fecha_invalida"),
        F.count_if(is_missing_text(F.col("empresa"))).alias("sin_empresa"),
        F.count_if(F.col("pozo_id").isNull()).alias("sin_pozo_id"),
        F.count_if(water_cut_out_of_range(F.col("water_cut_pct"))).alias("water_cut_invalido"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def row_rule_counts(fact: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Counts of the six row rules plus the row total, in one aggregate."""
    return fact.agg(*_row_rule_aggregates(fact, as_of))


def monthly_change(fact: DataFrame) -> DataFrame:
    """Total BOE per month and its absolute relative change from the previous month present.

    'NaT' (undated rows) sorts after every real month. The window runs over
    one row per month, which the calendar bounds.
    """
    totals = fact.groupBy("anio_mes").agg(_boe_total())
    return _with_change(totals).select("anio_mes", "boe_total", "cambio")


def _boe_total() -> Column:
    return F.coalesce(F.sum("boe"), F.lit(0.0)).alias("boe_total")


def _with_change(per_month: DataFrame) -> DataFrame:
    """Adds cambio to a table with one row per anio_mes and its boe_total."""
    prev = F.lag("boe_total").over(Window.orderBy("anio_mes"))
    cur = F.col("boe_total")
    change = (
        F.when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when((F.col("_prev") == 0) & (cur == 0), F.lit(None).cast("double"))
        .when(F.col("_prev") == 0, F.lit(float("inf")))
        .otherwise(F.abs(cur / F.col("_prev") - F.lit(1.0)))
    )
    return per_month.withColumn("_prev", prev).withColumn("cambio", change).drop("_prev")


def monthly_jumps(change: DataFrame, threshold: float = Limits.jump_threshold) -> DataFrame:
    """Months whose change is strictly above the threshold (an infinite change counts)."""
    return change.agg(F.count_if(F.col("cambio") > threshold).alias("saltos"))


def dq_single(fact: DataFrame, rule: str, out: str, as_of=None) -> DataFrame:
    """One rule's count as a one-row table."""
    return row_rule_counts(fact, as_of).select(F.col(rule).alias(out))


def data_quality_report(
    fact: DataFrame,
    as_of: dt.date | str | None = None,
    threshold: float = Limits.jump_threshold,
    rules=QUALITY_RULES,
) -> DataFrame:
    """Seven rules, each with its count, share of all rows, severity and description.

    One pass over the fact table: the row rules are counted per month
    together with the month's BOE total, and that small per-month table gives
    both the rule totals and the month-over-month jumps.
    """
    per_month = _with_change(
        fact.groupBy("anio_mes").agg(*_row_rule_aggregates(fact, as_of), _boe_total())
    )
    counts = per_month.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in ROW_RULES],
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
        F.count_if(F.col("cambio") > threshold).alias("salto_mensual_brusco"),
    )
    entries = [
        F.struct(
            F.lit(name).alias("chequeo"),
            F.col(name).cast("long").alias("registros_afectados"),
            F.lit(severity).alias("severidad"),
            F.lit(text).alias("descripcion"),
        )
        for name, severity, text in rules
    ]
    pct = F.when(
        F.col("_rows") > 0,
        round_half_even(F.col("registros_afectados") / F.col("_rows") * F.lit(100.0), 3),
    ).otherwise(F.lit(0.0))
    return (
        counts.select(F.col("_rows"), F.explode(F.array(*entries)).alias("r"))
        .select("r.*", "_rows")
        .select(
            "chequeo",
            "registros_afectados",
            pct.alias("pct_del_total"),
            "severidad",
            "descripcion",
        )
    )
