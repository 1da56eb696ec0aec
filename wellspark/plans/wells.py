"""Per-well histories: first record, cohorts, age, cumulative curves, gaps, transfers.

After deduplication a well has at most one row per month, so a window
partitioned by pozo_id holds at most one row per calendar month of that well:
its size is bounded by the calendar, not by the data volume. Successive
windows and aggregates by pozo_id reuse one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.config import Limits
from wellspark.functions.dates import month_label, months_between_whole
from wellspark.functions.numbers import as_double, exact_avg, exact_sum, round_exact, round_half_even


def _first_non_null(col: str):
    """Value of `col` at the smallest (prioridad, fila) among rows where it is set."""
    ordered = F.struct(
        F.col("prioridad").alias("p"), F.col("fila").alias("f"), F.col(col).alias("v")
    )
    return F.min(F.when(F.col(col).isNotNull(), ordered))["v"]


def well_first_seen(fact: DataFrame) -> DataFrame:
    """First month on record per well, with the holding and field of its first row read."""
    return (
        fact.where(F.col("pozo_id").isNotNull())
        .groupBy("pozo_id")
        .agg(
            F.min("fecha").alias("primer_mes"),
            _first_non_null("empresa_grupo").alias("empresa_grupo"),
            _first_non_null("yacimiento").alias("yacimiento"),
        )
        .select(
            "pozo_id",
            "primer_mes",
            month_label(F.col("primer_mes")).alias("anio_mes_inicio"),
            "empresa_grupo",
            "yacimiento",
        )
    )


def new_wells(first_seen: DataFrame) -> DataFrame:
    """Wells starting per month and credited holding ('NaT' for undated wells)."""
    return (
        first_seen.where(F.col("empresa_grupo").isNotNull())
        .groupBy("anio_mes_inicio", "empresa_grupo")
        .agg(F.count(F.lit(1)).alias("pozos_nuevos"))
    )


def well_cohort_age(fact: DataFrame) -> DataFrame:
    """Dated rows of known wells with cohort (start year) and month of life.

    Keeps every fact column, so downstream curves need no join back.
    """
    dated = fact.where(F.col("pozo_id").isNotNull() & F.col("fecha").isNotNull())
    f0 = F.min("fecha").over(Window.partitionBy("pozo_id"))
    return (
        dated.withColumn("_f0", f0)
        .withColumn("cohorte", F.year("_f0"))
        .withColumn("mes_vida", months_between_whole(F.col("fecha"), F.col("_f0")))
        .drop("_f0")
    )


def production_treadmill(aged: DataFrame, base_age: int = 12) -> DataFrame:
    """Each month's BOE from wells at least `base_age` months old and from newer ones.

    The decline of the old wells is measured against all production of the same month a year
    earlier. That look back is a window over one row per month.
    """
    old = F.col("mes_vida") >= base_age
    total = lambda rows: F.coalesce(as_double(exact_sum(F.when(rows, F.col("boe")))), F.lit(0.0))
    months = aged.groupBy("fecha").agg(total(F.lit(True)).alias("boe"), total(old).alias("boe_base"), total(~old).alias("boe_nuevo"))
    year_before = Window.partitionBy(F.month("fecha")).orderBy(F.year("fecha")).rangeBetween(-1, -1)
    before = F.col("boe_anterior")
    return months.withColumn("boe_anterior", F.max("boe").over(year_before)).select(
        "fecha", "boe", "boe_anterior", "boe_base", "boe_nuevo",
        F.when(before > 0, (1 - F.col("boe_base") / before) * F.lit(100.0)).alias("declinacion_base_pct"),
    )


def _cell_filter(limits: Limits):
    return (F.col("_wells") >= limits.cohort_min_wells) & (
        F.col("mes_vida") <= limits.cohort_max_age
    )


def cohort_decline_curves(aged: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Mean oil, gas and BOE per (cohort, month of life) cell with enough wells."""
    return (
        aged.where(F.col("mes_vida") <= limits.cohort_max_age)
        .groupBy("cohorte", "mes_vida")
        .agg(
            F.countDistinct("pozo_id").alias("_wells"),
            exact_avg("petroleo_m3").alias("_oil"),
            exact_avg("gas_mm3").alias("_gas"),
            exact_avg("boe").alias("_boe"),
        )
        .where(_cell_filter(limits))
        .select(
            "cohorte",
            "mes_vida",
            F.col("_wells").alias("pozos_en_muestra"),
            round_exact(F.col("_oil"), 1).alias("petroleo_prom_m3"),
            round_exact(F.col("_gas"), 1).alias("gas_prom_mm3"),
            round_exact(F.col("_boe"), 1).alias("boe_prom"),
        )
    )


def type_curve_percentiles(
    aged: DataFrame, limits: Limits = Limits(), accuracy: int = 10_000
) -> DataFrame:
    """P10, P50 and P90 monthly oil per cohort cell, from a mergeable quantile sketch.

    The sketch keeps a bounded summary per cell (rank error 1/accuracy of the
    cell's rows) and always returns values that occur in the cell.
    """
    q = F.percentile_approx("petroleo_m3", [0.1, 0.5, 0.9], accuracy)
    return (
        aged.where(F.col("mes_vida") <= limits.cohort_max_age)
        .groupBy("cohorte", "mes_vida")
        .agg(F.countDistinct("pozo_id").alias("_wells"), q.alias("_q"))
        .where(_cell_filter(limits))
        .select(
            "cohorte",
            "mes_vida",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def cumulative_production_by_age(aged: DataFrame) -> DataFrame:
    """Running oil, gas and BOE of every well by month, in month order."""
    w = (
        Window.partitionBy("pozo_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return aged.select(
        "pozo_id",
        "fecha",
        "cohorte",
        "mes_vida",
        exact_sum("petroleo_m3").over(w).cast("double").alias("petroleo_acum"),
        exact_sum("gas_mm3").over(w).cast("double").alias("gas_acum"),
        exact_sum("boe").over(w).cast("double").alias("boe_acum"),
    )


def cohort_cumulative_curve(cumulative: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Mean cumulative BOE per well by cohort and month of life."""
    return (
        cumulative.where(F.col("mes_vida") <= limits.cohort_max_age)
        .groupBy("cohorte", "mes_vida")
        .agg(F.countDistinct("pozo_id").alias("_wells"), exact_avg("boe_acum").alias("_boe"))
        .where(_cell_filter(limits))
        .select(
            "cohorte",
            "mes_vida",
            F.col("_wells").alias("pozos"),
            round_exact(F.col("_boe"), 1).alias("boe_acum_prom"),
        )
    )


def peak_rate_by_well(aged: DataFrame, first_months: int = 12) -> DataFrame:
    """Peak monthly oil in the first year of life and the earliest month reaching it."""
    best = F.max(
        F.struct(F.col("petroleo_m3").alias("oil"), (-F.col("mes_vida")).alias("neg_age"))
    )
    return (
        aged.where(F.col("mes_vida") <= first_months - 1)
        .groupBy("pozo_id", "cohorte")
        .agg(best.alias("_b"))
        .select(
            "pozo_id",
            "cohorte",
            F.col("_b.oil").alias("petroleo_pico"),
            (-F.col("_b.neg_age")).cast("int").alias("mes_pico"),
        )
    )


def first_year_decline(aged: DataFrame, later_month: int = 12) -> DataFrame:
    """Fall in oil rate from month of life 0 to `later_month`, for wells with both."""
    at0 = F.max(F.when(F.col("mes_vida") == 0, F.col("petroleo_m3")))
    at12 = F.max(F.when(F.col("mes_vida") == later_month, F.col("petroleo_m3")))
    return (
        aged.where(F.col("mes_vida").isin(0, later_month))
        .groupBy("pozo_id", "cohorte")
        .agg(at0.alias("petroleo_0"), at12.alias("petroleo_12"))
        .where((F.col("petroleo_0") > 0) & F.col("petroleo_12").isNotNull())
        .select(
            "pozo_id",
            "cohorte",
            "petroleo_0",
            "petroleo_12",
            round_half_even(
                (F.lit(1.0) - F.col("petroleo_12") / F.col("petroleo_0")) * F.lit(100.0), 2
            ).alias("declinacion_pct"),
        )
    )


def well_gaps(fact: DataFrame) -> DataFrame:
    """Runs of missing months between consecutive reported months of each well."""
    months = (
        fact.where(F.col("pozo_id").isNotNull() & F.col("fecha").isNotNull())
        .select("pozo_id", "fecha")
        .distinct()
    )
    prev = F.lag("fecha").over(Window.partitionBy("pozo_id").orderBy("fecha"))
    return (
        months.withColumn("_prev", prev)
        .withColumn("_gap", months_between_whole(F.col("fecha"), F.col("_prev")) - 1)
        .where(F.col("_gap") > 0)
        .select(
            "pozo_id",
            F.add_months("_prev", 1).alias("desde"),
            F.add_months("fecha", -1).alias("hasta"),
            F.col("_gap").cast("int").alias("meses"),
        )
    )


def operator_transfers(fact: DataFrame) -> DataFrame:
    """Months where a well's holding differs from its previous month present."""
    rows = fact.where(
        F.col("pozo_id").isNotNull() & F.col("fecha").isNotNull() & F.col("empresa_grupo").isNotNull()
    )
    prev = F.lag("empresa_grupo").over(Window.partitionBy("pozo_id").orderBy("fecha"))
    return (
        rows.select("pozo_id", "fecha", "empresa_grupo", prev.alias("desde_grupo"))
        .where(F.col("desde_grupo").isNotNull() & (F.col("desde_grupo") != F.col("empresa_grupo")))
        .select("pozo_id", "fecha", "desde_grupo", F.col("empresa_grupo").alias("hacia_grupo"))
    )
