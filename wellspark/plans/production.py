"""Production tables over the fact table: by month, field, well, year and holding.

All of them are grouped aggregates with partial (map-side) aggregation, so a
hot holding or month is pre-summed in every task before the shuffle. NULL group
keys are dropped first, since a missing key is not a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.config import HAS_FIELD, Limits, STAGE_MATURE, STAGE_NO_DATA
from wellspark.functions.numbers import as_double, exact_avg, exact_sum, round_exact, round_half_even


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _field_known(fact: DataFrame) -> Column:
    """Rows with a field; all rows if no source names fields, which then stay NULL."""
    known = F.col("yacimiento").isNotNull()
    return known | ~F.col(HAS_FIELD) if HAS_FIELD in fact.columns else known


def _sum0(col: str) -> Column:
    """Exact sum as a double, where an all-NULL group gives 0."""
    return F.coalesce(as_double(exact_sum(col)), F.lit(0.0))


def _dsum0(col: str) -> Column:
    """Exact sum kept as a decimal (for rounding), where an all-NULL group gives 0."""
    return F.coalesce(exact_sum(col), F.lit(0).cast("decimal(38,10)"))


def monthly_production(fact: DataFrame) -> DataFrame:
    """Oil, gas, water and BOE per month and holding, with reporting wells."""
    return (
        fact.where(_not_null("anio", "mes", "empresa_grupo"))
        .groupBy("anio_mes", "anio", "mes", "empresa_grupo")
        .agg(
            _dsum0("petroleo_m3").alias("petroleo_m3"),
            _dsum0("gas_mm3").alias("gas_mm3"),
            _sum0("agua_m3").alias("agua_m3"),
            _dsum0("boe").alias("boe"),
            F.count("pozo_id").alias("pozos_activos"),
        )
        .select(
            "anio_mes", "anio", "mes", "empresa_grupo",
            round_exact(F.col("petroleo_m3"), 1).alias("petroleo_m3"),
            round_exact(F.col("gas_mm3"), 1).alias("gas_mm3"),
            F.col("agua_m3"),
            round_exact(F.col("boe"), 1).alias("boe"),
            "pozos_activos",
        )
    )


def field_production(fact: DataFrame) -> DataFrame:
    """Yearly oil, gas and BOE per field and holding, with distinct wells."""
    return (
        fact.where(_not_null("empresa_grupo", "anio") & _field_known(fact))
        .groupBy("yacimiento", "empresa_grupo", "anio")
        .agg(
            _sum0("petroleo_m3").alias("petroleo_m3"),
            _sum0("gas_mm3").alias("gas_mm3"),
            _sum0("boe").alias("boe"),
            F.countDistinct("pozo_id").alias("pozos"),
        )
    )


LIFETIME_KEYS = ("pozo_id", "empresa_grupo", "yacimiento", "formacion")


def well_lifetime_totals(fact: DataFrame) -> DataFrame:
    """Totals per well group (well, holding, field, formation) over its life."""
    return (
        fact.where(_not_null("pozo_id", "empresa_grupo", "formacion") & _field_known(fact))
        .groupBy(*LIFETIME_KEYS)
        .agg(
            _sum0("petroleo_m3").alias("petroleo_total_m3"),
            _sum0("gas_mm3").alias("gas_total_mm3"),
            _sum0("boe").alias("boe_acumulado"),
            F.count("anio_mes").alias("meses_activo"),
            F.min("fecha").alias("primer_mes"),
            F.max("fecha").alias("ultimo_mes"),
        )
    )


def top_wells(lifetime: DataFrame, n: int = Limits.top_n) -> DataFrame:
    """The n well groups with the most BOE, ranked 1..n (ties by the keys).

    Planned as a top-k (each task keeps its n best) so only n rows per task
    reach the single final ranking step.
    """
    order = [F.col("boe_acumulado").desc(), *[F.col(k).asc() for k in LIFETIME_KEYS]]
    top = lifetime.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, *lifetime.columns)


def stage_of(mean_water_cut: Column, bounds=Limits.stage_bounds) -> Column:
    """Maturity stage of a rounded mean water cut."""
    expr = F.when(mean_water_cut.isNull(), F.lit(STAGE_NO_DATA))
    for bound, label in bounds:
        expr = expr.when(mean_water_cut < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(STAGE_MATURE))


def well_efficiency(fact: DataFrame) -> DataFrame:
    """Mean water cut, GOR and oil per producing well group, with its stage."""
    wc = round_exact(exact_avg("water_cut_pct"), 1)
    return (
        fact.where((F.col("petroleo_m3") > 0) & _not_null("pozo_id", "empresa_grupo") & _field_known(fact))
        .groupBy("pozo_id", "empresa_grupo", "yacimiento")
        .agg(
            wc.alias("water_cut_prom"),
            round_exact(exact_avg("gor"), 1).alias("gor_prom"),
            as_double(exact_avg("petroleo_m3")).alias("petroleo_prom_m3"),
            F.count("anio_mes").alias("meses"),
        )
        .withColumn("etapa_pozo", stage_of(F.col("water_cut_prom")))
    )


def well_efficiency_volume_weighted(fact: DataFrame) -> DataFrame:
    """Water cut and GOR of every producing well group, weighted by volume, beside the published means.

    A mean over months counts a month of 1 m3 as much as one of 1,000; the ratios of summed volumes
    do not.
    """
    cut_known = F.col("water_cut_pct").isNotNull()
    oil, water = (as_double(exact_sum(F.when(cut_known, F.col(c)))) for c in ("petroleo_m3", "agua_m3"))
    return (
        fact.where((F.col("petroleo_m3") > 0) & _not_null("pozo_id", "empresa_grupo") & _field_known(fact))
        .groupBy("pozo_id", "empresa_grupo", "yacimiento")
        .agg(
            round_exact(exact_avg("water_cut_pct"), 1).alias("water_cut_prom"),
            F.try_divide(water, oil + water).alias("_cut"),
            round_exact(exact_avg("gor"), 1).alias("gor_prom"),
            F.try_divide(_sum0("gas_m3"), _sum0("petroleo_m3")).alias("gor_vol"),
        )
        .select(
            "pozo_id", "empresa_grupo", "yacimiento", "water_cut_prom",
            (F.col("_cut") * F.lit(100.0)).alias("water_cut_vol"), "gor_prom", "gor_vol",
        )
    )


def _year_holding_month(fact: DataFrame) -> DataFrame:
    """BOE per (year, holding, month): the small base of the share tables."""
    return (
        fact.where(F.col("anio").isNotNull())
        .groupBy("anio", "empresa_grupo", "anio_mes")
        .agg(_sum0("boe").alias("boe"))
    )


def partial_years(fact: DataFrame, full_year_months: int = Limits.full_year_months) -> DataFrame:
    """Distinct months per year over all rows, and whether the year is partial."""
    return (
        fact.where(F.col("anio").isNotNull())
        .groupBy("anio")
        .agg(F.countDistinct("anio_mes").alias("meses"))
        .withColumn("anio_parcial", F.col("meses") < F.lit(full_year_months))
    )


def market_share(fact: DataFrame, full_year_months: int = Limits.full_year_months) -> DataFrame:
    """Each holding's share of the year's BOE, flagged when the year is partial.

    One aggregate to (year, holding, month) is the only pass over the fact
    table; the year's month count and BOE total are windows over that small
    result (a year holds at most months x holdings rows).
    """
    base = _year_holding_month(fact).withColumn(
        "_meses", F.size(F.collect_set("anio_mes").over(Window.partitionBy("anio")))
    )
    per_holding = (
        base.where(F.col("empresa_grupo").isNotNull())
        .groupBy("anio", "empresa_grupo")
        .agg(_sum0("boe").alias("boe"), F.max("_meses").alias("_meses"))
    )
    total = F.sum("boe").over(Window.partitionBy("anio"))
    return per_holding.withColumn("_total", total).select(
        "anio",
        "empresa_grupo",
        "boe",
        F.when(
            F.col("_total") != 0,
            round_half_even(F.col("boe") / F.col("_total") * F.lit(100.0), 2),
        ).alias("market_share_pct"),
        (F.col("_meses") < F.lit(full_year_months)).alias("anio_parcial"),
    )


def holding_yoy_growth(share: DataFrame) -> DataFrame:
    """Each holding's BOE against its BOE of the previous calendar year.

    The previous year is a range frame of exactly one year back, so a missing
    year gives NULL; the window runs over the share table (a row per year and
    holding), partitioned by holding.
    """
    prev_year = Window.partitionBy("empresa_grupo").orderBy("anio").rangeBetween(-1, -1)
    return share.select(
        "anio",
        "empresa_grupo",
        "boe",
        F.sum("boe").over(prev_year).alias("boe_anterior"),
        "anio_parcial",
    ).select(
        "anio",
        "empresa_grupo",
        "boe",
        "boe_anterior",
        F.when(
            F.col("boe_anterior") != 0,
            round_half_even((F.col("boe") / F.col("boe_anterior") - 1) * F.lit(100.0), 2),
        ).alias("variacion_pct"),
        "anio_parcial",
    )


def holding_concentration(share: DataFrame) -> DataFrame:
    """Per year: holdings, the leader and its share, and the Herfindahl index."""
    total = F.sum("boe").over(Window.partitionBy("anio"))
    pct = F.col("boe") / F.col("_total") * F.lit(100.0)
    leader = F.min(F.struct((-F.col("boe")).alias("neg_boe"), F.col("empresa_grupo").alias("h")))
    return (
        share.withColumn("_total", total)
        .where(F.col("_total") > 0)
        .groupBy("anio")
        .agg(
            F.count(F.lit(1)).alias("holdings"),
            leader.alias("_leader"),
            F.sum(pct * pct).alias("hhi"),
            F.max("_total").alias("_total"),
        )
        .select(
            "anio",
            "holdings",
            F.col("_leader.h").alias("lider"),
            (-F.col("_leader.neg_boe") / F.col("_total") * F.lit(100.0)).alias("lider_pct"),
            "hhi",
        )
    )


def holding_active_wells_by_year(fact: DataFrame) -> DataFrame:
    """Per year and holding: reporting wells, wells with oil and BOE per well."""
    return (
        fact.where(_not_null("anio", "empresa_grupo", "pozo_id"))
        .groupBy("anio", "empresa_grupo")
        .agg(
            F.countDistinct("pozo_id").alias("pozos"),
            F.countDistinct(F.when(F.col("petroleo_m3") > 0, F.col("pozo_id"))).alias(
                "pozos_con_petroleo"
            ),
            _sum0("boe").alias("_boe"),
        )
        .select(
            "anio",
            "empresa_grupo",
            "pozos",
            "pozos_con_petroleo",
            (F.col("_boe") / F.col("pozos")).alias("boe_por_pozo"),
        )
    )


def water_cut_by_holding_month(fact: DataFrame) -> DataFrame:
    """Volume-weighted water cut per holding and month."""
    return (
        fact.where(_not_null("anio", "empresa_grupo", "agua_m3"))
        .groupBy("anio_mes", "empresa_grupo")
        .agg(
            _sum0("agua_m3").alias("agua"),
            F.coalesce(
                as_double(exact_sum(F.col("petroleo_m3").cast("decimal(38,10)") + F.col("agua_m3").cast("decimal(38,10)"))),
                F.lit(0.0),
            ).alias("liquido"),
        )
        .withColumn(
            "water_cut_pct",
            F.when(
                F.col("liquido") > 0,
                round_half_even(F.col("agua") / F.col("liquido") * F.lit(100.0), 2),
            ),
        )
    )


def gor_by_field_year(fact: DataFrame) -> DataFrame:
    """Volume-weighted gas-oil ratio per field and year."""
    return (
        fact.where(_not_null("yacimiento", "anio") & (F.col("petroleo_m3") > 0))
        .groupBy("yacimiento", "anio")
        .agg(_sum0("gas_m3").alias("gas_m3"), _sum0("petroleo_m3").alias("petroleo_m3"))
        .withColumn("gor", round_half_even(F.col("gas_m3") / F.col("petroleo_m3"), 1))
    )


def well_stage_counts(efficiency: DataFrame) -> DataFrame:
    """Well groups per holding and maturity stage, with their mean oil."""
    return efficiency.groupBy("empresa_grupo", "etapa_pozo").agg(
        F.count(F.lit(1)).alias("filas"),
        as_double(exact_avg("petroleo_prom_m3")).alias("petroleo_prom_m3"),
    )


def top_fields_by_year(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k fields with the most BOE each year, over all holdings."""
    per_field = (
        fact.where(_not_null("empresa_grupo", "anio") & _field_known(fact))
        .groupBy("anio", "yacimiento")
        .agg(_sum0("boe").alias("boe"), F.countDistinct("pozo_id").alias("pozos"))
    )
    w = Window.partitionBy("anio").orderBy(F.col("boe").desc(), F.col("yacimiento").asc())
    return (
        per_field.withColumn("puesto", F.row_number().over(w))
        .where(F.col("puesto") <= k)
        .select("anio", "puesto", "yacimiento", "boe", "pozos")
    )


def dataset_summary(fact: DataFrame) -> DataFrame:
    """Covered period and exact counts of rows, wells, holdings and fields."""
    return fact.agg(
        F.date_format(F.min("fecha"), "yyyy-MM").alias("periodo_desde"),
        F.date_format(F.max("fecha"), "yyyy-MM").alias("periodo_hasta"),
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct("pozo_id").alias("pozos"),
        F.countDistinct("empresa_grupo").alias("empresas"),
        F.when(F.count("yacimiento") > 0, F.countDistinct("yacimiento")).alias("yacimientos"),
    )


def approx_distinct_wells_by_month(fact: DataFrame) -> DataFrame:
    """Distinct wells per month and holding.

    The fact table has one row for each well and month, so a plain count is exact and
    needs no sketch.
    """
    rows = fact.where(_not_null("anio", "empresa_grupo", "pozo_id"))
    return rows.groupBy("anio_mes", "empresa_grupo").agg(F.count("pozo_id").alias("pozos_aprox"))
