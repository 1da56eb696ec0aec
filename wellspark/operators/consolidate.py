"""Play filter, well-month deduplication, holding classification and derived measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.config import Factors, PlayRules
from wellspark.functions.dates import month_label
from wellspark.functions.holdings import Rule, holding_of
from wellspark.functions.numbers import round_half_even

KEY = ("pozo_id", "fecha")


def row_order() -> list[Column]:
    """Reading order of rows: source priority, then line in the source."""
    return [F.col("prioridad").asc_nulls_last(), F.col("fila").asc_nulls_last()]


def _contains(col: Column, text: str) -> Column:
    """Substring test where NULL never matches."""
    return F.coalesce(col.contains(F.lit(text)), F.lit(False))


def play_predicate(rules: PlayRules = PlayRules()) -> Column:
    """Row belongs to the play, testing only the columns its source has.

    On canonical rows an absent column is NULL, while a present but empty
    value reads 'NAN', so the NULL test tells which columns a source has.
    """
    cuenca, formacion, tipo = F.col("cuenca"), F.col("formacion"), F.col("tipo_recurso")
    basin_ok = cuenca.isNull() | _contains(cuenca, rules.basin)
    nonconv = _contains(tipo, rules.resource_type)
    formation_missing = formacion.isin(*rules.missing_formation)
    formation_ok = (
        F.when(
            formacion.isNotNull(),
            _contains(formacion, rules.formation) | (formation_missing & nonconv),
        )
        .when(tipo.isNotNull(), nonconv)
        .otherwise(F.lit(True))
    )
    return basin_ok & formation_ok


def filter_play(canonical: DataFrame, rules: PlayRules = PlayRules()) -> DataFrame:
    """Keep the canonical rows of the target play; repeats stay."""
    return canonical.where(play_predicate(rules))


def dedup_well_month(rows: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One row per (pozo_id, fecha), NULL equal to NULL: the first in (prioridad, fila).

    Planned as a row_number() = 1 window, which Spark turns into a group
    limit on both sides of the shuffle: a hot key is cut to one row per map
    task before it is exchanged, so a key holding a third of the rows does not
    land whole on one reducer. `order` replaces the reading order (for
    sources ranked by another column).

    The rows are sorted by one number made of well and month first, which
    tells nearly all keys apart without comparing their texts.
    """
    place = F.shiftleft(F.hash("pozo_id").cast("long"), 32) + F.coalesce(F.unix_date("fecha"), F.lit(0))
    w = Window.partitionBy(place, *KEY).orderBy(*(order or row_order()))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def classify_operators(canonical: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Each distinct operator spelling with its holding (NULL operators left out)."""
    rules = list(rules)
    return (
        canonical.select("empresa")
        .where(F.col("empresa").isNotNull())
        .distinct()
        .select("empresa", holding_of(F.col("empresa"), rules).alias("empresa_grupo"))
    )


def enrich(df: DataFrame, rules: Iterable[Rule], factors: Factors = Factors()) -> DataFrame:
    """Add holding, calendar columns, BOE, gas volume, water cut and gas-oil ratio."""
    oil, gas, water = F.col("petroleo_m3"), F.col("gas_mm3"), F.col("agua_m3")
    liquid = oil + water
    gas_m3 = gas * F.lit(factors.gas_m3)
    return df.select(
        "*",
        holding_of(F.col("empresa"), list(rules)).alias("empresa_grupo"),
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        month_label(F.col("fecha")).alias("anio_mes"),
        round_half_even(oil * F.lit(factors.oil_boe) + gas * F.lit(factors.gas_boe)).alias("boe"),
        gas_m3.alias("gas_m3"),
        F.when(liquid > 0, round_half_even(water / liquid * F.lit(100.0), 2)).alias(
            "water_cut_pct"
        ),
        F.when(oil > 0, round_half_even(gas_m3 / oil, 1)).alias("gor"),
    )
