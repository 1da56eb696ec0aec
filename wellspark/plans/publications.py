"""What published production looked like at a load time, and what later loads changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.holdings import Rule
from wellspark.functions.numbers import EXACT, exact_sum, round_exact
from wellspark.operators.consolidate import KEY, enrich

_VALUES = ("empresa", "petroleo_m3", "gas_mm3", "agua_m3")


def publication_restatement(kept: DataFrame, rules: list[Rule], before: int, after: int) -> DataFrame:
    """Months and holdings whose published production differs between two load times.

    `kept` are the rows of the play, repeats included; times are microseconds since the epoch. One
    aggregate finds the row that won each well and month at either time. Each publication is
    monthly production as of then; estado tells whether only the later one has the pair ('nueva'),
    only the earlier one ('retirada'), or both with other values ('revisada').
    """
    loaded = F.unix_micros("cargado")
    row = F.struct(F.col("prioridad").isNull().alias("last"), "prioridad", "fila", *_VALUES)
    won = kept.groupBy(*KEY).agg(
        F.min(F.when(loaded <= before, row)).alias("antes"), F.min(F.when(loaded <= after, row)).alias("despues")
    )
    # A row that won both times is enriched once and counts in both publications.
    same = F.col("antes").eqNullSafe(F.col("despues"))
    versions = F.when(same, F.array(_version("despues", True, True))).otherwise(
        F.array(_version("antes", True, False), _version("despues", False, True))
    )
    rows = won.select(*KEY, F.explode(F.filter(versions, lambda v: v["cargada"])).alias("v"))
    fact = enrich(rows.select(*KEY, "v.*"), rules).where("anio is not null and empresa_grupo is not null")

    def published(name: str) -> list[Column]:
        shown = F.col(f"en_{name}")
        boe = F.coalesce(exact_sum(F.when(shown, F.col("boe"))), F.lit(0).cast(EXACT))
        return [
            F.count_if(shown).alias(f"filas_{name}"),
            F.when(F.count_if(shown) > 0, round_exact(boe, 1)).alias(f"boe_{name}"),
            F.count(F.when(shown, F.col("pozo_id"))).alias(f"pozos_{name}"),
        ]

    months = fact.groupBy("anio_mes", "empresa_grupo").agg(*published("antes"), *published("despues"))
    had, has = F.col("filas_antes") > 0, F.col("filas_despues") > 0
    changed = ~F.col("boe_antes").eqNullSafe(F.col("boe_despues")) | (F.col("pozos_antes") != F.col("pozos_despues"))
    estado = F.when(~had, "nueva").when(~has, "retirada").when(changed, "revisada")
    return months.withColumn("estado", estado).where("estado is not null").select(
        "anio_mes", "empresa_grupo", "estado", "boe_antes", "boe_despues",
        F.when(had, F.col("pozos_antes")).alias("pozos_antes"), F.when(has, F.col("pozos_despues")).alias("pozos_despues"),
    )


def _version(name: str, early: bool, late: bool) -> Column:
    return F.struct(
        *(F.col(f"{name}.{value}").alias(value) for value in _VALUES),
        F.col(name).isNotNull().alias("cargada"), F.lit(early).alias("en_antes"), F.lit(late).alias("en_despues"),
    )
