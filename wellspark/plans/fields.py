"""Fields of wells whose own rows do not name one, taken from other rows of the same well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.numbers import as_double, exact_sum

#: Cleaned field names that stand for none.
NO_FIELD = ("", "NAN", "NONE")
ORIGIN = "origen_yacimiento"


def well_fields(kept: DataFrame) -> DataFrame:
    """The field of each well: the first one known in reading order, over all its rows."""
    named = kept.where(F.col("pozo_id").isNotNull() & F.col("yacimiento").isNotNull() & ~F.col("yacimiento").isin(*NO_FIELD))
    first = F.struct(F.col("prioridad").isNull(), "prioridad", "fila", "yacimiento")
    return named.groupBy("pozo_id").agg(F.min(first)["yacimiento"].alias("_field"))


def with_fields(fact: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of a stored fact table with completed fields, and in ORIGIN how each got its own.

    `kept` are the rows of the play before deduplication. A row with a field keeps it ('dado'), others take
    their well's ('completado') or have none ('desconocido').
    """
    known = F.coalesce(~F.col("yacimiento").isin(*NO_FIELD), F.lit(False))
    given = fact.where(known).withColumn(ORIGIN, F.lit("dado"))
    # Rows without a well stay out of the join, where they would all meet in one task.
    nowhere = fact.where(~known & F.col("pozo_id").isNull()).withColumn("yacimiento", F.lit(None).cast("string"))
    found = (
        fact.where(~known & F.col("pozo_id").isNotNull()).join(well_fields(kept), "pozo_id", "left")
        .withColumn("yacimiento", F.col("_field")).drop("_field")
        .withColumn(ORIGIN, F.when(F.col("yacimiento").isNull(), "desconocido").otherwise("completado"))
    )
    return given.unionByName(found).unionByName(nowhere.withColumn(ORIGIN, F.lit("desconocido")))


def field_production_completed(completed: DataFrame) -> DataFrame:
    """Yearly production per field and holding; what no field is known for stays, under NULL."""
    total = lambda name: F.coalesce(as_double(exact_sum(name)), F.lit(0.0)).alias(name)
    return (
        completed.where("empresa_grupo is not null and anio is not null")
        .groupBy("yacimiento", "empresa_grupo", "anio")
        .agg(total("petroleo_m3"), total("gas_mm3"), total("boe"), F.countDistinct("pozo_id").alias("pozos"))
    )
