"""One id for each well, also where a source names it by its name alone.

The historical file gives wells both a numeric id and a name. That makes a map from names to ids
over the whole history, in the play or not. Rows that only carry a name get their id from it
before deduplication, so that their months meet those of the other sources.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import strip_ws
from wellspark.operators.canonical import RESOLVED_ID
from wellspark.sources.tables import Sources


def name_key(name: Column) -> Column:
    """A well name without outer white space and in upper case; NULL when nothing is left."""
    name = F.upper(strip_ws(name))
    return F.when(name != "", name)


def well_names(hist: DataFrame) -> DataFrame:
    """Every well name of the historical file with the number of ids it has, and the id if it is one.

    Ids are aggregated as least and greatest, so a name with a third of all rows costs no more
    than any other.
    """
    named = hist.select(name_key(F.col("sigla")).alias("nombre"), "idpozo").where("nombre is not null")
    ids = named.groupBy("nombre").agg(F.min("idpozo").alias("_least"), F.max("idpozo").alias("_most"))
    return ids.select(
        "nombre",
        F.when(F.col("_least") == F.col("_most"), F.col("_least").cast("string")).alias("pozo_id"),
        F.when(F.col("_least").isNull(), "sin id").when(F.col("_least") != F.col("_most"), "varios ids").alias("problema"),
    )


def _identified(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows that name their well by `sigla`, with its id, or its name where that has no single id."""
    keyed = rows.withColumn("nombre", name_key(F.col("sigla")))
    # Rows without a name stay out of the join, where they would all meet in one task.
    found = keyed.where("nombre is not null").join(names.select("nombre", F.col("pozo_id").alias("_id")), "nombre", "left")
    found = found.withColumn(RESOLVED_ID, F.coalesce("_id", "nombre")).drop("_id", "nombre")
    nameless = keyed.where("nombre is null").drop("nombre").withColumn(RESOLVED_ID, F.lit(None).cast("string"))
    return found.unionByName(nameless)


def resolve_wells(sources: Sources) -> Sources:
    """The sources with every well under one id, ready for the usual consolidation."""
    production = dict(sources.production)
    hist = production.get("prod_hist")
    if hist is None or not {"idpozo", "sigla"} <= set(hist.columns):
        return sources
    names = well_names(hist)
    with_id = hist.where("idpozo is not null").withColumn(RESOLVED_ID, F.col("idpozo").cast("string"))
    production["prod_hist"] = with_id.unionByName(_identified(hist.where("idpozo is null"), names))
    if "prod_sigla" in production and "sigla" in production["prod_sigla"].columns:
        production["prod_sigla"] = _identified(production["prod_sigla"], names)
    return replace(sources, production=production)


def unresolved_names(sources: Sources) -> DataFrame:
    """Names without an id or with several, and how many rows only carry that name."""
    rows = [
        df.where("idpozo is null" if name == "prod_hist" else "true").select(name_key(F.col("sigla")).alias("nombre"))
        for name, df in sources.production.items()
        if name in ("prod_hist", "prod_sigla")
    ]
    used = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    used = used.where("nombre is not null").groupBy("nombre").agg(F.count(F.lit(1)).alias("filas"))
    known = well_names(sources.production["prod_hist"])
    return used.join(known, "nombre", "left").where("pozo_id is null").select(
        "nombre", F.coalesce("problema", F.lit("sin id")).alias("problema"), "filas"
    )
