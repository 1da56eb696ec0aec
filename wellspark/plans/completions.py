"""Production next to how and where wells were drilled, from a register of completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.config import Limits
from wellspark.functions.dates import months_between_whole
from wellspark.functions.numbers import as_double, exact_sum


def _first_valid(register: DataFrame, valid: Column, *columns: str) -> DataFrame:
    """Each well's `columns` from its earliest valid record; copies and refractures change nothing."""
    record = F.struct("terminado", *columns)
    first = register.where(valid).groupBy(F.col("idpozo").cast("string").alias("pozo_id")).agg(F.min(record).alias("_r"))
    return first.select("pozo_id", *(F.col(f"_r.{name}").alias(name) for name in columns))


def well_positions(register: DataFrame) -> DataFrame:
    """The place of every well that has one; 0, 0 stands for an unknown place."""
    x, y = F.col("x_m"), F.col("y_m")
    known = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & ~((x == 0) & (y == 0))
    return _first_valid(register, known, "x_m", "y_m")


def lateral_lengths(register: DataFrame) -> DataFrame:
    """The lateral length of every well that has one."""
    length = F.col("rama_horizontal_m")
    return _first_valid(register, (length > 0) & ~F.isnan(length), "rama_horizontal_m")


def type_curves_per_lateral_metre(aged: DataFrame, register: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Mean oil and BOE per metre of lateral by cohort and month of life, for cells with enough wells."""
    rows = aged.where(F.col("mes_vida") <= limits.cohort_max_age).join(lateral_lengths(register), "pozo_id")
    length = F.col("rama_horizontal_m")
    return (
        rows.groupBy("cohorte", "mes_vida")
        .agg(
            F.count_distinct("pozo_id").alias("pozos"),
            F.avg(length).alias("rama_prom_m"),
            F.avg(F.col("petroleo_m3") / length).alias("petroleo_por_m"),
            F.avg(F.col("boe") / length).alias("boe_por_m"),
        )
        .where(F.col("pozos") >= limits.cohort_min_wells)
    )


def parent_child_wells(aged: DataFrame, register: DataFrame, radius: float = 500.0, months: int = 12) -> DataFrame:
    """Every placed well with the older wells within `radius`, and its oil in the first year.

    Wells meet by grid cell: cells are as wide as the radius, so all parents lie in a well's own
    cell or the eight around it, and only those are measured. Parents that started in one month at
    one place are counted before the join.
    """
    first_year = exact_sum(F.when(F.col("mes_vida") < 12, F.col("petroleo_m3")))
    wells = aged.groupBy("pozo_id").agg(
        F.min("fecha").alias("inicio"),
        F.when(F.max("mes_vida") >= 11, as_double(first_year)).alias("petroleo_12m"),
    ).join(well_positions(register), "pozo_id")

    def cell(name: str) -> Column:
        return F.floor(F.col(name) / radius)

    wells = wells.withColumn("cx", cell("x_m")).withColumn("cy", cell("y_m"))
    around = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    places = wells.groupBy(F.col("x_m").alias("px"), F.col("y_m").alias("py"), F.col("inicio").alias("desde"), "cx", "cy").agg(
        F.count(F.lit(1)).alias("n")
    )
    places = places.select("px", "py", "desde", "n", "cy", F.explode(around).alias("dx"), "cx").select(
        "px", "py", "desde", "n", (F.col("cx") + F.col("dx")).alias("cx"), F.explode(around).alias("dy"), "cy"
    ).select("px", "py", "desde", "n", "cx", (F.col("cy") + F.col("dy")).alias("cy"))
    distance = F.hypot(F.col("x_m") - F.col("px"), F.col("y_m") - F.col("py"))
    parents = (
        wells.select("pozo_id", "inicio", "x_m", "y_m", "cx", "cy")
        .join(places, ["cx", "cy"])
        .withColumn("d", distance)
        .where((F.col("d") <= radius) & (months_between_whole(F.col("inicio"), F.col("desde")) >= months))
        .groupBy("pozo_id")
        .agg(F.sum("n").alias("padres"), F.min("d").alias("distancia_m"))
    )
    return wells.join(parents, "pozo_id", "left").select(
        "pozo_id", F.coalesce("padres", F.lit(0)).cast("long").alias("padres"), "distancia_m", "petroleo_12m"
    )
