"""The next row of a large table in a given order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranges(df: DataFrame, column: str) -> Column:
    """The number of the range that a row's numeric `column` lies in; null counts as lowest.

    The bounds are quantiles of the whole column, four ranges for each shuffle partition.
    """
    count = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.agg(F.percentile_approx(column, [k / count for k in range(1, count)], 20 * count)).first()[0] or []
    return F.size(F.filter(F.lit(sorted(set(bounds))), lambda b: b <= F.coalesce(F.col(column), F.lit(-(1 << 62))))) if bounds else F.lit(0)


def with_next(df: DataFrame, id_column: str, tie: Column, value: str, name: str) -> DataFrame:
    """df with the `value` of the next row by id_column, then by `tie`; after the last comes the first."""
    df = df.withColumn("_range", ranges(df, id_column)).withColumn("_tie", tie)
    order = F.struct(F.col(id_column), F.col("_tie"))
    firsts = df.groupBy("_range").agg(F.min_by(value, order).alias("_first"))
    follow = Window.orderBy("_range")  # a few rows for each shuffle partition
    firsts = firsts.select(
        "_range", F.coalesce(F.lead("_first").over(follow), F.first("_first").over(follow)).alias("_first")
    )
    inside = Window.partitionBy("_range").orderBy(id_column, "_tie")
    last = F.lead(F.lit(1)).over(inside).isNull()
    return (
        df.withColumn("_last", last).withColumn("_next", F.lead(value).over(inside)).join(firsts, "_range")
        .withColumn(name, F.when(F.col("_last"), F.col("_first")).otherwise(F.col("_next")))
        .drop("_range", "_tie", "_last", "_next", "_first")
    )
