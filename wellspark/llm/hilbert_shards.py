"""Shards along a Hilbert curve, so that readers can skip files by several columns at once.

Each metadata column is quantised to a coordinate, the coordinates to a place on the curve, and
the rows in curve order are cut into runs of equal length. Neighbours on the curve are close in
every column, so a shard covers a narrow range of each and its minimum and maximum prune well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wellspark.llm.storage import stored

#: Every column is cut into 2**COORDINATE_BITS ranges.
COORDINATE_BITS = 4


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of points (rows of `coordinates`, each of `bits` bits)."""
    x = coordinates.T.astype(np.int64).copy()
    n = len(x)
    # From the highest bit down, turn and mirror each subcube so that the curve runs through it.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            is_set = (x[k] >> level & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            place = place << 1 | (x[k] >> level & 1)
    return place


def _ordered(df: DataFrame, dimension: Column) -> Column:
    """A dimension as a number with the same order; texts by their first seven bytes."""
    if not isinstance(df.select(dimension).schema[0].dataType, StringType):
        return dimension.cast("double")
    start = F.hex(F.substring(F.encode(dimension, "UTF-8"), 1, 7))
    return F.conv(F.rpad(start, 14, F.lit("0")), 16, 10).cast("double")


def _coordinates(df: DataFrame, dimensions: list[Column], bits: int) -> list[Column]:
    """Each dimension as the number of its range; the ranges hold about equally many of all rows."""
    keys = [_ordered(df, dimension) for dimension in dimensions]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = df.agg(*(F.percentile_approx(key, shares) for key in keys)).first()
    return [
        sum((F.when(key >= F.lit(bound), 1).otherwise(0) for bound in sorted(set(found or []))), F.lit(0))
        for key, found in zip(keys, bounds, strict=True)
    ]


def shard_rows(
    df: DataFrame, dimensions: list[Column], shards: int, keep: list[str], bits: int = COORDINATE_BITS
) -> DataFrame:
    """The columns `keep` of every row with its shard and its slot, its place in the shard.

    Shards hold equally many rows, give or take one, and slots run from 0 without gaps. A null
    counts as the lowest value. Rows with equal `dimensions` follow each other in the order of
    `keep`. An empty table gives no rows; with fewer rows than shards, some shards stay empty.
    """

    @F.pandas_udf("long")
    def place(points: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(points.to_numpy()), bits) if len(points) else [], dtype="int64")

    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.select(*keep, place(F.array(*(c.cast("int") for c in _coordinates(df, dimensions, bits)))).alias("_place"))
    ordered = stored(
        placed.repartitionByRange(width, "_place", *keep).sortWithinPartitions("_place", *keep)
        .drop("_place").withColumn("_at", F.monotonically_increasing_id()),  # partition, then row in it
        "ordered",
    )
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = ordered.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        F.sum("count").over(Window.partitionBy()).alias("_rows"),
    )
    row = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    shard = F.expr(f"(_row * {shards}) div _rows")
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("_part", part).join(parts, "_part").withColumn("_row", row)
        .withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_row") - first).select(*keep, "shard", "slot")
    )
