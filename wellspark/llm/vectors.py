"""Vectors of a large table set against many query vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.storage import stored

#: Components held by one side of a block pair: 16 MB as 4-byte numbers.
BLOCK_COMPONENTS = 4 << 20


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has only finite components, and as many as most vectors have."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    size = rows.agg(F.mode(F.size(vector), True)).first()[0]
    return rows.where(F.size(vector) == F.lit(size))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix with one row for each list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def sample(rows: DataFrame, vector: str, id_column: str, count: int) -> np.ndarray:
    """`count` vectors (all, if fewer) by the hash of their id: the same ones in every run."""
    found = rows.select(vector, F.xxhash64(id_column).alias("_order")).orderBy("_order").limit(count).select(vector).toArrow()
    return matrix(found.column(0)) if found.num_rows else np.zeros((0, 1))


def against_each_other(
    rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, dimensions: int
) -> DataFrame:
    """`compare` on every block of rows with every block of queries of the same `part`.

    Both tables carry `part`, of which there are few, and `row`, a number of their own. A part of
    any size is cut into blocks of equally many rows, so no task holds more than a block of each.
    """
    most = max(1, BLOCK_COMPONENTS // max(dimensions, 1))
    blocks, batches = (
        {part: -(-n // most) for part, n in table.groupBy("part").count().collect()} for table in (rows, queries)
    )
    parts = sorted(blocks.keys() & batches.keys())
    if not parts:
        return rows.sparkSession.createDataFrame([], schema)

    def number(of: dict[int, int]) -> Column:
        return F.element_at(F.create_map(*(F.lit(x) for part in parts for x in (part, of[part]))), F.col("part"))

    def dealt(table: DataFrame, own: str, own_count: Column, other: str, other_count: Column) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), other_count - 1))
        # Columns of their own, as both sides often stem from one table.
        table = table.where(F.col("part").isin(parts)).select(*(F.col(c).alias(c) for c in table.columns))
        return table.select("*", F.pmod("row", own_count).cast("int").alias(own), each.alias(other))

    left = dealt(rows, "block", number(blocks), "batch", number(batches))
    right = dealt(queries, "batch", number(batches), "block", number(blocks))
    keys = ["part", "block", "batch"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: compare(a, b) if a.num_rows and b.num_rows else pa.table({f.name: pa.array([], f.type) for f in _arrow(schema)}),
        schema,
    )


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def first_rows(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The `count` rows of each key with the highest score, ties by smaller id, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once, each with a number `row` of its own, repeated rows too."""
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), name)
