"""Intermediate results on storage that every executor can read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wellspark.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one intermediate table of this run in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet and read back: later steps neither repeat the work before
    it nor depend on files that a lost executor takes along."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
