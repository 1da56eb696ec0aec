"""The corpus pipeline: from raw documents to token ids, in five stages.

Low-quality documents go, one of each group of near duplicates stays, documents that hold
benchmark items go, personal data is masked, and what is left is encoded. Every stage but the
last returns the columns of documents. Each is written before the next one reads it, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import decontaminate, jobs, ngram_join, pii, quality
from wellspark.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.judged(docs, labels, F.col("source"), F.col("lang")).where("keep").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows are told apart by their place in docs, so repeated ids and rows without an id lose their
    copies, too; a null id comes last. Texts without words are no copies of each other.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    groups = ngram_join.near_duplicates(numbered.select(order.alias("doc_id"), "text"))
    others = groups.where("doc_id <> component_id").select("doc_id._row")
    return numbered.join(others, "_row", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    index = decontaminate.benchmark_index(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(decontaminate.leaks(index)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return pii.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document."""
    return jobs.token_ids(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder, one after the other."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
