"""The corpus operators applied to whole tables of a folder, one function for each result.

Each takes (spark, folder); the folder holds documents.parquet and the other tables. Rows that
an operator returns as texts, spans or ids are digested here, so that results stay small.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import (
    attention_lm,
    byte_bpe,
    decontaminate,
    filter_audit,
    hard_negatives,
    hilbert_shards,
    ngram_join,
    pii,
    quality,
    routed_search,
    secret_scan,
    simhash,
    url_filter,
)
from wellspark.llm.order import with_next
from wellspark.llm.spans import counted, listed
from wellspark.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _ranks() -> dict[bytes, int]:
    """The byte-level vocabulary for many languages in the folder TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_ids(documents: DataFrame) -> DataFrame:
    """doc_id, n_tokens and the byte-level BPE ids of documents."""
    return byte_bpe.encode(documents, _ranks())


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its byte-level BPE ids and of their decoding."""
    ranks, documents = _ranks(), _table(spark, folder, "documents").select("doc_id", "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.decoded(byte_bpe.encoded(batches, ranks), ranks):
            hashed = [[hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(name)] for name in ("ids", "decoded")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), *map(pa.array, hashed)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: word 5-grams, Jaccard similarity of 0.75 or more."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    found = pii.personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(counted(F.col("base"), k.name).alias(f"n_{k.name}") for k in pii.KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, and how many of them look live.

    A source is an owner; its texts in one language are one of its repositories.
    """
    documents = _table(spark, folder, "documents")
    found = secret_scan.secrets(documents, F.concat_ws("/", "source", "lang"), F.col("source"))
    return found.select(
        "doc_id", *(counted(F.col("base"), k.name).alias(f"n_{k.name}") for k in secret_scan.KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        listed(F.filter("spans", lambda s: s["live"])).alias("live_spans"),
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document against those of an edited copy and of the next document.

    The edited copy ends with the beginning of the next document: its last quarter is replaced.
    For documents with an id divisible by 50, `near` lists every fingerprint within 3 bits, with its
    smallest doc_id and its number of documents.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(documents, "doc_id", F.xxhash64("text"), "text", "after")
    n = F.length("text")
    kept = (n - F.floor(n / 4)).cast("int")
    pairs = pairs.select(
        "doc_id", "text", n.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), kept), F.substring("after", F.lit(1), n - kept)).alias("edited"),
    ).withColumn("row", F.monotonically_increasing_id())
    both = pairs.select(
        "doc_id", "row", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.xxhash64("text").alias("tie"),
        F.explode(F.array(F.struct(F.lit(False).alias("changed"), F.col("text")), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("x"),
    ).select("doc_id", "row", "n_chars", "edited_sha256", "tie", "x.*")
    keys = ["doc_id", "row", "n_chars", "edited_sha256", "tie"]
    found = stored(
        simhash.fingerprints(both, [*keys, "changed"], "text").groupBy(*keys).agg(
            F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    queries = found.where("doc_id % 50 = 0")
    holders = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("documents"))
    near = simhash.near_fingerprints(queries, found).join(holders, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "documents", F.lpad(F.hex("fingerprint"), 16, "0").alias("fingerprint")))).alias("near")
    )
    result = with_next(found, "doc_id", F.col("tie"), "fingerprint", "after").join(near, "fingerprint", "left")
    text = lambda name: F.lpad(F.hex(name), 16, "0")
    return result.select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint").alias("fingerprint"),
        text("edited_fingerprint").alias("edited_fingerprint"),
        simhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        simhash.likeness(F.col("fingerprint"), F.col("after")).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("near")).alias("near"),
    )


#: Sites whose pages are wanted or not, whatever their addresses look like.
URL_RULES = [
    url_filter.Rule("com/", "allow"),
    url_filter.Rule("example.com/en/", "block"),
    url_filter.Rule("www.example.com/en/", "allow"),
    url_filter.Rule("net/es/", "block"),
    url_filter.Rule("net/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address is allowed, by rule or by what the rules' addresses teach."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 24 shards of equally many rows, close in language, source and size."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dimensions = [F.col("lang"), F.col("source"), F.col("size")]
    rows = hilbert_shards.shard_rows(documents, dimensions, 24, ["doc_id", "size", "text_crc32"])
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, with its source as site and the source's languages as paths."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return quality.judged(documents, _table(spark, folder, "labels"), F.col("source"), F.col("lang"), columns=["doc_id"])


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model that never saw one in seven of them."""
    return attention_lm.scored(_table(spark, folder, "documents"), _ranks())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, copied or reworded."""
    documents = _table(spark, folder, "documents")
    index = decontaminate.benchmark_index(documents, _table(spark, folder, "benchmark"))
    found = documents.select("doc_id", F.explode(decontaminate.leaks(index)).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.overlap")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five nearest ones of the same label.

    Every seventh vector gets the next label, so that some near vectors have another one.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    items = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(items, F.col("id") % 100 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return routed_search.nearest(rows, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return filter_audit.interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"), F.col("source"))
