"""Secrets in texts, told apart by who else holds them.

Assignments of passwords and tokens, access key ids and long hexadecimal strings are found by
their form. A value that many owners publish is an example copied from documentation; one that
stays with a single owner looks live. The frequencies come from the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.spans import Kind, with_spans
from wellspark.llm.storage import stored

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
KINDS = [
    Kind("assign", _ASSIGN, lambda v: F.length(F.regexp_extract(v, _ASSIGN, 1)) >= 12),
    Kind("access", "AKIA[A-Z0-9]{14,}+"),
    Kind("hex", "[0-9a-f]{16,}+"),
]
#: Tokens without a keyword that look random: 20 or more characters with a digit and both cases.
BARE = Kind(
    "bare", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
    lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]"),
)


def secret_value(span: Column) -> Column:
    """The credential itself: what is assigned, or the whole match."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], _ASSIGN, 1)).otherwise(span["value"])


def secrets(
    documents: DataFrame, repository: Column, owner: Column, keep: tuple[str, ...] = ("doc_id",),
    common_owners: int = 3, common_repositories: int = 5,
) -> DataFrame:
    """Every row of documents (text and the columns `keep`) with its `base` and all its `spans`.

    The spans also have `owners` and `repositories`, the numbers of distinct ones that hold the
    same value anywhere, and `live`: fewer than `common_owners` and `common_repositories`. A
    random-looking token without a keyword is a span of kind `bare` only if it is live and
    overlaps no base span. A null owner or repository counts as one of its own name. A null or
    empty text has no spans. Repeated rows each return a row.
    """
    known = with_spans(documents, [*KINDS, BARE], "_all")
    rows = stored(
        known.select(
            *keep, F.coalesce(repository.cast("string"), F.lit("")).alias("_repository"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("_owner"),
            F.transform(
                "_all", lambda s: s.withField("value", F.sha2(secret_value(s), 256))  # no credential is written to storage
            ).alias("_spans"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "secrets",
    )
    found = rows.select("_row", "_repository", "_owner", F.explode("_spans").alias("span"))
    # One row for each value and place before anything is counted, so that a common value is cheap.
    places = found.select(F.col("span.value").alias("value"), "_repository", "_owner").distinct()
    common = places.groupBy("value").agg(
        F.count_distinct("_owner").alias("owners"), F.count_distinct("_repository").alias("repositories")
    )
    judged = found.join(common, found["span.value"] == common["value"]).select(
        "_row", F.struct(
            "span.*", "owners", "repositories",
            ((F.col("owners") < common_owners) & (F.col("repositories") < common_repositories)).alias("live"),
        ).alias("span"),
    )
    per_row = judged.groupBy("_row").agg(F.array_sort(F.collect_list("span")).alias("_judged"))
    base = F.filter("_judged", lambda s: s["kind"] != BARE.name)
    extra = F.filter(
        "_judged", lambda s: (s["kind"] == BARE.name) & s["live"]
        & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])),
    )
    nothing = F.array().cast(per_row.schema["_judged"].dataType)
    return (
        rows.select(*keep, "_row").join(per_row, "_row", "left")
        .withColumn("_judged", F.coalesce("_judged", nothing)).withColumn("base", base)
        .withColumn("spans", F.array_sort(F.concat("base", extra))).drop("_row", "_judged")
    )
