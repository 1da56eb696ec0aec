"""Personal data in texts: patterns first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They seed a
bootstrapped search: the words before a seed are a lexical pattern, every number-like or
address-like token of the corpus is an instance, and patterns and instances score each other in
turns. A pattern that mostly precedes known data, with several different values, marks the
other tokens that follow it, such as a phone number written in an unusual form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.spans import SPAN, Kind, digits, with_spans
from wellspark.llm.storage import stored

_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"  # up to 255; a part has a digit already
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", lambda v: (F.length(digits(v)) <= 19) & F.call_function("luhn_check", digits(v))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15)),
]
#: Tokens that could be identifiers: eight or more characters with a digit or an at sign.
CANDIDATE = Kind("candidate", r"(?<!\S)(?=\S{8})[^\s0-9@]*+[0-9@]\S*+")
CONTEXT_WORDS = 2
#: Characters before a span that mostly hold its context.
NEAR = 60


def personal_data(
    documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), turns: int = 3, confidence: float = 0.9, values: int = 5
) -> DataFrame:
    """Every row of documents (text and the columns `keep`) with its `base` and all its `spans`.

    `turns` times, a pattern scores the mean of its instances and an instance the best of its
    patterns; seeds score 1. Tokens after a pattern of at least `confidence` that precedes
    `values` different seeds of one kind are added as spans of that kind, unless they overlap a
    base span. A null or empty text has no spans. Repeated rows each return a row.
    """
    found = with_spans(documents.withColumn("text", F.coalesce("text", F.lit(""))), [*KINDS, CANDIDATE], "_all")
    found = found.select(
        *keep,
        F.filter("_all", lambda s: s["kind"] != CANDIDATE.name).alias("base"),
        F.transform("_all", lambda s: F.struct(s.alias("span"), _context_of(s))).alias("_instances"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = stored(found, "personal")
    discovered = _discovered(rows, turns, confidence, values)
    more = F.coalesce("_more", F.array().cast(SPAN))
    return (
        rows.drop("_instances").join(discovered, "_row", "left")
        .withColumn("spans", F.array_sort(F.concat("base", more))).drop("_row", "_more")
    )


def _context_of(span: Column) -> Column:
    """The words before a span, lower-cased; empty if there are fewer.

    They are looked for in the characters just before it, and in all that stands before it if
    they are longer than that.
    """
    near = F.substring(F.col("text"), F.greatest(span["start"] - NEAR + 1, F.lit(1)), F.least(span["start"], F.lit(NEAR)))
    words = rf"(\S++(?:\s++\S++){{{CONTEXT_WORDS - 1}}})\s++\z"
    inside = F.regexp_extract(near, rf"\s{words}", 1)  # the white space shows that the first word is whole
    whole = F.regexp_extract(F.substring(F.col("text"), F.lit(1), span["start"]), rf"(?:\A|\s){words}", 1)
    return F.lower(F.when(inside != "", inside).otherwise(whole)).alias("context")


def _discovered(rows: DataFrame, turns: int, confidence: float, values: int) -> DataFrame:
    """_row and the spans that high-confidence patterns add to it."""
    instances = rows.select("_row", "base", F.explode("_instances").alias("i")).select(
        "_row", F.col("i.span").alias("span"), F.xxhash64("i.span.value").alias("value"), F.col("i.context").alias("context"),
        F.when(F.col("i.span.kind") != CANDIDATE.name, F.col("i.span.kind")).alias("kind"),
        F.exists("base", lambda b: (b["start"] < F.col("i.span.end")) & (b["end"] > F.col("i.span.start"))).alias("known"),
    ).where("context <> '' and (kind is not null or not known)")
    # The graph's edges, counted before any join: a pattern and a value occur together once.
    edges = stored(instances.groupBy("context", "value").agg(F.max("kind").alias("kind")), "edges")
    seeded = edges.groupBy("context").agg(
        F.count_distinct(F.when(F.col("kind").isNotNull(), F.col("value"))).alias("seeds"), F.mode("kind").alias("pattern_kind")
    ).where(F.col("seeds") >= values)
    edges = edges.join(seeded, "context").withColumn("score", F.when(F.col("kind") == F.col("pattern_kind"), 1.0).otherwise(0.0))
    for _ in range(turns):
        patterns = edges.groupBy("context").agg(F.avg("score").alias("pattern"))
        best = edges.join(patterns, "context").groupBy("value").agg(F.max("pattern").alias("best"))
        edges = edges.join(best, "value").withColumn(
            "score", F.when(F.col("kind") == F.col("pattern_kind"), 1.0).otherwise(F.col("best"))
        ).drop("best")
    sure = edges.groupBy("context").agg(F.avg("score").alias("pattern"), F.first("pattern_kind").alias("pattern_kind")).where(
        F.col("pattern") >= confidence
    )
    rank = F.array_position(F.array(*(F.lit(k.name) for k in KINDS)), F.col("pattern_kind")) - 1
    return instances.where("kind is null").join(sure, "context").groupBy("_row").agg(
        F.collect_list(
            F.struct(
                F.col("span.start").alias("start"), rank.cast("int").alias("rank"), F.col("span.end").alias("end"),
                F.col("pattern_kind").alias("kind"), F.col("span.value").alias("value"),
            )
        ).cast(SPAN).alias("_more")
    )


def redacted(documents: DataFrame) -> DataFrame:
    """documents with every span of personal data replaced by its kind in brackets.

    Spans that overlap are replaced as one, by the first one's kind. Rows, columns and a null
    text stay as they are.
    """
    # The rows travel as one column, so that theirs may have any name.
    found = personal_data(documents.select(F.struct(*documents.columns).alias("_document"), "text"), keep=("_document",))
    found = found.select("_document", "spans", F.col("_document")["text"].alias("_text"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, span: Column) -> Column:
        new = F.concat(F.substring("_text", state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        clear = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(clear, F.concat(state["parts"], F.array(new))).otherwise(state["parts"]).alias("parts"),
        )

    text = F.aggregate(
        "spans", first, replace,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("_text", s["at"] + 1, F.length("_text"))),
    )
    clean = F.when(F.size("spans") > 0, text).otherwise(F.col("_text"))
    return found.select(*((clean if c == "text" else F.col("_document")[c]).alias(c) for c in documents.columns))
