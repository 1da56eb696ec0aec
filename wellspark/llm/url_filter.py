"""URL filter: allow and block rules first, then gradient-boosted trees on the address itself.

The trees learn from addresses whose verdict is known, by their form alone: lengths, depth,
share of digits, entropy, parameters, and how often addresses with the same host suffix are
blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known addresses that the trees are fitted on at most. Suffixes are counted over all of them.
FITTED_ROWS = 20_000
#: Addresses that a suffix needs before its own share of blocked ones outweighs the overall share.
PRIOR_ROWS = 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with the rule's."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both are empty for a null or an address without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1)


def by_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its pattern and verdict, or null."""
    fitting = None
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        value = F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(rule.fits(host, path), value) if fitting is None else fitting.when(rule.fits(host, path), value)
    return fitting


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    letters = F.array_distinct(F.split(text, ""))
    count = lambda c: n - F.length(F.replace(text, c, F.lit("")))
    each = F.transform(F.filter(letters, lambda c: c != ""), lambda c: count(c) / n * F.log2(n / count(c)))
    return F.aggregate(each, F.lit(0.0), lambda a, b: a + b)


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    n = F.greatest(F.length(url), F.lit(1))
    return {
        "length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "labels": F.size(F.split(host, r"\.")), "depth": F.length(path) - F.length(F.translate(path, "/", "")),
        "digits": 1 - F.length(F.translate(url, "0123456789", "")) / n,
        "marks": F.length(url) - F.length(F.translate(url, "-_%~", "")),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]++=")), "entropy": _entropy(url),
    }


def filter_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict and blocked (the trees' probability) of every row of pages.

    A rule that fits decides, the longest one first, and rule is its pattern. Those addresses are
    also what the trees learn from; they decide the rest. If the rules don't show both verdicts,
    there is nothing to learn and the rest gets `otherwise`. Repeated rows each return a row.
    """
    host, path = host_and_path(F.col("url"))
    url = F.coalesce("url", F.lit(""))
    judged = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("by_rule", by_rules(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("suffix", F.substring_index("host", ".", -2))
    label = F.when(F.col("by_rule").isNotNull(), (F.col("by_rule.verdict") == "block").cast("double"))
    judged = judged.withColumn("label", label)

    known = judged.where("label is not null")
    total = known.agg(F.count("*"), F.sum("label")).first()
    shown = judged.select("page_id", "host", "path", F.col("by_rule.pattern").alias("rule"), F.col("by_rule.verdict").alias("verdict"))
    if not total[1] or total[1] == total[0]:
        return shown.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))).withColumn("blocked", F.lit(None).cast("double"))
    overall = total[1] / total[0]
    suffixes = known.groupBy("suffix").agg(
        ((F.sum("label") + PRIOR_ROWS * overall) / (F.count("*") + PRIOR_ROWS)).alias("suffix_blocked")
    )
    features = _features(F.col("url"), F.col("host"), F.col("path"))
    table = (
        judged.join(suffixes, "suffix", "left").fillna(overall, ["suffix_blocked"])
        .withColumns({name: column.cast("double") for name, column in features.items()})
    )
    table = VectorAssembler(inputCols=[*features, "suffix_blocked"], outputCol="features").transform(table)
    # Both verdicts weigh the same, so that the rules' taste for one does not decide what they leave open.
    weight = F.when(F.col("label") == 1, 0.5 / overall).otherwise(0.5 / (1 - overall))
    fitted = table.where("label is not null").select(
        "label", "features", weight.alias("weight"), F.xxhash64("url", "page_id").alias("at")
    )
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(fitted.orderBy("at").limit(FITTED_ROWS))
    blocked = vector_to_array(F.col("probability"))[1]
    return trees.transform(table).select(
        "page_id", "host", "path", F.col("by_rule.pattern").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(blocked > 0.5, "block").otherwise("allow")).alias("verdict"), blocked.alias("blocked"),
    )
