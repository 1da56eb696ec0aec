"""Document quality: a text classifier whose evidence is weighed with that of its site and path.

The classifier sees the form of a text (symbols, repetition, word lengths) and its telling words.
A site's share of good documents is shrunk towards the corpus, and a path's towards its site, by
empirical Bayes: how far depends on how many documents there are and on how much sites differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import stored
from wellspark.llm.words import text_bytes, texts_in_groups, word_hashes

#: Labelled documents whose words are counted at most, and those that weigh form against words.
#: Every document is judged.
COUNTED_ROWS, FITTED_ROWS = 50_000, 10_000
#: A word counts if its log odds, less so many standard errors, still reach this much.
DOUBT, TELLING = 2.0, 1.5
#: Distinct words of a text that counts as short.
SHORT = 150

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_SYMBOL[[ord(c) for c in ".,"]] = False
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True


def _form(raw: np.ndarray, words: np.ndarray, distinct: np.ndarray) -> list[float]:
    n, size = max(1, len(raw)), max(1, len(words))
    return [
        math.log1p(len(words)), len(distinct) / size, np.count_nonzero(_SYMBOL[raw]) / n * 10, np.count_nonzero(_DIGIT[raw]) / n * 10,
        min(20, len(raw) / size) / 10, np.count_nonzero(words[1:] == words[:-1]) / size,
        np.count_nonzero(raw == 10) / size * 10, float(len(words) == 0),
    ]


def _describe(texts: pa.Array) -> list[tuple[list[float], np.ndarray]]:
    """The form of every text and the hashes of its distinct words."""
    raw, offsets = text_bytes(texts)
    hashes, at = word_hashes(raw, offsets)
    found = []
    for k in range(len(texts)):
        words = hashes[at[k] : at[k + 1]]
        distinct = np.unique(words)
        found.append((_form(raw[offsets[k] : offsets[k + 1]], words, distinct), distinct.astype(np.int64)))
    return found


class TextClassifier:
    """Logistic regression on the form of texts and on the summed evidence of telling words."""

    def __init__(self, telling: np.ndarray, odds: np.ndarray):
        """`telling` are the sorted hashes of words that speak against a text, `odds` how much."""
        self.telling, self.odds = telling, odds

    def inputs(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros((0, 1))
        forms, words = zip(*_describe(texts), strict=True)
        told = np.array([min(10.0, self._evidence(w)) for w in words])
        return np.hstack([np.array(forms), np.array(forms) ** 2, told[:, None]])

    def _evidence(self, words: np.ndarray) -> float:
        """What telling words add up to, for long texts by length: they hold some by chance."""
        if not len(self.telling):
            return 0.0
        at = np.searchsorted(self.telling, words)
        at[at == len(self.telling)] = 0
        return self.odds[at][self.telling[at] == words].sum() / max(1.0, len(words) / SHORT)

    def fit(self, x: np.ndarray, bad: np.ndarray, ridge: float = 1.0) -> None:
        """Newton's method for logistic regression."""
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x = np.hstack([np.ones((len(x), 1)), (x - self.mean) / self.scale])
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - bad) + ridge * self.weights
            curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(self.weights))
            self.weights -= np.linalg.solve(curve, slope)

    def good(self, texts: pa.Array) -> np.ndarray:
        """The log odds that each text is good."""
        if not len(texts):
            return np.zeros(0)
        x = (self.inputs(texts) - self.mean) / self.scale
        return -np.clip(x @ self.weights[1:] + self.weights[0], -12, 12)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and bad ones, of each half hold every word; null counts the documents."""
    for batch in texts_in_groups(batches):
        bad, half = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("bad", "half"))
        words = [w for _, w in _describe(batch.column("text"))]
        for part in (0, 1):
            own = np.flatnonzero(half == part)
            if len(own):
                known, places = np.unique(np.concatenate([words[k] for k in own]), return_inverse=True)
                is_bad = np.repeat(bad[own], [len(words[k]) for k in own])
                n, n_bad = np.bincount(places, minlength=len(known)), np.bincount(places, is_bad, len(known)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([pa.array(known), pa.array([None], pa.int64())]), pa.array([part] * (len(known) + 1), pa.int32()),
                        pa.array(np.append(n, len(own))), pa.array(np.append(n_bad, int(bad[own].sum()))),
                    ],
                    ["word", "half", "n", "bad"],
                )


def _telling_words(known: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Telling words, sorted, with their odds in the first half of the documents and in all.

    Words are counted on the executors; only those that tell reach the driver. None if either half
    lacks good or bad documents.
    """
    counts = known.mapInArrow(_word_counts, "word long, half int, n long, bad long").groupBy("word").agg(
        *(F.sum(F.when(F.col("half") == 0, F.col(c)).otherwise(0)).alias(f"{c}_half") for c in ("n", "bad")), F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )
    counts = stored(counts, "words")
    total = counts.where("word is null").first()
    if total is None or not 0 < total.bad_half < total.n_half or not 0 < total.bad - total.bad_half < total.n - total.n_half:
        return None

    def odds(end: str) -> Column:
        share = min(max(total[f"bad{end}"] / total[f"n{end}"], 0.01), 0.99)
        in_bad, in_good = F.col(f"bad{end}") + 0.5, F.col(f"n{end}") - F.col(f"bad{end}") + 0.5
        return F.log(in_bad / in_good * ((1 - share) / share)) - DOUBT * F.sqrt(1 / in_bad + 1 / in_good)

    told = counts.where("word is not null").select("word", odds("_half").alias("half"), odds("").alias("all"))
    told = told.where((F.col("half") >= TELLING) | (F.col("all") >= TELLING)).toArrow().sort_by("word")
    return tuple(told.column(name).to_numpy() for name in ("word", "half", "all"))


def fit_classifier(documents: DataFrame, labels: DataFrame) -> TextClassifier | None:
    """A classifier fitted on labelled documents; None if they are all alike.

    labels: doc_id, quality (1: good) and toxic (1: toxic). Only good, clean documents are good.
    One half of the documents weighs the words, the other what they sum up to.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad")
    ).withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    labels = labels.orderBy(F.xxhash64("doc_id", F.lit(1))).limit(COUNTED_ROWS)
    texts = documents.select("doc_id", "text")
    # So few labels go to the texts, which then need not be shuffled.
    told = _telling_words(texts.join(F.broadcast(labels), "doc_id").select("text", "bad", "half"))
    if told is None:
        return None
    words, in_half, in_all = told

    def classifier(odds: np.ndarray) -> TextClassifier:
        return TextClassifier(words[odds >= TELLING], odds[odds >= TELLING] ** 2)  # squared: one weak word says little

    first = classifier(in_half)

    @F.arrow_udf("array<double>")
    def inputs(texts: pa.Array) -> pa.Array:
        return pa.array(first.inputs(texts).tolist(), pa.list_(pa.float64()))

    chosen = labels.where("half = 1").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(FITTED_ROWS)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "bad", inputs("text").alias("x")).toArrow().sort_by("doc_id")
    bad = rows.column("bad").to_numpy().astype(float)
    fitted = classifier(in_all)
    fitted.fit(np.array(rows.column("x").to_pylist()), bad)
    return fitted


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def judged(
    documents: DataFrame, labels: DataFrame, site: Column, path: Column, trust: float = 0.5, least: float = 0.5,
    columns: list[str] | None = None,
) -> DataFrame:
    """documents with `quality_score`, the probability that a row is good, and `keep`.

    `columns` are those of documents to return (by default all); they are written once with the
    texts' evidence, so that no text is judged twice.

    The log odds of the text are moved by `trust` times what its path's posterior differs from
    the corpus; rows of at least `least` are kept. Without labels of both kinds all rows score 1.
    A null site or path is one of its own. A null or empty text is judged like any other. Columns
    of documents named like the two new ones give way to them. An empty table returns no rows.
    """
    columns = [c for c in (documents.columns if columns is None else columns) if c not in ("quality_score", "keep")]
    classifier = fit_classifier(documents, labels)
    if classifier is None:
        return documents.select(*columns, F.lit(1.0).alias("quality_score"), F.lit(True).alias("keep"))

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.good(texts), pa.float64())

    named = documents.withColumn("_site", F.coalesce(site.cast("string"), F.lit(""))).withColumn(
        "_path", F.coalesce(path.cast("string"), F.lit(""))
    )
    scored = stored(named.select(*columns, "_site", "_path", good("text").alias("_text")), "evidence")
    share = 1 / (1 + F.exp(-F.col("_text")))
    paths = scored.groupBy("_site", "_path").agg(F.sum(share).alias("good"), F.count("*").alias("n"))
    sites = paths.groupBy("_site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    total = sites.agg(
        F.sum("site_good") / F.sum("site_n"), F.sum("site_n"), F.count("*"),
        F.sum(F.col("site_good") * F.col("site_good") / F.col("site_n")), F.sum(F.col("site_n") * F.col("site_n")),
    ).first()
    if not total[1]:
        return documents.select(*columns, F.lit(1.0).alias("quality_score"), F.lit(True).alias("keep"))
    mean = min(max(total[0], 1e-3), 1 - 1e-3)
    # Method of moments: what sites differ beyond chance says how many documents the prior is worth.
    within = mean * (1 - mean)
    spread = (total[3] - total[1] * mean * mean - (total[2] - 1) * within) / max(1.0, total[1] - total[4] / total[1])
    prior = min(1e4, max(2.0, within / spread)) if spread > 0 else 1e4
    posterior = paths.join(sites, "_site").select(
        "_site", "_path",
        ((F.col("good") + prior * (F.col("site_good") + prior * mean) / (F.col("site_n") + prior)) / (F.col("n") + prior)).alias("_posterior"),
    )
    moved = F.col("_text") + trust * (_log_odds(F.col("_posterior")) - math.log(mean / (1 - mean)))
    return (
        scored.join(posterior, ["_site", "_path"]).withColumn("quality_score", 1 / (1 + F.exp(-moved)))
        .withColumn("keep", F.col("quality_score") >= least).select(*columns, "quality_score", "keep")
    )
