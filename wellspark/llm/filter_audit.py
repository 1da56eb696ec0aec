"""What every filter of a chain removes, in any order of the filters.

A document's fate depends only on the set of filters that it fails, so documents are counted by
that set first. A walk over all subsets of filters in Gray-code order then switches one filter on
or off at a time. Every set of failures keeps a counter of its active filters; documents come and
go when it leaves or reaches zero. What survives each subset is stored, and a step of any order is
the difference between two subsets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def word_list(text: Column) -> Column:
    """The words of a text: what ASCII white space divides."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on the text alone, by letter: true where a document fails.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2 % of the characters
    are capitals A to Z. D: holds a character of program code or markup.
    """
    words = word_list(text)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def interactions(documents: DataFrame, labels: DataFrame, part: Column, copies: str = "E") -> DataFrame:
    """What each filter removes at each step of every order, for every value of `part`.

    `documents` has doc_id and text, `labels` doc_id, quality and toxic. The filters are those of
    `text_failures` and `copies`: identical to the text of a smaller doc_id in the whole table.
    kept: documents left after the step; removed: by it; redundant: failing its filter, but removed
    before; unique_fails: failing no other filter; good_lost and toxic_lost: removed documents
    labelled so; shapley: removed by the filter, summed over all orders.

    A null text counts as empty, a null part as an empty string. A null doc_id comes after all
    others. Of several rows with the smallest doc_id of a text, one counts as the first. Labels
    given twice count if any says so. An empty table returns no rows. Other columns are ignored.
    """
    rows = documents.select(
        "doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    failures = text_failures(F.col("text"))
    letters = [*failures, copies]
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"),
    )
    rows = rows.select("doc_id", "part", mask.alias("mask"), F.sha2("text", 256).alias("copy")).join(marks, "doc_id", "left")
    rows = rows.fillna(0, ["good", "toxic"])
    # One row for each text and part, however many copies there are, and the first copy in it.
    first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "good", "toxic")
    counts = [F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    texts = rows.groupBy("copy", "part", "mask").agg(*counts, F.min(first).alias("first"))
    texts = texts.groupBy("copy", "mask").agg(
        F.collect_list(F.struct("part", "n", "good", "toxic")).alias("parts"), F.min("first").alias("first")
    )
    # The first copy passes, the others fail: two groups of documents for each text.
    as_copies = F.transform("parts", lambda p: F.struct(
        p["part"].alias("part"), (F.col("mask") + (1 << len(failures))).alias("mask"),
        *((p[name] - F.when(p["part"] == F.col("first.part"), own).otherwise(0)).alias(name)
          for name, own in (("n", F.lit(1)), ("good", F.col("first.good")), ("toxic", F.col("first.toxic")))),
    ))
    as_first = F.struct(
        F.col("first.part").alias("part"), "mask", F.lit(1).cast("long").alias("n"),
        F.col("first.good").cast("long").alias("good"), F.col("first.toxic").cast("long").alias("toxic"),
    )
    cells = texts.select(F.inline(F.concat(as_copies, F.array(as_first)))).groupBy("part", "mask").agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "toxic"))
    )
    audited = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return audited.mapInArrow(lambda batches: _audited(batches, letters), AUDIT)


def surviving(cells: np.ndarray) -> np.ndarray:
    """What survives every subset of filters, from what fails exactly every subset.

    Row m of `cells` holds the documents that fail the filters in the bits of m; row s of the
    result holds those that fail none of the filters in s.
    """
    masks = np.arange(len(cells))
    active, left = np.zeros(len(cells), int), cells.sum(axis=0)
    states, subset = np.empty_like(cells), 0
    states[0] = left
    for step in range(1, len(cells)):
        switched = step & -step  # the bit in which two neighbouring Gray codes differ
        subset ^= switched
        on = bool(subset & switched)
        failing = (masks & switched) > 0
        active[failing] += 1 if on else -1
        turned = failing & (active == (1 if on else 0))
        left = left - cells[turned].sum(axis=0) if on else left + cells[turned].sum(axis=0)
        states[subset] = left
    return states


def _audited(batches: Iterator[pa.RecordBatch], letters: list[str]) -> Iterator[pa.RecordBatch]:
    """Every order and step of every part."""
    size, full = len(letters), (1 << len(letters)) - 1
    names = [field.split(" ")[0] for field in AUDIT.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    for batch in batches:
        for part in batch.to_pylist():
            cells = np.zeros((full + 1, 3), np.int64)
            for cell in part["cells"]:
                cells[cell["mask"]] += [cell["n"], cell["good"], cell["toxic"]]
            states = surviving(cells)
            lost = lambda before, bit: states[before] - states[before | bit]
            shapley = [
                sum(
                    math.factorial(s.bit_count()) * math.factorial(size - 1 - s.bit_count()) * int(lost(s, 1 << k)[0])
                    for s in range(full + 1) if not s >> k & 1
                )
                for k in range(size)
            ]
            rows = []
            for order in itertools.permutations(range(size)):
                before = 0
                for step, k in enumerate(order, 1):
                    bit = 1 << k
                    removed, good, toxic = lost(before, bit).tolist()
                    failing, alone = int(lost(0, bit)[0]), int(lost(full ^ bit, bit)[0])
                    before |= bit
                    rows.append((
                        part["part"], "".join(letters[i] for i in order), step, int(states[before][0]), removed,
                        failing - removed, alone, good, toxic, shapley[k],
                    ))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
