"""Hard negatives for contrastive training, found through angles to a few reference directions.

Every vector stores its angles to orthogonal reference directions, and its angle to all of them
together. In the spherical triangle of two vectors and one reference, the cosine between the
vectors lies within cos(a) cos(b) -+ sin(a) sin(b); with several references the cosine products
add up, and only the sines of the angles to all of them remain uncertain. Times both lengths, and
widened by more than rounding can lose, this bounds the integer score without computing it. Only
vectors whose bounds overlap the wanted window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.vectors import against_each_other, first_rows, matrix, numbered, sample, usable

#: Vectors that the reference directions are fitted on. They change the speed, not the result.
FITTED = 2_000
REFERENCES = 16
#: What rounding may move a cosine by: angles are stored with 24 bits.
SLACK = 1e-5
#: Queries that are compared with a block at once.
CHUNK = 64
#: Length in steps from which two vectors' score might not fit 64 bits.
LONGEST = 2.0**31


def hard_negatives(
    items: DataFrame, anchors: Column, steps: int = 256, positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100)
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest other rows.

    `items` has id, label and vector. A component x counts as floor(steps * x); a score is the
    integer inner product with the anchor, ties go to the smaller id. Negatives have another label
    and a score between band[0] and band[1] percent of the positive's. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id or label, a null or non-finite vector, a vector longer than LONGEST steps
    or of another number of components than most take no part. Repeated rows count each. An
    anchor without positives, or a positive without negatives, returns no rows, as does an empty
    table. Other columns are ignored.
    """
    items = usable(items.select("id", "label", "vector", anchors.alias("anchor")).dropna(subset=["id", "label"]), "vector")
    seen = sample(items, "vector", "id", FITTED)
    directions = np.linalg.svd(seen, full_matrices=False)[2][:REFERENCES] if len(seen) else np.zeros((0, 1))
    labels = F.xxhash64("label").alias("label")
    rows = numbered(
        items.select("id", labels, "anchor", "vector").mapInArrow(
            lambda batches: _with_angles(batches, directions, steps),
            "id long, label long, anchor boolean, part int, length double, steps array<long>, angles array<float>",
        ),
        "angles",
    )
    queries = rows.where("anchor").drop("anchor")
    rows, dimensions = rows.drop("anchor"), seen.shape[1]
    near = against_each_other(
        rows, queries, lambda r, q: _positives(r, q, positives), "anchor long, anchor_id long, row long, id long, score long", dimensions
    )
    chosen = numbered(
        first_rows(near, ["anchor"], positives).select(
            "anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    windows = chosen.groupBy("anchor").agg(F.collect_list(F.struct("row", "positive_score")).alias("w"))
    queries = queries.join(windows, F.col("anchor") == F.col("row")).select(
        *queries.columns, F.col("w.row").alias("positives"), F.col("w.positive_score").alias("scores")
    )
    found = against_each_other(
        rows, queries, lambda r, q: _negatives(r, q, negatives, band), "positive long, id long, score long", dimensions
    )
    found = first_rows(found, ["positive"], negatives)
    return found.join(chosen, found["positive"] == chosen["row"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def _with_angles(batches: Iterator[pa.RecordBatch], directions: np.ndarray, steps: int) -> Iterator[pa.RecordBatch]:
    """Every vector in whole steps, with its length and its angles to the directions."""
    for batch in batches:
        whole = np.floor(steps * matrix(batch.column("vector")))
        length = np.linalg.norm(whole, axis=1)
        fits = length < LONGEST
        batch, whole, length = batch.filter(pa.array(fits)), whole[fits], length[fits]
        unit = whole / np.maximum(length, 1)[:, None]
        cosines = unit @ directions.T
        # The angle to all references together, from what they leave of the vector.
        rest = np.linalg.norm(unit - cosines @ directions, axis=1)
        angles = np.column_stack([np.arccos(np.clip(cosines, -1, 1)), np.arcsin(np.clip(rest, 0, 1))]).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("id", "label", "anchor")), pa.array(np.zeros(len(whole), np.int32)),
                pa.array(length), _lists(whole.astype(np.int64)), _lists(angles),
            ],
            ["id", "label", "anchor", "part", "length", "steps", "angles"],
        )


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


class _Side:
    """Vectors of one side of a block pair, ordered by id."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table = table.sort_by("id")
        self.row, self.id, self.label = (table.column(name).to_numpy() for name in ("row", "id", "label"))
        self.length, self.steps = table.column("length").to_numpy(), matrix(table.column("steps"), np.int64)
        angles = matrix(table.column("angles"))
        self.cosines, self.rest = np.cos(angles[:, :-1]) * self.length[:, None], np.sin(angles[:, -1]) * self.length

    def bounds(self, some: slice, other: _Side) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that some of these vectors can have with the other ones."""
        middle = self.cosines[some] @ other.cosines.T
        width = np.outer(self.rest[some], other.rest) + SLACK * np.outer(self.length[some], other.length)
        return middle - width, middle + width

    def scores(self, some: slice, other: _Side, wanted: np.ndarray) -> np.ndarray:
        """Whole scores of some of these vectors with the wanted ones of the other side."""
        a, b = self.steps[some], other.steps[wanted]
        if self.length[some].max() * other.length.max() < 2**52:  # then sums of doubles are exact
            return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
        return a @ b.T


def _chunks(count: int) -> Iterator[slice]:
    return (slice(k, min(k + CHUNK, count)) for k in range(0, count, CHUNK))


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores in order; equal ones keep theirs."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:count]


def _positives(rows: pa.Table, anchors: pa.Table, count: int) -> pa.Table:
    """For every anchor the nearest other rows of its label in this block."""
    rows, anchors, found = _Side(rows), _Side(anchors), []
    for some in _chunks(len(anchors.id)):
        able = (anchors.label[some, None] == rows.label) & (anchors.row[some, None] != rows.row)
        least, most = anchors.bounds(some, rows)
        if len(rows.id) > count:  # as many rows surely reach this score, so lower ones aren't wanted
            sure = np.partition(np.where(able, least, -np.inf), -count, axis=1)[:, -count]
            able &= most >= sure[:, None]
        wanted = np.flatnonzero(able.any(axis=0))
        scores = anchors.scores(some, rows, wanted)
        for k, own in enumerate(able[:, wanted]):
            places = np.flatnonzero(own)
            places = places[_first(scores[k, places], count)]
            at = wanted[places]
            found.append((np.full(len(at), some.start + k), at, scores[k, places]))
    anchor, at, score = map(np.concatenate, zip(*found))
    return pa.table({"anchor": anchors.row[anchor], "anchor_id": anchors.id[anchor], "row": rows.row[at], "id": rows.id[at], "score": score})


def _negatives(rows: pa.Table, anchors: pa.Table, count: int, band: tuple[int, int]) -> pa.Table:
    """For every positive of an anchor the nearest rows of other labels in this block and its window."""
    rows, anchors, found = _Side(rows), _Side(anchors), [(np.zeros(0, np.int64),) * 3]
    positives, limits = (anchors.table.column(name).to_pylist() for name in ("positives", "scores"))
    # The window in whole scores; Python's integers don't overflow.
    windows = [[(-(-band[0] * p // 100), band[1] * p // 100) for p in of] for of in limits]
    lowest, highest = (np.array([f(w[end] for w in of) for of in windows], np.int64) for f, end in ((min, 0), (max, 1)))
    for some in _chunks(len(anchors.id)):
        least, most = anchors.bounds(some, rows)
        able = (anchors.label[some, None] != rows.label) & (most >= lowest[some, None]) & (least <= highest[some, None])
        wanted = np.flatnonzero(able.any(axis=0))
        scores = anchors.scores(some, rows, wanted)
        for k, own in enumerate(able[:, wanted]):
            of = some.start + k
            places = np.flatnonzero(own & (scores[k] >= lowest[of]) & (scores[k] <= highest[of]))
            places = places[np.argsort(-scores[k, places], kind="stable")]
            falling = -scores[k, places]
            for positive, (low, high) in zip(positives[of], windows[of]):
                start = np.searchsorted(falling, -high)
                inside = slice(start, min(start + count, np.searchsorted(falling, -low, side="right")))
                at = wanted[places[inside]]
                found.append((np.full(len(at), positive), rows.id[at], -falling[inside]))
    positive, ids, score = map(np.concatenate, zip(*found))
    return pa.table({"positive": positive, "id": ids, "score": score})
