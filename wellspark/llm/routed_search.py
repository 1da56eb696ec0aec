"""Approximate nearest neighbours with learned partitions.

A bounded sample gives a graph of nearest neighbours. The graph is cut into parts of equal size
with few neighbours apart, and a small classifier learns which parts a vector's neighbours lie in.
It then places every row in its most probable part and sends a query to as many parts as the
wanted recall takes. Rows in those parts are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.vectors import against_each_other, first_rows, matrix, numbered, sample, usable

#: Vectors that the neighbour graph and the classifier are fitted on. Every row is indexed.
FITTED = 8_000
PARTS = 16
NEIGHBOURS = 10
HIDDEN = 64


@dataclass
class Router:
    """A network of one hidden layer that foretells the parts where a vector's neighbours lie."""

    weights: list[np.ndarray]
    #: Parts a query has to visit for the wanted recall.
    visits: int = 1

    def hidden(self, units: np.ndarray) -> np.ndarray:
        return np.maximum(units @ self.weights[0] + self.weights[1], 0)

    def logits(self, units: np.ndarray) -> np.ndarray:
        return self.hidden(units) @ self.weights[2] + self.weights[3]


def nearest(
    rows: DataFrame, queries: Column, count: int = 5, recall: float = 0.97, parts: int = PARTS
) -> DataFrame:
    """The `count` nearest rows to every query row by cosine, nearest first, ties by smaller id.

    `rows` has id and vector; `queries` tells which rows are queries. Each is compared with other
    rows only, and with all of them if there are few. Returns query_id, rank, id and score, the
    cosine in double precision. `recall` is the share of true neighbours in the visited parts, as
    measured on sampled vectors that the classifier did not learn from.

    Rows with a null id, a null, zero or non-finite vector, or one of another number of components
    than most take no part. Repeated rows count each; an empty table returns no rows.
    """
    rows = usable(rows.select("id", "vector", queries.alias("query")).dropna(subset=["id"]), "vector")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    seen = _units(sample(rows, "vector", "id", FITTED))
    router = fitted_router(seen, parts, recall)
    kind = rows.schema["vector"].dataType.simpleString()
    placed = numbered(
        rows.mapInArrow(lambda batches: _placed(batches, router), f"id long, vector {kind}, query boolean, parts array<int>"), "placed"
    )
    sizes = dict(placed.groupBy(F.element_at("parts", 1)).count().collect())
    # Parts in the order of their probability until `visits` of them hold enough rows.
    held = F.create_map(*(F.lit(x) for part in range(parts) for x in (part, sizes.get(part, 0))))
    asked = placed.where("query").select(
        "row", "id", "vector", F.posexplode("parts").alias("place", "part"), F.slice("parts", 1, F.col("place")).alias("before"),
    )
    enough = F.aggregate("before", F.lit(0).cast("long"), lambda n, p: n + F.element_at(held, p)) > count
    asked = asked.where((F.col("place") < router.visits) | ~enough).select("row", "id", "vector", "part")
    found = against_each_other(
        placed.select("row", "id", "vector", F.element_at("parts", 1).alias("part")), asked,
        lambda r, q: _nearest(r, q, count), "query long, query_id long, id long, score double", seen.shape[1],
    )
    return first_rows(found, ["query"], count).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, initial=0), 1e-300)[:, None]  # squares neither vanish nor overflow
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]


def _placed(batches: Iterator[pa.RecordBatch], router: Router) -> Iterator[pa.RecordBatch]:
    """Every row with all parts, the most probable one first."""
    for batch in batches:
        logits = router.logits(_units(matrix(batch.column("vector"))))
        order = np.argsort(-logits, axis=1, kind="stable").astype(np.int32)
        offsets = np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]
        parts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(order.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), batch.column("query"), parts], ["id", "vector", "query", "parts"])


def _nearest(rows: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """For every query the nearest other rows of this block."""
    rows = rows.sort_by("id")
    row, ids, units = rows.column("row").to_numpy(), rows.column("id").to_numpy(), _units(matrix(rows.column("vector")))
    query, query_ids, asked = queries.column("row").to_numpy(), queries.column("id").to_numpy(), _units(matrix(queries.column("vector")))
    found = []
    for start in range(0, len(query), 256):
        near = asked[start : start + 256] @ units.T
        near[query[start : start + 256, None] == row] = -np.inf
        for k, scores in enumerate(near, start):
            least = np.partition(scores, -count)[-count] if len(scores) > count else -2
            places = np.flatnonzero(scores >= max(least - 1e-12, -2))
            # Summed again row by row: a matrix product may round equal vectors differently.
            exact = (units[places] * asked[k]).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:count]
            found.append((np.full(len(best), k), places[best], exact[best]))
    of, places, score = map(np.concatenate, zip(*found))
    return pa.table({"query": query[of], "query_id": query_ids[of], "id": ids[places], "score": score})


def fitted_router(units: np.ndarray, parts: int, recall: float) -> Router:
    """The router learned from a sample of unit vectors; a fifth of them, held out, tell `visits`."""
    rng = np.random.default_rng(0)
    graph = neighbour_graph(units)
    if not graph.size:  # nothing to learn from: every query visits every part
        return Router(_starting_weights(units.shape[1], parts, rng), parts)
    part = balanced_parts(units, graph, parts)
    # A vector belongs where its neighbours are, in shares.
    targets = np.zeros((len(units), parts))
    for column in graph.T:
        targets[np.arange(len(units)), part[column]] += 1 / graph.shape[1]
    held = np.arange(len(units)) % 5 == 0
    router = Router(_trained(units[~held], targets[~held], rng))
    logits = router.logits(units)
    place_of = np.argsort(np.argsort(-logits[held], axis=1), axis=1)
    reached = np.take_along_axis(place_of, logits.argmax(axis=1)[graph[held]], axis=1)
    found = np.array([(reached < visits).mean() for visits in range(1, parts + 1)])
    router.visits = int(np.argmax(found >= recall)) + 1
    return router


def neighbour_graph(units: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """The places of every vector's nearest other vectors, one row for each vector."""
    count = min(count, len(units) - 1)
    if count < 1:
        return np.zeros((len(units), 0), int)
    graph = []
    for start in range(0, len(units), 500):
        near = units[start : start + 500] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        graph.append(np.argpartition(-near, count - 1, axis=1)[:, :count])
    return np.concatenate(graph)


def balanced_parts(units: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10, spare: float = 1.05) -> np.ndarray:
    """The part of every vertex: sizes within `spare` of equal, few edges between parts.

    Halving along the widest direction gives the first parts. Then vertices move to the part that
    most of their neighbours are in, those that gain most first, as long as it has room.
    """
    part, open_cuts = np.zeros(len(units), int), [(np.arange(len(units)), 0, parts)]
    while open_cuts:
        members, first, count = open_cuts.pop()
        if count == 1 or not len(members):
            part[members] = first
            continue
        inside = units[members] - units[members].mean(axis=0)
        members = members[np.argsort(inside @ np.linalg.eigh(inside.T @ inside)[1][:, -1], kind="stable")]
        cut = len(members) * (count // 2) // count
        open_cuts += [(members[:cut], first, count // 2), (members[cut:], first + count // 2, count - count // 2)]
    sizes, most = np.bincount(part, minlength=parts), spare * len(units) / parts
    ends = np.concatenate([np.repeat(np.arange(len(units)), graph.shape[1]), graph.ravel()])
    others = np.concatenate([graph.ravel(), np.repeat(np.arange(len(units)), graph.shape[1])])
    for _ in range(rounds):
        links = np.bincount(ends * parts + part[others], minlength=len(units) * parts).reshape(-1, parts)
        best = links.argmax(axis=1)
        gain = links.max(axis=1) - links[np.arange(len(units)), part]
        moving = np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]
        for vertex in moving:
            if sizes[best[vertex]] + 1 <= most:
                sizes[part[vertex]] -= 1
                sizes[best[vertex]] += 1
                part[vertex] = best[vertex]
    return part


def _starting_weights(inputs: int, outputs: int, rng: np.random.Generator) -> list[np.ndarray]:
    return [
        rng.normal(size=(inputs, HIDDEN)) * np.sqrt(2 / inputs), np.zeros(HIDDEN),
        rng.normal(size=(HIDDEN, outputs)) * np.sqrt(1 / HIDDEN), np.zeros(outputs),
    ]


def _trained(units: np.ndarray, targets: np.ndarray, rng: np.random.Generator, steps: int = 600, rate: float = 0.01) -> list[np.ndarray]:
    """Weights that lower the cross-entropy with the targets, by Adam on random batches."""
    weights = _starting_weights(units.shape[1], targets.shape[1], rng)
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(units), 256)
        router = Router(weights)
        hidden = router.hidden(units[some])
        logits = hidden @ weights[2] + weights[3]
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        above = (shares / shares.sum(axis=1, keepdims=True) - targets[some]) / len(some)
        below = above @ weights[2].T * (hidden > 0)
        slopes = [units[some].T @ below, below.sum(axis=0), hidden.T @ above, above.sum(axis=0)]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.999 * squares[k] + 0.001 * slope**2
            size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            weights[k] = weights[k] - size * means[k] / (np.sqrt(squares[k]) + 1e-9)
    return weights
