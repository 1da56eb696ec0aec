"""Vector searches and the filter audit against plain versions, on small rows with odd cases."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspark.llm import filter_audit, hard_negatives, jobs, routed_search, vectors

NAN, INF = float("nan"), float("inf")
#: Vectors that take no part.
UNUSABLE = [None, [], [NAN] * 8, [INF] + [0.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]


def made_up_vectors(count: int) -> list[list[float]]:
    """Random vectors around a few centres, with copies and multiples."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    found = np.round(centres[rng.integers(0, 6, count)] + 0.4 * rng.normal(size=(count, 8)), 2)
    found[5::17] = found[4]
    found[6::23] = 2 * found[3]
    return found.tolist()


@pytest.fixture(scope="module")
def items():
    rows = [(k, v, k * 7 % 4) for k, v in enumerate(made_up_vectors(400))]
    return [*rows, *((1000 + k, v, 1) for k, v in enumerate(UNUSABLE)), (2000, [0.0] * 8, 2), (2100, rows[3][1], None)]


def usable(items, zero):
    return sorted((i, v) for i, v, _ in items if v and len(v) == 8 and None not in v and np.isfinite(v).all() and (zero or any(v)))


def mined(items, every):
    """All scores of all pairs, by definition."""
    labels = {i: y for i, _, y in items}
    rows = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in usable(items, True) if labels[i] is not None]
    for anchor, a in rows:
        if anchor % every == 0:
            near = sorted((-int(a @ x), i) for i, x in rows if i != anchor)
            for p, positive in [x for x in near if labels[x[1]] == labels[anchor]][:5]:
                inside = [x for x in near if labels[x[1]] != labels[anchor] and 80 * -p <= 100 * -x[0] <= 100 * -p]
                yield from ((anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(inside[:5], 1))


@pytest.mark.parametrize("components", [vectors.BLOCK_COMPONENTS, 8 * 90])
def test_hard_negatives_equal_all_pairs(spark, items, monkeypatch, components):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", components)  # a few rows a block, too
    table = spark.createDataFrame([(*r, "x", 1) for r in items], "id long, vector array<double>, label int, part string, row int")
    found = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(mined(items, 10))


def test_hard_negatives_of_very_long_vectors_stay_exact(spark):
    rows = [(k, [2.0**20 + k, float(k % 5)], k % 2) for k in range(40)] + [(50, [1e300, 1.0], 0)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, "id long, vector array<double>, label int"), F.col("id") == 0).collect()
    whole = {i: [int(256 * x) for x in v] for i, v, _ in rows}
    assert found and all(r.negative_score == sum(a * b for a, b in zip(whole[0], whole[r.negative_id])) for r in found)
    assert 50 not in {r.positive_id for r in found}


def test_bounds_hold_every_score(items):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(200, 12))
    directions = np.linalg.svd(rows, full_matrices=False)[2][:5]
    table = hard_negatives.pa.table({
        "id": range(200), "label": [0] * 200, "anchor": [True] * 200, "vector": rows.tolist(),
    })
    made = hard_negatives.pa.Table.from_batches(hard_negatives._with_angles(table.to_batches(), directions, 256))
    side = hard_negatives._Side(made.append_column("row", made.column("id")))
    least, most = side.bounds(slice(None), side)
    scores = side.scores(slice(None), side, np.arange(200))
    assert (least <= scores).all() and (scores <= most).all()
    assert (most - least).mean() < 1.6 * np.outer(side.length, side.length).mean()  # two would say nothing


def test_nearest_vectors_are_found(spark, items):
    table = spark.createDataFrame([(*r, 1.0) for r in items], "id long, vector array<double>, label int, score double")
    found = routed_search.nearest(table, F.col("id") % 5 == 0, recall=1.0).collect()
    rows = usable(items, False)
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    want = {q: sorted((-round(float(units[q] @ u), 9), i) for i, u in units.items() if i != q)[:5] for q in units if q % 5 == 0}
    got = {q: [] for q in want}
    for r in sorted(found, key=lambda r: r.rank):
        got[r.query_id].append((-round(r.score, 9), r.id))
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want) and all(len(rows) == 5 and rows == sorted(rows) for rows in got.values())


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0]), (0, [1.0, 0.0])], "id long, vector array<double>")
    found = routed_search.nearest(rows, F.col("id") == 0).collect()
    assert sorted((r.rank, r.id) for r in found) == [(1, 0), (1, 0), (2, 1), (2, 1), (3, 2), (3, 2)]


def test_empty_vector_tables(spark):
    rows = spark.createDataFrame([], "id long, vector array<float>, label int")
    assert routed_search.nearest(rows, F.col("id") == 0).count() == 0
    assert hard_negatives.hard_negatives(rows, F.col("id") == 0).count() == 0


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(3)
    units = np.repeat(np.eye(8), 50, axis=0) + 0.05 * rng.normal(size=(400, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    graph = routed_search.neighbour_graph(units)
    part = routed_search.balanced_parts(units, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 53 and (part[graph] == part[:, None]).mean() > 0.9
    assert routed_search.fitted_router(units, 8, 0.95).visits <= 2


def failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [
        len(words) < 200, 2 * len(set(words)) < len(words), 50 * len(re.findall("[A-Z]", text)) > len(text),
        re.search(r"[#$%&*|]", text), earlier,
    ]
    return {letter for letter, fails in zip("ABCDE", tests) if fails}


def test_filter_audit_equals_filtering_in_every_order(spark, tmp_path):
    long = [" ".join(f"w{k * j}" for k in range(210)) for j in range(4)]
    texts = ["", None, " \n", "A B", "a # b", long[0], long[1], long[2], long[2], long[3] + " $", long[1].upper(), long[2], "a # b", "é" * 9000]
    rows = [(k, text, ("s", "t", None)[k % 3], -k) for k, text in enumerate(texts)]
    labels = [(k, int(k % 2 == 0), int(k % 5 == 0)) for k in range(0, 12)] + [(5, None, 1), (99, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, toxic = ({x[0] for x in labels if x[at] == 1} for at in (1, 2))
    want = []
    for part in ("s", "t", ""):
        own = {k: failures(t or "", any((t or "") == (u or "") for u in texts[:k])) for k, t, s, _ in rows if (s or "") == part}
        steps = []
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(own)
            for step, letter in enumerate(order, 1):
                removed = {k for k in left if letter in own[k]}
                failing = sum(letter in f for f in own.values())
                left -= removed
                steps.append((
                    part, order, step, len(left), len(removed), failing - len(removed), sum(f == {letter} for f in own.values()),
                    len(removed & good), len(removed & toxic),
                ))
        total = {x: sum(s[4] for s in steps if s[1][s[2] - 1] == x) for x in "ABCDE"}
        want += [(*s, total[s[1][s[2] - 1]]) for s in steps]
    assert sorted(map(tuple, jobs.filter_interactions(spark, str(tmp_path)).collect())) == sorted(want)


def test_filter_audit_of_odd_ids_and_no_rows(spark):
    rows = [(None, "a", "x"), (7, "a", "x"), (7, "a", "x"), (None, "b", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.interactions(documents, labels, F.col("part")).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept) == (2, 2)  # one 'a' with the id 7 and the only 'b' stay
    assert filter_audit.interactions(documents.limit(0), labels, F.col("part")).count() == 0


def test_vector_queries_read_their_table(spark, tmp_path):
    items = [(k, v, k % 10) for k, v in enumerate(made_up_vectors(300))]
    spark.createDataFrame(items, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    as_float = [(k, np.float32(v).tolist(), (y + 1) % 10 if k % 7 == 0 else y) for k, v, y in items]
    assert sorted(map(tuple, jobs.mined_negatives(spark, str(tmp_path)).collect())) == sorted(mined(as_float, 100))
    found = jobs.nearest_vectors(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 6 * 5
