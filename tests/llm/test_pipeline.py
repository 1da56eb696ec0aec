"""Every stage of the corpus pipeline on rows with null and repeated ids, odd texts and further columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, base string, keep string"


def row(doc_id, text, keep="k"):
    return (doc_id, text, "en", "s", len(text or ""), "b", keep)


def some_text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(k, int(k % 2 == 0), 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, some_text(777, 25)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def kept(spark, stage, rows, folder) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
    return sorted(map(tuple, out.collect()), key=str)


def test_bad_documents_go(spark, folder):
    rows = [row(k, some_text(k) + (" awful trash" * 3 if k % 2 else "")) for k in range(260)] + [row(None, None), row(7, "")]
    ids = [r[0] for r in kept(spark, pipeline.keep_good, rows, folder)]
    unseen = range(200, 260)
    assert sum(k in ids for k in unseen if k % 2 == 0) >= 28 and sum(k in ids for k in unseen if k % 2) <= 2


def test_one_of_each_group_stays(spark, folder):
    first, second = some_text(1), some_text(2)
    near = first + " end"
    alone = [row(None, None), row(None, None), row(8, ""), row(8, " \n"), row(9, some_text(9, 3)), row(4, some_text(4))]
    rows = [row(4, near), row(3, first), row(3, first), row(None, first), row(None, second), row(None, second), *alone]
    left = kept(spark, pipeline.keep_one_of_each_group, rows, folder)
    assert left == sorted([row(3, first), row(None, second), *alone], key=str)


def test_documents_with_benchmark_items_go(spark, folder):
    rows = [*(row(k, some_text(k)) for k in range(40)), row(None, f"so {some_text(777, 25)} it is"), row(5, None), row(5, "")]
    assert kept(spark, pipeline.drop_leaks, rows, folder) == sorted((r for r in rows if not (r[1] or "").startswith("so ")), key=str)


def test_personal_data_is_masked(spark, folder):
    # All addresses here are made up for the test.
    rows = [row(1, "from 10.0.0.1 to a@b.example"), row(1, "clean"), row(None, None)]
    assert kept(spark, pipeline.mask_personal_data, rows, folder) == sorted(
        [(1, "from [IP] to [EMAIL]", *rows[0][2:]), rows[1], rows[2]], key=str
    )


def test_documents_are_encoded(spark, folder):
    rows = [row(1, "hello hello"), row(1, ""), row(None, None), row(2, "x" * 200_000)]
    found = pipeline.encode(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert found.count() == 4 and found.where("doc_id = 1 and n_tokens > 0").count() == 1


def test_stages_run_one_after_the_other(spark, folder, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [row(1000 + k, some_text(k // 2)) for k in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert [name for name, _ in pipeline.STAGES] == ["quality", "near_duplicates", "decontamination", "personal_data", "tokens"]
    assert sorted(r.doc_id for r in pipeline.run(spark, str(tmp_path)).select(F.col("doc_id")).collect()) == list(range(1000, 1040, 2))
