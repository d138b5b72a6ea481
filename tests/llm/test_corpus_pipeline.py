"""The corpus pipeline from documents to sequences, on small documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    question = "If Maria buys 12 red apples for 3 euros each at the market, how many euros does she pay in total today?"
    shared = prose("shared", 60)
    texts = [(1, prose(1)), (5, prose(1)), (7, prose(7)), (7, prose(8)), (None, prose(9)), (None, prose(10)), (20, prose(20) + " " + question), (30, prose(30) + shared), (31, prose(31) + shared), (40, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts + texts[2:3]], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_one_of_each_group_stays_and_other_documents_do(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, base)
    assert kept.columns == docs.columns
    found = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    assert found == sorted({(i or 0, t or "") for i, t, *_ in docs.collect() if i != 5})


def test_stages_in_a_row(spark, base):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        seen[name] = docs.collect()
    assert len(seen["quality"]) == 11 and len(seen["near_duplicates"]) == 9
    cut = {r["doc_id"]: r["text"] for r in seen["repeated_strings"]}
    assert prose("shared", 60)[20:200] not in cut[30] + cut[31] and cut[1] == prose(1)
    assert {r["doc_id"] for r in seen["benchmark_leaks"]} == {1, 7, None, 30, 31}
    packed = corpus_pipeline.run(spark, base).collect()
    assert {r["doc_id"] for r in packed if r["doc_id"] is not None} == {1, 7, 30, 31} and sum(r["start"] == 0 for r in packed) == 7
    assert sum(r["length"] for r in packed) == sum(r["doc_tokens"] for r in packed if r["start"] == 0)
