"""Phrase counting boundaries and the signature-pair similarity against brute force."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from lakegraph.plans.interests import phrase_counts


def test_phrase_boundaries(spark):
    vocab = [("clean energy", "Energy"), ("ai", "AI"), ("c++ tools", "Dev")]
    texts = ["clean energy, <p>clean energy</p>", "unclean energy cleanenergy", "ai-driven; brain; ai2", "c++ tools!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {
        r.id: sorted((m.label, m.n) for m in r.m)
        for r in df.select("id", phrase_counts(F.col("t"), vocab).alias("m")).collect()
    }
    assert got == {0: [("Energy", 2)], 1: [], 2: [("AI", 1)], 3: [("Dev", 1)]}


def test_interest_similarity_matches_all_pairs(spark, sf001):
    from lakegraph.plans.interests import extract_interests, interest_similarity

    sets = {}
    for r in extract_interests(spark, sf001).collect():
        sets.setdefault(r.customer_id, set()).add(r.theme)
    pairs = []
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = sets[a] & sets[b]
        if shared:
            pairs.append((-(len(shared) / len(sets[a] | sets[b])), -len(shared), a, b, sorted(shared)))
    want = [(a, b, s, -j) for j, _, a, b, s in sorted(pairs)[:20]]
    for k in (1, 2, 20):
        found = interest_similarity(spark, sf001, k).collect()
        assert [(r.customer_1, r.customer_2, list(r.shared_interests), r.jaccard) for r in found] == want[:k]
