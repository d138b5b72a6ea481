"""Fingerprints, links and groups against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegraph.llm.components import connected_components
from lakegraph.llm.embedding_links import linked_vectors
from lakegraph.llm.simhash import bucket_keys, fingerprint, golay_errors, near_duplicates

ERRORS = golay_errors()


def groups(ids, linked):
    """Smallest reachable id of each id."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and of[a] != of[b]:
                    of[a] = of[b] = min(of[a], of[b])
                    changed = True
    return of


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@given(st.one_of(st.none(), st.text(max_size=60), st.lists(st.sampled_from(["a", "B", "cd", "É"]), max_size=12).map(" ".join)))
@settings(deadline=None)
def test_fingerprint_matches_bit_votes(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@given(st.integers(0, 2**64 - 1), st.lists(st.integers(0, 63), max_size=2, unique=True))
@settings(deadline=None)
def test_fingerprints_two_bits_apart_share_a_key(value, bits):
    other = value
    for bit in bits:
        other ^= 1 << bit
    rows, keys = bucket_keys(np.array([value, other], np.uint64).view(np.int64), ERRORS)
    assert set(keys[rows == 0]) & set(keys[rows == 1])
    assert max(np.bincount(rows)) <= 18


def test_near_duplicates_with_odd_rows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    texts = [" ".join(base), " ".join([*base[:-1], "changed"]), " ".join(base), None, "", " \n", "one", "ONE", " ".join(rng.choices(words, k=50)), "x " * 20000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(8, texts[8], "clash")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    marks = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = groups(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_components_of_a_path_and_a_hub(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 5)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(scale=0.12, size=8)).tolist() for i in range(120)]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [], vectors[0][:5]]
    rows = list(enumerate(vectors + [vectors[3], [2 * x for x in vectors[4]]] + odd))
    found = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:122]}
    linked = lambda a, b: a != b and a in unit and b in unit and unit[a] @ unit[b] >= 0.95
    want = groups([i for i, _ in rows], linked)
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert all(found[i]["n_links"] == sum(linked(i, j) for j in want) for i in want)
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
