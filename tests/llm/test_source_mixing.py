"""Source mixing and the vocabulary audit against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import rows_of
from lakegraph.llm.divergence import source_divergence
from lakegraph.llm.mixing import mix_documents, mixed_texts

ROWS = "doc_id long, text string, lang string, source string, size string, rank string, key string"
MARKS = "\t \n"


def documents(spark, rows):
    """A documents table whose further columns have names that the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], ROWS)


def made_up_rows(n=400, seed=3):
    rng = random.Random(seed)
    words = ["Tea", "tea", "été", "Ärger", "x", "internationalisation", "日本語", "abcdefgh", "abcdefghi", "don't", "a1b", "q" * 40]
    rows = []
    for i in range(n):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", "", None])
        text = rng.choice(["", None]) if i % 25 == 0 else rng.choice(MARKS).join(rng.choices(words, k=rng.randint(1, 30)))
        rows.append((i, text, rng.choice(["en", "de", None]), source))
    rows.append((n, "Long " * 5000, "en", "s2"))
    return rows + rows[:40]


def plain_targets(sizes, weights, words, most):
    """Targets by handing on what is over, step by step."""
    targets = {s: 0.0 for s in sizes}
    left, open_ = words, {s for s in sizes if sizes[s]}
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        left = 0
        for s in list(open_):
            targets[s] += share[s]
            if targets[s] >= most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = float(most * sizes[s])
                open_.discard(s)
    return targets


def test_sources_meet_their_targets(spark):
    rows = made_up_rows()
    docs = documents(spark, rows)
    weights = {"s1": 1, "s2": 2, "s3": 3, "": 1, None: 2}
    mix = mix_documents(docs, spark.createDataFrame(list(weights.items()), "source string, weight long"))
    found = [r.asDict() for r in mix.collect()]
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    taken = defaultdict(int)
    for r in found:
        assert r["size"] == len((r["text"] or "").split()) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(targets[s] - 2 < taken[s] <= targets[s] + 1e-6 for s in sizes)
    again = mix_documents(docs.repartition(5), spark.createDataFrame(list(weights.items()), "source string, weight long")).select("doc_id", "taken")
    assert sorted(rows_of(mix.select("doc_id", "taken"))) == sorted(rows_of(again))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = documents(spark, [(i, f" a{i}  b\nc d ", "en", "s") for i in range(9)])
    mix = mix_documents(docs, spark.createDataFrame([("s", 1)], "source string, weight long"), share=1.25).cache()
    texts = mixed_texts(mix).collect()
    assert sum(len(r["text"].split()) for r in texts) == 45 == sum(r["taken"] for r in mix.collect())
    assert all(f" a{r['doc_id']}  b\nc d ".startswith(r["text"]) for r in texts)


def test_repeated_rows_share_a_cut_and_empty_tables_give_no_rows(spark):
    weights = spark.createDataFrame([("s", 1)], "source string, weight long")
    same = mix_documents(documents(spark, [(1, "a b c d", "en", "s")] * 10), weights, share=0.5)
    assert [r["taken"] for r in same.collect()] == [2] * 10
    assert mix_documents(documents(spark, []), weights).collect() == []
    assert [r["taken"] for r in mix_documents(documents(spark, [(None, None, None, None)]), weights).collect()] == [0]


def plain_divergence(rows, min_docs, top):
    """Every share of every kept term in turn, in whole numbers."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = [w.translate(lower) for w in term.findall(text or "")]
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        shares = {}
        groups = {k: c for k, c in counts.items() if k[0] == lang}
        for key, c in {**groups, lang: sum(groups.values(), Counter())}.items():
            total = sum(c[t] for t in kept) + 5 * len(kept)
            shares[key] = {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}
        for key in groups:
            pairs = [(-sum(abs(shares[key][t] - shares[o][t]) for t in kept), o[1].encode()) for o in groups if o != key]
            over = [(shares[lang][t] - shares[key][t], t.encode()) for t in kept if counts[key][t] and shares[key][t] > shares[lang][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                out += [(*key, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("min_docs", [1, 30, 10_000])
def test_divergence_equals_plain_version(spark, min_docs):
    rows = made_up_rows()
    assert sorted(rows_of(source_divergence(documents(spark, rows), min_docs, 4))) == plain_divergence(rows, min_docs, 4)


def test_divergence_of_one_source_and_of_nothing(spark):
    assert sorted(rows_of(source_divergence(documents(spark, [(1, "a a", "en", "s")]), 1))) == []
    assert source_divergence(documents(spark, [])).collect() == []
