"""Scores of texts: probabilities, held-out accuracy and base counts, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from lakegraph.llm.byte_model import ByteModel, count_codes
from lakegraph.llm.lm_score import score_documents
from lakegraph.llm.quality import encode_passages, quality_score, train_quality_model
from lakegraph.llm.toxicity import NearestExamples, fit_calibration, score_toxicity

WORDS = "river stone cloud paper window garden letter silver morning people answer market".split()


def prose(rng, n=60):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def test_byte_probabilities_sum_to_one():
    model = ByteModel(*count_codes([b"the cat sat on the mat", b"the dog sat on the log", b""]))
    for context in (b"\n\n\n\n", b"the ", b"zzzz", b"xat ", b"qq a"):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert math.isclose((10 ** model.log10(codes)).sum(), 1)
    assert math.isclose(ByteModel(np.zeros(0, np.int64), np.zeros(0, np.int64)).score([b"ab"])[0], -3 * math.log10(256))


def test_document_scores_with_few_common_words(spark):
    rng = random.Random(1)
    texts = [prose(rng) for _ in range(30)] + [None, "", "unseen Words", "long " * 30000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    training = docs.filter("doc_id < 20")
    found = score_documents(docs, training, max_words=4).collect()
    counts = Counter(w for i in [*range(20), 0] for w in texts[i].lower().split() + [" "])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts) + 1
    for r in found:
        tokens = (texts[r["doc_id"]] or "").lower().split() + [" "]
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r["base_score"], want, rel_tol=1e-9)
        assert r["score"] < 0
    assert score_documents(docs.limit(0), training.limit(0)).count() == 0


def test_document_scores_do_not_depend_on_how_many_contexts_are_sent(spark):
    rng = random.Random(8)
    texts = [prose(rng, 30) + f" {rng.random()}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts + ["", None, "Unseen: žluťoučký kůň"])), "doc_id long, text string")
    training = docs.filter("doc_id < 40")
    model = ByteModel(*count_codes([t.lower().encode() for t in texts[:40]]))
    want = model.score([(t or "").encode().lower() for t in texts + ["", None, "Unseen: žluťoučký kůň"]])
    for bound in (50, 2_000_000):
        found = {r["doc_id"]: r["score"] for r in score_documents(docs, training, max_nodes=bound).collect()}
        assert np.allclose([found[i] for i in range(len(want))], want)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(2)
    # Good prose against made-up junk: shouting, symbols and one word over and over.
    junk = [lambda: prose(rng).upper().replace(" ", "!! "), lambda: "### ".join(prose(rng).split()), lambda: "again " * 50]
    rows = [(i, rng.choice(junk)() if i % 3 == 0 else prose(rng), int(i % 3 != 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 160] + [(5, None)], "doc_id long, quality int")
    scores = dict(docs.select("doc_id", quality_score("text", train_quality_model(docs, labels))).collect())
    assert all((scores[i] >= 0.3) == bool(q) for i, _, q in rows[160:])
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert encode_passages("x" * 5000).shape[0] == 5
    untrained = train_quality_model(docs, labels.limit(0))
    assert docs.select(quality_score("text", untrained)).count() == 242


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(3)
    insult = lambda: rng.choice(["nastyword", "vilestemone", "vilestemtwo", "vilestemmany"])  # made-up insults
    rows = [(i, prose(rng) + (f" {insult()} {prose(rng, 5)} {insult()}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 160], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert all((found[i]["score"] >= 0.3) == bool(t) for i, _, t in rows[160:])
    assert found[900]["score"] == found[901]["score"] < 0.3
    assert set(found[160]["evidence"]) <= {i for i, _, t in rows if t and i < 160}
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_texts_without_telling_words_also_meet_their_nearest_examples(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng) + (" nastyword" if i % 4 == 0 else "")) for i in range(80)]  # a made-up insult
    docs = spark.createDataFrame(rows + [(100, "a lonely lighthouse keeper"), (101, "the lonely lighthouse")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(100, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert found[101]["evidence"][0] == 100 and found[101]["score"] > 0.9
    assert all(r["evidence"] for r in found.values())


def test_block_max_search_is_exact():
    rng = np.random.default_rng(4)
    vectors = []
    for _ in range(300):
        terms = rng.choice(40, rng.integers(1, 6), replace=False)
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    dense = np.zeros((300, 40))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    for n_terms, block in ((40, 16), (40, 1024), (4000, 16)):  # with 4000 numbers, each block of examples has terms of its own
        if n_terms > 40:
            vectors = [(terms + 40 * (i // 10), weights) for i, (terms, weights) in enumerate(vectors)]
            dense = np.zeros((300, n_terms))
            for row, (terms, weights) in zip(dense, vectors):
                row[terms] = weights
        index = NearestExamples(list(range(300)), [0] * 300, vectors, n_terms, block)
        for i in range(0, 300, 7):
            places, cosines = index.search(*vectors[i], 10)
            want = np.sort(dense @ dense[i])[::-1][:10]
            assert np.allclose(cosines, want[want > 0])
            assert np.allclose(dense[index.ids[places]] @ dense[i], cosines)


def test_calibration_follows_how_often_a_share_of_votes_is_right():
    votes = np.repeat([0.0, 0.5, 1.0], 200)
    labels = np.concatenate([np.arange(200) < n for n in (20, 100, 180)]).astype(float)
    shift, slope = fit_calibration(votes, labels)
    assert np.allclose(1 / (1 + np.exp(-shift - slope * np.array([0.0, 0.5, 1.0]))), [0.1, 0.5, 0.9], atol=0.01)
    assert all(map(math.isfinite, fit_calibration(np.array([0.0, 1.0]), np.array([0.0, 1.0]))))


def test_toxicity_of_odd_rows(spark):
    rows = [(1, "a nastyword here"), (1, "a nastyword here"), (2, "nastyword"), (3, "kind words"), (4, "kind words " * 60_000), (None, None), (5, "")]  # a made-up insult
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in rows)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["doc_id"] == 1}) == 1
    assert score_toxicity(docs.limit(0), labels).count() == 0
    for only in (0, 1):  # labels of one kind leave nothing to weigh
        assert {r["score"] for r in score_toxicity(docs, labels.filter(f"toxic = {only}")).collect()} == {float(only)}
