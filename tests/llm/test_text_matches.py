"""URL rules, licence notices, repeated strings, benchmark questions and packing, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from lakegraph.llm.decontamination import find_benchmark_items
from lakegraph.llm.license_scan import scan_licenses
from lakegraph.llm.packing import pack_documents, word_tokenizer
from lakegraph.llm.repeated_strings import remove_repeated_strings
from lakegraph.llm.url_filter import judge_urls


def test_url_verdicts(spark):
    urls = [
        "https://A.Example.NET/en/1", "http://example.net/fr/1", "http://notexample.net?x", "http://a.example.com/de/9", "http://x.org/fr/",
        "http://www.x.org/bad/?utm_source=a&id=7#top", "https://x.org/bad?id=7", "http://x.org/bad?id=8", None, "", "no scheme/net/",
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("x.org/bad",), ("http://x.org/bad/?id=7",), (None,)], "url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/fr/1", "net/", "block"), 2: ("notexample.net", "", None, "allow"),
        3: ("a.example.com", "/de/9", "example.com/de/", "block"), 4: ("x.org", "/fr/", "org/fr/", "allow"), 5: ("www.x.org", "/bad/", None, "block"),
        6: ("x.org", "/bad", None, "block"), 7: ("x.org", "/bad", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("", "", None, "allow"),
    }
    assert judge_urls(pages, listed.limit(0)).filter("verdict = 'block'").count() == 2


def test_licence_phrases_and_altered_notices(spark):
    texts = ["Under the MIT-License, or CC BY-SA 4.0: cc/by", "Relesed under the MIT licence!", "submit license", None, "", "word " * 30000 + "Mozila Public License, Version 2"]
    rows = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(p["label"], p["word"]) for p in rows[0]["places"]] == [("cc-by", 5), ("cc-by", 10), ("mit", 2)]
    assert [(n["label"], n["text"], n["edits"]) for n in rows[1]["notices"]] == [("mit", "relesed under the mit licence", 2)]
    assert [rows[i]["places"] + rows[i]["notices"] for i in (2, 3, 4)] == [[], [], []]
    assert [(n["label"], n["word"]) for n in rows[5]["notices"]] == [("mpl", 30000)]


def test_long_texts_full_of_licences(spark):
    texts = ["cc by " * 400_000, "licensed under cc by nd " * 3000, "gnu lesser general public licensesxy", "released under the mit licence and released under the mit license"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, n_words int")
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [p["word"] for p in rows[0]["places"]] == [p["word"] for p in rows[4]["places"]] == list(range(0, 800_000, 2))
    assert [n["word"] for n in rows[1]["notices"] if n["label"] == "cc-by-nc"] == list(range(0, 15_000, 5))
    assert rows[2]["notices"] == []  # three edits, and two are allowed
    assert [(n["word"], n["edits"]) for n in rows[3]["notices"]] == [(0, 1), (6, 0)]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    a, b, c = letters(900), letters(500), letters(260)
    texts = [a, a[:400] + letters(3) + a[400:], letters(100) + b, b[100:] + letters(90), letters(80) + c + letters(70) + c[:230], "xy" * 300, c[:150], None, "", a[300:490] + letters(50)]
    texts += [letters(700)] * 2
    found = {r["doc_id"]: r for r in remove_repeated_strings(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")).collect()}
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if count[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert found[k]["kept"] == bytes(x for x, g in zip(d, gone) if not g), k
        assert sum(r["end"] - r["first"] for r in found[k]["removed"]) == gone.sum()
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_benchmark_questions_with_other_values(spark):
    question = "A farmer called Anna has 12 apples and sells them for 3 euros each. How much money does the farmer Anna earn with 12 apples?"
    changed = question.replace("Anna", "Peter").replace("12", "40").replace("3 euros", "7 dollars")
    crossed = changed.replace("with 40", "with 41")
    texts = ["Some words before. " + question + " And after.", "Intro text. " + changed, "Intro text. " + crossed, question[:50], None, "", "filler " * 20000 + question]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "short one"), (1, question)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["changed"]) for r in find_benchmark_items(docs, items).collect())
    assert found == [(0, 1, False), (1, 1, True), (6, 1, False)]
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def leaked(spark, question, text):
    """(share, changed) of each place where `question` is found in `text`."""
    docs, items = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, question)], "item_id long, text string")
    return [(round(r["share"], 2), r["changed"]) for r in find_benchmark_items(docs, items).collect()]


def test_benchmark_question_whose_numbers_become_equal(spark):
    question = "A shop sells 12 apples for 3 euros and the owner wants to know how much one apple costs"
    assert leaked(spark, question, question.replace("12", "5").replace("3", "5")) == [(1.0, True)]
    assert leaked(spark, question.replace("3", "12"), question.replace("12", "5")) == []


def test_benchmark_question_with_a_renamed_person_who_opens_sentences(spark):
    question = "John has 5 apples. John gives 2 apples to Mary. How many apples does John have?"
    assert leaked(spark, question, "Before it. " + question.replace("John", "Tom")) == [(1.0, True)]
    assert leaked(spark, question, question.lower().replace("john", "John").replace("mary", "Mary")) == [(1.0, False)]


def test_benchmark_question_with_a_longer_name(spark):
    question = "How much does Anna pay for 3 pens and 4 books at the shop today"
    assert leaked(spark, question, question.replace("Anna", "Anna Maria")) == [(1.0, True)]
    docs = spark.createDataFrame([(1, "First words here. " + question.replace("Anna", "Anna Maria") + ". Then more.")], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).first()
    assert (found["start"], found["end"]) == (3, 19)


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["Apple,", "tree", "it's", "3.14", "…so", "End.", "É", "a;b", ";", "x;y"], k=rng.randint(1, 900))) for _ in range(80)] + [None, "", "<|endoftext|> a.", "very long " * 3000]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), word_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences = defaultdict(list)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= 1.1 * sum(r["length"] for r in packed) / 2048 + 1
