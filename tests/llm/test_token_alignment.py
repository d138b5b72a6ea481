"""Token alignment against a plain version that encodes whole texts, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from conftest import rows_of
from tokenizers import Tokenizer

from lakegraph.llm.token_alignment import align_tokenizers, bitmaps, byte_level_table, link_keys, places, token_groups

PARTS = [" ", "  ", "\n", " \n", "\t", "\r\n", "a", "the", "ing", "'s", "é", "é", "▁", "<s>", "<|endoftext|>", "<0x0A>", "日本", "😀", "\xa0", "1", "23", ".", "\x1c", "\x00", "\x85", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(rows, files):
    """Rows of align_tokenizers, and each text's groups, by comparing the byte ranges of all tokens."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    table = byte_level_table()
    a_bytes = {i: bytes(table[c] for c in t) for t, i in a.get_vocab().items()}
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in range(b.get_piece_size()))]
    found = []
    for doc_id, text in rows:
        spans = []
        for ids, known in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)) if text else ():
            ends = np.cumsum([len(known[i]) for i in ids]).tolist()
            spans.append([(i, s, e) for i, s, e in zip(ids, [0, *ends], ends)])
            if b"".join(known[i] for i in ids) != (" " + text).encode():
                spans = []
                break
        x, y = spans if len(spans) == 2 else ([], [])
        links = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = [[",".join(str(i) for i, _, e in side if start < e <= end) for side in (x, y)] for start, end in zip([0, *cuts], cuts)]
        found.append((doc_id, len(x), len(y), links, ";".join("|".join(g) for g in groups), len(groups)))
    counts = Counter(link for f in found for link in f[3])
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    out = []
    for doc_id, n_a, n_b, links, groups, n_groups in found:
        best, total = sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links)
        out.append((doc_id, n_a, n_b, n_groups, len(links), best, total, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    return out, [(f[0], f[4]) for f in found]


def test_alignment_equals_plain_version(spark, files):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, 12)))) for i in range(1500)]
    rows += [(2000, None), (2001, ""), (2002, "a" * 700), (2003, "the tea " * 150)] + rows[:20]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, block long, pair long")
    scores, groups = plain_alignment(rows, files)
    assert sorted(rows_of(align_tokenizers(docs, *files))) == sorted(scores)
    assert sorted(rows_of(token_groups(docs, *files))) == sorted(groups)
    assert sum(r[1] > 0 for r in scores) > 1000
    assert align_tokenizers(docs.limit(0), *files).collect() == []


def test_bitmaps_keep_every_link():
    rng = np.random.default_rng(1)
    pairs, docs = rng.zipf(1.3, 20000) % 50, rng.integers(0, 900, 20000)
    docs[:3000] = docs[0]
    found = Counter()
    for batch in bitmaps([link_keys(pairs[docs < 300], docs[docs < 300]), link_keys(pairs[docs >= 300], docs[docs >= 300])], 900):
        for row in batch.to_pylist():
            at = places([row["bitmap"]])
            assert len(at) == row["n"]
            for place in at.tolist():
                found[row["pair"], place] += 1 << max(0, row["plane"] - 1)
    assert found == Counter(zip(pairs.tolist(), docs.tolist()))
