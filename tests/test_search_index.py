"""Stored search indexes against their chunks, and hybrid search against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from conftest import rows_of
from lakegraph.plans import search_index as S


def plain_hits(chunks, query, k):
    """The k best (score, chunk_id) by the larger of both normalised scores."""
    letters = {c: [t.lower().count(x) for x in S.ascii_lowercase] for c, t in [*chunks.items(), (None, query)]}
    q = letters.pop(None)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    near = {c: (1 + dot(q, v) / (math.sqrt(dot(q, q)) * math.sqrt(dot(v, v)))) / 2 for c, v in letters.items() if any(v)}
    words = {c: Counter(re.findall(r"[^\W_]+", t.lower())) for c, t in chunks.items()}
    mean = sum(sum(w.values()) for w in words.values()) / len(words)
    text = defaultdict(float)
    for term in sorted(set(re.findall(r"[^\W_]+", query.lower()))):
        df = sum(term in w for w in words.values())
        for c, w in words.items():
            if term in w:
                norm = 1.2 * (0.25 + 0.75 * sum(w.values()) / mean)
                text[c] += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * w[term] * 2.2 / (w[term] + norm)
    fused = defaultdict(float)
    for scores in (near, text):
        top = sorted(((-round(s, 12), c) for c, s in scores.items() if s > 0))[:k]
        for s, c in top:
            fused[c] = max(fused[c], s / top[0][0])
    return sorted((-round(s, 9), c) for c, s in fused.items())[:k]


def test_related_entities_follow_the_hits(spark, odd):
    hits = S.hybrid_graph_search(spark, odd, document_type="customer_profile").collect()
    want = defaultdict(list)
    for r in hits:
        for label, ids in (("Customer", r["customer_ids"]), ("Stock", r["stock_ids"]), ("Company", r["company_ids"])):
            for i in ids:
                want[r["query"], label, i].append(r["rank"])
    found = rows_of(S.related_entities(spark, odd, document_type="customer_profile"))
    assert sorted(found) == sorted((*k, min(v), len(v)) for k, v in want.items()) and found
