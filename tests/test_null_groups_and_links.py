"""Ranks within null groups, neighbourhood scores, and similar pairs with many equal interest sets."""

from __future__ import annotations

import math
from itertools import combinations

from lakegraph.operators.algorithms import link_features
from lakegraph.operators.relational import global_rank


def test_rank_keeps_rows_of_a_null_group(spark):
    rows = [("a", 1), ("a", 3), (None, 5), (None, 2), ("b", 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = global_rank(df, ["g"], [("v", False)], {"r": "row_number"}).collect()
    orders = ({r["v"]: r["r"] for r in ranked if r["g"] == g} for g in ("a", None, "b"))
    assert len(ranked) == 5
    assert all(sorted(o.values()) == list(range(1, len(o) + 1)) for o in orders)


def test_link_features_match_neighbour_sets(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "e"), ("b", "a"), ("e", "f"), ("c", "e")]
    near: dict[str, set[str]] = {}
    for s, d in edges:
        near.setdefault(s, set()).add(d)
        near.setdefault(d, set()).add(s)
    nodes = spark.createDataFrame([(n,) for n in near], "id string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in link_features(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    linked = {(a, b) for a, b in combinations(sorted(near), 2) if b in near[a]}
    assert set(found) == linked
    for a, b in linked:
        common = near[a] & near[b]
        n, adamic_adar, product, total = found[a, b]
        assert (n, product, total) == (len(common), len(near[a]) * len(near[b]), len(near[a] | near[b]))
        assert math.isclose(adamic_adar, sum(1 / math.log(len(near[w])) for w in common), abs_tol=1e-9)
