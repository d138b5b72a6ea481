"""Graph algorithms against plain-Python twins on small random graphs."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random

import pytest

from lakegraph.operators import algorithms as A


def _graph(seed: int, n: int = 14, m: int = 30):
    rnd = random.Random(seed)
    ids = [f"N{i:02d}" for i in range(n)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(m)]
    edges += [edges[0], ("N00", "N00")]  # a repeated edge and a self-loop
    return ids, edges


def _frames(spark, ids, edges):
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return nodes, e


def _simple(edges):
    return sorted({(a, b) for a, b in edges if a != b})


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank(spark, seed):
    ids, edges = _graph(seed)
    nodes, e = _frames(spark, ids, edges)
    simple = _simple(edges)
    out = collections.Counter(a for a, _ in simple)
    score = {i: 1.0 for i in ids}
    for _ in range(10):
        nxt = {i: 0.0 for i in ids}
        for a, b in simple:
            nxt[b] += score[a] / out[a]
        score = {i: 0.15 + 0.85 * nxt[i] for i in ids}
    got = {r.id: r.score for r in A.pagerank(nodes, A.directed_simple(e), 0.85, 10).collect()}
    assert got.keys() == score.keys()
    assert all(abs(got[i] - score[i]) < 1e-9 for i in ids)


@pytest.mark.parametrize("seed", [3, 4])
def test_weak_and_strong_components(spark, seed):
    ids, edges = _graph(seed, m=16)
    nodes, e = _frames(spark, ids, edges)
    simple = _simple(edges)
    adj = collections.defaultdict(set)
    for a, b in simple:
        adj[a].add(b)

    def reach(s, graph):
        seen, stack = {s}, [s]
        while stack:
            for nb in graph[stack.pop()]:
                if nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        return seen

    und = collections.defaultdict(set)
    for a, b in simple:
        und[a].add(b)
        und[b].add(a)
    weak = {i: min(reach(i, und)) for i in ids}
    strong = {i: min(j for j in reach(i, adj) if i in reach(j, adj)) for i in ids}
    got_w = {r.id: r.component for r in A.weak_components(nodes, e).collect()}
    got_s = {r.id: r.component for r in A.strong_components(nodes, e).collect()}
    assert got_w == weak
    assert got_s == strong


@pytest.mark.parametrize("seed", [5, 6])
def test_triangles(spark, seed):
    ids, edges = _graph(seed, m=40)
    nodes, e = _frames(spark, ids, edges)
    und = {frozenset(p) for p in _simple(edges)}
    tri = collections.Counter()
    for a, b, c in itertools.combinations(ids, 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= und:
            tri.update([a, b, c])
    got = {r.id: r.triangles for r in A.triangle_counts(nodes, e).collect()}
    assert got == {i: tri[i] for i in ids}


def test_shortest_paths_and_counts(spark):
    ids, edges = _graph(7, m=35)
    _, e = _frames(spark, ids, edges)
    simple = _simple(edges)
    adj = collections.defaultdict(list)
    for a, b in simple:
        adj[a].append(b)
    pairs = [("N00", "N05"), ("N01", "N13"), ("N02", "N02"), ("N03", "N09")]
    want = {}
    for s, t in pairs:
        dist, sigma, frontier = {s: 0}, {s: 1}, [s]
        for level in range(1, 5):
            nxt = collections.Counter()
            for u in frontier:
                for v in adj[u]:
                    if v not in dist:
                        nxt[v] += sigma[u]
            for v, c in nxt.items():
                dist[v], sigma[v] = level, c
            frontier = list(nxt)
        want[(s, t)] = (dist.get(t), sigma.get(t))
    p = spark.createDataFrame(pairs, "source string, target string")
    got = {(r.source, r.target): (r.hops, r.path_count) for r in A.shortest_paths(e, p, 4).collect()}
    assert got == want


def _cheapest_routes(edges, source, target, k, max_hops):
    done, open_ = [], [(source,)]
    while open_:
        route = open_.pop()
        for a, b in edges:
            if a == route[-1] and b not in route and len(route) <= max_hops:
                (done if b == target else open_).append((*route, b))
    return [(source, target, i, float(len(r) - 1), r) for i, r in enumerate(sorted(done, key=lambda r: (len(r), r))[:k], 1)]


def test_k_shortest_paths(spark):
    ids, edges = _graph(5, m=50)
    _, e = _frames(spark, ids, edges)
    pairs = [(ids[0], x) for x in ids[:6]] + [(ids[3], ids[7]), (ids[2], "nobody")]
    found = A.k_shortest_paths(e, spark.createDataFrame(pairs, "source string, target string"), 3, 5)
    want = [r for p in pairs for r in _cheapest_routes(_simple(edges), *p, 3, 5)]
    assert sorted((r[0], r[1], r[2], r[3], tuple(r[4])) for r in found.collect()) == sorted(want) and len(want) > 9


def test_k_shortest_paths_leave_longer_routes_alone(spark, monkeypatch):
    """Three routes of two hops, and 512 of four hops through layers of eight nodes."""
    layers = [["s"], *[[f"{x}{i}" for i in range(8)] for x in "abc"], ["t"]]
    edges = [(a, b) for here, there in itertools.pairwise(layers) for a in here for b in there] + [(a, b) for i in range(3) for a, b in (("s", f"m{i}"), (f"m{i}", "t"))]
    stored = []
    monkeypatch.setattr(A, "_cp", lambda df, keep=A._cp: stored.append(keep(df)) or stored[-1])
    found = A.k_shortest_paths(spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([("s", "t")], "source string, target string"))
    assert [r["route"] for r in found.orderBy("index").collect()] == [["s", f"m{i}", "t"] for i in range(3)]
    assert max(df.count() for df in stored) <= len(edges)


def test_louvain_finds_planted_communities(spark):
    groups = [[f"G{g}M{i}" for i in range(6)] for g in range(3)]
    edges = [(a, b) for grp in groups for a, b in itertools.combinations(grp, 2)]
    edges += [("G0M0", "G1M0"), ("G1M1", "G2M1")]  # one bridge between neighbouring groups
    ids = [x for grp in groups for x in grp]
    nodes, e = _frames(spark, ids, edges)
    comm = {r.id: r.community for r in A.louvain(nodes, e).collect()}
    assert all(len({comm[x] for x in grp}) == 1 for grp in groups)
    assert len({comm[grp[0]] for grp in groups}) == 3
    q = A.partition_modularity(A.louvain(nodes, e), e).first()[0]
    assert q > 0.5


def _jaccard(sets, k):
    out = {}
    for e, s in sets.items():
        near = sorted((-len(s & o) / len(s | o), x) for x, o in sets.items() if x != e and s & o)
        out |= {(e, x): pytest.approx(-v) for v, x in near[:k]}
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_jaccard_top_k(spark, seed):
    rnd = random.Random(seed)
    sets = {f"E{i:03d}": {f"S{min(rnd.randrange(12), rnd.randrange(12))}" for _ in range(rnd.randint(1, 7))} for i in range(150)}
    found = A.jaccard_top_k(spark.createDataFrame([(e, i) for e, s in sets.items() for i in s], "entity string, item string"), 3).collect()
    assert {(r["entity"], r["other"]): r["similarity"] for r in found} == _jaccard(sets, 3)
    assert len(found) == len({(r["entity"], r["other"]) for r in found})


def test_jaccard_top_k_of_an_item_that_all_hold(spark):
    # Pairing all holders with each other would take ten billion rows.
    m = spark.range(100_000).selectExpr("format_string('E%06d', id) AS entity", "'S1' AS item")
    found = A.jaccard_top_k(m, 2).filter("entity IN ('E000000', 'E099999')").collect()
    assert sorted((r["entity"], r["other"], r["similarity"]) for r in found) == [
        ("E000000", "E000001", 1.0), ("E000000", "E000002", 1.0), ("E099999", "E000000", 1.0), ("E099999", "E000001", 1.0)
    ]


def test_fastrp(spark, monkeypatch):
    ids, edges = _graph(5)
    nodes, e = _frames(spark, [*ids, "alone"], edges)
    near = collections.defaultdict(set)
    for a, b in _simple(edges):
        near[a].add(b)
        near[b].add(a)
    kept = []
    monkeypatch.setattr(A, "_cp", lambda df, keep=A._cp: kept.append(keep(df)) or kept[-1])
    found = {r["id"]: r["embedding"] for r in A.fastrp(nodes, e, 40, (0.5, 1.0)).collect()}

    def sign(node, j):
        u = int(hashlib.md5(f"{node}|{j}|42".encode()).hexdigest()[:8], 16) / 2**32
        return -(3**0.5) if u < 1 / 6 else 3**0.5 if u < 2 / 6 else 0.0

    v, want = {i: [sign(i, j) for j in range(40)] for i in ids}, {i: [0.0] * 40 for i in [*ids, "alone"]}
    for weight in (0.5, 1.0):
        v = {i: [sum(v[n][j] for n in near[i]) / max(1, len(near[i])) for j in range(40)] for i in ids}
        for i in ids:
            length = sum(x * x for x in v[i]) ** 0.5
            want[i] = [t + (weight * x / length if length else 0) for t, x in zip(want[i], v[i])]
    assert found == {i: pytest.approx(w, abs=1e-9) for i, w in want.items()}
    # A vector takes a row for each 32 numbers, not one for each number.
    assert max(df.count() for df in kept) <= max(2 * len(found), 2 * len(_simple(edges)))
