"""Graph algorithms as DataFrame joins.

Inputs are a node table `(id)` and an edge table `(src, dst[, weight])`. Every round is
one join plus one aggregation; loops checkpoint their state so plans stay short, and no
algorithm collects the graph to the driver (only scalars such as a norm or a change count).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.session import materialize


def _cp(df: DataFrame) -> DataFrame:
    """Cut the plan after a round; what is read back has its real size, so joins stay well planned."""
    return materialize(df, "round")


# ---------------------------------------------------------------------------------------
# Graph shapes


def directed_simple(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self-loops."""
    return edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different nodes, stored once as (a, b) with a < b."""
    e = edges.filter(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def both_directions(pairs: DataFrame) -> DataFrame:
    """(a, b) pairs as (node, nbr) in both directions."""
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("nbr")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("nbr"))
    )


# ---------------------------------------------------------------------------------------
# Centrality


def degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    out_d = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        nodes.join(out_d, "id", "left")
        .join(in_d, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        )
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    degree_offset: float | str = 0.0,
) -> DataFrame:
    """score(v) = (1 − d) + d × Σ score(u) / (outdeg(u) + offset) over edges u → v.

    offset 0 is PageRank (Brin and Page 1998); offset 'mean' divides by out-degree plus the
    mean out-degree, which is ArticleRank (Li and Willett 2009). All nodes start at 1; a
    node with no outgoing edge passes nothing on.
    """
    e = edges.select("src", "dst")
    outdeg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    if degree_offset == "mean":
        stats = nodes.join(outdeg, "id", "left").agg(F.avg(F.coalesce("deg", F.lit(0))).alias("m")).first()
        offset = float(stats["m"] or 0.0)
    else:
        offset = float(degree_offset)
    # Edges carry their source's divisor once, partitioned by source for the rank join.
    weighted = _cp(
        e.join(outdeg.withColumnRenamed("id", "src"), "src").select(
            "src", "dst", (1.0 / (F.col("deg") + F.lit(offset))).alias("w")
        )
    )
    ranks = _cp(nodes.select("id", F.lit(1.0).alias("score")))
    for i in range(1, iterations + 1):
        contrib = (
            weighted.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("score") * F.col("w")).alias("s"))
        )
        ranks = nodes.join(contrib, "id", "left").select(
            "id", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("score")
        )
        if i % 2 == 0 or i == iterations:
            ranks = _cp(ranks)
    return ranks


def eigenvector_centrality(nodes: DataFrame, edges: DataFrame, iterations: int = 20) -> DataFrame:
    """x'(v) = Σ x(u) over u → v, divided by the L2 norm of x'; undamped power iteration."""
    e = _cp(edges.select("src", "dst"))
    x = _cp(nodes.select("id", F.lit(1.0).alias("score")))
    for _ in range(iterations):
        s = e.join(x.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum("score").alias("s")
        )
        raw = _cp(nodes.join(s, "id", "left").select("id", F.coalesce("s", F.lit(0.0)).alias("raw")))
        norm = raw.agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("n")).first()["n"] or 0.0
        x = raw.select("id", (F.col("raw") / F.lit(norm) if norm > 0 else F.lit(0.0)).alias("score"))
        x = _cp(x)
    return x


def _source_batches(nodes: DataFrame, batch_size: int) -> list[DataFrame]:
    """All nodes split into batches of about `batch_size` by rank, for bounded BFS state."""
    n = nodes.count()
    batches = max(1, math.ceil(n / batch_size))
    if batches == 1:
        return [nodes.select(F.col("id").alias("source"))]
    # Hash buckets: every node lands in exactly one batch and no task sees all nodes.
    bucketed = _cp(nodes.select(F.col("id").alias("source"), F.pmod(F.xxhash64("id"), F.lit(batches)).alias("_b")))
    return [bucketed.filter(F.col("_b") == b).select("source") for b in range(batches)]


def closeness(nodes: DataFrame, edges: DataFrame, batch_size: int = 4000) -> DataFrame:
    """reachable = |R(v)| and closeness = |R| / Σ dist over R, 0 when R is empty.

    Multi-source breadth-first search from every node, in batches of sources so the
    (source, node) state stays bounded; only per-source sums are kept.
    """
    e = _cp(directed_simple(edges).select(F.col("src").alias("node"), F.col("dst").alias("nbr")))
    results = []
    for sources in _source_batches(nodes, batch_size):
        visited = _cp(sources.select("source", F.col("source").alias("node")))
        frontier = visited
        sums = []
        level = 0
        while True:
            level += 1
            nxt = _cp(
                frontier.join(e, "node")
                .select("source", F.col("nbr").alias("node"))
                .distinct()
                .join(visited, ["source", "node"], "left_anti")
            )
            stat = nxt.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumn("d", F.lit(level))
            sums.append(_cp(stat))
            if nxt.isEmpty():
                break
            visited = _cp(visited.unionByName(nxt))
            frontier = nxt
        allsums = sums[0]
        for s in sums[1:]:
            allsums = allsums.unionByName(s)
        results.append(
            allsums.groupBy("source").agg(
                F.sum("n").alias("reachable"), F.sum(F.col("n") * F.col("d")).alias("total")
            )
        )
    res = results[0]
    for r in results[1:]:
        res = res.unionByName(r)
    return nodes.join(res.withColumnRenamed("source", "id"), "id", "left").select(
        "id",
        F.coalesce("reachable", F.lit(0)).cast("bigint").alias("reachable"),
        F.coalesce(F.col("reachable") / F.col("total"), F.lit(0.0)).alias("closeness"),
    )


def betweenness(nodes: DataFrame, edges: DataFrame, batch_size: int = 2000) -> DataFrame:
    """Brandes' betweenness (unnormalised) for directed, unweighted graphs.

    Forward: levels and shortest-path counts sigma from every source, one join per level.
    Backward: dependencies delta flow from the deepest level to the source,
    delta(v) = Σ sigma(v) / sigma(w) × (1 + delta(w)) over edges v → w one level down.
    Sources run in batches; per-node sums of delta are added across batches.
    """
    e = _cp(directed_simple(edges).select(F.col("src").alias("node"), F.col("dst").alias("nbr")))
    totals = []
    for sources in _source_batches(nodes, batch_size):
        state = _cp(
            sources.select("source", F.col("source").alias("node"), F.lit(0).alias("level"), F.lit(1.0).alias("sigma"))
        )
        levels = [state]
        visited = state.select("source", "node")
        frontier = state
        while True:
            lvl = len(levels)
            nxt = _cp(
                frontier.join(e, "node")
                .groupBy("source", F.col("nbr").alias("node"))
                .agg(F.sum("sigma").alias("sigma"))
                .join(visited, ["source", "node"], "left_anti")
                .withColumn("level", F.lit(lvl))
                .select("source", "node", "level", "sigma")
            )
            if nxt.isEmpty():
                break
            levels.append(nxt)
            visited = _cp(visited.unionByName(nxt.select("source", "node")))
            frontier = nxt
        # Backward accumulation, deepest level first.
        delta_next = None  # (source, node, sigma, delta) at level L
        contribs = []
        for lvl in range(len(levels) - 1, 0, -1):
            here = levels[lvl]
            if delta_next is None:
                cur = here.withColumn("delta", F.lit(0.0))
            else:
                cur = here.join(delta_next.select("source", "node", "delta"), ["source", "node"], "left").withColumn(
                    "delta", F.coalesce("delta", F.lit(0.0))
                )
            cur = _cp(cur)
            contribs.append(cur.select(F.col("node").alias("id"), "delta"))
            parents = levels[lvl - 1]
            # v -> w with v one level up: e(node=v, nbr=w)
            w = cur.select("source", F.col("node").alias("nbr"), F.col("sigma").alias("sw"), F.col("delta").alias("dw"))
            up = (
                e.join(w, "nbr")
                .join(parents.select("source", "node", F.col("sigma").alias("sv")), ["source", "node"])
                .groupBy("source", "node")
                .agg(F.sum(F.col("sv") / F.col("sw") * (1.0 + F.col("dw"))).alias("delta"))
            )
            delta_next = _cp(up)
        if contribs:
            allc = contribs[0]
            for c in contribs[1:]:
                allc = allc.unionByName(c)
            totals.append(_cp(allc.groupBy("id").agg(F.sum("delta").alias("b"))))
    if totals:
        res = totals[0]
        for t in totals[1:]:
            res = res.unionByName(t)
        res = res.groupBy("id").agg(F.sum("b").alias("b"))
    else:
        res = nodes.select("id", F.lit(0.0).alias("b")).limit(0)
    return nodes.join(res, "id", "left").select("id", F.coalesce("b", F.lit(0.0)).alias("betweenness"))


# ---------------------------------------------------------------------------------------
# Reachability and paths


def reach_levels(edges: DataFrame, seeds: DataFrame, max_depth: int, reverse: bool = False) -> DataFrame:
    """Least hop count from any seed (column `id`) along edges, or against them."""
    a, b = ("dst", "src") if reverse else ("src", "dst")
    e = _cp(edges.select(F.col(a).alias("node"), F.col(b).alias("nbr")).distinct())
    visited = seeds.select(F.col("id").alias("node")).distinct().withColumn("level", F.lit(0))
    frontier = visited
    for step in range(1, max_depth + 1):
        nxt = _cp(
            frontier.join(e, "node")
            .select(F.col("nbr").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .withColumn("level", F.lit(step))
        )
        visited = _cp(visited.unionByName(nxt))
        frontier = nxt
    return visited.select(F.col("node").alias("id"), "level")


def shortest_paths(edges: DataFrame, pairs: DataFrame, max_hops: int) -> DataFrame:
    """Hops, number of shortest node sequences and one route for (source, target) pairs.

    Breadth-first from each distinct source; per reached node the path count sums over
    predecessors one level up, and the route kept is the smallest of the shortest ones.
    """
    e = _cp(directed_simple(edges).select(F.col("src").alias("node"), F.col("dst").alias("nbr")))
    srcs = pairs.select("source").distinct()
    state = srcs.select(
        "source", F.col("source").alias("node"), F.lit(0).alias("level"), F.lit(1).cast("bigint").alias("sigma"),
        F.array("source").alias("route"),
    )
    all_states = [state]
    visited = state.select("source", "node")
    frontier = state
    for step in range(1, max_hops + 1):
        nxt = _cp(
            frontier.join(e, "node")
            .groupBy("source", F.col("nbr").alias("node"))
            .agg(F.sum("sigma").alias("sigma"), F.min(F.concat("route", F.array("nbr"))).alias("route"))
            .join(visited, ["source", "node"], "left_anti")
            .withColumn("level", F.lit(step))
            .select("source", "node", "level", "sigma", "route")
        )
        all_states.append(nxt)
        visited = _cp(visited.unionByName(nxt.select("source", "node")))
        frontier = nxt
    found = all_states[0]
    for s in all_states[1:]:
        found = found.unionByName(s)
    found = found.withColumnRenamed("node", "target")
    return pairs.join(found, ["source", "target"], "left").select(
        "source", "target", F.col("level").cast("int").alias("hops"), F.col("sigma").alias("path_count"), "route"
    )


def single_source_costs(edges: DataFrame, sources: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Least total cost from each source to every reachable node (Bellman-Ford rounds).

    `edges` has (src, dst, cost) with non-negative costs. Each round relaxes the nodes
    improved in the previous round; the loop ends when nothing improves.
    """
    e = _cp(edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr"), "cost"))
    best = _cp(
        sources.select(
            "source", F.col("source").alias("node"), F.lit(0.0).alias("cost"), F.lit(0).alias("hops"),
            F.array("source").alias("path"),
        )
    )
    changed = best
    for _ in range(max_rounds):
        cand = (
            changed.join(e.withColumnRenamed("cost", "w"), "node")
            .filter(~F.array_contains("path", F.col("nbr")))
            .select(
                "source",
                F.col("nbr").alias("node"),
                (F.col("cost") + F.col("w")).alias("cost"),
                (F.col("hops") + 1).alias("hops"),
                F.concat("path", F.array("nbr")).alias("path"),
            )
        )
        cand = cand.groupBy("source", "node").agg(F.min(F.struct("cost", "hops", "path")).alias("c")).select(
            "source", "node", "c.cost", "c.hops", "c.path"
        )
        improved = _cp(
            cand.join(best.select("source", "node", F.col("cost").alias("old")), ["source", "node"], "left")
            .filter(F.col("old").isNull() | (F.col("cost") < F.col("old")))
            .drop("old")
        )
        if improved.isEmpty():
            break
        best = _cp(best.join(improved.select("source", "node"), ["source", "node"], "left_anti").unionByName(improved))
        changed = improved
    return best


def k_shortest_paths(edges: DataFrame, pairs: DataFrame, k: int = 3, max_hops: int = 6) -> DataFrame:
    """The k cheapest loop-free routes per (source, target), cost = hop count.

    A partial route is extended only once its length plus the target's remaining distance is the least still open, so a
    pair is done, with all routes as long as its k-th, before longer ones are looked at. Routes never revisit a node nor
    exceed max_hops.
    """
    e = _cp(directed_simple(edges).select(F.col("src").alias("node"), F.col("dst").alias("nbr")))
    # Distance to each target, against edge direction.
    dist = frontier = _cp(pairs.select("target", F.col("target").alias("node"), F.lit(0).alias("d")).distinct())
    for step in range(1, max_hops + 1):
        frontier = _cp(
            frontier.join(e.select(F.col("nbr").alias("node"), F.col("node").alias("prev")), "node")
            .select("target", F.col("prev").alias("node"))
            .distinct()
            .join(dist.select("target", "node"), ["target", "node"], "left_anti")
            .withColumn("d", F.lit(step))
        )
        dist = dist.unionByName(frontier)
    dist = _cp(dist)
    start = pairs.select("source", "target", F.col("source").alias("node"), F.array("source").alias("route"))
    # Partial routes by the least cost they can reach; a route from a node to itself would have no hop.
    waiting = [_cp(start.filter("source != target").join(dist, ["target", "node"]).withColumnRenamed("d", "least"))]
    res = waiting[0].filter(F.lit(False)).select("source", "target", F.lit(0).alias("cost"), "route")
    for cost in range(1, max_hops + 1):
        full = res.groupBy("source", "target").count().filter(F.col("count") >= k)
        open_ = _cp(reduce(DataFrame.unionByName, waiting).join(full, ["source", "target"], "left_anti"))
        waiting, active = [open_.filter(F.col("least") > cost)], open_.filter(F.col("least") == cost)
        while not active.isEmpty():
            longer = _cp(
                active.join(e, "node")
                .filter(~F.array_contains("route", F.col("nbr")))
                .select("source", "target", F.col("nbr").alias("node"), F.concat("route", F.array("nbr")).alias("route"))
                .join(dist, ["target", "node"])
                .withColumn("least", F.size("route") - 1 + F.col("d"))
                .filter(F.col("least") <= max_hops)
                .drop("d")
            )
            res = res.unionByName(longer.filter("node = target").select("source", "target", F.col("least").alias("cost"), "route"))
            onward = longer.filter("node != target")
            waiting.append(onward.filter(F.col("least") > cost))
            active = onward.filter(F.col("least") == cost)
    w = Window.partitionBy("source", "target").orderBy("cost", "route")
    return res.withColumn("index", F.row_number().over(w)).filter(F.col("index") <= k).select(
        "source", "target", "index", F.col("cost").cast("double").alias("cost"), "route"
    )


# ---------------------------------------------------------------------------------------
# Components and communities


def weak_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components ignoring direction; the id is the smallest member.

    Min-label propagation with pointer jumping: each round a node takes the smallest label
    among itself and its neighbours, then the label of its label. At the fixed point every
    node carries its component's minimum.
    """
    und = _cp(both_directions(undirected_simple(edges)))
    labels = _cp(nodes.select("id", F.col("id").alias("label")))
    while True:
        nb = und.join(labels.withColumnRenamed("id", "nbr"), "nbr").groupBy(F.col("node").alias("id")).agg(
            F.min("label").alias("nl")
        )
        step = labels.join(nb, "id", "left").select("id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        step = _cp(step)
        jumped = step.join(
            step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))
        jumped = _cp(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return _with_sizes(labels)


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Strongly connected components; the id is the smallest member.

    Repeats until every node is assigned: (1) nodes with no in- or out-edge among the
    remaining ones are their own component; (2) colours spread forward as the smallest id
    that reaches a node; (3) each colour root c collects, backwards within its colour, the
    nodes that reach c: that set is c's component, and c is its smallest member.
    """
    e_all = _cp(directed_simple(edges))
    remaining = _cp(nodes.select("id"))
    assigned = []
    while not remaining.isEmpty():
        e = _cp(
            e_all.join(remaining.withColumnRenamed("id", "src"), "src", "left_semi").join(
                remaining.withColumnRenamed("id", "dst"), "dst", "left_semi"
            )
        )
        has_in = e.select(F.col("dst").alias("id")).distinct()
        has_out = e.select(F.col("src").alias("id")).distinct()
        trimmed = remaining.join(has_in, "id", "left_anti").unionByName(remaining.join(has_out, "id", "left_anti")).distinct()
        trimmed = _cp(trimmed)
        if not trimmed.isEmpty():
            assigned.append(trimmed.select("id", F.col("id").alias("component")))
            remaining = _cp(remaining.join(trimmed, "id", "left_anti"))
            continue
        color = _cp(remaining.select("id", F.col("id").alias("color")))
        while True:
            nb = e.join(color.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
                F.min("color").alias("nc")
            )
            new = _cp(color.join(nb, "id", "left").select("id", F.least("color", F.coalesce("nc", "color")).alias("color")))
            changed = new.join(color.withColumnRenamed("color", "old"), "id").filter(F.col("color") != F.col("old")).limit(1).count()
            color = new
            if changed == 0:
                break
        reached = _cp(color.filter(F.col("id") == F.col("color")))
        frontier = reached
        while True:
            back = (
                e.join(frontier.select(F.col("id").alias("dst"), F.col("color").alias("c")), "dst")
                .join(color.withColumnRenamed("id", "src"), "src")
                .filter(F.col("color") == F.col("c"))
                .select(F.col("src").alias("id"), "color")
                .distinct()
                .join(reached.select("id"), "id", "left_anti")
            )
            back = _cp(back)
            if back.isEmpty():
                break
            reached = _cp(reached.unionByName(back))
            frontier = back
        assigned.append(reached.select("id", F.col("color").alias("component")))
        remaining = _cp(remaining.join(reached.select("id"), "id", "left_anti"))
    res = assigned[0]
    for a in assigned[1:]:
        res = res.unionByName(a)
    return _with_sizes(res.withColumnRenamed("component", "label"))


def label_propagation(nodes: DataFrame, edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Synchronous label propagation (Raghavan et al. 2007): each node adopts the label held
    by most neighbours, ties to the smallest label; isolated nodes keep theirs."""
    und = _cp(both_directions(undirected_simple(edges)))
    labels = _cp(nodes.select("id", F.col("id").alias("label")))
    for i in range(iterations):
        counts = und.join(labels.withColumnRenamed("id", "nbr"), "nbr").groupBy(F.col("node").alias("id"), "label").agg(
            F.count(F.lit(1)).alias("n")
        )
        best = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("label").alias("l"))).alias("b"))
        labels = labels.join(best, "id", "left").select("id", F.coalesce(F.col("b.l"), F.col("label")).alias("label"))
        labels = _cp(labels)
    return labels


def louvain(nodes: DataFrame, edges: DataFrame, levels: int = 3, iterations: int = 10, seed: int = 42) -> DataFrame:
    """Modularity-raising communities over several levels (Blondel et al. 2008).

    The graph is undirected and weighted (a distinct link weighs 1). A level works on a
    symmetric adjacency (u, v, w) whose self-loops hold weight inside contracted nodes.
    Each round every node weighs its neighbouring communities c by the modularity gain
    kin(u, c) - k_u * tot_c / 2m (tot_c without u for its own community) and moves to the
    best one when it beats staying. Moves are simultaneous, so only a hashed half of the
    nodes may move in a round, which stops pairs from swapping forever. A level ends when
    nothing moves or after `iterations` rounds; the graph is then contracted to one node per
    community. Returns (id, community, levels).
    """
    pairs = undirected_simple(edges)
    adj = _cp(
        pairs.select(F.col("a").alias("u"), F.col("b").alias("v"), F.lit(1.0).alias("w")).unionByName(
            pairs.select(F.col("b").alias("u"), F.col("a").alias("v"), F.lit(1.0).alias("w"))
        )
    )
    membership = _cp(nodes.select("id", F.col("id").alias("community")))
    m2 = adj.agg(F.sum("w")).first()[0] or 0.0
    if m2 == 0:
        return membership.withColumn("levels", F.lit(0))
    done = 0
    for level in range(levels):
        k = _cp(adj.groupBy("u").agg(F.sum("w").alias("k")))
        comm = _cp(k.select("u", F.col("u").alias("c"), "k"))
        moved_level = False
        for it in range(iterations):
            tot = comm.groupBy("c").agg(F.sum("k").alias("tot"))
            kin = (
                adj.filter(F.col("u") != F.col("v"))
                .join(comm.select(F.col("u").alias("v"), F.col("c").alias("cv")), "v")
                .groupBy("u", "cv")
                .agg(F.sum("w").alias("kin"))
            )
            cand = (
                kin.join(comm.select("u", F.col("c").alias("own"), "k"), "u")
                .join(tot.select(F.col("c").alias("cv"), "tot"), "cv")
                .withColumn("tot", F.when(F.col("cv") == F.col("own"), F.col("tot") - F.col("k")).otherwise(F.col("tot")))
                .withColumn("gain", F.col("kin") - F.col("k") * F.col("tot") / F.lit(m2))
            )
            stay = cand.filter(F.col("cv") == F.col("own")).select("u", F.col("gain").alias("stay"))
            # A node alone in its community gains nothing by staying.
            alone = comm.join(tot, "c").filter(F.col("tot") == F.col("k")).select("u", F.lit(0.0).alias("stay0"))
            best = (
                cand.filter(F.col("cv") != F.col("own"))
                .groupBy("u")
                .agg(F.max(F.struct("gain", (-F.xxhash64("cv")).alias("_t"), "cv")).alias("b"))
                .join(stay, "u", "left")
                .join(alone, "u", "left")
                .filter(F.col("b.gain") > F.coalesce("stay", "stay0", F.lit(0.0)) + F.lit(1e-12))
                .filter(_hash_unit(F.col("u"), F.lit(f"{level}.{it}"), F.lit(str(seed))) < 0.5)
                .select("u", F.col("b.cv").alias("nc"))
            )
            best = _cp(best)
            if best.isEmpty():
                if it > 0:
                    break
                continue
            moved_level = True
            comm = _cp(comm.join(best, "u", "left").select("u", F.coalesce("nc", "c").alias("c"), "k"))
        if not moved_level:
            break
        done += 1
        cu = comm.select("u", F.col("c").alias("cu"))
        membership = _cp(
            membership.join(cu.withColumnRenamed("u", "community"), "community").select("id", F.col("cu").alias("community"))
        )
        adj = _cp(
            adj.join(cu, "u")
            .join(cu.select(F.col("u").alias("v"), F.col("cu").alias("cv")), "v")
            .groupBy(F.col("cu").alias("u"), F.col("cv").alias("v"))
            .agg(F.sum("w").alias("w"))
        )
    return membership.withColumn("levels", F.lit(done))


def partition_modularity(membership: DataFrame, edges: DataFrame) -> DataFrame:
    """Q = Σ_c [ L_c / m − (d_c / 2m)² ] for an undirected simple graph; one row."""
    pairs = undirected_simple(edges)
    m = pairs.count()
    if m == 0:
        return membership.sparkSession.createDataFrame([(0.0,)], "modularity double")
    mem = membership.select("id", "community")
    inside = (
        pairs.join(mem.select(F.col("id").alias("a"), F.col("community").alias("ca")), "a")
        .join(mem.select(F.col("id").alias("b"), F.col("community").alias("cb")), "b")
        .filter(F.col("ca") == F.col("cb"))
        .groupBy(F.col("ca").alias("community"))
        .agg(F.count(F.lit(1)).alias("l"))
    )
    deg = both_directions(pairs).groupBy(F.col("node").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    dc = deg.join(mem, "id").groupBy("community").agg(F.sum("d").alias("dc"))
    per = dc.join(inside, "community", "left").select(
        (F.coalesce("l", F.lit(0)) / F.lit(m) - F.pow(F.col("dc") / F.lit(2.0 * m), 2)).alias("q")
    )
    return per.agg(F.sum("q").alias("modularity"))


# ---------------------------------------------------------------------------------------
# Triangles and neighbourhoods


def triangles(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Triangles of the undirected simple graph, listed once each, and node degrees.

    Edges are oriented from the lower to the higher (degree, id) end, so every node's
    out-list is at most about √(2m) long and each triangle is found exactly once, from its
    lowest vertex: wedges (u → v, u → w, v < w in that order) closed by an edge v → w.
    Returns (triangles as (x, y, z), degrees as (id, degree)).
    """
    pairs = _cp(undirected_simple(edges))
    deg = _cp(both_directions(pairs).groupBy(F.col("node").alias("id")).agg(F.count(F.lit(1)).alias("degree")))
    d = deg.select(F.col("id").alias("n"), F.col("degree").alias("dg"))
    o = (
        pairs.join(d.select(F.col("n").alias("a"), F.col("dg").alias("da")), "a")
        .join(d.select(F.col("n").alias("b"), F.col("dg").alias("db")), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _cp(
        o.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
            F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv"),
        )
    )
    o1 = oriented.select("u", F.col("v").alias("x"), F.col("dv").alias("dx"))
    o2 = oriented.select("u", F.col("v").alias("y"), F.col("dv").alias("dy"))
    x_first = (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y")))
    wedges = o1.join(o2, "u").filter(x_first)
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    tri = wedges.join(closing, ["x", "y"], "left_semi").select(F.col("u").alias("t1"), F.col("x").alias("t2"), F.col("y").alias("t3"))
    return _cp(tri), deg


def triangle_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    tri, deg = triangles(nodes, edges)
    per = (
        tri.select(F.col("t1").alias("id"))
        .unionByName(tri.select(F.col("t2").alias("id")))
        .unionByName(tri.select(F.col("t3").alias("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return nodes.join(deg, "id", "left").join(per, "id", "left").select(
        "id",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
    )


def link_features(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Common neighbours, Adamic-Adar, preferential attachment and total neighbours for
    every existing undirected edge (a < b).

    The common neighbours of an edge are exactly the third vertices of the triangles that
    contain it, so they come from the triangle listing instead of neighbour-set pairs.
    """
    tri, deg = triangles(nodes, edges)
    # A common neighbour has two links at least, so its logarithm is never zero.
    inv_log = deg.filter("degree > 1").select(F.col("id").alias("w"), (1.0 / F.log(F.col("degree"))).alias("aa"))

    def side(p, q, r):
        return tri.select(
            F.least(p, q).alias("a"), F.greatest(p, q).alias("b"), F.col(r).alias("w")
        )

    common = side("t1", "t2", "t3").unionByName(side("t1", "t3", "t2")).unionByName(side("t2", "t3", "t1"))
    cn = common.join(inv_log, "w").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("common_neighbors"), F.sum("aa").alias("adamic_adar")
    )
    pairs = undirected_simple(edges)
    d = deg.select(F.col("id").alias("n"), F.col("degree").alias("dg"))
    res = (
        pairs.join(cn, ["a", "b"], "left")
        .join(d.select(F.col("n").alias("a"), F.col("dg").alias("da")), "a")
        .join(d.select(F.col("n").alias("b"), F.col("dg").alias("db")), "b")
    )
    cnc = F.coalesce("common_neighbors", F.lit(0))
    return res.select(
        F.col("a").alias("account_1"),
        F.col("b").alias("account_2"),
        cnc.cast("bigint").alias("common_neighbors"),
        F.coalesce("adamic_adar", F.lit(0.0)).alias("adamic_adar"),
        (F.col("da") * F.col("db")).cast("bigint").alias("preferential_attachment"),
        (F.col("da") + F.col("db") - cnc).cast("bigint").alias("total_neighbors"),
    )


def jaccard_top_k(memberships: DataFrame, top_k: int = 10, max_degree: int | None = None) -> DataFrame:
    """For each entity, the top_k others by Jaccard similarity of their item sets.

    `memberships` holds distinct (entity, item). With max_degree, items shared by more entities than that are dropped first.

    Entities meet through the items they share, rarest first. Of all that hold the same items, those with the smallest sets
    are the most similar to any of them that shares no more, so a list of top_k + 1 stands for the rest. Where more
    entities hold the same items, they are told apart by one more item; where fewer do, the list is complete. Each pair is
    compared once: at the first complete list, or else where the list's items are all that the two share.
    """
    m = memberships.select("entity", "item").distinct()
    if max_degree is not None:
        pop = m.groupBy("item").agg(F.count(F.lit(1)).alias("p")).filter(F.col("p") <= max_degree)
        m = m.join(pop.select("item"), "item", "left_semi")
    m = _cp(m)
    rarest = m.dropna().groupBy("item").count().orderBy("count", "item")
    places = _cp(rarest.select("item", F.monotonically_increasing_id().alias("place")))
    sets = m.dropna(subset=["entity"]).join(places, "item", "left").groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("place")).alias("items")
    )
    holders = _cp(sets.withColumns({"shared": F.array().cast("array<bigint>"), "at": F.lit(-1)}))
    smallest = Window.partitionBy("shared").orderBy("n", "entity")
    nearest = Window.partitionBy("entity").orderBy(F.col("similarity").desc(), F.col("other"))
    found = []
    while not holders.isEmpty():
        longer = holders.select("entity", "n", "items", "shared", "at", F.posexplode("items").alias("next", "place")).filter("next > at")
        holders = _cp(longer.select("entity", "n", "items", F.array_append("shared", F.col("place")).alias("shared"), F.col("next").alias("at")))
        many = _cp(holders.groupBy("shared").count().filter(F.col("count") > top_k + 1).select("shared", F.lit(True).alias("many")))
        first = holders.withColumn("_r", F.row_number().over(smallest)).filter(F.col("_r") <= top_k + 1)
        first = first.select("shared", F.col("entity").alias("other"), F.col("n").alias("no"), F.col("items").alias("theirs"))
        both = holders.join(first.join(many, "shared", "left"), "shared").filter(F.col("entity") != F.col("other"))
        both = both.withColumn("both", F.array_intersect("items", "theirs")).withColumn("c", F.size("both"))
        both = both.filter(F.slice("both", 1, F.size("shared")) == F.col("shared")).filter(F.col("many").isNull() | (F.col("c") == F.size("shared")))
        pairs = both.select("entity", "other", (F.col("c") / (F.col("n") + F.col("no") - F.col("c"))).alias("similarity"))
        found.append(_cp(pairs.withColumn("_r", F.row_number().over(nearest)).filter(F.col("_r") <= top_k).drop("_r")))
        holders = holders.join(many, "shared", "left_semi")
    res = reduce(DataFrame.unionByName, found) if found else m.select("entity", F.col("entity").alias("other"), F.lit(0.0).alias("similarity")).limit(0)
    return res.withColumn("_r", F.row_number().over(nearest)).filter(F.col("_r") <= top_k).select(
        "entity", "other", "similarity"
    )


# ---------------------------------------------------------------------------------------
# Embeddings


def _hash_unit(*cols) -> Column:
    """A deterministic draw in [0, 1) from the columns (first 8 hex digits of md5)."""
    h = F.md5(F.concat_ws("|", *cols))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def fastrp(nodes: DataFrame, edges: DataFrame, dimension: int = 128, iteration_weights=(0.8, 1.0, 1.0), seed: int = 42) -> DataFrame:
    """Fast random projection (Chen et al. 2019) on the undirected graph.

    Each node starts from a sparse random sign vector drawn by hashing (node, dimension,
    seed) with density 1/3; each iteration averages neighbours' vectors; the embedding is
    the weighted sum of the L2-normalised iteration vectors. Vectors are kept in parts of up
    to 32 numbers, so an iteration shuffles few rows per link, each wide enough to be cheap
    and narrow enough for compiled sums, and Spark adds those of hub nodes up map-side.
    """
    width = min(dimension, 32)
    und = _cp(both_directions(undirected_simple(edges)))
    starts = F.explode(F.sequence(F.lit(0), F.lit(dimension - 1), F.lit(width))).alias("j")
    r = F.transform(
        F.sequence("j", F.least(F.col("j") + width, F.lit(dimension)) - 1), lambda j: _hash_unit(F.col("id"), j.cast("string"), F.lit(str(seed)))
    )
    signs = F.transform(r, lambda r: F.when(r < 1 / 6, -math.sqrt(3.0)).when(r < 2 / 6, math.sqrt(3.0)).otherwise(0.0))
    layers = [_cp(nodes.select("id", starts).select("id", "j", signs.alias("v")))]
    for _ in iteration_weights:
        sums = und.join(layers[-1].withColumnRenamed("id", "nbr"), "nbr").groupBy(F.col("node").alias("id"), "j").agg(
            F.count(F.lit(1)).alias("deg"), *[F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(width)]
        )
        layers.append(_cp(sums.select("id", "j", F.array(*[F.col(f"s{i}") / F.col("deg") for i in range(width)]).alias("v"))))
    parts = reduce(DataFrame.unionByName, [x.withColumn("layer", F.lit(i)) for i, x in enumerate(layers[1:])])
    vector = F.slice(F.flatten(F.sort_array(F.collect_list(F.struct("j", "v")))["v"]), 1, dimension)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    weight = F.get(F.array(*map(F.lit, map(float, iteration_weights))), F.col("layer"))
    # Dealt out by node once, for both groupings.
    scaled = parts.repartition("id").groupBy("id", "layer").agg(vector.alias("v")).withColumn("n", length)
    scaled = scaled.withColumn("scale", F.when(F.col("n") > 0, weight / F.col("n")).otherwise(0.0))
    scaled = scaled.select("id", "layer", F.transform("v", lambda x: x * F.col("scale")).alias("v"))
    zeros = F.array_repeat(F.lit(0.0), dimension)
    total = F.aggregate(F.sort_array(F.collect_list(F.struct("layer", "v"))), zeros, lambda t, x: F.zip_with(t, x["v"], lambda a, b: a + b))
    found = scaled.groupBy("id").agg(total.alias("embedding"))
    # Nodes without neighbours get zeros.
    return nodes.select("id").join(found, "id", "left").select("id", F.coalesce("embedding", zeros).alias("embedding"))


def sage(features: DataFrame, neighbours: DataFrame, layers: int, weights: Sequence[Sequence[float]]) -> DataFrame:
    """(id, v): node vectors after `layers` rounds of blending with the average of the neighbours' vectors.

    features: (id, v); neighbours: (node, nbr). In each round a node's vector, followed by that average, is multiplied by
    `weights`; negative numbers become 0 and the result is scaled to length 1. Averages are taken in parts before they
    are shuffled, so a node with very many neighbours costs no more than its edges.
    """
    width = len(weights[0]) // 2
    state = _cp(features.select("id", "v"))
    for _ in range(layers):
        near = neighbours.join(state.select(F.col("id").alias("nbr"), "v"), "nbr").groupBy(F.col("node").alias("id"))
        means = near.agg(F.array(*[F.avg(F.get("v", F.lit(i))) for i in range(width)]).alias("mean"))
        both = state.join(means, "id", "left").select("id", F.concat("v", F.coalesce("mean", F.array(*[F.lit(0.0)] * width))).alias("x"))
        rows = [sum((F.get("x", F.lit(j)) * float(w) for j, w in enumerate(row) if w), F.lit(0.0)) for row in weights]
        blended = both.select("id", F.array(*[F.greatest(r, F.lit(0.0)) for r in rows]).alias("y"))
        length = F.sqrt(F.aggregate("y", F.lit(0.0), lambda a, y: a + y * y))
        state = _cp(blended.withColumn("n", length).select("id", F.transform("y", lambda y: F.when(F.col("n") > 0, y / F.col("n")).otherwise(0.0)).alias("v")))
    return state


def indexed_adjacency(und: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(adjacency: node, idx 1..deg, nbr) and (degrees: node, deg) of an undirected edge list.

    Indexes come from a range-partitioned ranking, so a hub's neighbours are spread over
    several tasks rather than sorted in one.
    """
    from lakegraph.operators.relational import global_rank

    adj = global_rank(und.select("node", "nbr"), ["node"], [("nbr", False)], {"idx": "row_number"})
    deg = und.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    return _cp(adj), _cp(deg)


def random_walks(
    nodes: DataFrame,
    edges: DataFrame,
    walk_length: int = 80,
    walks_per_node: int = 10,
    return_factor: float = 1.0,
    in_out_factor: float = 1.0,
    seed: int = 42,
    max_tries: int = 8,
) -> DataFrame:
    """Second-order biased walks (Grover and Leskovec 2016) on the undirected graph.

    A step draws a neighbour uniformly by index: the walker's hashed uniform picks an index
    below its node's degree, and one equi-join on (node, index) fetches that neighbour, so
    a walker at a hub touches one adjacency row, not all of them. The return (p) and
    in-out (q) bias is applied by rejection: a proposal is accepted with probability
    weight / max weight (1/p to go back, 1 to stay near the previous node, 1/q to move
    out); a walker still rejected after max_tries takes its last proposal. Steps are kept
    as (walk_id, step, node) rows and assembled into walks once at the end.
    Returns (walk_id, walk) with node ids.
    """
    und = _cp(both_directions(undirected_simple(edges)))
    adj, deg = indexed_adjacency(und)
    biased = not (return_factor == 1.0 and in_out_factor == 1.0)
    w_back, w_near, w_out = 1.0 / return_factor, 1.0, 1.0 / in_out_factor
    w_max = max(w_back, w_near, w_out)
    walkers = nodes.select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(walks_per_node - 1))).alias("r")
    ).select(
        F.concat_ws("#", "id", F.col("r").cast("string")).alias("walk_id"),
        F.col("id").alias("cur"),
        F.lit(None).cast("string").alias("prev"),
    )
    walkers = _cp(walkers)
    steps = walkers.select("walk_id", F.lit(0).alias("step"), F.col("cur").alias("node"))
    near = und.select(F.col("node").alias("prev"), F.col("nbr").alias("cand"), F.lit(True).alias("near"))

    def propose(w: DataFrame, step: int, attempt: int) -> DataFrame:
        u = _hash_unit(F.col("walk_id"), F.lit(f"{step}.{attempt}"), F.lit(str(seed)))
        pick = (F.floor(u * F.col("deg")) + 1).cast("long")
        return (
            w.join(deg.withColumnRenamed("node", "cur"), "cur")
            .withColumn("idx", pick)
            .join(adj.select(F.col("node").alias("cur"), "idx", F.col("nbr").alias("cand")), ["cur", "idx"])
            .drop("idx", "deg")
        )

    for step in range(1, walk_length):
        if not biased:
            moved = propose(walkers, step, 0)
        else:
            pending, moved = walkers, None
            for attempt in range(max_tries):
                cand = propose(pending, step, attempt).join(near, ["prev", "cand"], "left")
                weight = (
                    F.when(F.col("prev").isNull(), F.lit(w_max))
                    .when(F.col("cand") == F.col("prev"), F.lit(w_back))
                    .when(F.col("near"), F.lit(w_near))
                    .otherwise(F.lit(w_out))
                )
                v = _hash_unit(F.col("walk_id"), F.lit(f"{step}.{attempt}.accept"), F.lit(str(seed)))
                last = attempt == max_tries - 1
                ok = F.lit(True) if last else (v * F.lit(w_max) < weight)
                cand = _cp(cand.withColumn("_ok", ok).drop("near"))
                took = cand.filter("_ok").drop("_ok")
                moved = took if moved is None else moved.unionByName(took)
                pending = cand.filter(~F.col("_ok")).select("walk_id", "cur", "prev")
        walkers = _cp(moved.select("walk_id", F.col("cand").alias("cur"), F.col("cur").alias("prev")))
        steps = steps.unionByName(walkers.select("walk_id", F.lit(step).alias("step"), F.col("cur").alias("node")))
        if step % 10 == 0:
            steps = _cp(steps)
    return steps.groupBy("walk_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("step", "node"))), lambda s: s["node"]).alias("walk")
    )


def node2vec(nodes: DataFrame, edges: DataFrame, dimension: int = 64, walk_length: int = 80, walks_per_node: int = 10,
             return_factor: float = 1.0, in_out_factor: float = 1.0, seed: int = 42) -> DataFrame:
    """Node vectors from biased walks fed to Spark ML's skip-gram Word2Vec."""
    from pyspark.ml.feature import Word2Vec

    walks = random_walks(nodes, edges, walk_length, walks_per_node, return_factor, in_out_factor, seed)
    w2v = Word2Vec(vectorSize=dimension, minCount=0, windowSize=5, seed=seed, inputCol="walk", outputCol="v", maxIter=1)
    model = w2v.fit(walks)
    vec = model.getVectors()
    from pyspark.ml.functions import vector_to_array

    return vec.select(F.col("word").alias("id"), vector_to_array("vector", "float32").alias("embedding"))
