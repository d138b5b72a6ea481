"""All pairs of near-equal vectors by tiles, comparing leading principal coordinates first."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.components import connected_components
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

TILE = 4096
ROWS = 512  # rows of a tile compared at once
SAMPLE = 10_000
SLACK = 1e-5  # single-precision error allowed before the exact check


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, those with most of the vectors' energy first."""
    energy, axes = np.linalg.eigh(vectors.T @ vectors)
    return axes[:, np.argsort(-energy)]


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes, the smallest node that links a-b connect it with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of `left` and `right` (unit vectors on principal axes) that may reach `threshold`.

    The product over the leading coordinates plus the product of the norms of what is left bounds the cosine.
    Coordinates are added in three steps, and a step goes on only with pairs whose bound still reaches the threshold.
    """
    width = left.shape[1]
    first = max(1, width // 4)
    norm = lambda x, k: np.linalg.norm(x[:, k:], axis=1, keepdims=True)
    bound = np.hstack([left[:, :first], norm(left, first)]) @ np.hstack([right[:, :first], norm(right, first)]).T
    a, b = np.nonzero(bound >= threshold - SLACK)
    for upto in (width // 2, width):
        rest = norm(left, upto)[a, 0] * norm(right, upto)[b, 0]
        product = np.concatenate([np.einsum("ij,ij->i", left[a[i : i + 65536], :upto], right[b[i : i + 65536], :upto]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
        kept = product + rest >= threshold - SLACK
        a, b = a[kept], b[kept]
    return a, b


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of `vectors` (vec_id, embedding).

    Rows link when the cosine of their vectors, in double precision, is at least `threshold`. Equal
    vectors form one class that is compared once. Tiles of about 4,096 classes are cut along the first principal
    axis, and only tiles near enough on it meet; each meeting returns a link count and one root for each row,
    never the pairs. The axes come from at most 10,000 vectors; they only order the work, so no link depends on them.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, nor do vectors of different
    widths with each other. Repeated rows are separate rows that link; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.coalesce(F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(parts, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", parts.alias("vector"), sound.alias("sound"))
    classes = materialize(rows.filter("sound").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vector-classes")
    known = classes.count()
    sample = [np.array(r["vector"]) for r in classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()]
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    unit = np.zeros((len(sample), width))
    for row, x in zip(unit, sample):
        row[: len(x)] = x / np.abs(x).max()
        row /= np.linalg.norm(row)
    axes = principal_axes(unit) if len(unit) else np.eye(width)
    tiles = max(1, -(-known // TILE))
    edges = np.quantile(unit @ axes[:, 0], np.arange(1, tiles) / tiles) if len(unit) else np.zeros(0)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["vector"].map(len).to_numpy()
            x = np.zeros((len(batch), width))
            for row, vector in zip(x, batch["vector"]):
                row[: len(vector)] = vector
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            first = x @ axes[:, 0]
            yield pd.DataFrame({
                "id": batch["id"], "n": batch["n"], "size": size, "unit": [row.tobytes() for row in x],
                "tile": np.searchsorted(edges, first), "low": np.searchsorted(edges, first - reach), "high": np.searchsorted(edges, first + reach),
            })

    dealt = materialize(classes.mapInPandas(deal, "id long, n long, size int, unit binary, tile int, low int, high int"), "tiles")
    meetings = dealt.withColumn("other", F.explode(F.sequence("low", "high"))).select(
        F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile", "id", "n", "size", "unit"
    )

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        a, b = group["a"].iloc[0], group["b"].iloc[0]
        exact = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(group), width)
        turned = (exact @ axes).astype(np.float32)
        size, n = group["size"].to_numpy(), group["n"].to_numpy()
        left, right = (np.flatnonzero(group["tile"] == t) for t in (a, b))
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        for at in range(0, len(left), ROWS):
            some = left[at : at + ROWS]
            i, j = close_pairs(turned[some], turned[right], threshold)
            i, j = some[i], right[j]
            fits = (size[i] == size[j]) & ((i < j) if a == b else True)
            i, j = i[fits], j[fits]
            cosine = np.concatenate([np.einsum("ij,ij->i", exact[i[k : k + 65536]], exact[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
            i, j = i[cosine >= threshold], j[cosine >= threshold]
            np.add.at(links, i, n[j])
            np.add.at(links, j, n[i])
            root = roots(np.concatenate([i, np.arange(len(root))]), np.concatenate([j, root]), len(root))
        hit = np.flatnonzero(links)
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids[hit], "links": links[hit], "root": ids[root[hit]]})

    met = materialize(meetings.groupBy("a", "b").applyInPandas(meet, "id long, links long, root long"), "vector-links")
    groups = connected_components(met, "id", "root")
    counted = met.groupBy("id").agg(F.sum("links").alias("links"))
    named = materialize(
        classes.join(counted, "id", "left").join(groups, "id", "left").select(
            F.col("vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
        ),
        "vector-groups",
    )
    joined = rows.join(named, F.col("sound") & (F.col("vector") == F.col("of")), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_equal_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Link counts and groups of all stored vectors at cosine 0.95; the smallest id of each group is kept."""
    found = linked_vectors(read_raw_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
