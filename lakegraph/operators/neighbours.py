"""Nearest neighbours of all points among themselves, approximately: neighbours on a space-filling curve, then neighbours of neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.operators.relational import global_rank
from lakegraph.session import materialize

GROUP = 512  # points next to each other on the curve that are compared in full
PAIRS = "id string, other string, distance double"


def curve_place(shift: list[float], bits: int = 12):
    """A UDF from points in the unit cube, moved by `shift`, to their place on a Z-order curve."""

    @F.pandas_udf("long")
    def place(points: pd.Series) -> pd.Series:
        cells = ((np.stack(points.to_numpy()) + shift) / 2 * (1 << bits)).astype(np.int64) if len(points) else np.zeros((0, len(shift)), np.int64)
        out = np.zeros(len(cells), np.int64)
        for bit in range(bits - 1, -1, -1):
            for column in cells.T:
                out = out << 1 | column >> bit & 1
        return pd.Series(out)

    return place


def best(pairs: DataFrame, k: int) -> DataFrame:
    """The k nearest others of each point, every other once; ties go by id."""
    order = Window.partitionBy("id").orderBy("distance", "other")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_points(points: DataFrame, k: int, curves: int = 3, rounds: int = 2, seed: int = 5) -> DataFrame:
    """(id, other, distance, rank): about the k nearest others of each of `points` (id string, x array<double> in [0, 1], up to five wide).

    On several curves, each through the points moved by another random step, every point is compared with the few hundred
    around it, however dense the points lie. Each round then compares it with its neighbours' neighbours. Distances
    are exact, and up to 512 points give the true neighbours. The work grows with the number of points.
    """
    first = points.select(F.size("x")).first()
    if first is None:
        return points.sparkSession.createDataFrame([], PAIRS + ", rank int")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(group["x"].to_numpy()), group["id"].to_numpy()
        distance = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
        np.fill_diagonal(distance, np.inf)
        by_id = np.argsort(ids)  # equal distances are taken in order of id
        near = by_id[np.argsort(distance[:, by_id], axis=1, kind="stable")[:, : min(k, len(ids) - 1)]]
        rows = np.repeat(np.arange(len(ids)), near.shape[1])
        return pd.DataFrame({"id": ids[rows], "other": ids[near.ravel()], "distance": distance[rows, near.ravel()]})

    found = None
    for shift in np.random.default_rng(seed).random((curves, first[0])).tolist():
        placed = materialize(points.select("id", "x", curve_place(shift)("x").alias("z")), "curve")
        ranked = global_rank(placed, [], [("z", False), ("id", False)], {"place": "row_number"})
        group = F.floor((F.col("place") - 1) / GROUP).alias("part")
        pairs = ranked.select(group, "id", "x").groupBy("part").applyInPandas(compare, PAIRS)
        found = pairs if found is None else found.unionAll(pairs)
    graph = materialize(best(found, k), "neighbours")
    for _ in range(rounds):
        beyond = graph.select("id", F.col("other").alias("via")).join(graph.select(F.col("id").alias("via"), "other"), "via").filter("id != other")
        fresh = beyond.select("id", "other").distinct().join(graph.select("id", "other"), ["id", "other"], "left_anti")
        ends = fresh.join(points.select("id", "x"), "id").join(points.select(F.col("id").alias("other"), F.col("x").alias("y")), "other")
        squares = F.zip_with("x", "y", lambda a, b: (a - b) * (a - b))
        nearer = ends.select("id", "other", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, d: s + d)).alias("distance"))
        graph = materialize(best(graph.drop("rank").unionAll(nearer), k), "neighbours")
    return graph
