"""Ordering, top-k, ranks over large frames and grouped lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence) -> list[Column]:
    cols = []
    for o in order:
        cols.append(F.col(o).asc_nulls_last() if isinstance(o, str) else o)
    return cols


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first k rows in `order`; planned as a TakeOrderedAndProject (partial top-k per
    partition, then a merge of k rows per partition), never a full sort."""
    return df.orderBy(*_order(order)).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The best k rows per group with a 1..k rank; `row_number() <= k` lets Spark plan a
    WindowGroupLimit that trims each partition before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sorted_list(column, distinct: bool = False) -> Column:
    """A sorted list of the group's non-null values; empty, never null."""
    c = F.col(column) if isinstance(column, str) else column
    agg = F.collect_set(c) if distinct else F.collect_list(c)
    return F.sort_array(agg)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out



def global_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[tuple[str, bool]],
    rank_cols: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """rank / dense_rank / row_number over a large frame without a single-task window.

    `order_by` lists (column, descending) pairs, nulls last. The frame is range-partitioned
    on (partition keys, order keys); equal keys always land in the same range, so each range
    is ranked locally and shifted by the counts of the earlier ranges of the same group. The
    range layout is checkpointed first, so counts and rows come from one partitioning.
    `rank_cols` maps output name to 'rank', 'dense_rank' or 'row_number' (row_number needs
    a total order).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_last() for k in partition_by] + [
        (F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()) for c, desc in order_by
    ]
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    group = ["_pid"] + list(partition_by)
    local_w = Window.partitionBy(*group).orderBy(*sort[len(partition_by):])
    fns = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}
    local = ranged.withColumns({f"_l_{c}": fns[k]().over(local_w) for c, k in rank_cols.items()})
    order_cols = [c for c, _ in order_by]
    stats = ranged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.struct(*order_cols)).alias("_d"),
    )
    before = (
        Window.partitionBy(*partition_by).orderBy("_pid") if partition_by else Window.orderBy("_pid")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_off_d"),
    )
    # Null is a group of its own, so the group keys are compared null-safe.
    offsets = offsets.withColumnsRenamed({c: f"_g_{c}" for c in group})
    same_group = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group]
    ranked = local.join(offsets, same_group, "inner").drop(*[f"_g_{c}" for c in group])
    out = {}
    for c, k in rank_cols.items():
        off = F.col("_off_d") if k == "dense_rank" else F.col("_off_n")
        out[c] = (F.col(f"_l_{c}") + off).cast("int")
    return ranked.withColumns(out).drop("_pid", "_off_n", "_off_d", *[f"_l_{c}" for c in rank_cols])
