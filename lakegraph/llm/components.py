"""Connected components of a link table, for grouping near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.session import materialize


def _signature(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) for every id that has a link; component_id is the smallest reachable id.

    Alternates two star steps: every id hands its larger neighbours to the smallest id it
    knows, then each id keeps one edge to its smallest neighbour and passes the others on.
    The edge count never grows and the loop ends when all groups are stars. The minimum per
    id is written before the join, so a hub with very many neighbours is a plain skewed join
    that adaptive execution can split. Null ends and self-links are ignored; an empty link
    table gives an empty result.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    stars = materialize(pairs.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct(), "links")
    before = _signature(stars)
    while before[0]:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(stars.select("lo", "hi"))
        least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
        wide = materialize(both.join(least, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct(), "wide-stars")
        least = materialize(wide.groupBy("hi").agg(F.min("lo").alias("m")), "least")
        passed = wide.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = materialize(least.select("hi", F.col("m").alias("lo")).unionAll(passed).distinct(), "stars")
        after = _signature(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).unionAll(roots)
