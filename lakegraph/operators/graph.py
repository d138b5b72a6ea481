"""The investment property graph held as DataFrames.

A graph is one DataFrame per node label (keyed by the label's business key) and one per
edge type (`src`, `dst` keys). Foreign keys leave the nodes and become edges; an edge
exists only where both endpoints exist, so a null or unknown reference gives no edge and
never creates a node. Mutations return a new graph; nothing is updated in place.

Stored graphs are versioned folders: every write goes to a fresh `version=<stamp>`
folder under the target and readers take the newest, so a rerun replaces the earlier
output without deleting anything that another reader may still be using.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NodeSpec:
    label: str
    table: str
    key: str
    drop: tuple[str, ...] = ()
    rename: dict = field(default_factory=dict)


@dataclass(frozen=True)
class EdgeSpec:
    type: str
    table: str
    source_label: str
    target_label: str
    src_col: str
    dst_col: str
    # Which end the source row stands for ("src" or "dst"); the other end is the reference.
    row_end: str


NODES = [
    NodeSpec("Customer", "investors", "customer_id"),
    NodeSpec("Bank", "banks", "bank_id"),
    NodeSpec("Account", "accounts", "account_id", drop=("customer_id", "bank_id")),
    NodeSpec("Company", "companies", "company_id"),
    NodeSpec("Stock", "stocks", "stock_id", drop=("company_id",)),
    NodeSpec("Position", "holdings", "position_id", drop=("account_id", "stock_id"), rename={"holding_id": "position_id"}),
    NodeSpec("Transaction", "transfers", "transaction_id", drop=("from_account_id", "to_account_id")),
]

EDGES = [
    EdgeSpec("HAS_ACCOUNT", "accounts", "Customer", "Account", "customer_id", "account_id", "dst"),
    EdgeSpec("AT_BANK", "accounts", "Account", "Bank", "account_id", "bank_id", "src"),
    EdgeSpec("OF_COMPANY", "stocks", "Stock", "Company", "stock_id", "company_id", "src"),
    EdgeSpec("PERFORMS", "transfers", "Account", "Transaction", "from_account_id", "transaction_id", "dst"),
    EdgeSpec("BENEFITS_TO", "transfers", "Transaction", "Account", "transaction_id", "to_account_id", "src"),
    EdgeSpec("HAS_POSITION", "holdings", "Account", "Position", "account_id", "holding_id", "dst"),
    EdgeSpec("OF_SECURITY", "holdings", "Position", "Stock", "holding_id", "stock_id", "src"),
]

NODE_BY_LABEL = {n.label: n for n in NODES}
EDGE_BY_TYPE = {e.type: e for e in EDGES}


@dataclass(frozen=True)
class Graph:
    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]

    def key(self, label: str) -> str:
        return NODE_BY_LABEL[label].key

    def with_nodes(self, label: str, df: DataFrame) -> "Graph":
        return Graph({**self.nodes, label: df}, dict(self.edges))

    def with_edges(self, type_: str, df: DataFrame) -> "Graph":
        return Graph(dict(self.nodes), {**self.edges, type_: df})


def build_graph(book) -> Graph:
    """Split the typed book tables into node properties and foreign-key edges."""
    tables = {
        "investors": book.investors,
        "banks": book.banks,
        "accounts": book.accounts,
        "companies": book.companies,
        "stocks": book.stocks,
        "holdings": book.holdings,
        "transfers": book.transfers,
    }
    nodes = {}
    for spec in NODES:
        df = tables[spec.table]
        for old, new in spec.rename.items():
            df = df.withColumnRenamed(old, new)
        nodes[spec.label] = df.drop(*spec.drop)
    edges = {}
    for spec in EDGES:
        df = tables[spec.table].select(F.col(spec.src_col).alias("src"), F.col(spec.dst_col).alias("dst"))
        src_keys = nodes[spec.source_label].select(F.col(NODE_BY_LABEL[spec.source_label].key).alias("src"))
        dst_keys = nodes[spec.target_label].select(F.col(NODE_BY_LABEL[spec.target_label].key).alias("dst"))
        # The row's own end always exists; only the reference needs checking.
        if spec.row_end == "src":
            df = df.join(dst_keys, "dst", "left_semi")
        else:
            df = df.join(src_keys, "src", "left_semi")
        edges[spec.type] = df
    return Graph(nodes, edges)


def rejected_edges(book) -> DataFrame:
    """Source rows whose reference is null or matches no key of the target table."""
    g_tables = {
        "investors": book.investors,
        "banks": book.banks,
        "accounts": book.accounts,
        "companies": book.companies,
        "stocks": book.stocks,
        "holdings": book.holdings,
        "transfers": book.transfers,
    }
    label_table = {n.label: n.table for n in NODES}
    table_key = {n.table: (n.rename and list(n.rename)[0]) or n.key for n in NODES}
    parts = []
    for spec in EDGES:
        row_col, ref_col, ref_label = (
            (spec.src_col, spec.dst_col, spec.target_label)
            if spec.row_end == "src"
            else (spec.dst_col, spec.src_col, spec.source_label)
        )
        ref_table = label_table[ref_label]
        keys = g_tables[ref_table].select(F.col(table_key[ref_table]).alias("_ref"))
        rows = g_tables[spec.table].select(
            F.col(row_col).alias("source_key"), F.col(ref_col).alias("_ref")
        )
        bad = rows.join(keys, "_ref", "left_anti")  # null refs never match, so they stay
        parts.append(
            bad.select(F.lit(spec.type).alias("edge_type"), "source_key", F.col("_ref").alias("missing_value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def node_counts(g: Graph) -> DataFrame:
    parts = [g.nodes[n.label].select(F.lit(n.label).alias("name")).groupBy("name").count() for n in NODES]
    spark = next(iter(g.nodes.values())).sparkSession
    names = spark.createDataFrame([(n.label,) for n in NODES], "name string")
    return _fill_counts(names, parts, "node")


def edge_counts(g: Graph) -> DataFrame:
    parts = [g.edges[e.type].select(F.lit(e.type).alias("name")).groupBy("name").count() for e in EDGES]
    spark = next(iter(g.nodes.values())).sparkSession
    names = spark.createDataFrame([(e.type,) for e in EDGES], "name string")
    return _fill_counts(names, parts, "edge")


def _fill_counts(names: DataFrame, parts: list[DataFrame], kind: str) -> DataFrame:
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return names.join(counts, "name", "left").select(
        F.lit(kind).alias("kind"), "name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def reconcile_counts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """OK, MISMATCH or UNEXPECTED per (kind, name); a name absent on one side counts 0."""
    a = actual.select("kind", "name", F.col("row_count").alias("actual"))
    e = expected.select("kind", "name", F.col("row_count").alias("expected"))
    j = a.join(e, ["kind", "name"], "full_outer")
    return j.select(
        "kind",
        "name",
        F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce("expected", F.lit(0)).alias("expected"),
        F.when(F.col("expected").isNull(), "UNEXPECTED")
        .when(F.coalesce("actual", F.lit(0)) == F.col("expected"), "OK")
        .otherwise("MISMATCH")
        .alias("status"),
    )


# ---------------------------------------------------------------------------------------
# Mutations


def detach_delete(g: Graph, label: str, where) -> tuple[Graph, DataFrame]:
    """Remove the nodes of `label` matching `where` with every incident edge.

    Returns the new graph and the removed counts per item (the label, then each edge type
    touching it, 0 where nothing goes).
    """
    key = g.key(label)
    doomed = g.nodes[label].filter(where).select(F.col(key).alias("_k"))
    new_nodes = dict(g.nodes)
    new_nodes[label] = g.nodes[label].join(doomed, F.col(key) == F.col("_k"), "left_anti")
    new_edges = dict(g.edges)
    removed = [doomed.select(F.lit(label).alias("item"))]
    items = [label]
    for e in EDGES:
        ends = [c for c, lab in (("src", e.source_label), ("dst", e.target_label)) if lab == label]
        if not ends:
            continue
        items.append(e.type)
        edges = g.edges[e.type]
        # An edge goes when any endpoint of this label is doomed.
        hits = None
        for c in ends:
            m = edges.join(doomed.withColumnRenamed("_k", c), c, "left_semi")
            hits = m if hits is None else hits.unionByName(m).distinct()
        new_edges[e.type] = edges.join(hits, ["src", "dst"], "left_anti")
        removed.append(hits.select(F.lit(e.type).alias("item")))
    counts = removed[0]
    for r in removed[1:]:
        counts = counts.unionByName(r)
    counts = counts.groupBy("item").agg(F.count(F.lit(1)).alias("removed"))
    spark = doomed.sparkSession
    names = spark.createDataFrame([(i,) for i in items], "item string")
    report = names.join(counts, "item", "left").select(
        "item", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")
    )
    return Graph(new_nodes, new_edges), report


# ---------------------------------------------------------------------------------------
# Storage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(target: str) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{target.rstrip('/')}/version={stamp}"


def latest_version(spark: SparkSession, target: str) -> str | None:
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith("version="))
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def write_graph(g: Graph, target: str) -> str:
    """Write the graph as a new version under `target`; returns the version folder."""
    folder = new_version(target)
    write_tables({f"nodes/{k}": v for k, v in g.nodes.items()}, folder)
    write_tables({f"edges/{k}": v for k, v in g.edges.items()}, folder)
    return folder


def read_graph(spark: SparkSession, target: str) -> Graph:
    folder = latest_version(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no graph stored under {target}")
    nodes = {n.label: spark.read.parquet(f"{folder}/nodes/{n.label}") for n in NODES}
    edges = {e.type: spark.read.parquet(f"{folder}/edges/{e.type}") for e in EDGES}
    return Graph(nodes, edges)


def flatten_graph(g: Graph) -> dict[str, DataFrame]:
    """One lower-case table per label and edge type for the lakehouse.

    Node tables keep their properties plus a `labels` column; edge tables carry both
    endpoint keys and the endpoints' properties prefixed `source_` and `target_`.
    """
    out = {}
    for n in NODES:
        out[n.label.lower()] = g.nodes[n.label].withColumn("labels", F.array(F.lit(n.label)))
    for e in EDGES:
        src = g.nodes[e.source_label]
        dst = g.nodes[e.target_label]
        skey, dkey = NODE_BY_LABEL[e.source_label].key, NODE_BY_LABEL[e.target_label].key
        s = src.select(*[F.col(c).alias(f"source_{c}") for c in src.columns])
        d = dst.select(*[F.col(c).alias(f"target_{c}") for c in dst.columns])
        edges = g.edges[e.type]
        flat = edges.join(s, edges["src"] == s[f"source_{skey}"]).join(d, edges["dst"] == d[f"target_{dkey}"])
        out[e.type.lower()] = flat.drop("src", "dst")
    return out


# ---------------------------------------------------------------------------------------
# Whole-graph views for traversal


def node_ids(g: Graph) -> DataFrame:
    """Every node as (id, label, key) with the global id `label:key`."""
    parts = [
        g.nodes[n.label].select(
            F.concat(F.lit(n.label + ":"), F.col(n.key)).alias("id"),
            F.lit(n.label).alias("label"),
            F.col(n.key).alias("key"),
        )
        for n in NODES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def undirected_edges(g: Graph) -> DataFrame:
    """Every edge in both directions as (node, nbr, nbr_label, eid) with global ids."""
    parts = []
    for e in EDGES:
        edges = g.edges[e.type]
        s = F.concat(F.lit(e.source_label + ":"), F.col("src"))
        d = F.concat(F.lit(e.target_label + ":"), F.col("dst"))
        eid = F.concat_ws("|", F.lit(e.type), F.col("src"), F.col("dst"))
        parts.append(edges.select(s.alias("node"), d.alias("nbr"), F.lit(e.target_label).alias("nbr_label"), eid.alias("eid")))
        parts.append(edges.select(d.alias("node"), s.alias("nbr"), F.lit(e.source_label).alias("nbr_label"), eid.alias("eid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
