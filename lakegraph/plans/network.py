"""Money-flow graph analytics: centrality, paths, components, communities and
embeddings over the accounts that send and receive transfers.

The transfer graph: identical repeated transfers count once; nodes are all account ids
that appear as sender or recipient (whether or not the account exists); directed edges
are the distinct (from, to) pairs of different accounts, unweighted unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.casts import money
from lakegraph.operators import algorithms as A
from lakegraph.operators.relational import global_rank
from lakegraph.session import materialize
from lakegraph.sources.book import Book


def transfer_graph(b: Book) -> tuple[DataFrame, DataFrame]:
    """(nodes (id), directed simple edges (src, dst)) of the money-flow graph."""
    # Pairs are made distinct anyway, so replayed transfers need no removal of their own.
    t = b.raw("transfers").select(F.col("from_account_id").alias("src"), F.col("to_account_id").alias("dst")).dropna()
    nodes = t.select(F.col("src").alias("id")).unionByName(t.select(F.col("dst").alias("id"))).distinct()
    return materialize(nodes, "accounts"), materialize(A.directed_simple(t), "payments")


def transfer_degree(spark: SparkSession, base: str) -> DataFrame:
    """Distinct counterparties sent to and received from, and money sent and received."""
    b = Book(spark, base)
    nodes, edges = transfer_graph(b)
    deg = A.degree(nodes, edges)
    t = b.transfers
    sent = t.groupBy(F.col("from_account_id").alias("id")).agg(F.sum("amount").alias("s"))
    recv = t.groupBy(F.col("to_account_id").alias("id")).agg(F.sum("amount").alias("r"))
    return deg.join(sent, "id", "left").join(recv, "id", "left").select(
        F.col("id").alias("account_id"),
        F.col("out_degree").cast("bigint").alias("out_degree"),
        F.col("in_degree").cast("bigint").alias("in_degree"),
        money(F.coalesce("s", F.lit(0))).alias("total_sent"),
        money(F.coalesce("r", F.lit(0))).alias("total_received"),
    )


def transfer_pagerank(spark: SparkSession, base: str, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """PageRank of each account after exactly `iterations` synchronous rounds."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.pagerank(nodes, edges, damping, iterations).select(F.col("id").alias("account_id"), "score")


def transfer_article_rank(spark: SparkSession, base: str, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """ArticleRank: PageRank dividing by out-degree plus the mean out-degree."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.pagerank(nodes, edges, damping, iterations, degree_offset="mean").select(
        F.col("id").alias("account_id"), "score"
    )


def transfer_eigenvector_centrality(spark: SparkSession, base: str, iterations: int = 20) -> DataFrame:
    """Undamped power iteration with L2 normalisation, exactly `iterations` rounds."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.eigenvector_centrality(nodes, edges, iterations).select(F.col("id").alias("account_id"), "score")


def transfer_closeness(spark: SparkSession, base: str) -> DataFrame:
    """Reachable accounts and closeness = reachable / total distance along transfers."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.closeness(nodes, edges).select(F.col("id").alias("account_id"), "reachable", "closeness")


def transfer_betweenness(spark: SparkSession, base: str) -> DataFrame:
    """Unnormalised shortest-path betweenness of each account (Brandes 2001)."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.betweenness(nodes, edges).select(F.col("id").alias("account_id"), "betweenness")


def upstream_reach(spark: SparkSession, base: str, target: str = "A00000000000", max_depth: int = 3) -> DataFrame:
    """Accounts whose money reaches `target` within max_depth transfer hops, with the level."""
    nodes, edges = transfer_graph(Book(spark, base))
    seeds = nodes.filter(F.col("id") == target)
    return A.reach_levels(edges, seeds, max_depth, reverse=True).select(
        F.col("id").alias("account_id"), F.col("level").cast("int").alias("level")
    )


DEFAULT_ACCOUNT_PAIRS = [
    ("A00000000001", "A00000000000"),
    ("A00000000560", "A00000001389"),
    ("A00000000003", "A00000000007"),
    ("A00000000000", "A00000000000"),
    ("A00000000002", "A00000000010"),
]


def shortest_transfer_paths(
    spark: SparkSession, base: str, pairs: list[tuple[str, str]] | None = None, max_hops: int = 6
) -> DataFrame:
    """Fewest hops, number of tied shortest routes and one route per account pair."""
    nodes, edges = transfer_graph(Book(spark, base))
    p = spark.createDataFrame(pairs or DEFAULT_ACCOUNT_PAIRS, "source string, target string")
    return A.shortest_paths(edges, p, max_hops)


def k_shortest_transfer_paths(
    spark: SparkSession, base: str, pairs: list[tuple[str, str]] | None = None, k: int = 3, max_hops: int = 6
) -> DataFrame:
    """The k shortest loop-free routes (by hop count) per account pair."""
    nodes, edges = transfer_graph(Book(spark, base))
    p = spark.createDataFrame(pairs or DEFAULT_ACCOUNT_PAIRS, "source string, target string")
    return A.k_shortest_paths(edges, p, k, max_hops)


def weighted_transfer_paths(spark: SparkSession, base: str, source: str = "A00000000001") -> DataFrame:
    """Least total cost from one account to every account it can reach.

    An edge's cost is 1 / (1 + log10(1 + total amount sent over it)): strong money links
    are short. Pairs whose amounts are all unknown cost 1.
    """
    b = Book(spark, base)
    t = b.transfers.filter(F.col("from_account_id") != F.col("to_account_id"))
    e = t.groupBy(F.col("from_account_id").alias("src"), F.col("to_account_id").alias("dst")).agg(
        F.sum("amount").alias("amt")
    )
    e = e.select("src", "dst", (1.0 / (1.0 + F.log10(1.0 + F.greatest(F.coalesce(F.col("amt").cast("double"), F.lit(0.0)), F.lit(0.0))))).alias("cost"))
    src = spark.createDataFrame([(source,)], "source string").join(
        e.select(F.col("src").alias("source")).distinct(), "source", "left_semi"
    )
    res = A.single_source_costs(e, src)
    return res.select(
        "source", F.col("node").alias("account_id"), F.col("cost").alias("total_cost"), F.col("hops").cast("int").alias("hops"), "path"
    )


def transfer_weak_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts connected by transfers in either direction, with sizes."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.weak_components(nodes, edges).select(F.col("id").alias("account_id"), "component", "size")


def transfer_strong_components(spark: SparkSession, base: str) -> DataFrame:
    """Sets of accounts that can each reach the others by following transfers."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.strong_components(nodes, edges).select(F.col("id").alias("account_id"), "component", "size")


def transfer_label_propagation(spark: SparkSession, base: str, iterations: int = 10) -> DataFrame:
    """Communities by synchronous label propagation over counterparties."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.label_propagation(nodes, edges, iterations).select(
        F.col("id").alias("account_id"), F.col("label").alias("community")
    )


def transfer_louvain(spark: SparkSession, base: str, levels: int = 2, iterations: int = 5) -> DataFrame:
    """Louvain communities of accounts, with community size and the partition's modularity."""
    nodes, edges = transfer_graph(Book(spark, base))
    mem = A.louvain(nodes, edges, levels, iterations).checkpoint(eager=True)
    q = A.partition_modularity(mem, edges).first()["modularity"]
    sizes = mem.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return mem.join(sizes, "community").select(
        F.col("id").alias("account_id"), "community", "community_size", "levels", F.lit(float(q)).alias("modularity")
    )


def transfer_triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Distinct counterparties and counterparty triangles per account."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.triangle_counts(nodes, edges).select(F.col("id").alias("account_id"), "degree", "triangles")


def transfer_clustering_coefficient(spark: SparkSession, base: str) -> DataFrame:
    """Local clustering coefficient 2t / (d (d − 1)) and its mean over all accounts."""
    nodes, edges = transfer_graph(Book(spark, base))
    tc = A.triangle_counts(nodes, edges).withColumn(
        "coefficient",
        F.when(F.col("degree") >= 2, 2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1))).otherwise(0.0),
    ).checkpoint(eager=True)
    avg = tc.agg(F.avg("coefficient")).first()[0]
    return tc.select(F.col("id").alias("account_id"), "coefficient", F.lit(avg).cast("double").alias("average"))


def link_prediction_features(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood scores for every pair of accounts that already transact."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.link_features(nodes, edges)


def account_fastrp_embeddings(spark: SparkSession, base: str, dimension: int = 128) -> DataFrame:
    """FastRP vectors for every account of the transfer graph."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.fastrp(nodes, edges, dimension).select(F.col("id").alias("account_id"), "embedding")


# Weighs an account's own four features fully and those of its counterparties half.
OWN_AND_HALF = [[1.0 if j == i else 0.5 if j == i + 4 else 0.0 for j in range(8)] for i in range(4)]


def account_sage_embeddings(spark: SparkSession, base: str, layers: int = 2, weights: list[list[float]] = OWN_AND_HALF) -> DataFrame:
    """Account vectors from degrees and money moved, blended with the counterparties' by given weights in each layer."""
    nodes, edges = transfer_graph(Book(spark, base))
    amounts = [F.greatest(F.col(c).cast("double"), F.lit(0.0)) for c in ("out_degree", "in_degree", "total_sent", "total_received")]
    features = transfer_degree(spark, base).select(F.col("account_id").alias("id"), F.array(*map(F.log1p, amounts)).alias("v"))
    return A.sage(features, A.both_directions(A.undirected_simple(edges)), layers, weights).select(F.col("id").alias("account_id"), F.col("v").alias("embedding"))


def account_node2vec_embeddings(
    spark: SparkSession, base: str, dimension: int = 64, walk_length: int = 80, walks_per_node: int = 10
) -> DataFrame:
    """node2vec vectors for the accounts, from biased walks over transfers."""
    nodes, edges = transfer_graph(Book(spark, base))
    return A.node2vec(nodes, edges, dimension, walk_length, walks_per_node).select(
        F.col("id").alias("account_id"), "embedding"
    )


def transfer_link_prediction(spark: SparkSession, base: str, dimension: int = 64, test_fraction: float = 0.2) -> DataFrame:
    """Train logistic regression on embedded account pairs and score held-out pairs.

    Undirected links are split into training and held-out sets by a hash of the pair;
    FastRP vectors come from the training graph only. Each positive pair gets one
    negative: a hashed partner that shares no link with it. Features are the element-wise
    product of the endpoint vectors. Returns the held-out pairs with label, probability
    and the held-out area under the ROC curve.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector, vector_to_array

    b = Book(spark, base)
    nodes, edges = transfer_graph(b)
    pairs = A.undirected_simple(edges)
    u = A._hash_unit(F.col("a"), F.col("b"), F.lit("split"))
    pairs = pairs.withColumn("test", u < F.lit(test_fraction)).checkpoint(eager=True)
    train_edges = pairs.filter(~F.col("test")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    emb = A.fastrp(nodes, train_edges, dimension).checkpoint(eager=True)
    # Number the nodes 1..n without a single-partition window, for hashed partner draws.
    ids = global_rank(nodes.select("id"), [], [("id", False)], {"ix": "row_number"}).checkpoint(eager=True)
    n = ids.count()
    neg = (
        pairs.select("a", "b", "test")
        .withColumn("ix", (F.floor(A._hash_unit(F.col("a"), F.col("b"), F.lit("neg")) * F.lit(n)) + 1).cast("int"))
        .join(ids, "ix")
        .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b"), "test")
        .filter(F.col("a") != F.col("b"))
        .join(pairs.select("a", "b"), ["a", "b"], "left_anti")
        .distinct()
        .withColumn("label", F.lit(0.0))
    )
    pos = pairs.withColumn("label", F.lit(1.0))
    data = pos.unionByName(neg)
    e1 = emb.select(F.col("id").alias("a"), F.col("embedding").alias("ea"))
    e2 = emb.select(F.col("id").alias("b"), F.col("embedding").alias("eb"))
    feats = data.join(e1, "a").join(e2, "b").withColumn(
        "features", array_to_vector(F.zip_with("ea", "eb", lambda x, y: x * y))
    ).checkpoint(eager=True)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(feats.filter(~F.col("test")))
    scored = model.transform(feats.filter(F.col("test")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return scored.select(
        F.col("a").alias("account_1"),
        F.col("b").alias("account_2"),
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.lit(float(auc)).alias("auc"),
    )


def holding_similarity(spark: SparkSession, base: str, top_k: int = 10, max_degree: int | None = None) -> DataFrame:
    """For each investor, the top_k investors holding the most similar set of stocks."""
    b = Book(spark, base)
    acc = b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi").select("account_id", "customer_id")
    m = b.holdings.select("account_id", "stock_id").join(acc, "account_id").select(
        F.col("customer_id").alias("entity"), F.col("stock_id").alias("item")
    )
    return A.jaccard_top_k(m, top_k, max_degree).select(
        F.col("entity").alias("customer_id"), F.col("other").alias("other_id"), "similarity"
    )


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Investor segments from Louvain communities and PageRank on the investor–stock
    holdings graph: segment, size (investors) and their average influence."""
    b = Book(spark, base)
    acc = b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi").select("account_id", "customer_id")
    h = b.holdings.select("account_id", "stock_id").join(acc, "account_id").join(
        b.stocks.select("stock_id"), "stock_id", "left_semi"
    )
    edges = h.select(
        F.concat(F.lit("Customer:"), "customer_id").alias("src"), F.concat(F.lit("Stock:"), "stock_id").alias("dst")
    ).distinct().checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    pr = A.pagerank(nodes, both)
    comm = A.louvain(nodes, edges, levels=2, iterations=5)
    cust = comm.join(pr, "id").filter(F.col("id").startswith("Customer:"))
    return cust.groupBy(F.col("community").alias("segment")).agg(
        F.count(F.lit(1)).alias("size"), F.avg("score").alias("avg_influence")
    ).orderBy(F.desc("size"), "segment")
