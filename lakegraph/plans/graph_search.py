"""Structured keyword search and graph-expanded chunk search.

advanced_text_search takes clauses as data, not a query string: each clause has a kind
(term, phrase, wildcard, fuzzy), an occurrence (should, must, must_not) and its text.
Wildcard and fuzzy clauses expand against the corpus vocabulary (a distinct-term table),
then every clause is matched through the postings join and scored with BM25.

vector_graph_search embeds the current research pages' chunks and the query texts with
the same model, takes the top chunks per query (optionally fused with BM25 over the
chunk text), and expands each hit with its document, the investors the document
describes, and their stocks and companies. Fusion happens before expansion, so the graph
joins only touch the final hits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.functions.casts import full_name
from lakegraph.functions.text import terms
from lakegraph.operators.bm25 import B, K1, bm25_scores, postings
from lakegraph.operators.documents import describes_links, profile_name
from lakegraph.operators.vectors import exact_top_k, usable_vectors
from lakegraph.plans.document_graph import document_chunks, embedding_udf, hashing_model
from lakegraph.sources.book import Book

OCCURS = ("should", "must", "must_not")
KINDS = ("term", "phrase", "wildcard", "fuzzy")

# An example clause set over the document corpus.
DEFAULT_CLAUSES = [
    {"kind": "phrase", "text": "in the", "occur": "should"},
    {"kind": "wildcard", "text": "ther*", "occur": "should"},
    {"kind": "fuzzy", "text": "thon", "occur": "should", "max_edits": 1},
    {"kind": "term", "text": "the", "occur": "must"},
    {"kind": "term", "text": "erblest", "occur": "must_not"},
]

DEFAULT_QUESTIONS = [
    "clean energy and electric vehicles",
    "retire early with steady dividends",
    "cybersecurity and data privacy exposure",
]


def _clauses_frame(spark: SparkSession, clauses: list[dict]) -> DataFrame:
    rows = []
    for i, c in enumerate(clauses):
        kind, occur = c.get("kind", "term"), c.get("occur", "should")
        if kind not in KINDS or occur not in OCCURS:
            raise ValueError(f"clause {i}: kind must be one of {KINDS} and occur one of {OCCURS}")
        rows.append((i, kind, occur, str(c["text"]).lower(), int(c.get("max_edits", 1))))
    return spark.createDataFrame(rows, "clause int, kind string, occur string, text string, max_edits int")


def _wildcard_regex(pattern: str) -> str:
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else "\\Q" + ch + "\\E")
    return "^" + "".join(out) + "$"


def structured_search(docs: DataFrame, clauses: list[dict], top_k: int = 5) -> DataFrame:
    """Top documents for one structured clause set: (rank, doc_id, score, matched_clauses)."""
    spark = docs.sparkSession
    cl = _clauses_frame(spark, clauses)
    post, lengths = postings(docs)
    stats = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")).first()
    n, avgdl = stats["n"] or 0, stats["avgdl"] or 1.0
    vocab = post.select("term").distinct()
    # Expand term-like clauses to concrete vocabulary terms; clause sets are tiny, so the
    # rules are written per clause and unioned, each a filter over the vocabulary.
    expanded = []
    for r in cl.collect():
        if r.kind == "term":
            expanded.append(vocab.filter(F.col("term") == r.text))
        elif r.kind == "wildcard":
            expanded.append(vocab.filter(F.col("term").rlike(_wildcard_regex(r.text))))
        elif r.kind == "fuzzy":
            expanded.append(vocab.filter(F.levenshtein("term", F.lit(r.text), r.max_edits) >= 0))
        else:
            continue
        expanded[-1] = expanded[-1].select(F.lit(r.clause).alias("clause"), "term")
    norm = lengths.select("doc_id", (F.lit(K1) * (1 - B + B * F.col("dl") / F.lit(avgdl))).alias("_norm"))

    def bm25(tf_df: DataFrame) -> DataFrame:
        """(clause, doc_id, tf) -> (clause, doc_id, w) with df counted per clause unit."""
        df_t = tf_df.groupBy("clause", "unit").agg(F.count(F.lit(1)).alias("df"))
        idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
        return (
            tf_df.join(df_t, ["clause", "unit"]).join(norm, "doc_id")
            .select("clause", "doc_id", (idf * F.col("tf") * (K1 + 1) / (F.col("tf") + F.col("_norm"))).alias("w"))
        )

    parts = []
    if expanded:
        ex = expanded[0]
        for e in expanded[1:]:
            ex = ex.unionByName(e)
        hits = ex.join(post, "term").select("clause", F.col("term").alias("unit"), "doc_id", "tf")
        parts.append(bm25(hits))
    phrases = [r for r in cl.collect() if r.kind == "phrase"]
    if phrases:
        toks = docs.filter(F.col("text").isNotNull()).select(
            "doc_id", F.concat_ws(" ", terms("text")).alias("_t")
        )
        for r in phrases:
            words = " ".join(re.findall(r"[^\W_]+", r.text))
            pat = r"(?<![\p{L}\p{N}])" + "\\Q" + words + "\\E" + r"(?![\p{L}\p{N}])"
            tf = toks.select("doc_id", F.size(F.regexp_extract_all("_t", F.lit(pat), 0)).alias("tf")).filter("tf > 0")
            parts.append(bm25(tf.select(F.lit(r.clause).alias("clause"), F.lit(words).alias("unit"), "doc_id", "tf")))
    if not parts:
        return spark.createDataFrame([], "rank int, doc_id bigint, score double, matched_clauses array<int>")
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    per_clause = scored.groupBy("doc_id", "clause").agg(F.sum("w").alias("w")).join(
        F.broadcast(cl.select("clause", "occur")), "clause"
    )
    must = [r.clause for r in cl.collect() if r.occur == "must"]
    per_doc = per_clause.groupBy("doc_id").agg(
        F.sum(F.when(F.col("occur") != "must_not", F.col("w")).otherwise(0.0)).alias("score"),
        F.sort_array(F.collect_list("clause")).alias("matched_clauses"),
        F.max(F.when(F.col("occur") == "must_not", 1).otherwise(0)).alias("_excluded"),
        F.count_distinct(F.when(F.col("occur") == "must", F.col("clause"))).alias("_musts"),
    )
    keep = per_doc.filter((F.col("_excluded") == 0) & (F.col("_musts") == len(must)) & (F.col("score") > 0))
    w = Window.orderBy(F.col("score").desc(), "doc_id")
    return keep.orderBy(F.col("score").desc(), "doc_id").limit(top_k).withColumn(
        "rank", F.row_number().over(w).cast("int")
    ).select("rank", "doc_id", "score", "matched_clauses")


def advanced_text_search(spark: SparkSession, base: str, clauses: list[dict] | None = None, top_k: int = 5) -> DataFrame:
    """The best documents for a structured clause set (see DEFAULT_CLAUSES for the shape)."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return structured_search(docs, clauses or DEFAULT_CLAUSES, top_k)


def vector_graph_search(
    spark: SparkSession,
    base: str,
    questions: list[str] | None = None,
    top_k: int = 5,
    alpha: float | None = None,
    dimensions: int = 384,
    model=None,
) -> DataFrame:
    """Chunk search over current research pages with each hit expanded through the graph.

    alpha None is pure vector search; otherwise scores fuse as alpha x vector + (1 - alpha)
    x BM25, each side normalised by its best hit. Each hit carries its document, the
    investors the document describes (DESCRIBES) and, per investor, the distinct stocks
    they hold with their companies.
    """
    b = Book(spark, base)
    model = model or hashing_model(dimensions)
    embed = embedding_udf(model, dimensions)
    docs, chunks = document_chunks(b.profile_pages)
    chunks = chunks.withColumn("embedding", embed("text")).checkpoint(eager=True)
    qs = spark.createDataFrame(list(enumerate(questions or DEFAULT_QUESTIONS)), "query_id long, text string")
    qv = usable_vectors(qs.withColumn("embedding", embed("text")), "query_id", "embedding")
    cv = usable_vectors(chunks.select(F.xxhash64("chunk_id").alias("cid"), "embedding"), "cid", "embedding")
    ids = chunks.select(F.xxhash64("chunk_id").alias("vec_id"), "chunk_id")
    vec = exact_top_k(qv, cv, k=top_k, skip_self=False).join(ids, "vec_id").select("query_id", "chunk_id", "score")
    if alpha is not None:
        if not 0.0 <= alpha <= 1.0:
            raise ValueError("alpha must lie in [0, 1]")
        txt = bm25_scores(qs, chunks.select(F.col("chunk_id").alias("doc_id"), "text"))
        wt = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
        txt = txt.withColumn("_r", F.row_number().over(wt)).filter(F.col("_r") <= top_k).select(
            "query_id", F.col("doc_id").alias("chunk_id"), "score"
        )
        best = Window.partitionBy("query_id")
        v = vec.withColumn("v", F.col("score") / F.max("score").over(best)).drop("score")
        t = txt.withColumn("t", F.col("score") / F.max("score").over(best)).drop("score")
        vec = v.join(t, ["query_id", "chunk_id"], "full").select(
            "query_id", "chunk_id",
            (F.lit(alpha) * F.coalesce("v", F.lit(0.0)) + F.lit(1 - alpha) * F.coalesce("t", F.lit(0.0))).alias("score"),
        )
    wr = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "chunk_id")
    hits = vec.withColumn("rank", F.row_number().over(wr).cast("int")).filter(F.col("rank") <= top_k)
    hits = hits.join(chunks.select("chunk_id", "document_id", "text"), "chunk_id")
    # Expansion: the hits are few, so each join below touches only their documents.
    hit_docs = docs.join(hits.select("document_id").distinct(), "document_id", "left_semi")
    profiles = hit_docs.filter(F.col("document_type") == "customer_profile").select(
        "source_path", "document_id", profile_name("title").alias("extracted_name")
    )
    links = describes_links(profiles, b.investors).join(profiles.select("source_path", "document_id"), "source_path")
    held = (
        b.positions().select("customer_id", "stock_id").join(links.select("customer_id").distinct(), "customer_id", "left_semi")
        .join(b.stocks.select("stock_id", "ticker", "company_id"), "stock_id")
        .join(b.companies.select("company_id", F.col("name").alias("company")), "company_id", "left")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(F.struct("ticker", "company_id", "company"))).alias("stocks"))
    )
    people = (
        links.join(b.investors.select("customer_id", full_name().alias("name"), "risk_profile"), "customer_id")
        .join(held, "customer_id", "left")
        .groupBy("document_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("customer_id", "name", "risk_profile", F.coalesce("stocks", F.array()).alias("stocks")))
            ).alias("customers")
        )
    )
    doc_info = hit_docs.select("document_id", F.struct("source_path", "title", "document_type").alias("document"))
    return (
        hits.join(doc_info, "document_id", "left")
        .join(people, "document_id", "left")
        .select(
            "query_id", "rank", "chunk_id", "score", F.substring("text", 1, 200).alias("preview"), "document",
            F.coalesce("customers", F.array()).alias("customers"),
        )
    )
