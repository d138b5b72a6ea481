"""Stored search indexes over the chunks of research pages, and hybrid search that reads them.

Both indexes hold one entry for each chunk, with a hash of its text: the vector index its vector, the text index its
terms. A refresh compares hashes, so only new and changed chunks are embedded or split into terms again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.functions.text import document_type, terms
from lakegraph.operators.bm25 import score_terms, top_hits
from lakegraph.operators.documents import current_files, describes_links, html_title, profile_name
from lakegraph.operators.relational import global_rank, sorted_list, top_k_per_group, union_all
from lakegraph.operators.stored import StoredTable
from lakegraph.operators.vectors import exact_top_k, usable_vectors
from lakegraph.plans.document_graph import EmbeddingModel, document_chunks, embedding_udf, hashing_model
from lakegraph.session import materialize, scratch_path
from lakegraph.sources.book import Book

VECTORS, TEXTS = "chunk_embedding_index", "chunk_text_index"
RANKERS = ("naive", "linear")


def letter_counts(texts: Sequence[str]) -> np.ndarray:
    """A stand-in text model: how often each letter from a to z occurs, case ignored."""
    return np.array([[text.lower().count(c) for c in ascii_lowercase] for text in texts], float).reshape(-1, 26)


def page_chunks(pages: DataFrame) -> DataFrame:
    """(chunk_id, document_type, text, text_hash) of the current research pages."""
    chunks = document_chunks(pages)[1].select("chunk_id", "document_type", "text", F.md5("text").alias("text_hash"))
    return materialize(chunks, "chunks")


class SearchIndexes:
    """The two indexes stored under `root`, with the text model that makes the vectors."""

    def __init__(self, spark: SparkSession, root: str, model: EmbeddingModel = letter_counts, dimensions: int = 26):
        self.tables = {n: StoredTable(spark, f"{root}/{n}", ("chunk_id",), "chunk_id") for n in (VECTORS, TEXTS)}
        self.embed = embedding_udf(model, dimensions)

    def entries(self, name: str, chunks: DataFrame) -> DataFrame:
        data = self.embed("text").alias("embedding") if name == VECTORS else terms("text").alias("terms")
        return chunks.select("chunk_id", "document_type", "text_hash", data)

    def build(self, chunks: DataFrame) -> None:
        """Index `chunks` anew."""
        for name, table in self.tables.items():
            table.replace(self.entries(name, chunks))

    def status(self, chunks: DataFrame) -> dict[str, DataFrame]:
        """Per index, the chunk_ids whose entries don't fit `chunks`, with `problem`: missing, changed or removed."""
        now = chunks.select("chunk_id", "text_hash")
        found = {}
        for name, table in self.tables.items():
            both = now.join(table.read().select("chunk_id", F.col("text_hash").alias("old_hash")), "chunk_id", "full_outer")
            problem = F.when(F.col("old_hash").isNull(), "missing").when(F.col("text_hash").isNull(), "removed").when(F.col("text_hash") != F.col("old_hash"), "changed")
            found[name] = both.select("chunk_id", problem.alias("problem")).dropna()
        return found

    def refresh(self, chunks: DataFrame) -> dict[str, dict[str, int]]:
        """Bring both indexes in step with `chunks`; returns how many entries were missing, changed and removed."""
        report = {}
        for name, stale in self.status(chunks).items():
            table, stale = self.tables[name], materialize(stale, "stale-entries")
            counts = {r["problem"]: r["count"] for r in stale.groupBy("problem").count().collect()}
            report[name] = {p: counts.get(p, 0) for p in ("missing", "changed", "removed")}
            if report[name]["missing"] + report[name]["changed"]:
                table.merge(self.entries(name, chunks.join(stale.filter("problem != 'removed'"), "chunk_id", "left_semi")))
            if report[name]["removed"]:
                table.delete(stale.filter("problem = 'removed'"), "chunk_id")
        return report

    def search(self, queries: DataFrame, combine: Callable, k: int, kind: str | None) -> DataFrame:
        """The k best chunks for each query text, with rank and score, from both indexes; ties go by chunk_id.

        Each index gives its k best, with scores divided by the best; `combine` joins the two scores of a chunk, 0 where
        a list lacks it. With `kind`, only chunks of documents of that type are candidates, before any ranking.
        """
        vectors, texts = (t.read().filter(F.lit(True) if kind is None else F.col("document_type") == kind) for t in self.tables.values())
        numbered = global_rank(vectors.select("chunk_id", "embedding"), [], [("chunk_id", False)], {"number": "row_number"})
        numbered = materialize(numbered, "numbered-vectors")
        asked = materialize(queries.select("query", F.xxhash64("query").alias("query_id"), self.embed("query").alias("embedding")), "asked")
        near = exact_top_k(usable_vectors(asked, "query_id", "embedding"), usable_vectors(numbered, "number", "embedding"), k, skip_self=False)
        near = near.join(asked, "query_id").join(numbered.select(F.col("number").cast("long").alias("vec_id"), "chunk_id"), "vec_id").select("query", "chunk_id", "score")
        scored = score_terms(asked.select("query_id", F.col("query").alias("text")), texts.select(F.col("chunk_id").alias("doc_id"), "terms"))
        worded = top_hits(scored, k).join(asked, "query_id").select("query", F.col("doc_id").alias("chunk_id"), "score")
        best = F.max("score").over(Window.partitionBy("query"))
        lists = [x.select("query", "chunk_id", (F.col("score") / best).alias(side)) for x, side in ((near, "v"), (worded, "t"))]
        both = lists[0].join(lists[1], ["query", "chunk_id"], "full_outer")
        fused = both.select("query", "chunk_id", combine(F.coalesce("v", F.lit(0.0)), F.coalesce("t", F.lit(0.0))).alias("score"))
        return top_k_per_group(fused, ["query"], [F.desc("score"), "chunk_id"], k)


def refresh_search_indexes(spark: SparkSession, base: str, built_at: str = "2025-07-01 00:00:00", target: str | None = None) -> DataFrame:
    """Index the pages that had arrived before `built_at`, then bring the indexes up to date, and report both steps."""
    pages = Book(spark, base).profile_pages
    indexes = SearchIndexes(spark, target or scratch_path(spark, "search-indexes"))
    indexes.build(page_chunks(pages.filter(F.col("arrived_at") < F.lit(built_at).cast("timestamp"))))
    built = {name: table.read().count() for name, table in indexes.tables.items()}
    report = indexes.refresh(page_chunks(pages))
    rows = [(n, built[n], *report[n].values(), t.read().count()) for n, t in indexes.tables.items()]
    return spark.createDataFrame(rows, "index_name string, built long, missing long, changed long, removed long, entries long")


def expand_hits(b: Book, hits: DataFrame, chunk_ids: DataFrame) -> DataFrame:
    """Search hits with their neighbouring chunks, document, and the investors, stocks and companies that it leads to."""
    at = F.substring_index("chunk_id", ":", -1).cast("int")
    hits = materialize(hits.withColumns({"document_id": F.substring_index("chunk_id", ":", 1), "at": at}), "hits")
    for name, step in (("previous_id", -1), ("next_id", 1)):
        beside = F.concat_ws(":", "document_id", (F.col("at") + step).cast("string"))
        hits = hits.withColumn("beside", beside).join(chunk_ids.select(F.col("chunk_id").alias("beside"), F.col("chunk_id").alias(name)), "beside", "left").drop("beside")
    pages = current_files(b.profile_pages).withColumn("document_id", F.md5("source_path"))
    found = materialize(pages.join(hits.select("document_id").distinct(), "document_id", "left_semi").select("document_id", "source_path", "filename", "content"), "hit-pages")
    profiles = found.filter(document_type("filename") == "customer_profile").select("source_path", profile_name(html_title("content")).alias("extracted_name"))
    links = materialize(describes_links(profiles, b.investors), "described")
    people = links.select("customer_id").distinct()
    accounts = b.accounts.join(people, "customer_id", "left_semi").select("account_id", "customer_id")
    held = b.holdings.join(accounts, "account_id").select("customer_id", "stock_id").distinct().join(b.stocks.select("stock_id", "company_id"), "stock_id")
    held = held.join(b.companies.select("company_id", F.lit(True).alias("known")), "company_id", "left")
    held = held.select("customer_id", "stock_id", F.when(F.col("known"), F.col("company_id")).alias("company_id"))
    reached = links.join(held, "customer_id", "left").groupBy("source_path").agg(
        sorted_list("customer_id", True).alias("customer_ids"), sorted_list("stock_id", True).alias("stock_ids"), sorted_list("company_id", True).alias("company_ids")
    )
    none = F.array().cast("array<string>")
    return hits.join(found.select("document_id", "source_path"), "document_id").join(reached, "source_path", "left").select(
        "query", "rank", "chunk_id", "score", "source_path", "previous_id", "next_id",
        *[F.coalesce(c, none).alias(c) for c in ("customer_ids", "stock_ids", "company_ids")],
    )


def hybrid_graph_search(
    spark: SparkSession, base: str, ranker: str = "naive", alpha: float = 0.7, k: int = 5, document_type: str | None = None, indexes: SearchIndexes | None = None
) -> DataFrame:
    """Search page chunks for every theme phrase by vector and by words, and expand each hit through the graph.

    The naive ranker takes the larger of a chunk's two scores, the linear one alpha times the vector score plus
    1 - alpha times the text score. Stored `indexes` are searched as they are; without them, new ones are built.
    """
    if ranker not in RANKERS or not 0 <= alpha <= 1:
        raise ValueError(f"ranker must be one of {RANKERS} and alpha lie in [0, 1]")
    b = Book(spark, base)
    if indexes is None:
        indexes = SearchIndexes(spark, scratch_path(spark, "search-indexes"))
        indexes.build(page_chunks(b.profile_pages))
    combine = F.greatest if ranker == "naive" else lambda v, t: F.lit(alpha) * v + F.lit(1 - alpha) * t
    hits = indexes.search(b.theme_phrases.select(F.col("phrase").alias("query")).distinct(), combine, k, document_type)
    return expand_hits(b, hits, indexes.tables[VECTORS].read())


def related_entities(spark: SparkSession, base: str, **search) -> DataFrame:
    """The distinct investors, stocks and companies that each query's hits lead to; takes hybrid_graph_search's options."""
    hits = materialize(hybrid_graph_search(spark, base, **search), "expanded-hits")
    labels = {"Customer": "customer_ids", "Stock": "stock_ids", "Company": "company_ids"}
    reached = union_all([hits.select("query", "rank", F.lit(label).alias("label"), F.explode(ids).alias("entity_id")) for label, ids in labels.items()])
    return reached.filter("entity_id != ''").groupBy("query", "label", "entity_id").agg(F.min("rank").alias("first_rank"), F.count("*").alias("hits"))


def profile_research_matches(
    spark: SparkSession, base: str, k: int = 5, document_type: str = "investment_guide", model: EmbeddingModel | None = None, dimensions: int = 384
) -> DataFrame:
    """The k chunks closest to the opening of each customer profile among research documents of one type.

    Only chunks of that type are embedded and compared, so k of them return whenever there are k.
    """
    docs, chunks = document_chunks(Book(spark, base).profile_pages)
    wanted = (F.col("document_type") == document_type).alias("candidate")
    asks = ((F.col("document_type") == "customer_profile") & (F.col("index") == 0)).alias("asks")
    used = materialize(chunks.select("chunk_id", "document_id", "text", wanted, asks).filter("candidate OR asks"), "chunks")
    numbered = global_rank(used.select("chunk_id"), [], [("chunk_id", False)], {"number": "row_number"})
    vectors = materialize(used.join(numbered, "chunk_id").withColumn("embedding", embedding_udf(model or hashing_model(dimensions), dimensions)("text")), "vectors")
    near = exact_top_k(*[usable_vectors(vectors.filter(side), "number", "embedding") for side in ("asks", "candidate")], k, digits=6)
    asked = vectors.select(F.col("number").cast("long").alias("query_id"), "document_id")
    found = vectors.select(F.col("number").cast("long").alias("vec_id"), "chunk_id")
    paths = docs.select("document_id", F.col("source_path").alias("profile_path"))
    return near.join(asked, "query_id").join(found, "vec_id").join(paths, "document_id").select("profile_path", "rank", "chunk_id", "score")
