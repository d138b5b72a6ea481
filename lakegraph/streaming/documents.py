"""Track the current version of each research page as files land, reprocessing changes only.

Pages are read as a stream. A streaming aggregation per source_path keeps, in the state
store, the current delivery (latest arrived_at, ties to the larger file_id), the number of
deliveries and the set of distinct content fingerprints. Each micro-batch then:

* appends the changed paths to the documents table (a change log, see state.py);
* chunks only pages whose current fingerprint has no chunks yet, so a byte-identical
  re-delivery does no work; their chunks replace those of the version before in a stored
  table, together with the links to their document and to the next chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.text import document_type
from lakegraph.operators.documents import chunk_text, html_text
from lakegraph.operators.stored import StoredTable
from lakegraph.session import materialize, scratch_path
from lakegraph.streaming.state import read_latest, table_exists, write_batch

DOC_COLUMNS = ["source_path", "file_id", "filename", "document_type", "char_count", "deliveries", "versions"]


def _page_versions(pages: DataFrame) -> DataFrame:
    cur = F.max(
        F.struct(
            F.col("arrived_at"), F.col("file_id"), F.col("filename"),
            F.char_length("content").alias("char_count"), F.sha2("content", 256).alias("fingerprint"),
        )
    )
    return pages.groupBy("source_path").agg(
        cur.alias("c"),
        F.count(F.lit(1)).alias("deliveries"),
        F.collect_set(F.sha2("content", 256)).alias("_prints"),
    ).select(
        "source_path",
        "c.arrived_at",
        "c.file_id",
        "c.filename",
        document_type(F.col("c.filename")).alias("document_type"),
        F.col("c.char_count").cast("int").alias("char_count"),
        "c.fingerprint",
        "deliveries",
        F.size("_prints").cast("bigint").alias("versions"),
    )


def start_page_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    chunk_size: int = 4000,
    chunk_overlap: int = 200,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from `source` (Parquet pages) into `target`/documents and `target`/chunks."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source)
    stored = stored_chunks(spark, target)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/documents", batch_id)
        changed = batch.select("source_path", "file_id", "fingerprint")
        if stored.exists():
            changed = changed.join(stored.read().select("source_path", "fingerprint").distinct(), ["source_path", "fingerprint"], "left_anti")
        changed = materialize(changed, "changed-pages")
        if changed.isEmpty():
            return
        texts = spark.read.parquet(source).select("file_id", "content").join(changed, "file_id").select(
            "source_path", "fingerprint", F.col("file_id").alias("doc_key"), html_text("content").alias("text")
        )
        texts = materialize(texts, "page-texts")
        chunks = chunk_text(texts, "doc_key", "text", chunk_size, chunk_overlap)
        keyed = texts.select("doc_key", "source_path", "fingerprint").join(chunks, "doc_key")
        if stored.exists():
            # After a failure between these two steps, the replayed batch finds no chunks of these pages and makes them again.
            stored.delete(changed, "source_path")
            stored.merge(keyed)
        else:
            stored.replace(keyed)

    writer = _page_versions(pages).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(refresh).trigger(availableNow=True).start()


def current_documents(spark: SparkSession, target: str) -> DataFrame:
    docs = f"{target}/documents"
    if not table_exists(spark, docs):
        return spark.createDataFrame(
            [],
            "source_path string, file_id bigint, filename string, document_type string, "
            "char_count int, deliveries bigint, versions bigint",
        )
    return read_latest(spark, docs, "source_path", ["arrived_at", "file_id", "deliveries"])


def stored_chunks(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/chunks", ("source_path", "index"), "source_path")


def current_chunks(spark: SparkSession, target: str) -> DataFrame:
    """Chunks of each page's current version."""
    return stored_chunks(spark, target).read()


def current_links(spark: SparkSession, target: str) -> DataFrame:
    """(source, type, target): each current chunk's FROM_DOCUMENT link to its page and NEXT_CHUNK link to the chunk after it."""
    chunks = current_chunks(spark, target)
    pages = chunks.select(F.col("chunk_id").alias("source"), F.lit("FROM_DOCUMENT").alias("type"), F.col("source_path").alias("target"))
    following = chunks.filter("next_chunk_id is not null")
    return pages.unionAll(following.select("chunk_id", F.lit("NEXT_CHUNK"), "next_chunk_id"))


def refresh_research_documents_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream every landed page and return the current-version table per source_path."""
    source = f"{base.rstrip('/')}/profile_pages*.parquet"
    work = scratch_path(spark, "research-pages")
    start_page_refresh(spark, source, work, f"{work}/checkpoint").awaitTermination()
    return current_documents(spark, work).select(*DOC_COLUMNS)
