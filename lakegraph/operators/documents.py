"""Document operators: current file versions, HTML extraction, chunking, page links.

Pages are partitioned by Spark; HTML parsing runs in Arrow UDFs that hold only a few pages
of a batch as Python text at a time. Everything else (version selection, classification,
chunk generation, name matching) is built-in DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from lakegraph.functions import html as html_fn
from lakegraph.functions.casts import full_name
from lakegraph.functions.text import document_type

PROFILE_PREFIXES = ("Customer Profile - ", "Customer Profile: ")
RISK_PROFILES = ("Conservative", "Moderate", "Aggressive")
PARSED_PAGES = 64  # pages whose results are held as Python objects


def _parsed(content: pa.Array, parse: Callable, kind: pa.DataType) -> pa.Array:
    """parse(page) of every page, packed into Arrow data after every few pages."""
    starts = range(0, max(1, len(content)), PARSED_PAGES)
    return pa.concat_arrays([pa.array([parse(page.as_py()) for page in content.slice(at, PARSED_PAGES)], kind) for at in starts])


@arrow_udf(StringType())
def html_title(content: pa.Array) -> pa.Array:
    """Title of each page (see lakegraph.functions.html.page_title)."""
    return _parsed(content, html_fn.page_title, pa.string())


@arrow_udf(StringType())
def html_text(content: pa.Array) -> pa.Array:
    """Visible block text of each page, blocks separated by a blank line."""
    return _parsed(content, html_fn.page_text, pa.string())


@arrow_udf(ArrayType(StringType()))
def html_blocks(content: pa.Array) -> pa.Array:
    """Each page's block texts (headings, paragraphs, list items) in document order."""
    return _parsed(content, html_fn.block_texts, pa.list_(pa.string()))


def current_files(pages: DataFrame, path_col: str = "source_path") -> DataFrame:
    """The current delivery of each path: latest arrived_at, ties to the larger file_id.

    A row_number filter lets Spark apply the per-path limit before the shuffle.
    """
    w = Window.partitionBy(path_col).orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def with_document_fields(pages: DataFrame, text: bool = False) -> DataFrame:
    """Add document_type and title (and page text when asked) to landed pages."""
    out = pages.withColumn("document_type", document_type("filename")).withColumn("title", html_title("content"))
    if text:
        out = out.withColumn("text", html_text("content"))
    return out


def profile_name(title) -> Column:
    """A profile title with every 'Customer Profile - ' and 'Customer Profile: ' removed."""
    c = F.col(title) if isinstance(title, str) else title
    for prefix in PROFILE_PREFIXES:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


def current_profiles(pages: DataFrame) -> DataFrame:
    """Current customer-profile files with their title and the name taken from it."""
    cur = current_files(pages.filter(F.lower("filename").contains("customer_profile")))
    return cur.select("source_path", "file_id", "filename", "content", "arrived_at").withColumn(
        "title", html_title("content")
    ).withColumn("extracted_name", profile_name("title"))


def describes_links(profiles: DataFrame, investors: DataFrame) -> DataFrame:
    """(source_path, customer_id) for every investor whose full name equals the profile name.

    Names compare exactly as stored; namesakes are all linked. The join is an equi-join on
    the name, so Spark sorts both sides by it.
    """
    return (
        profiles.select("source_path", "extracted_name")
        .join(named_investors(investors), F.col("extracted_name") == F.col("person"), "inner")
        .select("source_path", "customer_id")
        .distinct()
    )


def named_investors(investors: DataFrame) -> DataFrame:
    """(person, customer_id) for every investor with a full name.

    A profile describes all namesakes alike, so what profiles state is gathered by name and meets the investors last.
    Two narrow columns look small in the size of their files but not in memory, so joins are told not to broadcast them.
    """
    return investors.select(full_name().alias("person"), "customer_id").filter(F.col("person").isNotNull()).hint("merge")


def chunk_bounds(size: int, overlap: int) -> None:
    if size <= 0 or overlap < 0 or overlap >= size:
        raise ValueError(f"chunk size must be > 0 and 0 <= overlap < size (got {size}, {overlap})")


def chunk_text(docs: DataFrame, id_col: str, text_col: str, size: int = 4000, overlap: int = 200) -> DataFrame:
    """Fixed-size overlapping character chunks, one row per chunk.

    Chunk i starts at i * (size - overlap) and holds up to size code points; the chunks stop
    with the first one that reaches the end. Null or empty text gives no chunk. Each row is
    expanded in place, so no shuffle is needed.
    """
    chunk_bounds(size, overlap)
    step = size - overlap
    n = F.char_length(F.col(text_col))
    last = F.greatest(F.lit(0), F.ceil((n - F.lit(size)) / F.lit(step)).cast("int"))
    base = docs.filter(F.col(text_col).isNotNull() & (n > 0)).withColumn("_last", last)
    exploded = base.select("*", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("index"))

    def cid(i: Column) -> Column:
        return F.concat(F.col(id_col).cast("string"), F.lit(":"), i.cast("string"))

    return exploded.select(
        cid(F.col("index")).alias("chunk_id"),
        F.col(id_col),
        F.col("index").cast("int").alias("index"),
        (F.col("index") * step).cast("int").alias("start"),
        F.substring(F.col(text_col), F.col("index") * step + 1, F.lit(size)).alias("text"),
        F.when(F.col("index") < F.col("_last"), cid(F.col("index") + 1)).alias("next_chunk_id"),
    )
