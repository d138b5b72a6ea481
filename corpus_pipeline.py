"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base), where docs has the columns of the documents table and base is
the folder with the other tables. All but the last return the documents that they keep, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.decontamination import find_benchmark_items
from lakegraph.llm.packing import pack_documents, word_tokenizer
from lakegraph.llm.quality import THRESHOLD, quality_score, train_quality_model
from lakegraph.llm.repeated_strings import remove_repeated_strings
from lakegraph.llm.simhash import near_duplicates
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

KNOWN_WORDS = 150_000  # that packing remembers; few, as executors still hold what the stages before it used


def keep_good_prose(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = train_quality_model(docs, read_raw_table(spark, base, "labels"))
    return docs.filter(quality_score("text", model) >= THRESHOLD)


def with_row_key(docs: DataFrame) -> DataFrame:
    """`docs` with a hash of id and text, which tells rows apart whose id is null or shared."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; repeated rows are kept once."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return keyed.join(materialize(kept.select("_row"), "kept-documents"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut repeated strings of 200 bytes out of the texts; documents with nothing left go."""
    cut = remove_repeated_strings(docs).withColumn("text", readable(F.col("kept")))
    return cut.filter("trim(text) != ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def readable(data):
    """UTF-8 text of bytes that may have lost parts of characters."""
    return F.replace(F.make_valid_utf8(data.cast("string")), F.lit("\uFFFD"), F.lit(""))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in which a benchmark question stands, as written or with other values."""
    keyed = with_row_key(docs)
    leaks = find_benchmark_items(keyed.select(F.col("_row").alias("doc_id"), "text"), read_raw_table(spark, base, "benchmark"))
    leaks = materialize(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return keyed.join(leaks, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs, word_tokenizer(), max_words=KNOWN_WORDS)


STAGES = [
    ("quality", keep_good_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result for the next."""
    docs = read_raw_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
