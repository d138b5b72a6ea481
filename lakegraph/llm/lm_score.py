"""Language-model scores of documents: byte-context prediction beside a word-frequency base."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.byte_model import ByteModel, CodeScores, count_codes
from lakegraph.llm.samples import in_part, slices
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

END_TOKEN = b" "  # no word holds a blank
CHUNK_BYTES = 4 << 20
CODES_PER_PART = 250_000


def text_words(text: str | None) -> list[bytes]:
    """Runs of non-blank bytes with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def count_corpus(docs: DataFrame) -> DataFrame:
    """(kind, token, code, n): word counts (kind "word") and byte-context counts (kind "code") of all texts.

    Counts are summed within each batch before the shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, texts = Counter(), []
            for text in batch["text"]:
                tokens = text_words(text)
                words.update(tokens)
                texts.append(b" ".join(tokens))
            words[END_TOKEN] += len(texts)
            yield pd.DataFrame({"kind": "word", "token": list(words), "code": 0, "n": list(words.values())})
            for chunk in _chunks(texts):
                codes, n = count_codes(chunk)
                yield pd.DataFrame({"kind": "code", "token": b"", "code": codes, "n": n})

    found = docs.select("text").mapInPandas(count, "kind string, token binary, code long, n long")
    return found.groupBy("kind", "token", "code").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """The rows of `counts` with the largest n, at most `max_rows`; rows about equally frequent stay or go together.

    A histogram of n, of a few thousand classes at most, gives the limit, so nothing is sorted.
    """
    level = F.round(F.log2("n"), 2)
    kept, limit = 0, math.inf
    for value, size in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += size
        if kept > max_rows:
            break
        limit = value
    return counts.filter(level >= limit)


def score_codes(wanted: DataFrame, codes: DataFrame) -> DataFrame:
    """(code, log10p) for each code in `wanted`, under prediction by partial matching with all counts in `codes` (code, n).

    Both tables are dealt out by the last two bytes of context, so each part holds all longer contexts that its
    codes can fall back to; the counts of single bytes and pairs, 65,536 at most, go to every task.
    """
    pairs = codes.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    shared = codes.sparkSession.sparkContext.broadcast((pairs["code"].to_numpy(), pairs["n"].to_numpy()))
    part = F.pmod(F.xxhash64(F.shiftright("code", 8).bitwiseAND(0xFFFF)), F.lit(codes.count() // CODES_PER_PART + 8)).alias("part")

    def score(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame({"code": [], "log10p": []})
        model = ByteModel(known["code"].to_numpy(np.int64), known["n"].to_numpy(np.int64), pairs=shared.value)
        return pd.DataFrame({"code": asked["code"], "log10p": model.log10(asked["code"].to_numpy(np.int64))})

    return codes.select(part, "code", "n").groupBy("part").cogroup(wanted.select("code").distinct().select(part, "code").groupBy("part")).applyInPandas(score, "code long, log10p double")


def score_documents(docs: DataFrame, training: DataFrame, max_nodes: int = 2_000_000, max_words: int = 200_000) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by models learned from `training` (text).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, both log10
    probabilities of the same normal form: words with A-Z lower-cased, one blank between
    them, and an end mark.

    * base_score adds up log10((c + 0.1) / (N + 0.1 (V + 1))) over words and the end.
    * score is the code length under prediction by partial matching with four bytes of
      context, learned from every training text.

    Word and context counts grow with the corpus, so only the `max_words` and `max_nodes` most frequent go to
    every task; the other words and contexts of each document meet their exact scores in joins. Null texts
    count as empty and score their end mark; an empty training table gives uniform bytes;
    repeated rows are scored alike.
    """
    spark = docs.sparkSession
    counts = materialize(count_corpus(training), "corpus-counts")
    words = counts.filter("kind = 'word'").select("token", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = total + 0.1 * (distinct + 1)
    common = most_frequent(words, max_words).toArrow()
    codes = counts.filter("kind = 'code'").select("code", "n")
    context = F.shiftright("code", 8).alias("context")
    totals = codes.groupBy(context).agg((F.sum("n") + F.count("*")).alias("total"))
    frequent = most_frequent(codes, max_nodes).select("code", "n", context).join(totals, "context")
    nodes = frequent.select("code", (F.log10("n") - F.log10("total")).alias("log10p")).toArrow().sort_by("code")
    logs = {w: math.log10((c + 0.1) / floor) for w, c in zip(common["token"].to_pylist(), common["n"].to_pylist())}
    shared = spark.sparkContext.broadcast((logs, CodeScores(nodes["code"].to_numpy(), nodes["log10p"].to_numpy())))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs, model = shared.value
        for batch in slices(batches):
            rows, texts = [], []
            for text in batch["text"]:
                tokens = text_words(text)
                texts.append(b" ".join(tokens))
                tokens.append(END_TOKEN)
                found = list(map(logs.get, tokens))
                rare = {}
                if None in found:
                    rare = Counter(t for t, x in zip(tokens, found) if x is None)
                    found = [x for x in found if x is not None]
                rows.append((len(tokens), len(found), sum(found), list(rare), list(rare.values())))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_common", "common_score", "rare", "rare_n"])
            out.insert(0, "doc_id", batch["doc_id"])
            parts = [model.score(chunk) for chunk in _chunks(texts)]
            for k, name in enumerate(("score", "codes", "codes_n")):
                out[name] = [x for part in parts for x in part[k]]
            yield out

    schema = "doc_id long, n_tokens long, n_common long, common_score double, rare array<binary>, rare_n array<long>, score double, codes array<long>, codes_n array<long>"
    scored = docs.select("doc_id", "text").mapInPandas(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("x")).select("row", F.col("x.rare").alias("token"), F.col("x.rare_n").alias("times"))
    seen = rare.join(words, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / floor)).alias("rare_score"),
    )
    others = scored.select("row", F.explode(F.arrays_zip("codes", "codes_n")).alias("x")).select("row", F.col("x.codes").alias("code"), F.col("x.codes_n").alias("times"))
    coded = others.join(score_codes(others, codes), "code").groupBy("row").agg(F.sum(F.col("times") * F.col("log10p")).alias("other_score"))
    return scored.join(seen, "row", "left").join(coded, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("other_score", F.lit(0.0))).alias("score"),
    )


def score_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents by models that learn from nine tenths of them."""
    docs = read_raw_table(spark, base, "documents").select("doc_id", "text")
    scored = score_documents(docs, docs.filter(~in_part(0, 10)))
    return scored.select("doc_id", in_part(0, 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
