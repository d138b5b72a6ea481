"""Compare the vocabulary of sources: how far their smoothed term shares lie apart, and which terms stand out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.llm.term_counts import count_terms
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

MIN_DOCS = 30
TOP_TERMS = 50
BILLION = 1_000_000_000
ADDED = 5  # occurrences added to every kept term
CELLS = 1 << 21  # shares compared in one task at once


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term with `n` of `total` occurrences among `kept` terms, in billionths from 1, without rounding errors."""
    wide = "decimal(38,0)"
    parts = (n + ADDED).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return F.when(kept > 0, F.call_function("div", parts.cast(wide), (total + ADDED * kept).cast(wide)) + 1).cast("long")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of `docs` (text, lang, source) differs within its language.

    A language keeps the terms that at least `min_docs` of its documents hold. Part `pair` lists every other source
    of the language with the sum of all differences between the two sources' term shares; part `term` the `top_terms` terms
    whose share in the source exceeds that in the language most. Ranks count down from the largest value, ties by name.

    Null text, language and source count as empty strings; sources without terms are compared too; repeated rows
    are separate documents; an empty table gives no rows.
    """
    counts = materialize(count_terms(docs), "term-counts")
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = materialize(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).drop("docs"),
        "kept-terms",
    )
    cells = materialize(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sources = named.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "kept", "lang_total")]
    )
    sources = materialize(sources.withColumn("parts", F.ceil(F.col("kept") * F.count("*").over(Window.partitionBy("lang")) / CELLS) + 1), "sources")
    shares = cells.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept")))

    above = shares.withColumn("value", F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))).filter("value > 0")
    terms = ranked(above.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"))

    part = F.pmod(F.xxhash64("term"), F.col("parts")).alias("part")
    blocks = shares.select("lang", part, "source", "term", "p").groupBy("lang", "part")
    absent = sources.withColumn("part", F.explode(F.sequence(zero, F.col("parts") - 1)))
    absent = absent.select("lang", "part", "source", share(zero, F.col("total"), F.col("kept")).alias("p")).groupBy("lang", "part")
    pairs = blocks.cogroup(absent).applyInPandas(compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")).unionAll(terms.filter(F.col("rank") <= top_terms))


def ranked(rows: DataFrame) -> DataFrame:
    """`rows` with the rank of each item in its source, largest value first."""
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def compare_sources(present: pd.DataFrame, absent: pd.DataFrame) -> pd.DataFrame:
    """Sum of differences between the shares of each two sources over some terms of one language.

    `present` has the shares of terms that a source holds, `absent` each source's share of a term that it lacks.
    """
    sources = absent["source"].to_numpy()
    term, names = pd.factorize(present["term"])
    shares = np.tile(absent["p"].fillna(0).to_numpy(np.int64), (len(names), 1))
    shares[term, pd.Index(sources).get_indexer(present["source"])] = present["p"]
    sums = [np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(sources))]
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": absent["lang"].iloc[0] if len(absent) else "", "source": sources[one], "item": sources[other], "value": np.array(sums)[one, other] if len(one) else []})


def compare_corpus_sources(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of all documents differ in vocabulary."""
    return source_divergence(read_raw_table(spark, base, "documents"))
