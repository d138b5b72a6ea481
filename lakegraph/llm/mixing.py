"""Mix sources to target weights: documents in random order, each source cut at its exact budget."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.operators.relational import global_rank
from lakegraph.session import materialize
from lakegraph.sources.raw import read_raw_table

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_RANGE = 4096
SHARE = 1.5  # words of the mix for each word of the documents
MAX_REPEATS = 2
WEIGHTS = (3, 1, 2)


def n_words(text: str | Column) -> Column:
    """Number of words in a text, 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, words: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`sources` (source, weight, source_size) with `target`, the words that each gives to a mix of `words` words.

    Targets share the words by weight, but none exceeds `max_repeats` times its source: what is over goes to the
    others by weight until none is above. Only sums over all sources reach the driver, once for each round of this.
    """
    cap = F.col("source_size") * max_repeats
    level, full = Fraction(0), None
    while True:
        above = F.lit(False) if full is None else cap <= F.col("weight") * F.lit(float(level))
        given, count, weight = sources.agg(F.sum(F.when(above, cap)), F.count_if(above), F.sum(F.when(~above, F.col("weight")))).first()
        if count == full or not weight:
            break
        full, level = count, Fraction(words - (given or 0)) / Fraction(weight)
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def source_cuts(entries: DataFrame, targets: DataFrame, n_docs: int) -> DataFrame:
    """Where each source's budget ends: (of, source_size, target, rounds, cut_key, cut_words).

    `entries` (source, key, size) has one row per document. Its random keys are dealt into ranges, each range is
    sorted, and running sums within a range plus the sums of the ranges before it place every document in its source.
    The budget takes all documents `rounds` times, then those before `cut_key` once more, and `cut_words` words of the one there.
    """
    bits = max(0, (n_docs // DOCS_PER_RANGE).bit_length())
    same = entries.groupBy("source", "key").agg(F.count("*").alias("copies"), F.sum("size").alias("words"))
    ranged = same.withColumn("range", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("source", "range").agg(F.sum("words").alias("words"))
    starts = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("end", F.sum("words").over(within)).join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    placed = placed.select("source", "key", "copies", "words", (F.col("start") + F.col("end")).alias("end"))
    budget = F.floor("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    plan = targets.select(F.col("source").alias("of"), "source_size", "target", rounds.alias("rounds"), (budget - rounds * F.col("source_size")).alias("rest"))
    found = placed.join(plan, F.col("source").eqNullSafe(F.col("of"))).filter("rest < end AND rest >= end - words")
    cuts = found.select(F.col("of").alias("cut_of"), F.col("key").alias("cut_key"), F.expr("(rest - end + words) div copies").alias("cut_words"))
    return plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "rest")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = SHARE, max_repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """(doc_id, source, text, size, source_size, target, taken) for every row of `docs` (doc_id, text, source).

    The mix has `share` times the words of all documents, dealt to sources by `weights` (source, weight), as
    `source_targets` says; sources that `weights` lacks get nothing. `taken` counts the words that the mix takes of a
    document, repeats included: `mixed_texts` writes them out. Texts are read twice and never shuffled.

    The order is a hash of seed, id and text, so reruns agree. Rows that repeat id and text share one key, and
    a cut among them takes equally many words of each. A null text has no words, a null source is a
    source, and an empty table gives no rows.
    """
    keyed = docs.select("doc_id", "source", "text", n_words("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    entries = materialize(keyed.select("source", "key", "size"), "mix-entries")
    n_docs, words = entries.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    sizes = entries.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("of"), "weight")
    sources = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"))
    targets = source_targets(materialize(sources, "mix-sources"), Fraction(share) * words, max_repeats)
    cuts = materialize(source_cuts(entries, targets, n_docs), "mix-cuts")
    more = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0)
    return keyed.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "text", "size", "source_size", "target", (F.col("rounds") * F.col("size") + more).cast("long").alias("taken")
    )


def mixed_texts(mix: DataFrame) -> DataFrame:
    """(doc_id, source, repeat, text): the texts of a mix, one row for each time that it takes a document.

    A last copy that the budget cuts ends after its last word taken.
    """
    copies = mix.filter("taken > 0").withColumn("repeat", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("repeat") - 1) * F.col("size")
    parts = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(parts, F.lit(1), left.cast("int")), ""))
    return copies.select("doc_id", "source", "repeat", text.alias("text"))


def mix_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All documents mixed with their sources, in order of name, weighing 3, 1, 2 and so on in turn."""
    docs = read_raw_table(spark, base, "documents")
    names = docs.select("source", F.col("source").isNull().alias("unnamed")).distinct()
    ranked = global_rank(names, [], [("unnamed", False), ("source", False)], {"place": "row_number"})
    turn = F.array(*[F.lit(w) for w in WEIGHTS])
    weights = ranked.select("source", F.get(turn, (F.col("place") - 1) % len(WEIGHTS)).alias("weight"))
    return mix_documents(docs, weights).select("doc_id", "size", "source_size", "target", "taken")
