"""Gap analysis: what customer profiles say about investors against what the tables hold.

Profiles are linked to investors by the name in their title (DESCRIBES). Interest and risk
wording is counted in each profile's lower-cased content, a phrase counting where no
letter or digit touches it on either side. Themes map to company industries through
theme_industries, so an interest is met by a holding in one of the theme's industries.

The phrase tables are small, fixed vocabularies. They are read once on the driver and
turned into one literal-pattern regex per phrase, so counting is a per-row projection in
the JVM: no join between pages and phrases, and no broadcast that grows with the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.functions.casts import full_name, money
from lakegraph.operators.documents import current_profiles, named_investors
from lakegraph.operators.relational import global_rank, top_k_per_group
from lakegraph.session import materialize
from lakegraph.sources.book import Book

# A vocabulary larger than this is not a phrase list; refuse rather than build huge plans.
MAX_PHRASES = 5000

# Risk profiles from most to least cautious; ties in stated wording go to the first.
CAUTION_ORDER = ("Conservative", "Moderate", "Aggressive")


def vocabulary(df: DataFrame, key: str, label: str) -> list[tuple[str, str]]:
    rows = df.select(key, label).limit(MAX_PHRASES + 1).collect()
    if len(rows) > MAX_PHRASES:
        raise ValueError(f"phrase table has more than {MAX_PHRASES} rows")
    return sorted((r[key], r[label]) for r in rows if r[key])


def phrase_pattern(phrase: str) -> str:
    """A phrase as a literal, not touching a letter or digit on either side."""
    return r"(?<![\p{L}\p{N}])" + re.escape(phrase).replace("\\ ", " ") + r"(?![\p{L}\p{N}])"


def phrase_counts(text: Column, vocabulary: list[tuple[str, str]]) -> Column:
    """array<struct<phrase, label, n>> of every phrase occurring in text (n > 0)."""
    items = F.array(
        *[
            F.struct(
                F.lit(p).alias("phrase"),
                F.lit(lbl).alias("label"),
                F.size(F.regexp_extract_all(text, F.lit(phrase_pattern(p)), 0)).cast("bigint").alias("n"),
            )
            for p, lbl in vocabulary
        ]
    )
    return F.filter(items, lambda s: s["n"] > 0)


def _mentions(b: Book, vocab_df: DataFrame, key: str, label: str) -> DataFrame:
    """(person, source_path, label, n): phrase occurrences per current profile and label."""
    vocab = vocabulary(vocab_df, key, label)
    profiles = current_profiles(b.profile_pages).filter("source_path is not null")
    found = profiles.select(F.col("extracted_name").alias("person"), "source_path", F.explode(phrase_counts(F.lower("content"), vocab)).alias("m"))
    return found.groupBy("person", "source_path", F.col("m.label").alias("label")).agg(F.sum("m.n").alias("n"))


def stated_interests(b: Book) -> DataFrame:
    """(person, theme, mentions, confidence, sources) for themes that the profiles of one name mention."""
    return (
        _mentions(b, b.theme_phrases, "phrase", "theme")
        .groupBy("person", F.col("label").alias("theme"))
        .agg(F.sum("n").alias("mentions"), F.sort_array(F.collect_set("source_path")).alias("sources"))
        .filter(F.col("mentions") >= 1)
        .withColumn(
            "confidence",
            F.when(F.col("mentions") >= 3, "high").when(F.col("mentions") == 2, "medium").otherwise("low"),
        )
        .select("person", "theme", F.col("mentions").cast("bigint").alias("mentions"), "confidence", "sources")
    )


def interests(b: Book) -> DataFrame:
    """(customer_id, theme, mentions, confidence, sources) for themes mentioned at least once."""
    return stated_interests(b).join(named_investors(b.investors), "person").select("customer_id", "theme", "mentions", "confidence", "sources")


def extract_interests(spark: SparkSession, base: str) -> DataFrame:
    """Investment themes each profiled investor expresses, with mention count and confidence."""
    return interests(Book(spark, base))


def theme_positions(b: Book) -> DataFrame:
    """(customer_id, theme, current_value) for holdings in an industry the theme maps to."""
    pos = b.positions().select("customer_id", "stock_id", "current_value")
    pos = pos.join(b.investors.select("customer_id"), "customer_id", "left_semi")
    stocks = b.stock_companies().select("stock_id", "industry")
    themes = b.theme_industries.select("theme", "industry")
    return pos.join(stocks, "stock_id").join(themes, "industry").select("customer_id", "theme", "current_value")


def _balances(b: Book) -> DataFrame:
    """(customer_id, total_balance): sum of account balances, nulls skipped."""
    return b.accounts.groupBy("customer_id").agg(F.sum("balance").alias("total_balance"))


def _portfolios(b: Book) -> DataFrame:
    pos = b.positions().select("customer_id", "current_value")
    return pos.groupBy("customer_id").agg(F.sum("current_value").alias("portfolio"))


def unmet_interests(b: Book) -> DataFrame:
    """(customer_id, theme) interests with no holding in any of the theme's industries."""
    met = theme_positions(b).select("customer_id", "theme").distinct()
    return interests(b).select("customer_id", "theme").join(met, ["customer_id", "theme"], "left_anti")


def interest_holding_gaps(spark: SparkSession, base: str, min_balance: float = 0) -> DataFrame:
    """Unmet interests with the investor's total account balance, ranked by balance."""
    b = Book(spark, base)
    gaps = unmet_interests(b).join(_balances(b), "customer_id", "left").withColumn(
        "total_balance", money(F.coalesce("total_balance", F.lit(0)))
    )
    gaps = gaps.filter(F.col("total_balance") >= F.lit(min_balance))
    ranked = global_rank(
        gaps.select("customer_id", "theme", "total_balance"),
        [],
        [("total_balance", True), ("customer_id", False), ("theme", False)],
        {"rank": "row_number"},
    )
    return ranked.select("customer_id", "theme", "total_balance", "rank")


def risk_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Stored risk profile against the wording of each investor's profile pages."""
    b = Book(spark, base)
    m = _mentions(b, b.risk_phrases, "phrase", "risk_profile")
    per = m.groupBy("person", "label").agg(F.sum("n").alias("n"))
    caution = F.array_position(F.array(*[F.lit(p) for p in CAUTION_ORDER]), F.col("label"))
    w = Window.partitionBy("person").orderBy(F.col("n").desc(), caution.asc())
    stated = per.withColumn("_r", F.row_number().over(w)).withColumn("evidence", F.sum("n").over(Window.partitionBy("person")))
    stated = stated.filter("_r = 1").select("person", F.col("label").alias("stated_profile"), F.col("evidence").cast("bigint"))
    inv = b.investors.select("customer_id", full_name().alias("person"), F.col("risk_profile").alias("stored_profile"))
    out = stated.join(inv, "person")
    mismatch = F.col("stored_profile").isNull() | (F.lower(F.trim("stored_profile")) != F.lower(F.col("stated_profile")))
    return out.select("customer_id", "stored_profile", "stated_profile", "evidence", mismatch.alias("mismatch"))


def interest_similarity(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k investor pairs with the most similar interest sets (Jaccard), sharing a theme.

    Similarity depends only on the two sets, so investors are grouped by their interest-set
    signature and signatures are paired (those sharing a theme), not investors. Within a
    signature only its k + 1 smallest ids can appear in the top k: any other member is beaten,
    at the same score, by k pairs formed with smaller members. So each signature pair yields
    at most (k + 1) x (k + 1) candidate rows. Of these pairs only the most similar ones that
    yield k rows together, ties included, are written out, and a global top-k picks the answer exactly.
    """
    b = Book(spark, base)
    sets = stated_interests(b).groupBy("person").agg(F.sort_array(F.collect_set("theme")).alias("themes"))
    sets = sets.join(named_investors(b.investors), "person").select("customer_id", "themes", F.array_join("themes", "\u0001").alias("sig"))
    members = materialize(top_k_per_group(sets, ["sig"], ["customer_id"], k + 1), "interest-sets")
    sigs = materialize(members.groupBy("sig", "themes").agg(F.count(F.lit(1)).alias("n")), "distinct-interest-sets")
    st = sigs.select("sig", F.explode("themes").alias("theme"))
    pairs = (
        st.alias("a")
        .join(st.alias("b"), "theme")
        .filter(F.col("a.sig") <= F.col("b.sig"))
        .groupBy(F.col("a.sig").alias("sig_a"), F.col("b.sig").alias("sig_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sigs.select(F.col("sig").alias("sig_a"), F.col("themes").alias("ta"), F.col("n").alias("na"))
    sb = sigs.select(F.col("sig").alias("sig_b"), F.col("themes").alias("tb"), F.col("n").alias("nb"))
    rows = F.when(F.col("sig_a") == F.col("sig_b"), F.col("na") * (F.col("na") - 1) / 2).otherwise(F.col("na") * F.col("nb"))
    scored = materialize(
        pairs.join(sa, "sig_a").join(sb, "sig_b").select(
            "sig_a", "sig_b", "shared", F.sort_array(F.array_intersect("ta", "tb")).alias("shared_interests"),
            (F.col("shared").cast("double") / F.size(F.array_union("ta", "tb"))).alias("jaccard"), rows.alias("rows"),
        ).filter("rows > 0"),
        "interest-set-pairs",
    )
    # One row per value of the two scores: no more than the square of the number of themes.
    before = Window.orderBy(F.desc("jaccard"), F.desc("shared")).rowsBetween(Window.unboundedPreceding, -1)
    best = scored.groupBy("jaccard", "shared").agg(F.sum("rows").alias("rows")).withColumn("_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    scored = scored.join(best.filter(F.col("_before") < k).select("jaccard", "shared"), ["jaccard", "shared"], "left_semi")
    ma = members.select(F.col("sig").alias("sig_a"), F.col("customer_id").alias("x"))
    mb = members.select(F.col("sig").alias("sig_b"), F.col("customer_id").alias("y"))
    cand = scored.join(ma, "sig_a").join(mb, "sig_b").filter(F.col("x") != F.col("y"))
    cand = cand.filter((F.col("sig_a") != F.col("sig_b")) | (F.col("x") < F.col("y")))
    out = cand.select(
        F.least("x", "y").alias("customer_1"), F.greatest("x", "y").alias("customer_2"), "shared_interests", "jaccard"
    )
    return out.orderBy(
        F.col("jaccard").desc(), F.size("shared_interests").desc(), "customer_1", "customer_2"
    ).limit(k)


def _interest_money(b: Book) -> DataFrame:
    """Per interest: the investor's portfolio, value in the theme, and total balance."""
    inter = interests(b).select("customer_id", "theme")
    tv = theme_positions(b).groupBy("customer_id", "theme").agg(F.sum("current_value").alias("theme_value"))
    return (
        inter.join(tv, ["customer_id", "theme"], "left")
        .join(_portfolios(b), "customer_id", "left")
        .join(_balances(b), "customer_id", "left")
    )


def theme_opportunities(spark: SparkSession, base: str, below: float = 0.10, k: int = 3) -> DataFrame:
    """Per theme, the k wealthiest interested investors with under `below` of their portfolio in it."""
    b = Book(spark, base)
    x = _interest_money(b)
    allocation = F.when(
        F.col("portfolio").isNull() | (F.col("portfolio") == 0), F.lit(0.0)
    ).otherwise(F.coalesce("theme_value", F.lit(0)).cast("double") / F.col("portfolio").cast("double"))
    x = x.select("theme", "customer_id", money(F.coalesce("total_balance", F.lit(0))).alias("balance"), allocation.alias("allocation"))
    x = x.filter(F.col("allocation") < F.lit(below))
    w = Window.partitionBy("theme").orderBy(F.col("balance").desc(), "customer_id")
    return x.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "theme", "rank", "customer_id", "balance", "allocation"
    )


def opportunity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per theme and stored risk profile: interested investors, exposure, gaps, addressable assets."""
    b = Book(spark, base)
    x = _interest_money(b).join(b.investors.select("customer_id", "risk_profile"), "customer_id", "left")
    gaps = unmet_interests(b).withColumn("_gap", F.lit(True))
    x = x.join(gaps, ["customer_id", "theme"], "left")
    return x.groupBy("theme", "risk_profile").agg(
        F.countDistinct("customer_id").alias("interested"),
        money(F.coalesce(F.sum("theme_value"), F.lit(0))).alias("exposure"),
        F.countDistinct(F.when(F.col("_gap"), F.col("customer_id"))).alias("gaps"),
        money(F.coalesce(F.sum(F.when(F.col("_gap"), F.col("total_balance"))), F.lit(0))).alias("addressable"),
    )
