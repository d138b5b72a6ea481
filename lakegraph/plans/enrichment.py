"""Graph enrichment: typed suggestions from research pages, an ontology check, and write-back.

Suggestions are derived by fixed rules, not by a language model: interests come from the
theme vocabulary, goals, employers, occupations and stated incomes from profile sentences,
market figures from company pages. The records keep the usual suggestion shape (label or
type, key property, properties, examples, confidence, evidence, rationale), so a
model-backed producer can replace a rule without changing what consumes it.

Confidence follows support: 3 or more supporting pages is high, 2 medium, 1 low.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.functions.casts import full_name
from lakegraph.functions.text import document_type
from lakegraph.operators.documents import current_files, html_text, html_title, named_investors
from lakegraph.operators.graph import write_tables
from lakegraph.plans.interests import phrase_counts, stated_interests, vocabulary
from lakegraph.plans.profiles import stated_facts
from lakegraph.session import materialize, scratch_path
from lakegraph.sources.book import Book

# Edge types the graph already allows, with their endpoints.
ONTOLOGY_EDGES = [
    ("HAS_ACCOUNT", "Customer", "Account"),
    ("AT_BANK", "Account", "Bank"),
    ("OF_COMPANY", "Stock", "Company"),
    ("PERFORMS", "Account", "Transaction"),
    ("BENEFITS_TO", "Transaction", "Account"),
    ("HAS_POSITION", "Account", "Position"),
    ("OF_SECURITY", "Position", "Stock"),
    ("INTERESTED_IN", "Customer", "Sector"),
    ("FROM_DOCUMENT", "Chunk", "Document"),
    ("NEXT_CHUNK", "Chunk", "Chunk"),
    ("DESCRIBES", "Document", "Customer"),
]

# How many example instances a suggestion carries.
EXAMPLES = 3

MARKET_PATTERN = r"addressable market is \$([0-9][0-9,.]*) (billion|million|trillion)"
GROWTH_PATTERN = r"growing ([0-9][0-9.]*)% annually"


def confidence(support: Column) -> Column:
    return F.when(support >= 3, "high").when(support == 2, "medium").otherwise("low")


def infer_type(values: Column) -> Column:
    """Aggregate: the narrowest of int, float, date, boolean, string fitting all values."""
    v = F.trim(values)
    return (
        F.when(F.bool_and(v.rlike(r"^[+-]?[0-9]+$")), "int")
        .when(F.bool_and(v.rlike(r"^[+-]?[0-9]*\.?[0-9]+$")), "float")
        .when(F.bool_and(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")), "date")
        .when(F.bool_and(F.lower(v).isin("true", "false")), "boolean")
        .otherwise("string")
    )


def _first_values(df: DataFrame, keys: list[str], value: Column, n: int = EXAMPLES) -> DataFrame:
    """The n smallest distinct values per group (a sample for display, not a result cap)."""
    d = df.select(*keys, value.alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_v")
    return (
        d.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_v")).alias("examples"))
    )


# ---------------------------------------------------------------------------------------
# Instance-level findings


def stated_findings(b: Book) -> DataFrame:
    """Every fact that profiles state about a name which investors have, as one typed row.

    kind is 'edge' (INTERESTED_IN, HAS_GOAL, WORKS_AT) or 'attribute' (a Customer
    property). Columns: kind, name, source_label, person, target_label, target_key,
    value, support (pages backing it), evidence (their source paths, sorted).
    """
    facts = materialize(stated_facts(b).join(named_investors(b.investors), "person", "left_semi"), "stated-facts")
    inter = stated_interests(b).join(facts, "person", "left_semi").select(
        F.lit("edge").alias("kind"),
        F.lit("INTERESTED_IN").alias("name"),
        F.lit("InvestmentTheme").alias("target_label"),
        F.col("theme").alias("target_key"),
        F.col("mentions").cast("string").alias("value"),
        F.size("sources").alias("support"),
        F.col("sources").alias("evidence"),
        "person",
    )
    goal = F.concat(F.lit("retire at "), F.col("goal_age").cast("string"), F.lit(" with "), F.col("goal_amount").cast("bigint").cast("string"))
    none = F.lit(None).cast("string")
    goals = facts.select("person", "source_path", F.lit("edge").alias("kind"), F.lit("HAS_GOAL").alias("name"), F.lit("FinancialGoal").alias("target_label"), goal.alias("target_key"), goal.alias("value"))
    companies = b.companies.select(F.lit("Company").alias("target_label"), F.col("company_id").alias("target_key"), F.col("name").alias("value"))
    works = facts.select("person", "source_path", F.lit("edge").alias("kind"), F.lit("WORKS_AT").alias("name"), F.col("employer").alias("value")).join(companies, "value")
    properties = {
        "occupation": F.col("occupation"),
        "stated_annual_income": F.col("stated_income").cast("bigint").cast("string"),
        "retirement_age": F.col("goal_age").cast("string"),
        "employer_name": F.col("employer"),
    }
    attributes = facts.select("person", "source_path", F.explode(F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in properties.items()])).alias("p"))
    attributes = attributes.select("person", "source_path", F.lit("attribute").alias("kind"), "p.name", none.alias("target_label"), none.alias("target_key"), "p.value")
    stated = goals.unionByName(works).unionByName(attributes).filter(F.col("value").isNotNull())
    grouped = stated.groupBy("kind", "name", "person", "target_label", "target_key", "value").agg(
        F.count_distinct("source_path").alias("support"), F.sort_array(F.collect_set("source_path")).alias("evidence")
    )
    found = inter.unionByName(grouped).withColumn("source_label", F.lit("Customer"))
    return materialize(found, "stated-findings")


def _investor_counts(b: Book) -> DataFrame:
    """(person, investors): how many investors have each name."""
    return named_investors(b.investors).groupBy("person").agg(F.count(F.lit(1)).alias("investors"))


def _pages(found: DataFrame, key: str) -> DataFrame:
    """(key, pages): distinct pages that back the findings of each group."""
    return found.select(key, F.explode("evidence").alias("page")).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("pages"))


def suggestions(b: Book, found: DataFrame) -> DataFrame:
    """The findings about a name for each investor who has it, but for incomes that the table holds already."""
    inv = b.investors.select(full_name().alias("person"), F.col("customer_id").alias("source_key"), F.col("annual_income").cast("string").alias("_income"))
    same_income = (F.col("name") == "stated_annual_income") & (
        F.col("_income").try_cast("decimal(24,2)") == F.col("value").try_cast("decimal(24,2)")
    )
    f = found.join(inv.hint("merge"), "person").filter(~F.coalesce(same_income, F.lit(False)))
    sid = F.md5(F.concat_ws("|", "kind", "name", "source_key", F.coalesce("target_key", F.lit("")), F.coalesce("value", F.lit(""))))
    return f.select(
        sid.alias("suggestion_id"), "source_key", "kind", "name", "source_label", "target_label", "target_key", "value",
        "support", "evidence", confidence(F.col("support")).alias("confidence"),
    )


def run_gap_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Typed instance suggestions: new edges and Customer attributes the pages imply.

    An attribute is suggested only where the table lacks the value or holds a different
    one; edges are suggested for every stated fact. Each row gets a deterministic id.
    """
    b = Book(spark, base)
    return suggestions(b, stated_findings(b))


def suggest_relationships(spark: SparkSession, base: str) -> DataFrame:
    """Proposed edge types with endpoints, instance counts and example instances."""
    b = Book(spark, base)
    f = stated_findings(b).filter(F.col("kind") == "edge")
    # The first examples of a group can only come from the first investors of each name.
    first = _first_values(named_investors(b.investors), ["person"], F.col("customer_id")).select("person", F.explode("examples").alias("source_key"))
    ex = _first_values(f.join(first, "person"), ["name"], F.concat_ws(" -> ", "source_key", "target_key"))
    per_name = f.groupBy("name", "source_label", "target_label", "person").agg(F.count(F.lit(1)).alias("facts")).join(_investor_counts(b), "person")
    agg = per_name.groupBy("name", "source_label", "target_label").agg(
        F.sum(F.col("facts") * F.col("investors")).alias("instances"), F.sum("investors").alias("sources")
    )
    return agg.join(_pages(f, "name"), "name").join(ex, "name", "left").select(
        F.col("name").alias("relationship_type"), "source_label", "target_label", "instances", "sources",
        F.col("examples").alias("example_instances"), confidence(F.col("pages")).alias("confidence"),
        F.concat(F.col("pages").cast("string"), F.lit(" profile pages state it")).alias("source_evidence"),
    )


def suggest_entities(spark: SparkSession, base: str) -> DataFrame:
    """Proposed node labels (InvestmentTheme, FinancialGoal) with key, properties and examples."""
    f = stated_findings(Book(spark, base)).filter(F.col("target_label").isin("InvestmentTheme", "FinancialGoal"))
    ex = _first_values(f, ["target_label"], F.col("target_key"))
    agg = f.groupBy("target_label").agg(F.count_distinct("target_key").alias("distinct_values")).join(_pages(f, "target_label"), "target_label")
    props = F.when(
        F.col("target_label") == "InvestmentTheme",
        F.array(F.struct(F.lit("name").alias("name"), F.lit("string").alias("property_type"), F.lit(True).alias("required"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("goal_id").alias("name"), F.lit("string").alias("property_type"), F.lit(True).alias("required")),
            F.struct(F.lit("target_age").alias("name"), F.lit("int").alias("property_type"), F.lit(False).alias("required")),
            F.struct(F.lit("target_amount").alias("name"), F.lit("float").alias("property_type"), F.lit(False).alias("required")),
        )
    )
    return agg.join(ex, "target_label", "left").select(
        F.col("target_label").alias("label"),
        F.when(F.col("target_label") == "InvestmentTheme", "name").otherwise("goal_id").alias("key_property"),
        props.alias("properties"),
        F.col("examples").alias("example_values"),
        "distinct_values",
        confidence(F.col("pages")).alias("confidence"),
        F.concat(F.col("pages").cast("string"), F.lit(" profile pages")).alias("source_evidence"),
        F.lit("stated in customer profiles but absent from the tables").alias("rationale"),
    )


def suggest_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Proposed Customer properties with a type inferred from all stated values and examples."""
    b = Book(spark, base)
    f = stated_findings(b).filter(F.col("kind") == "attribute")
    ex = _first_values(f, ["name"], F.col("value"))
    types = f.groupBy("name").agg(infer_type(F.col("value")).alias("property_type"))
    customers = f.select("name", "person").distinct().join(_investor_counts(b), "person").groupBy("name").agg(F.sum("investors").alias("customers"))
    return types.join(customers, "name").join(_pages(f, "name"), "name").join(ex, "name", "left").select(
        F.lit("Customer").alias("target_label"), F.col("name").alias("property_name"), "property_type",
        F.col("examples").alias("example_values"), "customers", confidence(F.col("pages")).alias("confidence"),
        F.concat(F.col("pages").cast("string"), F.lit(" profile pages")).alias("source_evidence"),
    )


def ontology(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ONTOLOGY_EDGES, "relationship_type string, source_label string, target_label string")


def ontology_check(proposed: DataFrame, allowed: DataFrame) -> DataFrame:
    """Mark proposed edge types: 'approved' (same type and endpoints), 'review' (the type
    exists with other endpoints, or other types link the same endpoints, listed as
    alternatives) or 'new_type'. The allowed ontology is a small governed table."""
    a = allowed.select(
        F.col("relationship_type").alias("a_type"), F.col("source_label").alias("a_src"), F.col("target_label").alias("a_dst")
    )
    p = proposed.select("relationship_type", "source_label", "target_label").distinct()
    same_type = p.join(a, p.relationship_type == a.a_type, "left").groupBy("relationship_type", "source_label", "target_label").agg(
        F.max(F.when((F.col("a_src") == F.col("source_label")) & (F.col("a_dst") == F.col("target_label")), 1).otherwise(0)).alias("exact"),
        F.max(F.when(F.col("a_type").isNotNull(), 1).otherwise(0)).alias("known"),
    )
    alts = p.join(a, (p.source_label == a.a_src) & (p.target_label == a.a_dst) & (p.relationship_type != a.a_type)).groupBy(
        "relationship_type", "source_label", "target_label"
    ).agg(F.sort_array(F.collect_set("a_type")).alias("alternatives"))
    out = same_type.join(alts, ["relationship_type", "source_label", "target_label"], "left")
    status = (
        F.when(F.col("exact") == 1, "approved")
        .when((F.col("known") == 1) | (F.size(F.coalesce("alternatives", F.array())) > 0), "review")
        .otherwise("new_type")
    )
    return out.select(
        "relationship_type", "source_label", "target_label", status.alias("status"),
        F.coalesce("alternatives", F.array().cast("array<string>")).alias("alternatives"),
    )


def check_ontology(spark: SparkSession, base: str) -> DataFrame:
    """The proposed edge types of suggest_relationships against the allowed ontology."""
    return ontology_check(suggest_relationships(spark, base), ontology(spark))


def apply_approved_enrichment(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    min_confidence: str = "medium",
    allow_new_types: tuple[str, ...] = ("INTERESTED_IN", "HAS_GOAL"),
) -> DataFrame:
    """Write approved suggestions into graph tables under `target`; return every suggestion
    with its decision, reason and the folder it went to (the audit trail).

    Approved: confidence at least min_confidence, and an edge type that the ontology
    approves or that is listed in allow_new_types. Attributes become Customer property
    rows (customer_id, property, value); edges become (src, dst, type) rows; the new
    InvestmentTheme and FinancialGoal nodes are written from the approved edges' targets.
    """
    b = Book(spark, base)
    target = target or scratch_path(spark, "enrichment")
    ranks = {"low": 1, "medium": 2, "high": 3}
    found = stated_findings(b)
    s = suggestions(b, found)
    level = F.when(F.col("confidence") == "high", 3).when(F.col("confidence") == "medium", 2).otherwise(1)
    checked = ontology_check(
        found.filter(F.col("kind") == "edge").select(F.col("name").alias("relationship_type"), "source_label", "target_label"),
        ontology(spark),
    ).select(F.col("relationship_type").alias("name"), F.col("status").alias("ontology_status"))
    s = s.join(materialize(checked, "checked-types"), "name", "left")
    type_ok = (F.col("kind") == "attribute") | (F.col("ontology_status") == "approved") | F.col("name").isin(*allow_new_types)
    conf_ok = level >= F.lit(ranks[min_confidence])
    decided = s.withColumn(
        "decision", F.when(type_ok & conf_ok, "applied").otherwise("review")
    ).withColumn(
        "reason",
        F.when(type_ok & conf_ok, "approved")
        .when(~conf_ok, F.concat(F.lit("confidence "), F.col("confidence")))
        .otherwise(F.concat(F.lit("edge type "), F.coalesce("ontology_status", F.lit("unknown")))),
    )
    ok = decided.filter(F.col("decision") == "applied")
    edges = ok.filter(F.col("kind") == "edge").select(
        F.col("source_key").alias("src"), F.col("target_key").alias("dst"), F.col("name").alias("type"), "suggestion_id"
    )
    nodes = ok.filter(F.col("target_label").isin("InvestmentTheme", "FinancialGoal")).select(
        F.col("target_label").alias("label"), F.col("target_key").alias("key")
    ).distinct()
    props = ok.filter(F.col("kind") == "attribute").select(
        F.col("source_key").alias("customer_id"), F.col("name").alias("property"), "value", "suggestion_id"
    )
    write_tables({"edges": edges, "nodes": nodes, "customer_properties": props}, target)
    stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return decided.select(
        "suggestion_id", "kind", "name", "source_key", "target_key", "value", "confidence", "decision", "reason",
        F.when(F.col("decision") == "applied", F.lit(target)).alias("written_to"),
        F.lit(stamp).alias("decided_at"),
    )


def extract_themes(spark: SparkSession, base: str) -> DataFrame:
    """Per theme: market size and growth stated by the company pages that mention it, the
    companies and sectors behind them, confidence and evidence pages.

    A company page states "The addressable market is $N billion, growing G% annually";
    its company is the one whose name the title contains. market_size_billions sums the
    distinct companies' markets; growth_pct is their mean.
    """
    b = Book(spark, base)
    pages = current_files(b.profile_pages).filter(document_type("filename").isin("company_analysis", "company_report"))
    vocab = vocabulary(b.theme_phrases, "phrase", "theme")
    text = pages.select("source_path", html_title("content").alias("title"), html_text("content").alias("t"))
    scale = F.when(F.lower(F.regexp_extract("t", MARKET_PATTERN, 2)) == "trillion", 1000.0).when(
        F.lower(F.regexp_extract("t", MARKET_PATTERN, 2)) == "million", 0.001
    ).otherwise(1.0)
    market = F.regexp_replace(F.regexp_extract("t", MARKET_PATTERN, 1), ",", "").try_cast("double") * scale
    growth = F.regexp_extract("t", GROWTH_PATTERN, 1).try_cast("double")
    facts = text.select(
        "source_path", "title", market.alias("market_b"), growth.alias("growth"),
        F.explode(phrase_counts(F.lower("t"), vocab)).alias("m"),
    ).select("source_path", "title", "market_b", "growth", F.col("m.label").alias("theme"))
    comp = b.companies.select("company_id", F.col("name").alias("company"), "sector").filter(F.col("company").isNotNull())
    named = facts.join(F.broadcast(comp), F.instr(F.col("title"), F.col("company")) > 0, "left")
    per_company = named.groupBy("theme", "company_id", "company", "sector").agg(
        F.max("market_b").alias("market_b"), F.avg("growth").alias("growth")
    )
    figures = per_company.groupBy("theme").agg(
        F.round(F.sum("market_b"), 3).alias("market_size_billions"),
        F.round(F.avg("growth"), 3).alias("growth_pct"),
        F.sort_array(F.collect_set("sector")).alias("key_sectors"),
        F.sort_array(F.collect_set("company")).alias("key_companies"),
    )
    support = facts.groupBy("theme").agg(
        F.count_distinct("source_path").alias("pages"), F.sort_array(F.collect_set("source_path")).alias("evidence")
    )
    return support.join(figures, "theme", "left").select(
        "theme", "market_size_billions", "growth_pct", "key_sectors", "key_companies",
        confidence(F.col("pages")).alias("confidence"), "pages", "evidence",
    )
