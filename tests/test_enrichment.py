"""Suggestions from profiles of people who share their name."""

from __future__ import annotations

import datetime
import re

import pytest

from lakegraph.operators.documents import named_investors
from lakegraph.plans import enrichment, interests
from lakegraph.sources.book import Book

NAMESAKES = 40

# Made up for these tests.
PAGE = "<title>Customer Profile - Ada Quill</title><p>Ada Quill works as a {job} at Orb Corp and reports an annual income of $90,000.</p><p>She likes clean energy. Goal: retire at 60 with $500,000.</p>"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Forty investors called Ada Quill, the first with the stated income, one of another name, and two profiles."""
    folder = str(tmp_path_factory.mktemp("book"))
    people = [(f"C{i:03}", "Ada", "Quill", "90000" if i == 0 else "1") for i in range(NAMESAKES)] + [("C999", "Bo", "Reed", "5")]
    investors = spark.createDataFrame(people, "customer_id string, first_name string, last_name string, annual_income string")
    landed = datetime.datetime(2025, 1, 1)
    pages = [(i, f"/p{i}", f"customer_profile_{i}.html", PAGE.format(job=job), 1, landed) for i, job in enumerate(("pilot", "baker"))]
    tables = {
        "investors": investors.selectExpr("*", *[f"cast(null as string) {c}" for c in ("registration_date", "date_of_birth", "credit_score")]),
        "profile_pages": spark.createDataFrame(pages, "file_id long, source_path string, filename string, content string, file_size long, arrived_at timestamp"),
        "companies": spark.createDataFrame([("CO1", "Orb Corp", *[None] * 4)], "company_id string, name string, market_cap_billions string, founded_year string, employee_count string, annual_revenue_billions string"),
        "theme_phrases": spark.createDataFrame([("clean energy", "Energy")], "phrase string, theme string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_findings_do_not_multiply_by_namesakes(spark, base):
    """One interest, goal and employer; one income, age and employer name; two occupations."""
    assert enrichment.stated_findings(Book(spark, base)).count() == 8


def test_suggested_attributes_count_every_namesake(spark, base):
    rows = {r.property_name: r for r in enrichment.suggest_attributes(spark, base).collect()}
    assert {(n, r.property_type, r.customers, r.source_evidence) for n, r in rows.items()} == {
        ("occupation", "string", NAMESAKES, "2 profile pages"), ("stated_annual_income", "int", NAMESAKES, "2 profile pages"),
        ("retirement_age", "int", NAMESAKES, "2 profile pages"), ("employer_name", "string", NAMESAKES, "2 profile pages"),
    }
    assert rows["occupation"].example_values == ["baker", "pilot"]


def test_suggested_relationships_count_every_namesake(spark, base):
    rows = {r.relationship_type: r for r in enrichment.suggest_relationships(spark, base).collect()}
    assert {(n, r.instances, r.sources) for n, r in rows.items()} == {(n, NAMESAKES, NAMESAKES) for n in ("INTERESTED_IN", "HAS_GOAL", "WORKS_AT")}
    assert rows["WORKS_AT"].example_instances == ["C000 -> CO1", "C001 -> CO1", "C002 -> CO1"]


def test_gap_analysis_suggests_each_finding_to_each_namesake(spark, base):
    rows = enrichment.run_gap_analysis(spark, base).collect()
    assert len({r.suggestion_id for r in rows}) == len(rows) == 8 * NAMESAKES - 1
    assert "C000" not in {r.source_key for r in rows if r.name == "stated_annual_income"}


def test_most_similar_investors_among_namesakes(spark, base):
    rows = interests.interest_similarity(spark, base, 3).collect()
    assert [(r.customer_1, r.customer_2, r.shared_interests, r.jaccard) for r in rows] == [("C000", f"C00{i}", ["Energy"], 1.0) for i in (1, 2, 3)]


def test_applied_suggestions_are_written_for_each_namesake(spark, base, tmp_path):
    rows = enrichment.apply_approved_enrichment(spark, base, target=str(tmp_path / "graph")).collect()
    applied = [r for r in rows if r.decision == "applied"]
    assert len(rows) == 8 * NAMESAKES - 1
    written = {n: spark.read.parquet(str(tmp_path / "graph" / n)).count() for n in ("edges", "nodes", "customer_properties")}
    assert written == {"edges": 2 * NAMESAKES, "nodes": 2, "customer_properties": 3 * NAMESAKES - 1}
    assert len(applied) == written["edges"] + written["customer_properties"]


def test_suggested_entities(spark, base):
    rows = {r.label: (r.distinct_values, r.example_values, r.source_evidence) for r in enrichment.suggest_entities(spark, base).collect()}
    assert rows == {"InvestmentTheme": (1, ["Energy"], "2 profile pages"), "FinancialGoal": (1, ["retire at 60 with 500000"], "2 profile pages")}


def joins_by_name(df) -> set[str]:
    """The kinds of joins on a person's name in the plan."""
    return set(re.findall(r"(\w+Join) \[(?:person|extracted_name)#", df._jdf.queryExecution().sparkPlan().toString()))


def test_names_of_investors_are_not_broadcast(spark, base):
    facts = spark.createDataFrame([("Ada Quill",)], "person string")
    for kind in ("inner", "left_semi"):
        assert joins_by_name(facts.join(named_investors(Book(spark, base).investors), "person", kind)) == {"SortMergeJoin"}


def test_gap_analysis_does_not_broadcast_investors(spark, base):
    assert joins_by_name(enrichment.run_gap_analysis(spark, base)) == {"SortMergeJoin"}


def test_enrichment_does_not_broadcast_investors(spark, base, tmp_path):
    assert joins_by_name(enrichment.apply_approved_enrichment(spark, base, target=str(tmp_path / "graph"))) == {"SortMergeJoin"}
