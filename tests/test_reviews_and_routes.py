"""Routes, account vectors, page analyses, reviews and daily flows against plain versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from lakegraph.operators import algorithms as A
from lakegraph.plans import page_analysis, suitability
from lakegraph.session import scratch_path
from lakegraph.sources.book import Book
from lakegraph.streaming import flows


def test_blended_vectors_equal_numpy(spark):
    features = {"a": [1.0, 0.0], "b": [0.5, 2.0], "c": [0.0, 0.0], "alone": [0.0, 3.0]}
    near = {"a": ["b", "c"], "b": ["a"], "c": ["a"], "alone": []}
    weights = [[1.0, -0.5, 0.25, 0.0], [0.0, 1.0, 0.5, -1.0]]
    want = {n: np.array(v) for n, v in features.items()}
    for _ in range(2):
        means = {n: np.mean([want[o] for o in near[n]], axis=0) if near[n] else np.zeros(2) for n in want}
        blended = {n: np.maximum(np.array(weights) @ np.concatenate([want[n], means[n]]), 0) for n in want}
        want = {n: v / np.linalg.norm(v) if v.any() else v for n, v in blended.items()}
    found = A.sage(spark.createDataFrame(list(features.items()), "id string, v array<double>"), spark.createDataFrame([(n, o) for n in near for o in near[n]], "node string, nbr string"), 2, weights)
    assert {r["id"]: pytest.approx(want[r["id"]].tolist()) for r in found.collect()} == {r["id"]: r["v"] for r in found.collect()}


def test_one_failing_analysis_leaves_the_rest(spark):
    texts = spark.createDataFrame([("p", "annual income of $85,000."), ("q", ""), ("r", None)], "source_path string, text string")
    broken = {**page_analysis.ANALYSES, "broken": lambda text: {}["missing"], "silent": lambda text: (_ for _ in ()).throw(ValueError())}
    found = {(r[0], r[1]): r for r in page_analysis.analyze(texts, broken).collect()}
    assert len(found) == 15
    assert found["p", "income"][2:] == (True, "85000", None) and found["p", "length"][2:] == (True, "25", None)
    assert all(r["error"] and r["data"] is None for r in found.values() if not r["success"])
    assert sum(r["success"] for r in found.values()) == 2


def test_held_risk_equals_plain_version(spark, odd):
    b = Book(spark, odd)
    number = lambda x: float(x) if x is not None else 0.0
    swing = {r["stock_id"]: (r["fifty_two_week_high"] - r["fifty_two_week_low"]) / r["fifty_two_week_low"] for r in b.stocks.collect() if number(r["fifty_two_week_high"]) > 0 and number(r["fifty_two_week_low"]) > 0}
    stored = {r["customer_id"]: r["risk_profile"] for r in b.investors.collect()}
    owner = {r["account_id"]: r["customer_id"] for r in b.accounts.collect()}
    held = defaultdict(list)
    for r in b.holdings.collect():
        if owner.get(r["account_id"]) in stored and r["stock_id"] in swing and number(r["current_value"]) > 0:
            held[owner[r["account_id"]]].append((swing[r["stock_id"]], number(r["current_value"])))
    risk = {c: sum(s * v for s, v in h) / sum(v for _, v in h) for c, h in held.items()}
    order = sorted(risk, key=lambda c: (round(risk[c], 6), c))
    found = {r["customer_id"]: r for r in suitability.portfolio_risk_alignment(spark, odd).collect()}
    assert set(found) == set(order)
    for i, c in enumerate(order):
        profile = "Conservative" if 3 * i < len(order) else "Moderate" if 3 * i < 2 * len(order) else "Aggressive"
        mismatch = stored[c] is None or stored[c].strip().lower() != profile.lower()
        assert found[c][1:] == (pytest.approx(risk[c]), profile, stored[c], mismatch)


def test_overdrawn_transfers_equal_plain_version(spark, odd):
    b = Book(spark, odd)
    updates, want = defaultdict(list), []
    for r in b.account_updates.collect():
        updates[r["account_id"]].append(r)
    for r in b.transfers.collect():
        if r["amount"] is None or r["transaction_date"] is None or not re.fullmatch(r"\d\d:\d\d:\d\d", r["transaction_time"] or ""):
            continue
        at = datetime.combine(r["transaction_date"], datetime.strptime(r["transaction_time"], "%H:%M:%S").time())
        known = [u for u in updates[r["from_account_id"]] if u["event_time"].replace(tzinfo=None) <= at]
        if known:
            last = max(known, key=lambda u: (u["version"], u["arrived_at"], u["update_id"]))
            balance = 0 if last["op"] == "delete" else last["balance"]
            if balance is not None and float(r["amount"]) > round(balance, 2):
                want.append((r["transaction_id"], last["version"], round(float(r["amount"]) - round(balance, 2), 2)))
    found = [(r["transaction_id"], r["version"], float(r["shortfall"])) for r in suitability.overdrawn_transfers(spark, odd).collect()]
    assert sorted(found) == sorted(want) and want


def test_daily_flows_in_batches_with_late_replays(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/transfers.parquet")
    want = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for r in Book(spark, odd).transfers.collect():
        if r["transaction_date"] is not None:
            for at, key in ((0, r["from_account_id"]), (2, r["to_account_id"])):
                row = want[key, r["transaction_date"]]
                row[at], row[at + 1] = row[at] + 1, row[at + 1] + float(r["amount"] or 0)
    source, work = str(tmp_path / "landed"), scratch_path(spark, "flows-test")
    raw.repartition(3).write.parquet(source)
    for replay in (False, True):
        if replay:
            raw.limit(500).write.mode("append").parquet(source)
        flows.start_daily_flows(spark, source, f"{work}/totals", f"{work}/checkpoint", 1).awaitTermination()
        found = {(r[0], r[1]): [r[2], float(r[3]), r[4], float(r[5])] for r in flows.daily_flows(spark, f"{work}/totals").collect()}
        assert found.keys() == want.keys() and all(math.dist(found[k], want[k]) < 0.006 * 2 for k in want)


def test_similar_investors_are_nearly_always_the_nearest(spark, sf001):
    b = Book(spark, sf001)
    balance, value, owner = defaultdict(float), defaultdict(float), {}
    for r in b.accounts.collect():
        owner[r["account_id"]] = r["customer_id"]
        balance[r["customer_id"]] += float(r["balance"] or 0)
    for r in b.holdings.collect():
        value[owner.get(r["account_id"])] += float(r["current_value"] or 0)
    risks = {"conservative": 0.0, "moderate": 0.5, "aggressive": 1.0}
    rows = {}
    for r in b.investors.collect():
        known = (risks.get((r["risk_profile"] or "").strip().lower()), r["annual_income"], r["credit_score"])
        if None not in known:
            rows[r["customer_id"]] = (*known, round(balance[r["customer_id"]], 4), round(value[r["customer_id"]], 4))
    ids, x = list(rows), np.array(list(rows.values()), float)
    for column in x.T[1:]:
        column[:] = np.searchsorted(np.sort(column), column, "left") / len(column)
    place = {c: i for i, c in enumerate(ids)}
    similarity = 1 / (1 + np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2)))
    np.fill_diagonal(similarity, -1)
    fifth = np.sort(similarity, axis=1)[:, -5]
    found = suitability.similar_investors(spark, sf001).collect()
    assert len(found) == 5 * len(ids) == len({(r["customer_id"], r["other_id"]) for r in found})
    for r in found:
        assert r["similarity"] == pytest.approx(similarity[place[r["customer_id"]], place[r["other_id"]]], abs=1e-9)
    right = np.mean([r["similarity"] >= fifth[place[r["customer_id"]]] - 1e-9 for r in found])
    assert right >= 0.9, right
    print("share of right neighbours", right)
