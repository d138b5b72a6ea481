"""Reports on raw tables, on small made-up tables with known faults."""

from __future__ import annotations

import tempfile

from lakegraph.plans.quality import KEYED_TABLES, validate_raw_tables
from lakegraph.sources.raw import RAW_COLUMNS, raw_schema


def test_validation_report_and_quarantine(spark):
    base = tempfile.mkdtemp(prefix="validation-test-")
    rows = {
        "investors": [{"customer_id": "C1", "annual_income": "85,000", "date_of_birth": "1985-02-30"}, {"customer_id": "C2", "annual_income": "-5"}],
        "accounts": [{"account_id": "A1", "customer_id": "C1", "balance": "n/a"}, {"account_id": "A2", "customer_id": "C9"}, {"account_id": "A3"}],
        "stocks": [{"stock_id": "S1", "current_price": ""}],
        "holdings": [{"holding_id": "H1", "account_id": "A1", "stock_id": "S1", "shares": "12.5"}] * 3,
        "transfers": [
            *[{"transaction_id": "T1", "from_account_id": "A1", "to_account_id": "A7"}] * 2,
            *[{"transaction_id": "T2", "from_account_id": "A1", "to_account_id": a} for a in ("A1", "A2")],  # one key, two rows
        ],
    }
    for table in KEYED_TABLES:
        data = [tuple(r.get(c) for c in RAW_COLUMNS[table]) for r in rows.get(table, [])]
        spark.createDataFrame(data, raw_schema(table)).write.parquet(f"{base}/{table}.parquet")
    report = validate_raw_tables(spark, base, quarantine=f"{base}/quarantine")
    assert {tuple(r) for r in report.collect()} == {
        ("investors", "C1", "annual_income", "bad_number", 1),
        ("investors", "C1", "date_of_birth", "bad_date", 1),
        ("accounts", "A1", "balance", "bad_number", 1),
        ("accounts", "A2", "customer_id", "dangling", 1),
        ("stocks", "S1", "current_price", "bad_number", 1),
        ("holdings", "H1", "shares", "bad_number", 3),
        ("holdings", "H1", None, "duplicate_row", 2),
        ("transfers", "T1", "to_account_id", "dangling", 2),
        ("transfers", "T1", None, "duplicate_row", 1),
    }
    kept = spark.read.parquet(f"{base}/quarantine").filter("problem = 'duplicate_row'").select("key", "n", "row").collect()
    assert {(r.key, r.n) for r in kept} == {("H1", 2), ("T1", 1)} and all(r.key in r.row for r in kept)
