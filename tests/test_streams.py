"""Streaming jobs: any batching and a restart give the batch answer."""

from __future__ import annotations

import datetime as dt
import tempfile

from lakegraph.streaming.accounts import account_state, start_account_sync

FEED = "update_id bigint, account_id string, version bigint, op string, balance double, status string, event_time timestamp, arrived_at timestamp"


def _t(m):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m)


def test_account_sync_batches_late_rows_replays_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = [
        [(1, "A1", 1, "upsert", 10.0, "Active", _t(0), _t(1)), (2, "A2", 1, "upsert", 5.0, "Active", _t(0), _t(1))],
        [(3, "A1", 3, "upsert", 30.0, "Frozen", _t(5), _t(6)), (4, "A2", 2, "delete", None, "Closed", _t(5), _t(6))],
        # late older versions and an exact replay arrive afterwards
        [(5, "A1", 2, "upsert", 20.0, "Active", _t(3), _t(90)), (1, "A1", 1, "upsert", 10.0, "Active", _t(0), _t(1))],
        [(6, "A2", 1, "upsert", 5.0, "Active", _t(0), _t(95)), (7, "A3", 1, "upsert", None, "Active", _t(9), _t(96))],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{work}/feed/part{i}")
    source = f"{work}/feed/*"
    q = start_account_sync(spark, source, f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    first = sorted(tuple(r) for r in account_state(spark, f"{work}/state").collect())
    assert [(r[0], r[1], r[2], r[3]) for r in first] == [("A1", 3, 30.0, "Frozen"), ("A3", 1, None, "Active")]
    # A restart with the same checkpoint reads nothing new and changes nothing.
    start_account_sync(spark, source, f"{work}/state", f"{work}/ckpt").awaitTermination()
    assert sorted(tuple(r) for r in account_state(spark, f"{work}/state").collect()) == first


def test_page_refresh_replaces_chunks_of_changed_pages_only(spark):
    from lakegraph.streaming.documents import current_chunks, current_links, start_page_refresh

    work = tempfile.mkdtemp(prefix="pages-test-")
    schema = "file_id bigint, source_path string, filename string, content string, file_size bigint, arrived_at timestamp"

    def deliver(part, *pages):
        rows = [(i, path, path, f"<p>{text}</p>", 0, _t(i)) for i, path, text in pages]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/landed/part{part}")
        start_page_refresh(spark, f"{work}/landed/*", work, f"{work}/ckpt", chunk_size=10, chunk_overlap=2).awaitTermination()
        return sorted((r.source_path, r["index"], r.doc_key, r.text) for r in current_chunks(spark, work).collect())

    assert deliver(1, (1, "a", "first text of a"), (2, "b", "short")) == [("a", 0, 1, "first text"), ("a", 1, 1, "xt of a"), ("b", 0, 2, "short")]
    # A shorter version of one page, and the other page again, byte for byte.
    assert deliver(2, (3, "a", "second"), (4, "b", "short")) == [("a", 0, 3, "second"), ("b", 0, 2, "short")]
    # A page without text has no chunks; a new page has two.
    assert deliver(3, (5, "a", ""), (6, "c", "twelve signs")) == [("b", 0, 2, "short"), ("c", 0, 6, "twelve sig"), ("c", 1, 6, "igns")]
    assert {tuple(r) for r in current_links(spark, work).collect()} == {
        ("2:0", "FROM_DOCUMENT", "b"), ("6:0", "FROM_DOCUMENT", "c"), ("6:1", "FROM_DOCUMENT", "c"), ("6:0", "NEXT_CHUNK", "6:1"),
    }
