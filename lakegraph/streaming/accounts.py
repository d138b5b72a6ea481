"""Keep an account state table in step with a change feed read as a stream.

The feed carries (update_id, account_id, version, op, balance, status, event_time,
arrived_at) in arrival order, with late rows and exact replays. The winner per account is
the highest version, then the later arrived_at, then the larger update_id. Taking the max
of that ordered struct is idempotent and order-free, so replays and late rows cannot move
the state backwards, and any batching gives the same result.

The streaming aggregation keeps one winner per account in Spark's state store
(checkpointed), and emits only the accounts a micro-batch changed (update mode). Those rows
are appended to the state table as a change log; deletes are kept as tombstones so an
older upsert arriving after a delete cannot bring the account back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.session import scratch_path
from lakegraph.streaming.state import read_latest, table_exists, write_batch

STATE_COLUMNS = ["account_id", "version", "balance", "status", "event_time"]


def winning_updates(feed: DataFrame) -> DataFrame:
    """The last word on each account: its row with the highest version, later arrival and larger update_id."""
    best = F.max(
        F.struct(
            F.col("version"), F.col("arrived_at"), F.col("update_id"),
            F.col("op"), F.col("balance"), F.col("status"), F.col("event_time"),
        )
    )
    return feed.groupBy("account_id").agg(best.alias("w")).select("account_id", "w.*")


def start_account_sync(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from `source` (a folder or glob of Parquet files) into `target`."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = winning_updates(feed).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def account_state(spark: SparkSession, target: str) -> DataFrame:
    """Current accounts: the winning row per account, deleted accounts left out."""
    if not table_exists(spark, target):
        return spark.createDataFrame(
            [], "account_id string, version bigint, balance double, status string, event_time timestamp"
        )
    latest = read_latest(spark, target, "account_id", ["version", "arrived_at", "update_id"])
    return latest.filter(F.col("op") != "delete").select(*STATE_COLUMNS)


def sync_account_updates_stream(spark: SparkSession, base: str) -> DataFrame:
    """Read the whole account_updates feed as a stream and return the resulting state table."""
    source = f"{base.rstrip('/')}/account_updates*.parquet"
    work = scratch_path(spark, "account-state")
    query = start_account_sync(spark, source, f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return account_state(spark, f"{work}/state")
