"""Each account's daily money in and out, kept current while transfers stream in.

Spark's checkpointed state remembers every transaction_id, so replays count once however late they come, and the totals
of every account and day. Each micro-batch writes the totals it changed. Counts only grow, so the row with the most transfers
is the current one, also when a batch is written twice after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.casts import money, strict_date, strict_decimal
from lakegraph.session import scratch_path
from lakegraph.streaming.state import table_exists, write_batch

COLUMNS = "account_id string, transaction_date date, sent_count bigint, sent_total decimal(18,2), received_count bigint, received_total decimal(18,2)"


def daily_totals(transfers: DataFrame) -> DataFrame:
    """Counts and sums of both directions per account and day; transfers without a valid date are left out."""
    rows = transfers.select("transaction_id", "from_account_id", "to_account_id", strict_date("transaction_date").alias("transaction_date"), strict_decimal("amount").alias("amount"))
    rows = rows.dropDuplicates(["transaction_id"]).filter("transaction_date IS NOT NULL")
    sides = F.array(F.struct(F.col("from_account_id").alias("account_id"), F.lit(True).alias("sent")), F.struct(F.col("to_account_id").alias("account_id"), F.lit(False).alias("sent")))
    sides = rows.select("transaction_date", "amount", F.explode(sides).alias("side")).select("transaction_date", "amount", "side.*")
    total = lambda of: F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0))
    return sides.groupBy("account_id", "transaction_date").agg(
        F.count_if("sent").alias("sent_count"), total(F.col("sent")).alias("sent_total"), F.count_if(~F.col("sent")).alias("received_count"), total(~F.col("sent")).alias("received_total")
    )


def start_daily_flows(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Read what `source` (a folder or glob of Parquet files) has that is new, bring the table under `target` up to date, and stop."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = daily_totals(reader.parquet(source)).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: write_batch(batch, target, batch_id)).trigger(availableNow=True).start()


def daily_flows(spark: SparkSession, target: str) -> DataFrame:
    """The current totals of every account and day."""
    if not table_exists(spark, target):
        return spark.createDataFrame([], COLUMNS)
    last = F.max(F.struct((F.col("sent_count") + F.col("received_count")).alias("n"), "sent_count", "sent_total", "received_count", "received_total"))
    rows = spark.read.parquet(target).groupBy("account_id", "transaction_date").agg(last.alias("t"))
    return rows.select("account_id", "transaction_date", "t.sent_count", money("t.sent_total").alias("sent_total"), "t.received_count", money("t.received_total").alias("received_total"))


def daily_account_flows_stream(spark: SparkSession, base: str) -> DataFrame:
    """Read the whole transfers table as a stream and return the daily totals."""
    work = scratch_path(spark, "daily-flows")
    start_daily_flows(spark, f"{base.rstrip('/')}/transfers*.parquet", f"{work}/totals", f"{work}/checkpoint").awaitTermination()
    return daily_flows(spark, f"{work}/totals")
