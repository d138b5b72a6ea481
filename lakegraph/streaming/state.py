"""Change-log tables written by streaming jobs.

Each micro-batch attempt writes its changed rows to a new folder
`{table}/batch={id}/attempt={uuid}`; nothing is overwritten or deleted. A batch replayed
after a failure writes the same rows again, and readers are idempotent to that: the
current state is the winning row per key across all attempts, resolved when read. The
streaming query's checkpoint records which batches are committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/batch={batch_id}/attempt={attempt}")


def read_latest(spark: SparkSession, table: str, key: str, order: list) -> DataFrame:
    """The last row per key in `order` (columns compared descending) across all batches."""
    rows = spark.read.parquet(table)
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch", "attempt")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
