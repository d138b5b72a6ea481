"""Raw table layouts and readers.

The seven book tables land as header CSV text: every column is a string and casting is
the job's duty. Readers always declare the schema, so keys keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RAW_COLUMNS: dict[str, list[str]] = {
    "investors": [
        "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
        "zip_code", "registration_date", "date_of_birth", "risk_profile", "employment_status",
        "annual_income", "credit_score",
    ],
    "banks": [
        "bank_id", "name", "headquarters", "bank_type", "total_assets_billions",
        "established_year", "routing_number", "swift_code",
    ],
    "accounts": [
        "account_id", "account_number", "customer_id", "bank_id", "account_type", "balance",
        "currency", "opened_date", "status", "interest_rate",
    ],
    "companies": [
        "company_id", "name", "ticker_symbol", "industry", "sector", "market_cap_billions",
        "headquarters", "founded_year", "ceo", "employee_count", "annual_revenue_billions",
    ],
    "stocks": [
        "stock_id", "ticker", "company_id", "current_price", "previous_close", "opening_price",
        "day_high", "day_low", "volume", "market_cap_billions", "pe_ratio", "dividend_yield",
        "fifty_two_week_high", "fifty_two_week_low", "exchange",
    ],
    "holdings": [
        "holding_id", "account_id", "stock_id", "shares", "purchase_price", "purchase_date",
        "current_value", "percentage_of_portfolio",
    ],
    "transfers": [
        "transaction_id", "from_account_id", "to_account_id", "amount", "currency",
        "transaction_date", "transaction_time", "type", "status", "description",
    ],
}

# The unique business key of each table: its first column.
TABLE_KEYS = {name: cols[0] for name, cols in RAW_COLUMNS.items()}


def raw_schema(name: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[name]])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Load a stored table in any format Spark reads; Parquet by default."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def read_raw_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table from `base`, as `{base}/{name}.{fmt}`.

    Book tables read as CSV get their declared all-text schema; Parquet files carry theirs.
    """
    path = f"{base.rstrip('/')}/{name}.{fmt}"
    schema = raw_schema(name) if (fmt == "csv" and name in RAW_COLUMNS) else None
    return read_table(spark, path, fmt, schema)


def read_csv_tables(spark: SparkSession, directory: str, names=None) -> dict[str, DataFrame]:
    """The book tables as header CSV files, every column text."""
    names = list(names or RAW_COLUMNS)
    return {n: read_raw_table(spark, directory, n, fmt="csv") for n in names}


def read_html_files(spark: SparkSession, directory: str, glob: str = "*.html") -> DataFrame:
    """One row per landed file: content (whole file as UTF-8 text), filename, source_path."""
    df = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .text(directory)
    )
    return df.select(
        F.col("value").alias("content"),
        F.col("_metadata.file_name").alias("filename"),
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_size").alias("file_size"),
    )
