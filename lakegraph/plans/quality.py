"""Data-quality reports over the raw book tables, before and after loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.casts import DATE_PATTERN, DECIMAL_PATTERN, INT_PATTERN, strict_date
from lakegraph.operators.relational import union_all
from lakegraph.session import materialize, scratch_path
from lakegraph.sources.book import Book
from lakegraph.sources.raw import RAW_COLUMNS, TABLE_KEYS

KEYED_TABLES = ["investors", "banks", "accounts", "companies", "stocks", "holdings", "transfers"]

# Columns checked before loading, by the cast they must survive.
INTEGER_COLUMNS = [("investors", "annual_income"), ("investors", "credit_score"), ("holdings", "shares")]
DECIMAL_COLUMNS = [
    ("accounts", "balance"),
    ("accounts", "interest_rate"),
    ("stocks", "current_price"),
    ("holdings", "purchase_price"),
    ("holdings", "current_value"),
    ("holdings", "percentage_of_portfolio"),
    ("transfers", "amount"),
]
DATE_COLUMNS = [
    ("investors", "registration_date"),
    ("investors", "date_of_birth"),
    ("accounts", "opened_date"),
    ("holdings", "purchase_date"),
    ("transfers", "transaction_date"),
]
# (table, column) -> (target table, target key)
REFERENCES = [
    ("accounts", "customer_id", "investors"),
    ("holdings", "account_id", "accounts"),
    ("holdings", "stock_id", "stocks"),
    ("transfers", "from_account_id", "accounts"),
    ("transfers", "to_account_id", "accounts"),
]


def unique_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key values found on more than one row, with how many distinct rows share them."""
    b = Book(spark, base)
    parts = []
    for t in KEYED_TABLES:
        raw = b.raw(t)
        key = TABLE_KEYS[t]
        cols = RAW_COLUMNS[t]
        parts.append(
            raw.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"))
            .agg(
                F.count(F.lit(1)).alias("occurrences"),
                F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
            )
            .filter(F.col("occurrences") > 1)
            .select(F.lit(t).alias("table_name"), "key", "occurrences", "distinct_rows")
        )
    return union_all(parts)


def required_violations(spark: SparkSession, base: str) -> DataFrame:
    """Nodes missing a required property: names, balances, amounts and dates."""
    b = Book(spark, base)

    def check(table: str, column: str, valid) -> DataFrame:
        raw = b.raw(table).dropDuplicates([TABLE_KEYS[table]])
        c = F.col(column)
        missing = c.isNull() | (F.trim(c) == "")
        problem = F.when(missing, "missing").when(~valid(c), "invalid")
        return raw.select(
            F.lit(table).alias("table_name"),
            F.col(TABLE_KEYS[table]).alias("key"),
            F.lit(column).alias("column_name"),
            problem.alias("problem"),
        ).filter(F.col("problem").isNotNull())

    def always(c):
        return F.lit(True)

    def numeral(c):
        return c.rlike(DECIMAL_PATTERN)

    def date(c):
        return strict_date(c).isNotNull()

    return union_all(
        [
            check("investors", "first_name", always),
            check("investors", "last_name", always),
            check("accounts", "balance", numeral),
            check("transfers", "amount", numeral),
            check("transfers", "transaction_date", date),
        ]
    )


def validate_raw_tables(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every bad value, repeated row and dangling reference in the raw tables.

    The offending rows are written first, with their reasons, to a quarantine table (a fresh folder under the checkpoint
    folder unless `quarantine` names a new one), and the report counts what stands there. A row that occurs more than once
    stands there once, with the number of copies beyond the first as n.
    """
    b = Book(spark, base)
    references = [
        b.raw(t).select(F.col(c).alias("value")).dropna().distinct()
        .join(b.raw(target).select(F.col(TABLE_KEYS[target]).alias("value")), "value", "left_anti")
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value")
        for t, c, target in REFERENCES
    ]
    absent = materialize(union_all(references), "absent-references")
    repeats = [
        b.raw(t).groupBy(F.col(TABLE_KEYS[t]).alias("value")).count().filter("count > 1").select(F.lit(t).alias("table_name"), "value")
        for t in KEYED_TABLES
    ]
    repeated = materialize(union_all(repeats), "repeated-keys")
    findings = union_all([part for t in KEYED_TABLES for part in (_bad_rows(b.raw(t), t, absent), _repeated_rows(b.raw(t), t, repeated))])
    path = quarantine or scratch_path(spark, "quarantine")
    findings.write.parquet(path)
    return spark.read.schema(findings.schema).parquet(path).groupBy("table_name", "key", "column_name", "problem").agg(F.sum("n").alias("n"))


def _bad_rows(raw: DataFrame, table: str, absent: DataFrame) -> DataFrame:
    """The table's rows with a bad value or an absent reference, once for each, from one pass over the table."""

    def finding(wrong: Column, column: str, problem: str) -> Column:
        return F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))

    checks = [(c, "bad_number", F.col(c).rlike(INT_PATTERN) & F.col(c).try_cast("int").isNotNull()) for t, c in INTEGER_COLUMNS if t == table]
    checks += [(c, "bad_number", F.col(c).rlike(DECIMAL_PATTERN)) for t, c in DECIMAL_COLUMNS if t == table]
    checks += [(c, "bad_date", strict_date(F.col(c)).isNotNull()) for t, c in DATE_COLUMNS if t == table]
    found = [finding(F.col(c).isNotNull() & ~fits, c, problem) for c, problem, fits in checks]
    for c in [c for t, c, _ in REFERENCES if t == table]:
        # Few values are absent as a rule; their stored size lets the planner broadcast them.
        values = absent.filter((F.col("table_name") == table) & (F.col("column_name") == c))
        raw = raw.join(values.select(F.col("value").alias(c), F.lit(True).alias(f"{c}_absent")), c, "left")
        found.append(finding(F.col(f"{c}_absent"), c, "dangling"))
    none = F.lit(None).cast("struct<column_name: string, problem: string>")
    rows = raw.withColumn("found", F.explode(F.array_compact(F.array(none, *found))))
    return _quarantined(rows, table, F.col("found.column_name"), F.col("found.problem"), F.lit(1))


def _repeated_rows(raw: DataFrame, table: str, repeated: DataFrame) -> DataFrame:
    """Rows that occur more than once; only rows whose key does are compared as a whole."""
    keys = repeated.filter(F.col("table_name") == table).select("value")
    copies = raw.join(keys, raw[TABLE_KEYS[table]].eqNullSafe(keys["value"]), "left_semi").groupBy(*RAW_COLUMNS[table]).agg(F.count("*").alias("copies"))
    return _quarantined(copies.filter("copies > 1"), table, F.lit(None), F.lit("duplicate_row"), F.col("copies") - 1)


def _quarantined(rows: DataFrame, table: str, column: Column, problem: Column, n: Column) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"), F.col(TABLE_KEYS[table]).alias("key"), column.cast("string").alias("column_name"),
        problem.alias("problem"), n.cast("long").alias("n"), F.to_json(F.struct(*RAW_COLUMNS[table])).alias("row"),
    )
