"""Typed, de-duplicated views of the investment book.

Each table is read once per job, repeated copies are collapsed on the table's key (a
repeated key is always an identical row, so this equals a full-row DISTINCT but shuffles
only the columns a query keeps), and typed columns are cast strictly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.casts import (
    strict_date,
    strict_decimal,
    strict_double,
    strict_int,
    strict_long,
)
from lakegraph.session import checkpoint_root
from lakegraph.sources.raw import TABLE_KEYS, read_raw_table

# Typed columns per book table: column -> strict cast.
TYPED_COLUMNS = {
    "investors": {
        "registration_date": strict_date,
        "date_of_birth": strict_date,
        "annual_income": strict_int,
        "credit_score": strict_int,
    },
    "banks": {"total_assets_billions": strict_double, "established_year": strict_int},
    "accounts": {"balance": strict_decimal, "opened_date": strict_date, "interest_rate": strict_double},
    "companies": {
        "market_cap_billions": strict_double,
        "founded_year": strict_int,
        "employee_count": strict_long,
        "annual_revenue_billions": strict_double,
    },
    "stocks": {
        "current_price": strict_decimal,
        "previous_close": strict_double,
        "opening_price": strict_double,
        "day_high": strict_double,
        "day_low": strict_double,
        "volume": strict_long,
        "market_cap_billions": strict_double,
        "pe_ratio": strict_double,
        "dividend_yield": strict_double,
        "fifty_two_week_high": strict_double,
        "fifty_two_week_low": strict_double,
    },
    "holdings": {
        "shares": strict_int,
        "purchase_price": strict_decimal,
        "purchase_date": strict_date,
        "current_value": strict_decimal,
        "percentage_of_portfolio": strict_double,
    },
    "transfers": {"amount": strict_decimal, "transaction_date": strict_date},
}


def distinct_rows(df: DataFrame, key: str | None) -> DataFrame:
    """Collapse identical repeated rows.

    With a key whose repeats are always identical rows, de-duplicating on the key alone is
    the same result and lets Catalyst prune the columns a query does not use.
    """
    return df.dropDuplicates([key]) if key else df.distinct()


def typed(df: DataFrame, casts: dict) -> DataFrame:
    return df.withColumns({c: fn(c) for c, fn in casts.items()})


class Book:
    """The investment book under `base`, typed and de-duplicated on first use."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        # Iterative jobs cut lineage with checkpoints; make sure the session has a folder.
        checkpoint_root(spark)
        self.spark = spark
        self.base = base
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.base, name, self.fmt)

    def _clean(self, name: str) -> DataFrame:
        return typed(distinct_rows(self.raw(name), TABLE_KEYS[name]), TYPED_COLUMNS[name])

    def where(self, name: str, condition=None, key_in: tuple[str, DataFrame] | None = None) -> DataFrame:
        """A book table restricted before de-duplication and casting.

        `condition` is a Column over the raw (text) columns and `key_in` a (column, frame)
        pair for a semi-join. Repeated keys are identical rows, so restricting first gives
        the same rows as restricting the clean table, but the filter reaches the Parquet
        scan and only the matching rows are shuffled for de-duplication.
        """
        raw = self.raw(name)
        if condition is not None:
            raw = raw.filter(condition)
        if key_in is not None:
            col, frame = key_in
            raw = raw.join(frame.select(F.col(col)).distinct(), col, "left_semi")
        return typed(distinct_rows(raw, TABLE_KEYS[name]), TYPED_COLUMNS[name])

    @cached_property
    def investors(self) -> DataFrame:
        return self._clean("investors")

    @cached_property
    def banks(self) -> DataFrame:
        return self._clean("banks")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._clean("accounts")

    @cached_property
    def companies(self) -> DataFrame:
        return self._clean("companies")

    @cached_property
    def stocks(self) -> DataFrame:
        return self._clean("stocks")

    @cached_property
    def holdings(self) -> DataFrame:
        return self._clean("holdings")

    @cached_property
    def transfers(self) -> DataFrame:
        return self._clean("transfers")

    # Tables with a single typed shape already.
    @cached_property
    def account_updates(self) -> DataFrame:
        return self.raw("account_updates")

    @cached_property
    def profile_pages(self) -> DataFrame:
        return self.raw("profile_pages")

    @cached_property
    def theme_phrases(self) -> DataFrame:
        return self.raw("theme_phrases")

    @cached_property
    def theme_industries(self) -> DataFrame:
        return self.raw("theme_industries").distinct()

    @cached_property
    def risk_phrases(self) -> DataFrame:
        return self.raw("risk_phrases")

    # Links where both ends exist (inner joins on keys).
    def owned_accounts(self) -> DataFrame:
        """Accounts whose owner exists, with the owner's columns prefixed by nothing."""
        inv = self.investors.select("customer_id")
        return self.accounts.join(inv, "customer_id", "inner")

    def positions(self) -> DataFrame:
        """Holdings of existing accounts, with the account's owner id and type."""
        acc = self.accounts.select("account_id", "customer_id", "account_type")
        return self.holdings.join(acc, "account_id", "inner")

    def stock_companies(self) -> DataFrame:
        """Stocks whose company exists, with company name, industry and sector."""
        comp = self.companies.select(
            "company_id",
            F.col("name").alias("company_name"),
            "industry",
            "sector",
        )
        return self.stocks.join(comp, "company_id", "inner")
