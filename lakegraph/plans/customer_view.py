"""One nested row per investor: accounts, holdings, transfer totals, interests, gaps, research.

Every part is aggregated on its own key first (transfers per account, holdings per
account, interests per investor) and only per-investor summaries are joined, so the
large tables are shuffled once each and no list holds another investor's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.casts import full_name, money
from lakegraph.operators.documents import current_profiles, describes_links
from lakegraph.plans.interests import interests, unmet_interests
from lakegraph.sources.book import Book


def _empty(dtype: str):
    return F.array().cast(dtype)


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """Per investor: profile fields, accounts with holdings, money moved, interests, gaps, pages."""
    b = Book(spark, base)
    inv = b.investors.select("customer_id", full_name().alias("customer_name"), "risk_profile", "annual_income", "credit_score")
    stocks = b.stocks.select("stock_id", "ticker")
    hold = (
        b.holdings.join(stocks, "stock_id", "left")
        .groupBy("account_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("holding_id", "stock_id", "ticker", "shares", money("current_value").alias("current_value")))
            ).alias("holdings")
        )
    )
    t = b.transfers
    sent = t.groupBy(F.col("from_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("sent_count"), F.sum("amount").alias("sent_amount")
    )
    recv = t.groupBy(F.col("to_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("received_count"), F.sum("amount").alias("received_amount")
    )
    acc = (
        b.accounts.select("account_id", "customer_id", "bank_id", "account_type", "status", "balance")
        .join(hold, "account_id", "left")
        .join(sent, "account_id", "left")
        .join(recv, "account_id", "left")
    )
    per_cust = acc.groupBy("customer_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "account_id", "bank_id", "account_type", "status", money("balance").alias("balance"),
                    F.coalesce("holdings", _empty("array<struct<holding_id:string,stock_id:string,ticker:string,shares:int,current_value:decimal(18,2)>>")).alias("holdings"),
                )
            )
        ).alias("accounts"),
        money(F.coalesce(F.sum("balance"), F.lit(0))).alias("total_balance"),
        F.coalesce(F.sum("sent_count"), F.lit(0)).cast("bigint").alias("transfers_sent"),
        money(F.coalesce(F.sum("sent_amount"), F.lit(0))).alias("amount_sent"),
        F.coalesce(F.sum("received_count"), F.lit(0)).cast("bigint").alias("transfers_received"),
        money(F.coalesce(F.sum("received_amount"), F.lit(0))).alias("amount_received"),
    )
    ints = interests(b).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("theme", "mentions", "confidence"))).alias("interests")
    )
    gaps = unmet_interests(b).groupBy("customer_id").agg(F.sort_array(F.collect_list("theme")).alias("unmet_interests"))
    pages = describes_links(current_profiles(b.profile_pages), b.investors).groupBy("customer_id").agg(
        F.sort_array(F.collect_list("source_path")).alias("research")
    )
    out = inv.join(per_cust, "customer_id", "left").join(ints, "customer_id", "left").join(gaps, "customer_id", "left").join(
        pages, "customer_id", "left"
    )
    return out.select(
        "customer_id", "customer_name", "risk_profile", "annual_income", "credit_score",
        F.coalesce("accounts", F.array()).alias("accounts"),
        F.coalesce("total_balance", money(F.lit(0))).alias("total_balance"),
        F.coalesce("transfers_sent", F.lit(0).cast("bigint")).alias("transfers_sent"),
        F.coalesce("amount_sent", money(F.lit(0))).alias("amount_sent"),
        F.coalesce("transfers_received", F.lit(0).cast("bigint")).alias("transfers_received"),
        F.coalesce("amount_received", money(F.lit(0))).alias("amount_received"),
        F.coalesce("interests", F.array()).alias("interests"),
        F.coalesce("unmet_interests", _empty("array<string>")).alias("unmet_interests"),
        F.coalesce("research", _empty("array<string>")).alias("research"),
    )
