"""Reviews of single investors and accounts: peers, portfolios that don't fit the stated risk, and transfers beyond the balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.functions.casts import money, strict_timestamp
from lakegraph.operators.neighbours import nearest_points
from lakegraph.operators.relational import global_rank
from lakegraph.session import materialize
from lakegraph.sources.book import Book


def portfolio_risk_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Investors' stored risk profiles against the swing of what they hold, a third of all investors in each held profile.

    A stock's swing is its range over a year divided by its low; a portfolio's is the average weighted by value.
    """
    b = Book(spark, base)
    low, high = F.col("fifty_two_week_low"), F.col("fifty_two_week_high")
    swings = b.stocks.filter((low > 0) & (high > 0)).select("stock_id", ((high - low) / low).alias("swing"))
    investors = b.investors.select("customer_id", "risk_profile")
    held = b.positions().filter("current_value > 0").select("customer_id", "stock_id", F.col("current_value").cast("double").alias("value"))
    risks = held.join(swings, "stock_id").groupBy("customer_id").agg((F.sum(F.col("swing") * F.col("value")) / F.sum("value")).alias("portfolio_risk"))
    risks = materialize(risks.join(investors, "customer_id").withColumn("rounded", F.round("portfolio_risk", 6)), "portfolio-risks")
    n = risks.count()
    ranked = global_rank(risks, [], [("rounded", False), ("customer_id", False)], {"place": "row_number"})
    third = (F.col("place").cast("long") - 1) * 3
    held_profile = F.when(third < n, "Conservative").when(third < 2 * n, "Moderate").otherwise("Aggressive")
    rows = ranked.select("customer_id", "portfolio_risk", held_profile.alias("held_profile"), F.col("risk_profile").alias("stored_profile"))
    same = F.lower(F.trim("stored_profile")) == F.lower("held_profile")
    return rows.withColumn("mismatch", ~F.coalesce(same, F.lit(False)))


def balance_periods(updates: DataFrame) -> DataFrame:
    """(account_id, since, until, version, balance): what the feed knew of each account at any time; until is null for the last period.

    The highest version so far counts, also when an older one happened later. A deleted account has balance 0.
    """
    so_far = Window.partitionBy("account_id").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.max(F.struct("version", "arrived_at", "update_id", "op", "balance")).over(so_far)
    states = updates.select("account_id", F.col("event_time").alias("since"), state.alias("s")).distinct()
    balance = F.when(F.col("s.op") == "delete", F.lit(0)).otherwise(money("s.balance"))
    until = F.lead("since").over(Window.partitionBy("account_id").orderBy("since"))
    return states.select("account_id", "since", until.alias("until"), F.col("s.version").alias("version"), balance.alias("balance"))


def overdrawn_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Transfers above the sender's balance at that moment, by the account change feed."""
    b = Book(spark, base)
    periods = balance_periods(b.account_updates).filter("balance IS NOT NULL")
    sent = b.transfers.select("transaction_id", "from_account_id", strict_timestamp("transaction_date", "transaction_time").alias("sent_at"), "amount")
    kind = b.account_updates.schema["event_time"].dataType
    sent = sent.withColumn("sent_at", F.col("sent_at").cast(kind)).dropna(subset=["sent_at", "amount"])
    at = (F.col("from_account_id") == F.col("account_id")) & (F.col("sent_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("sent_at") < F.col("until")))
    over = sent.join(periods, at).filter(F.col("amount") > F.col("balance"))
    return over.select(
        "transaction_id", "from_account_id", F.col("sent_at").cast("timestamp").alias("sent_at"), money("amount").alias("amount"), "version",
        F.col("balance").cast("decimal(18,2)").alias("balance"), money(F.col("amount") - F.col("balance")).alias("shortfall"),
    )


def investor_points(b: Book) -> DataFrame:
    """(id, x): risk profile, income, credit score, balance and portfolio value of each investor, on a scale from 0 to 1.

    Amounts become the share of investors with a smaller one. Investors lacking one of the first three are left out.
    """
    stated = F.lower(F.trim("risk_profile"))
    risk = F.when(stated == "conservative", 0.0).when(stated == "moderate", 0.5).when(stated == "aggressive", 1.0)
    owned = b.accounts.groupBy("customer_id").agg(F.sum("balance").alias("balance"))
    held = b.positions().groupBy("customer_id").agg(F.sum("current_value").alias("value"))
    known = b.investors.select("customer_id", risk.alias("risk"), "annual_income", "credit_score").dropna()
    rows = known.join(owned, "customer_id", "left").join(held, "customer_id", "left").fillna(0, ["balance", "value"])
    rows = materialize(rows, "investor-properties")
    n = rows.count()
    for c in ("annual_income", "credit_score", "balance", "value"):
        rows = global_rank(rows, [], [(c, False)], {"place": "rank"}).withColumn(c, (F.col("place") - 1) / F.lit(n)).drop("place")
    return materialize(rows.select(F.col("customer_id").alias("id"), F.array("risk", "annual_income", "credit_score", "balance", "value").alias("x")), "investor-points")


def similar_investors(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k investors most like each investor; a small share of them may be near neighbours instead of the nearest."""
    near = nearest_points(investor_points(Book(spark, base)), k).withColumn("similarity", F.round(1 / (1 + F.col("distance")), 15))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return near.select(F.col("id").alias("customer_id"), F.row_number().over(order).alias("rank"), F.col("other").alias("other_id"), "similarity")
