"""Portfolio, bank and money-flow analytics over the investment book.

Every query takes (spark, base) plus its own parameters and returns a lazy DataFrame.
Conventions shared by all of them:

* identical repeated rows count once and typed columns are cast strictly (see `Book`);
* a link between two entities exists only when both ends exist (inner joins on keys);
* money is summed as exact decimals and rounded to two places in the result;
* every ordering ends on the row's key so limits never leave ties open.

Plans aggregate before they join wherever the grouping allows it (holdings per account,
transfers per account pair), so the large tables are shuffled once, on their own keys,
and only small per-key summaries meet the dimension tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions.casts import full_name, money, round_double
from lakegraph.operators.relational import global_rank, sorted_list, top_k
from lakegraph.sources.book import Book


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def _asc(c: str):
    return F.col(c).asc_nulls_last()


def _holdings_per_account(b: Book) -> DataFrame:
    """count and value of holdings per account id (map-side partial aggregation)."""
    return b.holdings.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_holdings"),
        F.sum("current_value").alias("holding_value"),
    )


def _customer_totals(b: Book) -> DataFrame:
    """Sum of position value per existing investor, over their existing accounts."""
    per_acc = _holdings_per_account(b)
    acc = b.accounts.select("account_id", "customer_id")
    per_cust = (
        per_acc.join(acc, "account_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("holding_value").alias("total"), F.sum("n_holdings").alias("n_holdings"))
    )
    return per_cust.join(b.investors.select("customer_id"), "customer_id", "left_semi")


# ---------------------------------------------------------------------------------------
# Portfolios


def top_portfolios(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k investors with the largest total position value across their accounts."""
    b = Book(spark, base)
    totals = _customer_totals(b).filter(F.col("total").isNotNull())
    best = top_k(totals, [_desc("total"), _asc("customer_id")], k)
    names = b.investors.select("customer_id", full_name().alias("customer_name"))
    return (
        F.broadcast(best)
        .join(names, "customer_id")
        .select("customer_id", "customer_name", money("total").alias("total_portfolio_value"))
        .orderBy(_desc("total_portfolio_value"), _asc("customer_id"))
    )


def multi_position_accounts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Accounts holding more than one position, by number of positions."""
    b = Book(spark, base)
    per_acc = _holdings_per_account(b).filter(F.col("n_holdings") > 1)
    rows = per_acc.join(b.accounts.select("account_id", "account_type"), "account_id", "inner")
    best = top_k(rows, [_desc("n_holdings"), _asc("account_id")], k)
    return best.select(
        F.col("account_id").alias("account"),
        F.col("account_type").alias("type"),
        F.col("n_holdings").alias("num_positions"),
        money("holding_value").alias("portfolio_value"),
    ).orderBy(_desc("num_positions"), _asc("account"))


def _value_by_stock(b: Book) -> DataFrame:
    """Holdings of existing accounts, summed per stock."""
    h = b.holdings.join(b.accounts.select("account_id"), "account_id", "left_semi")
    return h.groupBy("stock_id").agg(F.sum("current_value").alias("value"))


def sector_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Invested value per company sector and each sector's share of the total."""
    b = Book(spark, base)
    sc = b.stock_companies().filter(F.col("sector").isNotNull()).select("stock_id", "sector")
    per_sector = (
        _value_by_stock(b)
        .join(sc, "stock_id", "inner")
        .groupBy("sector")
        .agg(money(F.sum("value")).alias("sector_value"))
    )
    # One row per sector: the total is a window over a handful of rows.
    from pyspark.sql import Window

    total = F.sum("sector_value").over(Window.partitionBy())
    return per_sector.select(
        "sector",
        "sector_value",
        round_double(F.try_divide(F.col("sector_value") * 100, total), 2).alias("pct_of_total"),
    ).orderBy(_desc("sector_value"), _asc("sector"))


def sector_diversification(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Accounts ranked by how many company sectors their holdings span, then by value."""
    b = Book(spark, base)
    sc = b.stock_companies().filter(F.col("sector").isNotNull()).select("stock_id", "sector")
    h = b.holdings.join(b.accounts.select("account_id"), "account_id", "left_semi")
    per_acc = (
        h.join(sc, "stock_id", "inner")
        .groupBy("account_id")
        .agg(
            F.count_distinct("sector").alias("num_sectors"),
            sorted_list("sector", distinct=True).alias("sectors"),
            F.sum("current_value").alias("value"),
        )
    )
    best = top_k(per_acc, [_desc("num_sectors"), _desc("value"), _asc("account_id")], k)
    return best.select(
        F.col("account_id").alias("account"),
        "num_sectors",
        "sectors",
        money("value").alias("total_portfolio_value"),
    ).orderBy(_desc("num_sectors"), _desc("total_portfolio_value"), _asc("account"))


def risk_profile_summary(spark: SparkSession, base: str, fanout: bool = True) -> DataFrame:
    """Income, credit, balance and investment figures per risk profile.

    With fanout, averages run over the customer × account × position rows of the join (an
    account with no position is one row). The rows are never materialised: each account is
    weighted by its number of positions, which gives the same sums and counts.
    """
    b = Book(spark, base)
    inv = b.investors.filter(F.col("risk_profile").isNotNull()).select(
        "customer_id", "risk_profile", "annual_income", "credit_score"
    )
    acc = b.accounts.select("account_id", "customer_id", "balance")
    per_acc = _holdings_per_account(b)
    rows = inv.join(acc, "customer_id", "inner").join(per_acc, "account_id", "left")
    if fanout:
        w = F.greatest(F.coalesce(F.col("n_holdings"), F.lit(0)), F.lit(1))
        agg = rows.groupBy("risk_profile").agg(
            F.count_distinct("customer_id").alias("num_customers"),
            F.try_divide(
                F.sum(F.col("annual_income").cast("decimal(38,0)") * w),
                F.sum(F.when(F.col("annual_income").isNotNull(), w)),
            ).alias("inc"),
            F.try_divide(
                F.sum(F.col("credit_score").cast("decimal(38,0)") * w),
                F.sum(F.when(F.col("credit_score").isNotNull(), w)),
            ).alias("cs"),
            F.try_divide(F.sum(F.col("balance") * w), F.sum(F.when(F.col("balance").isNotNull(), w))).alias("bal"),
            F.sum("holding_value").alias("inv"),
        )
    else:
        per_cust = rows.groupBy("risk_profile", "customer_id").agg(
            F.first("annual_income").alias("annual_income"),
            F.first("credit_score").alias("credit_score"),
            F.sum("balance").alias("bal_sum"),
            F.count("balance").alias("bal_n"),
            F.sum("holding_value").alias("inv"),
        )
        agg = per_cust.groupBy("risk_profile").agg(
            F.count(F.lit(1)).alias("num_customers"),
            F.avg(F.col("annual_income").cast("decimal(38,0)")).alias("inc"),
            F.avg(F.col("credit_score").cast("decimal(38,0)")).alias("cs"),
            F.try_divide(F.sum("bal_sum"), F.sum("bal_n")).alias("bal"),
            F.sum("inv").alias("inv"),
        )
    return agg.select(
        "risk_profile",
        "num_customers",
        round_double("inc", 0).alias("avg_income"),
        round_double("cs", 0).alias("avg_credit_score"),
        round_double("bal", 2).alias("avg_account_balance"),
        money("inv").alias("total_investment_value"),
    ).orderBy("risk_profile")


def customer_portfolio_summary(spark: SparkSession, base: str, fanout: bool = True) -> DataFrame:
    """Per investor: accounts, balances, positions, invested value and sector count.

    A position matches only together with its stock and that stock's company. With fanout
    an account's balance counts once per matched position (once if none), as a join of the
    three hops would count it; without, each balance counts once.
    """
    b = Book(spark, base)
    acc = b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi").select(
        "account_id", "customer_id", "balance"
    )
    sc = b.stock_companies().select("stock_id", "sector")
    matched = b.holdings.join(sc, "stock_id", "inner").select("account_id", "current_value", "sector")
    per_acc = matched.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_pos"), F.sum("current_value").alias("value")
    )
    rows = acc.join(per_acc, "account_id", "left")
    w = F.coalesce(F.col("n_pos"), F.lit(1)) if fanout else F.lit(1)
    per_cust = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_accounts"),
        F.sum(F.col("balance") * w).alias("bal"),
        F.coalesce(F.sum("n_pos"), F.lit(0)).alias("num_positions"),
        F.sum("value").alias("value"),
    )
    sectors = (
        matched.filter(F.col("sector").isNotNull())
        .join(acc.select("account_id", "customer_id"), "account_id", "inner")
        .groupBy("customer_id")
        .agg(F.count_distinct("sector").alias("num_sectors"))
    )
    inv = b.investors.select("customer_id", full_name().alias("customer_name"), "risk_profile")
    return (
        per_cust.join(sectors, "customer_id", "left")
        .join(inv, "customer_id", "inner")
        .select(
            "customer_id",
            "customer_name",
            "risk_profile",
            "num_accounts",
            money("bal").alias("total_balance"),
            F.col("num_positions").cast("bigint").alias("num_positions"),
            money(F.coalesce(F.col("value"), F.lit(0))).alias("total_investments"),
            F.coalesce(F.col("num_sectors"), F.lit(0)).cast("bigint").alias("num_sectors"),
        )
    )


def customer_financial_profile(spark: SparkSession, base: str, customer_id: str = "C0000000002", k: int = 5) -> DataFrame:
    """One investor's accounts and holdings with bank and ticker, largest holdings first."""
    b = Book(spark, base)
    inv = b.investors.filter(F.col("customer_id") == customer_id).select(
        "customer_id", full_name().alias("customer_name")
    )
    acc = b.where("accounts", F.col("customer_id") == customer_id).select(
        "account_id", "customer_id", "account_type", "balance", "bank_id"
    )
    banks = b.banks.select("bank_id", F.col("name").alias("bank_name"))
    held = b.where("holdings", key_in=("account_id", acc))
    pos = held.join(b.stocks.select("stock_id", "ticker"), "stock_id", "inner").select(
        "account_id", "holding_id", "ticker", "shares", "current_value"
    )
    rows = inv.join(acc, "customer_id").join(banks, "bank_id").join(pos, "account_id", "left")
    rows = rows.withColumn(
        "holding_value", F.when(F.col("holding_id").isNull(), F.lit(0)).otherwise(F.col("current_value"))
    )
    best = top_k(rows, [_desc("holding_value"), _asc("account_id"), _asc("holding_id")], k)
    return best.select(
        "customer_name",
        F.col("account_id").alias("account"),
        "account_type",
        money("balance").alias("balance"),
        "bank_name",
        "holding_id",
        "ticker",
        "shares",
        money("holding_value").alias("holding_value"),
    ).orderBy(_desc("holding_value"), _asc("account"), _asc("holding_id"))


def widely_held_stocks(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Stocks held by the most distinct accounts, with shares and market value held."""
    b = Book(spark, base)
    h = b.holdings.join(b.accounts.select("account_id"), "account_id", "left_semi")
    per_stock = h.groupBy("stock_id").agg(
        F.count_distinct("account_id").alias("num_holders"),
        F.sum("shares").cast("bigint").alias("total_shares_held"),
        F.sum("current_value").alias("value"),
    )
    sc = b.stock_companies().select("stock_id", "company_name", "ticker")
    best = top_k(per_stock.join(sc, "stock_id", "inner"), [_desc("num_holders"), _asc("stock_id")], k)
    return best.select(
        "stock_id",
        "company_name",
        "ticker",
        "num_holders",
        "total_shares_held",
        money("value").alias("total_market_value"),
    ).orderBy(_desc("num_holders"), _asc("stock_id"))


def stock_popularity(spark: SparkSession, base: str, ticker: str | None = None, k: int = 10) -> DataFrame:
    """Per stock: positions, distinct holders, shares and average position value."""
    b = Book(spark, base)
    stocks = b.stocks.select("stock_id", "ticker")
    if ticker is not None:
        stocks = stocks.filter(F.col("ticker") == ticker)
    h = b.holdings.join(b.accounts.select("account_id"), "account_id", "left_semi")
    per_stock = h.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("position_count"),
        F.count_distinct("account_id").alias("unique_holders"),
        F.sum("shares").cast("bigint").alias("total_shares"),
        F.avg("current_value").alias("avg_value"),
    )
    best = top_k(per_stock.join(stocks, "stock_id", "inner"), [_desc("position_count"), _asc("stock_id")], k)
    return best.select(
        "stock_id",
        "ticker",
        "position_count",
        "unique_holders",
        "total_shares",
        round_double("avg_value", 2).alias("avg_position_value"),
    ).orderBy(_desc("position_count"), _asc("stock_id"))


def unrealized_gain(spark: SparkSession, base: str, account_id: str | None = None, k: int = 10) -> DataFrame:
    """Per account: position count, portfolio value and gain against purchase price."""
    b = Book(spark, base)
    h = b.holdings
    acc = b.accounts.select("account_id")
    if account_id is not None:
        h = b.where("holdings", F.col("account_id") == account_id)
        acc = b.where("accounts", F.col("account_id") == account_id).select("account_id")
    per_acc = h.join(acc, "account_id", "left_semi").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("position_count"),
        F.sum("current_value").alias("value"),
        F.sum(F.col("current_value") - F.col("shares") * F.col("purchase_price")).alias("gain"),
    )
    best = top_k(per_acc, [_desc("value"), _asc("account_id")], k)
    return best.select(
        "account_id",
        "position_count",
        money("value").alias("total_portfolio_value"),
        money("gain").alias("unrealized_gain"),
    ).orderBy(_desc("total_portfolio_value"), _asc("account_id"))


def portfolio_overview(
    spark: SparkSession, base: str, customer_id: str | None = None, account_id: str | None = None
) -> DataFrame:
    """Every holding of one investor, one account or everyone, largest value first."""
    b = Book(spark, base)
    cond = None
    if customer_id is not None:
        cond = F.col("customer_id") == customer_id
    if account_id is not None:
        by_acc = F.col("account_id") == account_id
        cond = by_acc if cond is None else cond & by_acc
    acc = (b.accounts if cond is None else b.where("accounts", cond)).select("account_id", "customer_id")
    # With a lookup key only that investor's or account's holdings are read.
    held = b.holdings if cond is None else b.where("holdings", key_in=("account_id", acc))
    comp = b.companies.select("company_id", F.col("name").alias("company_name"))
    rows = (
        held.join(acc, "account_id", "left_semi")
        .join(b.stocks.select("stock_id", "ticker", "company_id"), "stock_id", "inner")
        .join(comp, "company_id", "left")
    )
    return rows.select(
        "holding_id",
        "account_id",
        "ticker",
        "company_name",
        "shares",
        money("current_value").alias("current_value"),
        "percentage_of_portfolio",
    ).orderBy(_desc("current_value"), _asc("holding_id"))


def customer_sector_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Shares held and their market value per investor and sector."""
    b = Book(spark, base)
    sc = b.stock_companies().filter(F.col("sector").isNotNull()).select("stock_id", "sector", "current_price")
    acc = b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi").select(
        "account_id", "customer_id"
    )
    rows = b.holdings.select("account_id", "stock_id", "shares").join(acc, "account_id").join(sc, "stock_id")
    return rows.groupBy("customer_id", "sector").agg(
        F.sum("shares").cast("bigint").alias("total_shares"),
        money(F.sum(F.col("shares") * F.col("current_price"))).alias("exposure"),
    )


def sector_concentration(spark: SparkSession, base: str, sector: str = "Energy", above: float = 0.5) -> DataFrame:
    """Investors with more than a given share of their portfolio in one sector."""
    b = Book(spark, base)
    in_sector = b.stock_companies().filter(F.col("sector") == sector).select("stock_id").withColumn("_in", F.lit(True))
    acc = b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi").select(
        "account_id", "customer_id"
    )
    rows = b.holdings.select("account_id", "stock_id", "current_value").join(acc, "account_id").join(
        in_sector, "stock_id", "left"
    )
    per = rows.groupBy("customer_id").agg(
        F.sum("current_value").alias("total"),
        F.sum(F.when(F.col("_in"), F.col("current_value"))).alias("sector_sum"),
    )
    share = (F.col("sector_sum").cast("double") / F.col("total").cast("double"))
    return per.filter((F.col("total") > 0) & (share > above)).select(
        "customer_id",
        money("sector_sum").alias("sector_value"),
        money("total").alias("total_value"),
        share.alias("share"),
    )


def portfolio_tiers(spark: SparkSession, base: str, threshold: float = 50000) -> DataFrame:
    """Label each investor's portfolio high (strictly above the threshold) or standard."""
    b = Book(spark, base)
    t = _customer_totals(b)
    return t.select(
        "customer_id",
        money("total").alias("total"),
        F.when(F.col("total") > F.lit(threshold), "high").otherwise("standard").alias("tier"),
    )


def rank_portfolios(spark: SparkSession, base: str, partition_by: str | None = None) -> DataFrame:
    """Rank every investor by total portfolio value, globally or within a risk profile.

    Ranking is distributed: range partitions ranked locally plus per-range offsets, so no
    single task holds a whole ranking partition.
    """
    b = Book(spark, base)
    t = _customer_totals(b).filter(F.col("total").isNotNull())
    t = t.join(b.investors.select("customer_id", "risk_profile"), "customer_id").select(
        "customer_id", "risk_profile", money("total").alias("total_portfolio_value")
    )
    keys = [partition_by] if partition_by else []
    return global_rank(
        t, keys, [("total_portfolio_value", True)], {"rank": "rank", "dense_rank": "dense_rank"}
    ).select("customer_id", "risk_profile", "total_portfolio_value", "rank", "dense_rank")


def high_income_investors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Investors with income above 100,000 and credit score above 700, top k by income."""
    b = Book(spark, base)
    inv = b.investors.filter((F.col("annual_income") > 100000) & (F.col("credit_score") > 700))
    return top_k(inv, [_desc("annual_income"), _asc("customer_id")], k).select(
        "customer_id", "first_name", "last_name", "annual_income", "credit_score"
    )


def high_value_customers(spark: SparkSession, base: str, k: int = 20, fanout: bool = True) -> DataFrame:
    """Investors with the largest portfolios and their sending activity.

    With fanout the sums run over distinct values (two equal amounts count once), as a
    query that collects values along the pattern would; without, every row adds.
    """
    b = Book(spark, base)
    acc = b.accounts.select("account_id", "customer_id")
    agg_sum = F.sum_distinct if fanout else F.sum
    hold = (
        b.holdings.select("account_id", "current_value")
        .join(acc, "account_id")
        .groupBy("customer_id")
        .agg(agg_sum("current_value").alias("value"))
    )
    sent = (
        b.transfers.select(F.col("from_account_id").alias("account_id"), "transaction_id", "amount")
        .join(acc, "account_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), agg_sum("amount").alias("volume"))
    )
    inv = b.investors.select("customer_id", full_name().alias("customer_name"), "credit_score")
    rows = hold.join(inv, "customer_id").join(sent, "customer_id", "left")
    best = top_k(rows, [_desc("value"), _asc("customer_id")], k)
    return best.select(
        "customer_id",
        "customer_name",
        "credit_score",
        money("value").alias("total_portfolio_value"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("transaction_count"),
        money(F.coalesce(F.col("volume"), F.lit(0))).alias("total_transaction_volume"),
    ).orderBy(_desc("total_portfolio_value"), _asc("customer_id"))


# ---------------------------------------------------------------------------------------
# Banks and accounts


def bank_deposits(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Banks ranked by total deposits held in their accounts."""
    b = Book(spark, base)
    per_bank = b.accounts.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("num_accounts"), F.sum("balance").alias("deposits")
    )
    rows = per_bank.join(b.banks.select("bank_id", F.col("name").alias("bank_name"), "bank_type"), "bank_id")
    best = top_k(rows, [_desc("deposits"), _asc("bank_id")], k)
    return best.select(
        "bank_id", "bank_name", "bank_type", "num_accounts", money("deposits").alias("total_deposits")
    ).orderBy(_desc("total_deposits"), _asc("bank_id"))


def multi_bank_customers(spark: SparkSession, base: str) -> DataFrame:
    """Investors with accounts at two or more existing banks."""
    b = Book(spark, base)
    acc = b.accounts.join(b.banks.select("bank_id"), "bank_id", "left_semi").select("customer_id", "bank_id")
    per = acc.groupBy("customer_id").agg(sorted_list("bank_id", distinct=True).alias("bank_ids"))
    per = per.withColumn("num_banks", F.size("bank_ids").cast("bigint")).filter(F.col("num_banks") >= 2)
    inv = b.investors.select("customer_id", full_name().alias("customer_name"))
    return per.join(inv, "customer_id").select("customer_id", "customer_name", "num_banks", "bank_ids")


def bank_customer_base(spark: SparkSession, base: str) -> DataFrame:
    """Per bank: its customers, their risk mix, and assets as deposits plus positions."""
    b = Book(spark, base)
    inv = b.investors.select("customer_id", "risk_profile")
    acc = (
        b.accounts.join(b.banks.select("bank_id"), "bank_id", "left_semi")
        .select("account_id", "customer_id", "bank_id", "balance")
        .join(inv, "customer_id")
    )
    rows = acc.join(_holdings_per_account(b), "account_id", "left")

    def risk(name):
        return F.count_distinct(F.when(F.col("risk_profile") == name, F.col("customer_id")))

    per = rows.groupBy("bank_id").agg(
        F.count_distinct("customer_id").alias("num_customers"),
        risk("Conservative").alias("conservative"),
        risk("Moderate").alias("moderate"),
        risk("Aggressive").alias("aggressive"),
        F.sum("balance").alias("dep"),
        F.sum("holding_value").alias("pos"),
    )
    return per.select(
        "bank_id",
        "num_customers",
        "conservative",
        "moderate",
        "aggressive",
        money("dep").alias("deposits"),
        money("pos").alias("positions"),
        money(F.coalesce(F.col("dep"), F.lit(0)) + F.coalesce(F.col("pos"), F.lit(0))).alias("total_assets"),
    )


def bank_customer_holdings(spark: SparkSession, base: str, bank_name: str = "Wexlum Bank") -> DataFrame:
    """Stocks that a bank's customers hold in their other accounts, counting paths.

    A path is (account a1 at the bank, its owner, another account a2 of that owner, a
    holding of a2, its stock). The pairs (a1, a2) are never enumerated: a holding of a2
    lies on (accounts of the owner at the bank) − (1 if a2 itself is at the bank) paths.
    """
    b = Book(spark, base)
    bank_ids = b.banks.filter(F.col("name") == bank_name).select("bank_id").withColumn("_at", F.lit(1))
    acc = (
        b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi")
        .select("account_id", "customer_id", "bank_id")
        .join(bank_ids, "bank_id", "left")
        .withColumn("_at", F.coalesce(F.col("_at"), F.lit(0)))
    )
    at_bank = acc.groupBy("customer_id").agg(F.sum("_at").alias("n_at"))
    acc = acc.join(at_bank.filter(F.col("n_at") > 0), "customer_id")
    h = b.holdings.select("account_id", "stock_id", "shares").join(
        acc.select("account_id", "n_at", "_at"), "account_id"
    )
    h = h.withColumn("paths", F.col("n_at") - F.col("_at")).filter(F.col("paths") > 0)
    per = h.groupBy("stock_id").agg(
        F.sum("paths").cast("bigint").alias("holder_count"),
        F.sum(F.col("shares") * F.col("paths")).cast("bigint").alias("total_shares"),
    )
    return per.join(b.stocks.select("stock_id", "ticker"), "stock_id").select(
        "stock_id", "ticker", "holder_count", "total_shares"
    )


def cross_sell_candidates(
    spark: SparkSession, base: str, min_cash: float = 100000, min_net_worth: float = 500000
) -> DataFrame:
    """Investors with much cash and no investment account, or with a high net worth."""
    b = Book(spark, base)
    acc = b.accounts.join(b.investors.select("customer_id"), "customer_id", "left_semi").select(
        "account_id", "customer_id", "account_type", "balance"
    )
    rows = acc.join(_holdings_per_account(b), "account_id", "left")
    per = rows.groupBy("customer_id").agg(
        F.sum(F.when(F.col("account_type").isin("Checking", "Savings"), F.col("balance"))).alias("cash"),
        F.bool_or(F.col("account_type") == "Investment").alias("has_inv"),
        (
            F.sum(F.coalesce(F.col("balance"), F.lit(0)))
            + F.sum(F.coalesce(F.col("holding_value"), F.lit(0)))
        ).alias("net"),
    )
    per = per.select(
        "customer_id",
        money("cash").alias("cash"),
        money("net").alias("net_worth"),
        F.coalesce(F.col("has_inv"), F.lit(False)).alias("has_investment_account"),
    )
    per = per.withColumns(
        {
            "cash_no_investment": F.coalesce(
                (F.col("cash") >= F.lit(min_cash)) & ~F.col("has_investment_account"), F.lit(False)
            ),
            "high_net_worth": F.coalesce(F.col("net_worth") >= F.lit(min_net_worth), F.lit(False)),
        }
    )
    return per.filter(F.col("cash_no_investment") | F.col("high_net_worth"))


def age_cohorts(
    spark: SparkSession, base: str, as_of: _dt.date | str = "2026-01-01", min_income: int = 0
) -> DataFrame:
    """Income and investment balances by decade of age at a given date."""
    b = Book(spark, base)
    as_of_d = F.to_date(F.lit(str(as_of)))
    dob = F.col("date_of_birth")
    age = (
        F.year(as_of_d)
        - F.year(dob)
        - F.when(
            (F.month(as_of_d) < F.month(dob))
            | ((F.month(as_of_d) == F.month(dob)) & (F.dayofmonth(as_of_d) < F.dayofmonth(dob))),
            1,
        ).otherwise(0)
    )
    inv = b.investors.select("customer_id", "annual_income", age.alias("age")).filter(
        F.col("age").isNotNull() & (F.col("age") >= 0)
    )
    if min_income > 0:
        inv = inv.filter(F.col("annual_income") >= min_income)
    inv = inv.withColumn("cohort", (F.floor(F.col("age") / 10) * 10).cast("int"))
    per_acc = b.accounts.select("account_id", "customer_id", "balance").join(
        _holdings_per_account(b), "account_id", "left"
    )
    per_cust = per_acc.groupBy("customer_id").agg(
        F.sum("balance").alias("bal"), F.sum("holding_value").alias("value")
    )
    rows = inv.join(per_cust, "customer_id", "left")
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("num_customers"),
        round_double(F.avg(F.col("annual_income").cast("decimal(38,0)")), 0).alias("avg_income"),
        money(F.sum("bal")).alias("total_balance"),
        money(F.coalesce(F.sum("value"), F.lit(0))).alias("total_investments"),
    ).orderBy("cohort")


def metric_by_risk_profile(spark: SparkSession, base: str, min_balance: float | None = None) -> DataFrame:
    """Customer count, account balance and portfolio value by risk profile.

    Each measure is aggregated at its own grain (investor, account, holding) before the
    results meet, so no measure is multiplied by the join.
    """
    b = Book(spark, base)
    inv = b.investors.filter(F.col("risk_profile").isNotNull()).select("customer_id", "risk_profile")
    acc = b.accounts.select("account_id", "customer_id", "balance").join(inv, "customer_id")
    if min_balance is not None:
        acc = acc.filter(F.col("balance") > F.lit(min_balance))
    per_acc = acc.join(_holdings_per_account(b), "account_id", "left")
    per = per_acc.groupBy("risk_profile").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        money(F.sum("balance")).alias("account_balance"),
        money(F.coalesce(F.sum("holding_value"), F.lit(0))).alias("portfolio_value"),
    )
    return per


# ---------------------------------------------------------------------------------------
# Transfers


def _known_transfers(b: Book) -> DataFrame:
    """Transfers whose sender and recipient both exist in accounts."""
    ids = b.accounts.select("account_id")
    t = b.transfers.join(ids.withColumnRenamed("account_id", "from_account_id"), "from_account_id", "left_semi")
    return t.join(ids.withColumnRenamed("account_id", "to_account_id"), "to_account_id", "left_semi")


def transaction_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number and total amount of transfers per status (null status its own group)."""
    b = Book(spark, base)
    return b.transfers.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_amount"),
    ).orderBy(_desc("count"), _asc("status"))


def active_senders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k accounts that sent the most transfers; the owner is attached after the cut."""
    b = Book(spark, base)
    per = b.transfers.groupBy("from_account_id").agg(
        F.count(F.lit(1)).alias("num_transactions"), F.sum("amount").alias("sent")
    )
    acc = b.accounts.select(F.col("account_id").alias("from_account_id"), "account_type", "customer_id")
    best = top_k(per.join(acc, "from_account_id"), [_desc("num_transactions"), _asc("from_account_id")], k)
    inv = b.investors.select("customer_id", full_name().alias("customer_name"))
    return (
        F.broadcast(best)
        .join(inv, "customer_id")
        .select(
            "customer_name",
            F.col("from_account_id").alias("account"),
            "account_type",
            "num_transactions",
            money("sent").alias("total_sent"),
        )
        .orderBy(_desc("num_transactions"), _asc("account"))
    )


def bidirectional_accounts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Accounts that both send and receive, ranked by total transfer count."""
    b = Book(spark, base)
    sent = b.transfers.groupBy(F.col("from_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("sent_count")
    )
    recv = b.transfers.groupBy(F.col("to_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("received_count")
    )
    acc = b.accounts.select("account_id", "customer_id", "account_type", "balance").join(
        b.investors.select("customer_id", full_name().alias("customer_name")), "customer_id"
    )
    rows = sent.join(recv, "account_id").join(acc, "account_id").withColumn(
        "_total", F.col("sent_count") + F.col("received_count")
    )
    best = top_k(rows, [_desc("_total"), _asc("account_id")], k)
    return best.select(
        "customer_name",
        F.col("account_id").alias("account"),
        F.col("account_type").alias("type"),
        money("balance").alias("balance"),
        "sent_count",
        "received_count",
    ).orderBy(F.desc(F.col("sent_count") + F.col("received_count")), _asc("account"))


def high_value_transfers(
    spark: SparkSession, base: str, above: float = 1000, since: str | None = None, k: int = 10
) -> DataFrame:
    """The largest transfers strictly above a threshold between known accounts."""
    b = Book(spark, base)
    t = b.transfers.filter(F.col("amount") > F.lit(above))
    if since is not None:
        t = t.filter(F.col("transaction_date") >= F.to_date(F.lit(str(since))))
    ids = b.accounts.select("account_id")
    t = t.join(ids.withColumnRenamed("account_id", "from_account_id"), "from_account_id", "left_semi").join(
        ids.withColumnRenamed("account_id", "to_account_id"), "to_account_id", "left_semi"
    )
    best = top_k(t, [_desc("amount"), _asc("transaction_id")], k)
    return best.select(
        "transaction_id",
        F.col("from_account_id").alias("sender"),
        F.col("to_account_id").alias("recipient"),
        money("amount").alias("amount"),
        F.col("transaction_date").alias("date"),
        "description",
    ).orderBy(_desc("amount"), _asc("transaction_id"))


def recent_transfers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The most recently dated transfers between known accounts."""
    b = Book(spark, base)
    t = _known_transfers(b).filter(F.col("transaction_date").isNotNull())
    best = top_k(t, [F.col("transaction_date").desc(), _asc("transaction_id")], k)
    return best.select(
        F.col("from_account_id").alias("from_account"),
        "transaction_id",
        money("amount").alias("amount"),
        F.col("transaction_date").alias("date"),
        F.col("to_account_id").alias("to_account"),
    ).orderBy(F.col("date").desc(), _asc("transaction_id"))


def account_statement(
    spark: SparkSession,
    base: str,
    account_id: str = "A00000000001",
    direction: str = "both",
    since: str | None = None,
) -> DataFrame:
    """Transfers one account sent or received since a date, newest first."""
    if direction not in ("sent", "received", "both"):
        raise ValueError("direction must be 'sent', 'received' or 'both'")
    b = Book(spark, base)
    # Only the account's own transfers are read and de-duplicated.
    t = b.where("transfers", (F.col("from_account_id") == account_id) | (F.col("to_account_id") == account_id))
    parts = []
    if direction in ("sent", "both"):
        parts.append(
            t.filter(F.col("from_account_id") == account_id).select(
                "*", F.lit("sent").alias("direction"), F.col("to_account_id").alias("counterparty")
            )
        )
    if direction in ("received", "both"):
        parts.append(
            t.filter(F.col("to_account_id") == account_id).select(
                "*", F.lit("received").alias("direction"), F.col("from_account_id").alias("counterparty")
            )
        )
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if since is not None:
        rows = rows.filter(F.col("transaction_date") >= F.to_date(F.lit(str(since))))
    return rows.select(
        "transaction_id",
        "direction",
        "counterparty",
        money("amount").alias("amount"),
        F.col("transaction_date").alias("date"),
        "transaction_time",
        "type",
        "status",
        "description",
    ).orderBy(
        F.col("date").desc_nulls_last(), F.col("transaction_time").desc_nulls_last(), _asc("transaction_id"), "direction"
    )


def account_flow_history(spark: SparkSession, base: str, account_ids: list[str] | None = None) -> DataFrame:
    """Per account, the sorted lists of transfers it sent and received.

    The lists are the output itself, so an account's list lives in one row; the transfers
    are grouped per account with a partial (map-side) collect before the shuffle.
    """
    b = Book(spark, base)
    acc = b.accounts.select("account_id")
    if account_ids is not None:
        acc = acc.filter(F.col("account_id").isin(list(account_ids)))

    def side(own: str, other: str) -> DataFrame:
        t = b.transfers.select(
            F.col(own).alias("account_id"),
            F.struct(
                "transaction_id", "type", money("amount").alias("amount"), F.col(other).alias("counterparty")
            ).alias("r"),
        )
        if account_ids is not None:
            t = t.filter(F.col("account_id").isin(list(account_ids)))
        return t.groupBy("account_id").agg(F.sort_array(F.collect_list("r")).alias("lst"))

    def reshape(c):
        return F.coalesce(
            F.transform(
                F.col(c),
                lambda r: F.struct(
                    r["type"].alias("type"),
                    r["transaction_id"].alias("transaction_id"),
                    r["amount"].alias("amount"),
                    r["counterparty"].alias("counterparty"),
                ),
            ),
            F.array().cast(
                "array<struct<type:string,transaction_id:string,amount:decimal(18,2),counterparty:string>>"
            ),
        )

    sent = side("from_account_id", "to_account_id").withColumnRenamed("lst", "s")
    recv = side("to_account_id", "from_account_id").withColumnRenamed("lst", "r")
    return (
        acc.join(sent, "account_id", "left")
        .join(recv, "account_id", "left")
        .select("account_id", reshape("s").alias("sent"), reshape("r").alias("received"))
    )


def monthly_volume(spark: SparkSession, base: str, since: str | None = None) -> DataFrame:
    """Transfer count, volume and average size per calendar month, newest first."""
    b = Book(spark, base)
    t = b.transfers.filter(F.col("transaction_date").isNotNull())
    if since is not None:
        t = t.filter(F.col("transaction_date") >= F.to_date(F.lit(str(since))))
    return (
        t.groupBy(
            F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money(F.sum("amount")).alias("total_volume"),
            round_double(F.avg("amount"), 2).alias("avg_transaction_size"),
        )
        .orderBy(F.desc("year"), F.desc("month"))
    )


def cross_bank_flow(spark: SparkSession, base: str, since: str | None = None, k: int = 10) -> DataFrame:
    """Money moving between different banks: count and amount per ordered bank pair.

    Transfers are first summed per account pair, so only one row per pair meets the
    account and bank tables.
    """
    b = Book(spark, base)
    t = b.transfers
    if since is not None:
        t = t.filter(F.col("transaction_date") >= F.to_date(F.lit(str(since))))
    pairs = t.groupBy("from_account_id", "to_account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    acc = b.accounts.join(b.banks.select("bank_id"), "bank_id", "left_semi").select("account_id", "bank_id")
    rows = pairs.join(
        acc.select(F.col("account_id").alias("from_account_id"), F.col("bank_id").alias("from_bank_id")),
        "from_account_id",
    ).join(
        acc.select(F.col("account_id").alias("to_account_id"), F.col("bank_id").alias("to_bank_id")),
        "to_account_id",
    )
    per = (
        rows.filter(F.col("from_bank_id") != F.col("to_bank_id"))
        .groupBy("from_bank_id", "to_bank_id")
        .agg(F.sum("n").alias("transaction_count"), F.sum("amt").alias("amt"))
    )
    best = top_k(per, [_desc("amt"), _asc("from_bank_id"), _asc("to_bank_id")], k)
    names = b.banks.select("bank_id", "name")
    return (
        best.join(names.select(F.col("bank_id").alias("from_bank_id"), F.col("name").alias("from_bank")), "from_bank_id")
        .join(names.select(F.col("bank_id").alias("to_bank_id"), F.col("name").alias("to_bank")), "to_bank_id")
        .select(
            "from_bank_id",
            "to_bank_id",
            "from_bank",
            "to_bank",
            F.col("transaction_count").cast("bigint").alias("transaction_count"),
            money("amt").alias("total_amount"),
        )
        .orderBy(_desc("total_amount"), _asc("from_bank_id"), _asc("to_bank_id"))
    )


def frequent_large_transfers(
    spark: SparkSession, base: str, above: float = 5000, min_count: int = 3
) -> DataFrame:
    """Investors who repeatedly send amounts strictly above a threshold."""
    b = Book(spark, base)
    t = b.transfers.filter(F.col("amount") > F.lit(above)).select(
        F.col("from_account_id").alias("account_id"), "amount"
    )
    acc = b.accounts.select("account_id", "customer_id")
    per = t.join(acc, "account_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("large_count"),
        F.sum("amount").alias("tot"),
        F.max("amount").alias("mx"),
    )
    inv = b.investors.select("customer_id", full_name().alias("customer_name"))
    return (
        per.filter(F.col("large_count") >= min_count)
        .join(inv, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "large_count",
            money("tot").alias("large_total"),
            money("mx").alias("max_amount"),
        )
    )


def money_flow_paths(
    spark: SparkSession, base: str, above: float = 10000, min_hops: int = 2, max_hops: int = 3
) -> DataFrame:
    """Chains of large transfers where each starts at the account the previous one paid.

    Paths grow one hop per join on (last account = next sender); a transfer may not repeat
    within a path, accounts may.
    """
    b = Book(spark, base)
    edges = b.transfers.filter(F.col("amount") > F.lit(above)).select(
        F.col("transaction_id").alias("t"),
        F.col("from_account_id").alias("src"),
        F.col("to_account_id").alias("dst"),
        F.col("amount").alias("amt"),
    )
    paths = edges.select(
        F.array("t").alias("transfer_ids"),
        F.array("src", "dst").alias("accounts"),
        F.col("dst").alias("last"),
        F.col("amt").alias("total"),
        F.lit(1).alias("hops"),
    )
    out = []
    if min_hops <= 1:
        out.append(paths)
    for hop in range(2, max_hops + 1):
        paths = (
            paths.join(edges, paths["last"] == edges["src"])
            .filter(~F.array_contains("transfer_ids", F.col("t")))
            .select(
                F.concat("transfer_ids", F.array("t")).alias("transfer_ids"),
                F.concat("accounts", F.array("dst")).alias("accounts"),
                F.col("dst").alias("last"),
                (F.col("total") + F.col("amt")).alias("total"),
                F.lit(hop).alias("hops"),
            )
        )
        if hop >= min_hops:
            out.append(paths)
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.select("transfer_ids", "accounts", F.col("hops").cast("int"), money("total").alias("total_amount"))


def stocks_per_company(spark: SparkSession, base: str) -> DataFrame:
    """Number of listed stocks per company, most first."""
    b = Book(spark, base)
    per = b.stocks.groupBy("company_id").agg(F.count(F.lit(1)).alias("stock_count"))
    return (
        per.join(b.companies.select("company_id", "name", "industry"), "company_id")
        .select("company_id", "name", "industry", "stock_count")
        .orderBy(F.desc("stock_count"), "company_id")
    )


def stocks_in_industry(spark: SparkSession, base: str, industry: str = "Solar Equipment") -> DataFrame:
    """Stocks of companies in one industry, by price."""
    b = Book(spark, base)
    comp = b.companies.filter(F.col("industry") == industry).select("company_id", F.col("name").alias("company"))
    return (
        b.stocks.join(comp, "company_id")
        .select("stock_id", "ticker", "company", money("current_price").alias("current_price"))
        .orderBy(_desc("current_price"), "stock_id")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, one view per table) stating what some of the queries above return.

TOP_PORTFOLIOS_SQL = r"""
WITH inv AS (SELECT DISTINCT * FROM investors),
     acc AS (SELECT DISTINCT * FROM accounts),
     hol AS (SELECT DISTINCT holding_id, account_id,
                    CASE WHEN regexp_full_match(current_value, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(current_value AS DECIMAL(24,6)) END AS v
             FROM holdings)
SELECT i.customer_id,
       i.first_name || ' ' || i.last_name AS customer_name,
       CAST(ROUND(SUM(h.v), 2) AS DECIMAL(18,2)) AS total_portfolio_value
FROM inv i JOIN acc a ON a.customer_id = i.customer_id JOIN hol h ON h.account_id = a.account_id
GROUP BY i.customer_id, i.first_name, i.last_name
HAVING SUM(h.v) IS NOT NULL
ORDER BY total_portfolio_value DESC, i.customer_id
LIMIT 10
"""

TRANSACTION_STATUS_SUMMARY_SQL = r"""
WITH t AS (SELECT DISTINCT transaction_id, status,
                  CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(amount AS DECIMAL(24,6)) END AS amt
           FROM transfers)
SELECT status, COUNT(*) AS count, CAST(ROUND(COALESCE(SUM(amt), 0), 2) AS DECIMAL(18,2)) AS total_amount
FROM t GROUP BY status
"""

STOCKS_PER_COMPANY_SQL = r"""
SELECT c.company_id, c.name, c.industry, COUNT(*) AS stock_count
FROM (SELECT DISTINCT * FROM stocks) s JOIN (SELECT DISTINCT * FROM companies) c ON s.company_id = c.company_id
GROUP BY c.company_id, c.name, c.industry
"""

BANK_DEPOSITS_SQL = r"""
WITH acc AS (SELECT DISTINCT account_id, bank_id,
                    CASE WHEN regexp_full_match(balance, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(balance AS DECIMAL(24,6)) END AS bal
             FROM accounts)
SELECT b.bank_id, b.name AS bank_name, b.bank_type, COUNT(*) AS num_accounts,
       CAST(ROUND(SUM(a.bal), 2) AS DECIMAL(18,2)) AS total_deposits
FROM (SELECT DISTINCT * FROM banks) b JOIN acc a ON a.bank_id = b.bank_id
GROUP BY b.bank_id, b.name, b.bank_type
ORDER BY total_deposits DESC NULLS LAST, b.bank_id
LIMIT 5
"""

HIGH_INCOME_INVESTORS_SQL = r"""
WITH inv AS (SELECT DISTINCT customer_id, first_name, last_name,
                    CASE WHEN regexp_full_match(annual_income, '[+-]?[0-9]+') THEN TRY_CAST(annual_income AS INTEGER) END AS annual_income,
                    CASE WHEN regexp_full_match(credit_score, '[+-]?[0-9]+') THEN TRY_CAST(credit_score AS INTEGER) END AS credit_score
             FROM investors)
SELECT customer_id, first_name, last_name, annual_income, credit_score
FROM inv WHERE annual_income > 100000 AND credit_score > 700
ORDER BY annual_income DESC, customer_id
LIMIT 10
"""

MULTI_BANK_CUSTOMERS_SQL = r"""
WITH inv AS (SELECT DISTINCT customer_id, first_name, last_name FROM investors),
     acc AS (SELECT DISTINCT a.customer_id, a.bank_id FROM accounts a JOIN (SELECT DISTINCT bank_id FROM banks) b USING (bank_id))
SELECT i.customer_id, i.first_name || ' ' || i.last_name AS customer_name,
       COUNT(*) AS num_banks, list_sort(list(a.bank_id)) AS bank_ids
FROM inv i JOIN acc a ON a.customer_id = i.customer_id
GROUP BY i.customer_id, i.first_name, i.last_name
HAVING COUNT(*) >= 2
"""

MONTHLY_VOLUME_SQL = r"""
WITH t AS (SELECT DISTINCT transaction_id,
                  CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(amount AS DECIMAL(24,6)) END AS amt,
                  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(transaction_date AS DATE) END AS d
           FROM transfers)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, COUNT(*) AS transaction_count,
       CAST(ROUND(SUM(amt), 2) AS DECIMAL(18,2)) AS total_volume,
       CAST(ROUND(AVG(amt), 2) AS DOUBLE) AS avg_transaction_size
FROM t WHERE d IS NOT NULL
GROUP BY 1, 2
ORDER BY year DESC, month DESC
"""

SECTOR_ALLOCATION_SQL = r"""
WITH hol AS (SELECT DISTINCT holding_id, account_id, stock_id,
                    CASE WHEN regexp_full_match(current_value, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(current_value AS DECIMAL(24,6)) END AS v
             FROM holdings),
     per AS (
       SELECT c.sector, CAST(ROUND(SUM(h.v), 2) AS DECIMAL(18,2)) AS sector_value
       FROM hol h
       JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = h.account_id
       JOIN (SELECT DISTINCT stock_id, company_id FROM stocks) s ON s.stock_id = h.stock_id
       JOIN (SELECT DISTINCT company_id, sector FROM companies) c ON c.company_id = s.company_id
       WHERE c.sector IS NOT NULL
       GROUP BY c.sector)
SELECT sector, sector_value,
       CAST(ROUND(sector_value * 100 / SUM(sector_value) OVER (), 2) AS DOUBLE) AS pct_of_total
FROM per
"""

CROSS_BANK_FLOW_SQL = r"""
WITH t AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id,
                  CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(amount AS DECIMAL(24,6)) END AS amt
           FROM transfers),
     ab AS (SELECT DISTINCT a.account_id, b.bank_id, b.name
            FROM accounts a JOIN (SELECT DISTINCT bank_id, name FROM banks) b ON a.bank_id = b.bank_id)
SELECT f.bank_id AS from_bank_id, g.bank_id AS to_bank_id, f.name AS from_bank, g.name AS to_bank,
       COUNT(*) AS transaction_count, CAST(ROUND(SUM(t.amt), 2) AS DECIMAL(18,2)) AS total_amount
FROM t JOIN ab f ON f.account_id = t.from_account_id JOIN ab g ON g.account_id = t.to_account_id
WHERE f.bank_id <> g.bank_id
GROUP BY 1, 2, 3, 4
ORDER BY total_amount DESC NULLS LAST, from_bank_id, to_bank_id
LIMIT 10
"""

STOCKS_IN_INDUSTRY_SQL = r"""
SELECT s.stock_id, s.ticker, c.name AS company,
       CAST(ROUND(CASE WHEN regexp_full_match(s.current_price, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(s.current_price AS DECIMAL(24,6)) END, 2) AS DECIMAL(18,2)) AS current_price
FROM (SELECT DISTINCT * FROM stocks) s JOIN (SELECT DISTINCT * FROM companies) c ON s.company_id = c.company_id
WHERE c.industry = 'Solar Equipment'
ORDER BY current_price DESC NULLS LAST, s.stock_id
"""

HIGH_VALUE_TRANSFERS_SQL = r"""
WITH t AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id, description,
                  CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(amount AS DECIMAL(24,6)) END AS amt,
                  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(transaction_date AS DATE) END AS d
           FROM transfers),
     ids AS (SELECT DISTINCT account_id FROM accounts)
SELECT transaction_id, from_account_id AS sender, to_account_id AS recipient,
       CAST(ROUND(amt, 2) AS DECIMAL(18,2)) AS amount, d AS date, description
FROM t
WHERE amt > 1000
  AND from_account_id IN (SELECT account_id FROM ids)
  AND to_account_id IN (SELECT account_id FROM ids)
ORDER BY amt DESC, transaction_id
LIMIT 10
"""
