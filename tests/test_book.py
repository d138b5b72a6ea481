"""Restricting a book table before de-duplication gives the same rows as after it."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakegraph.sources.book import Book


def test_where_equals_filtering_the_clean_table(spark, odd):
    b = Book(spark, odd)
    busy = b.transfers.groupBy("from_account_id").count().orderBy(F.desc("count"), "from_account_id").first()[0]
    cond = (F.col("from_account_id") == busy) | (F.col("to_account_id") == busy)
    early = sorted(map(tuple, b.where("transfers", cond).collect()), key=str)
    late = sorted(map(tuple, b.transfers.filter(cond).collect()), key=str)
    assert early == late and early
    acc = b.accounts.filter(F.col("customer_id").isNotNull()).limit(5).select("account_id")
    a = sorted(map(tuple, b.where("holdings", key_in=("account_id", acc)).collect()), key=str)
    c = sorted(map(tuple, b.holdings.join(acc, "account_id", "left_semi").collect()), key=str)
    assert a == c
