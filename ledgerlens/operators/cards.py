"""Card and merchant reports: the card base, limits, spend by category,
merchant and customer, and cash advances.

Card transactions are reduced per card (or per merchant) first; a popular
marketplace merchant or a busy card then adds one row to each join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import add_months, last_month_bounds, trailing_start, year_start
from ledgerlens.functions.money import avg2
from ledgerlens.functions.ordering import top_k
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import card_ledger, per_card_to_account
from ledgerlens.sources.bank import Bank

SPENDER_COLUMNS = "customer_id bigint, full_name string, n_transactions bigint, total_spent decimal(24,2)"


def cards_by_network_status(bank: Bank) -> DataFrame:
    out = bank.cards.groupBy("network", "status").agg(F.count(F.lit(1)).alias("n_cards"))
    return conform(out.orderBy(F.asc_nulls_last("network"), F.asc_nulls_last("status")),
                   "network string, status string, n_cards bigint")


def avg_limit_by_network(bank: Bank) -> DataFrame:
    """Average credit limit per network over every card that has one."""
    out = bank.cards.groupBy("network").agg(avg2("credit_limit").alias("avg_credit_limit"))
    return conform(out.orderBy(F.asc_nulls_last("network")),
                   "network string, avg_credit_limit decimal(38,2)")


def category_purchases_last_month(bank: Bank, as_of: dt.date) -> DataFrame:
    """Purchase amount per merchant category in the month before ``as_of``'s month."""
    start, end = last_month_bounds(as_of)
    per_merchant = (card_ledger(bank, "merchant_id", "amount", where=F.col("txn_type") == "purchase",
                                start=start, end=end)
                    .where(F.col("merchant_id").isNotNull())
                    .groupBy("merchant_id").agg(F.sum("amount").alias("s")))
    out = (per_merchant.join(bank.merchants.select("merchant_id", "category"), "merchant_id")
           .groupBy("category").agg(F.sum("s").alias("total_purchase_amount")))
    return conform(out.orderBy(F.desc_nulls_first("total_purchase_amount")),
                   "category string, total_purchase_amount decimal(24,2)")


def _spenders(bank: Bank, window: tuple[dt.date | None, dt.date | None], purchases_only: bool,
              n: int) -> DataFrame:
    """Top ``n`` customers by purchase amount over the card transactions ``where`` selects.

    With ``purchases_only`` only purchases are counted and summed; otherwise
    every transaction is counted and non-purchases add 0 to the amount.
    """
    is_purchase = F.col("txn_type") == "purchase"
    where = None
    if purchases_only:
        where = is_purchase
        spent = F.sum("amount")
    else:
        spent = F.sum(F.when(is_purchase, F.col("amount")).otherwise(F.lit(0)))
    per_card = (card_ledger(bank, "card_id", "txn_type", "amount", where=where,
                            start=window[0], end=window[1])
                .where(F.col("card_id").isNotNull())
                .groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), spent.alias("s")))
    per_account = per_card_to_account(per_card, bank, [F.sum("n").alias("n"), F.sum("s").alias("s")])
    per_customer = (per_account.join(bank.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id")
                    .agg(F.sum("n").alias("n_transactions"), F.sum("s").alias("total_spent")))
    out = bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
    return conform(top_k(out, "total_spent", n, "customer_id"), SPENDER_COLUMNS)


def top_card_spenders(bank: Bank, n: int = 50) -> DataFrame:
    """Top customers by all-time purchases, with their count of card transactions of every type."""
    return _spenders(bank, (None, None), purchases_only=False, n=n)


def top_card_spenders_window(bank: Bank, as_of: dt.date, before: dt.date | str = "2025-01-01",
                             n: int = 100) -> DataFrame:
    """:func:`top_card_spenders` over ``[as_of - 1 year, before)``.

    ``before`` is a fixed cut-off, so the window is empty once ``as_of`` is a
    year past it.
    """
    cutoff = before if isinstance(before, dt.date) else dt.date.fromisoformat(before)
    return _spenders(bank, (add_months(as_of, -12), cutoff), purchases_only=False, n=n)


def top_card_purchasers(bank: Bank, n: int = 50) -> DataFrame:
    """Top customers by all-time purchases, counting purchases only."""
    return _spenders(bank, (None, None), purchases_only=True, n=n)


def top_card_purchasers_ytd(bank: Bank, as_of: dt.date, n: int = 100) -> DataFrame:
    """:func:`top_card_purchasers` from 1 January through the end of ``as_of``."""
    window = (year_start(as_of), as_of + dt.timedelta(days=1))
    return _spenders(bank, window, purchases_only=True, n=n)


def card_cash_advances(bank: Bank, as_of: dt.date, days: int = 90) -> DataFrame:
    """Cash-advance amount per card from ``as_of - days`` on; cards with only
    other activity in the window show 0."""
    recent = card_ledger(bank, "card_id", "txn_type", "amount", start=trailing_start(as_of, days))
    out = recent.groupBy("card_id").agg(
        F.sum(F.when(F.col("txn_type") == "cash_advance", F.col("amount")).otherwise(F.lit(0)))
        .alias("total_spent"))
    return conform(out.orderBy(F.desc_nulls_first("total_spent"), "card_id"),
                   "card_id bigint, total_spent decimal(24,2)")


def top_merchants(bank: Bank, as_of: dt.date, days: int = 60, n: int = 30) -> DataFrame:
    """Top merchants by card amount of every type from ``as_of - days`` on."""
    per_merchant = (card_ledger(bank, "merchant_id", "amount", start=trailing_start(as_of, days))
                    .where(F.col("merchant_id").isNotNull())
                    .groupBy("merchant_id").agg(F.sum("amount").alias("total_spent")))
    out = bank.merchants.select("merchant_id", "merchant_name", "category").join(per_merchant,
                                                                                 "merchant_id")
    return conform(top_k(out, "total_spent", n, "merchant_id"),
                   "merchant_id bigint, merchant_name string, category string, "
                   "total_spent decimal(24,2)")


def null_count_cardholders(bank: Bank) -> DataFrame:
    """Cardholders whose count of card transactions is null.

    A count is never null, so the result is always empty; the counts are
    still computed per card and rolled up as the question states.
    """
    per_card = bank.card_transactions.groupBy("card_id").agg(F.count("card_txn_id").alias("n"))
    held = (bank.cards.select("card_id", "account_id")
            .join(bank.accounts.select("account_id", "customer_id"), "account_id")
            .join(per_card, "card_id", "left")
            .groupBy("customer_id").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n_transactions")))
    out = (bank.customers.select("customer_id", "full_name").join(held, "customer_id")
           .where(F.col("n_transactions").isNull()))
    return conform(out, "customer_id bigint, full_name string, n_transactions bigint")


def idle_cardholders(bank: Bank) -> DataFrame:
    """Customers holding cards none of which has a card transaction.

    The transaction side is reduced to distinct card ids before the join.
    """
    used = (bank.card_transactions.select("card_id").where(F.col("card_id").isNotNull()).distinct()
            .withColumn("used", F.lit(1)))
    per_customer = (bank.cards.select("card_id", "account_id")
                    .join(bank.accounts.select("account_id", "customer_id"), "account_id")
                    .join(used, "card_id", "left")
                    .groupBy("customer_id").agg(F.max("used").alias("any_used")))
    out = (bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
           .where(F.col("any_used").isNull()))
    return conform(out, "customer_id bigint, full_name string")
