"""Customer-360 reports: cards held, lifetime card spend, loan and card
cross-holding, and salary accounts per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import (card_ledger, per_card_to_account,
                                           product_counts_by_account, product_counts_by_customer)
from ledgerlens.sources.bank import Bank


def cards_per_customer(bank: Bank) -> DataFrame:
    """Every customer's number of cards, 0 included."""
    out = product_counts_by_customer(bank).select("customer_id", "full_name",
                                                  F.col("cards").alias("n_cards"))
    return conform(out, "customer_id bigint, full_name string, n_cards bigint")


def lifetime_card_spend(bank: Bank) -> DataFrame:
    """Per customer, the all-time sum of card amounts of every type.

    The column keeps the name ``n_cards`` although it holds money.  Customers
    whose sum is null (no card transaction, or only null amounts) are absent.
    """
    per_card = card_ledger(bank, "card_id", "amount").groupBy("card_id").agg(F.sum("amount").alias("s"))
    per_account = per_card_to_account(per_card, bank, [F.sum("s").alias("s")])
    per_customer = (per_account.join(bank.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id").agg(F.sum("s").alias("n_cards")))
    out = (bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
           .where(F.col("n_cards").isNotNull()))
    return conform(out, "customer_id bigint, full_name string, n_cards decimal(24,2)")


def loan_and_card_holders(bank: Bank) -> DataFrame:
    """Customers with a loan and a card, with the counts a join of every account
    to both its loans and its cards produces.

    An account with L loans and C cards yields L·max(C, 1) loan rows and
    C·max(L, 1) card rows in such a join; the counts are computed from L and C
    directly instead of materialising the fan-out.
    """
    per_account = product_counts_by_account(bank).where(F.col("customer_id").isNotNull())
    fan = per_account.groupBy("customer_id").agg(
        F.sum(F.col("n_loans") * F.greatest("n_cards", F.lit(1))).alias("n_loans"),
        F.sum(F.col("n_cards") * F.greatest("n_loans", F.lit(1))).alias("n_cards"))
    out = (bank.customers.select("customer_id", "full_name").join(fan, "customer_id")
           .where((F.col("n_loans") >= 1) & (F.col("n_cards") >= 1)))
    return conform(out, "customer_id bigint, full_name string, n_loans bigint, n_cards bigint")


def loan_and_card_counts(bank: Bank) -> DataFrame:
    """Customers holding both a loan and a card, with their true counts."""
    out = (product_counts_by_customer(bank).where((F.col("loans") >= 1) & (F.col("cards") >= 1))
           .select("customer_id", "full_name", F.col("loans").alias("n_loans"),
                   F.col("cards").alias("n_cards")))
    return conform(out, "customer_id bigint, full_name string, n_loans bigint, n_cards bigint")


def salary_accounts_by_branch(bank: Bank) -> DataFrame:
    """Salary accounts (type exactly 'salary') at every branch, 0 included."""
    per_branch = (bank.accounts.where((F.col("account_type") == "salary")
                                      & F.col("branch_id").isNotNull())
                  .groupBy("branch_id").agg(F.count(F.lit(1)).alias("n")))
    out = (bank.branches.select("branch_id", "branch_name").join(per_branch, "branch_id", "left")
           .withColumn("salary_accounts", F.coalesce("n", F.lit(0))))
    return conform(out.orderBy("branch_id"),
                   "branch_id bigint, branch_name string, salary_accounts bigint")
