"""Net balance reports.

Net balance is the stored balance (taken as an opening balance) plus every
account posting minus every card transaction, over all time and every
status.  All three figures are reduced to one row per account first
(:func:`account_money_totals`), so customers are reached through one
one-to-one join per account.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import top_k
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import account_money_totals
from ledgerlens.sources.bank import Bank

CUSTOMER_NET_COLUMNS = ("customer_id bigint, full_name string, total_account_balance decimal(24,2), "
                        "total_transactions decimal(24,2), total_card_transactions decimal(24,2), "
                        "net_balance decimal(38,2)")


def customer_net_figures(bank: Bank) -> DataFrame:
    """Every customer with the three sums (0 when empty) and their net."""
    per_customer = (account_money_totals(bank).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("balance").alias("b"), F.sum("txn_sum").alias("t"),
                         F.sum("card_sum").alias("c")))
    zero = F.lit(Decimal("0.00"))
    out = (bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id", "left")
           .select("customer_id", "full_name",
                   F.coalesce("b", zero).alias("total_account_balance"),
                   F.coalesce("t", zero).alias("total_transactions"),
                   F.coalesce("c", zero).alias("total_card_transactions")))
    return out.withColumn("net_balance", F.col("total_account_balance") + F.col("total_transactions")
                          - F.col("total_card_transactions"))


def customer_net_balance(bank: Bank) -> DataFrame:
    """Customers with any non-zero sum, with their balances, flows and net."""
    out = customer_net_figures(bank).where((F.col("total_account_balance") != 0)
                                           | (F.col("total_transactions") != 0)
                                           | (F.col("total_card_transactions") != 0))
    return conform(out, CUSTOMER_NET_COLUMNS)


def richest_customers(bank: Bank, n: int = 50) -> DataFrame:
    """Top ``n`` customers by net balance among those whose stored balances do not sum to 0."""
    out = customer_net_figures(bank).where(F.col("total_account_balance") != 0)
    return conform(top_k(out, "net_balance", n, "customer_id"), CUSTOMER_NET_COLUMNS)


def account_net_figures(bank: Bank, *customer_columns: str) -> DataFrame:
    per_account = account_money_totals(bank)
    cust = bank.customers.select("customer_id", "full_name", *customer_columns)
    return (per_account.join(cust, "customer_id")
            .withColumn("account_balance", F.col("balance"))
            .withColumn("net_balance", F.col("balance") + F.col("txn_sum") - F.col("card_sum")))


def account_net_balance(bank: Bank) -> DataFrame:
    """Every customer-owned account with its net; a null balance gives a null net."""
    return conform(account_net_figures(bank),
                   "customer_id bigint, full_name string, account_id bigint, "
                   "account_balance decimal(14,2), net_balance decimal(38,2)")


def low_balance_accounts(bank: Bank, threshold: Decimal | str | float = Decimal("10000.00")) -> DataFrame:
    """Customer accounts whose net is at or below ``threshold``, with the phone."""
    limit = F.lit(Decimal(str(threshold)))
    out = account_net_figures(bank, "phone").where(F.col("net_balance") <= limit)
    return conform(out, "customer_id bigint, full_name string, phone string, account_id bigint, "
                        "account_balance decimal(14,2), net_balance decimal(38,2)")


def account_count(bank: Bank) -> DataFrame:
    """One row: the number of accounts."""
    return conform(bank.accounts.agg(F.count("account_id").alias("count")), "count bigint")
