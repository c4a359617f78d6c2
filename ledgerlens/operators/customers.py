"""Customer and account reports: where customers live, how the book grows,
what each branch holds and which products customers use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.functions.money import avg2
from ledgerlens.functions.ordering import top_k
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import product_counts_by_customer
from ledgerlens.sources.bank import Bank


def customers_by_state(bank: Bank) -> DataFrame:
    """Customers per state as stored (null is a group), largest first."""
    out = bank.customers.groupBy("state").agg(F.count(F.lit(1)).alias("total_customers"))
    return conform(out.orderBy(F.desc("total_customers"), F.asc_nulls_last("state")),
                   "state string, total_customers bigint")


def new_customers_by_month(bank: Bank) -> DataFrame:
    """Customers created per calendar month; null created_at is one group."""
    out = (bank.customers.groupBy(month_of("created_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("new_customers")))
    return conform(out.orderBy(F.asc_nulls_last("month")), "month date, new_customers bigint")


def branch_account_status(bank: Bank) -> DataFrame:
    """Accounts per branch and status; a branch without accounts shows (null, 0).

    Accounts are counted per (branch, status) before meeting the branches, so
    the join sees one row per group rather than every account.
    """
    per_status = (bank.accounts.where(F.col("branch_id").isNotNull())
                  .groupBy("branch_id", "status").agg(F.count("account_id").alias("n")))
    out = (bank.branches.select("branch_id", "branch_name")
           .join(per_status, "branch_id", "left")
           .withColumn("total_accounts", F.coalesce("n", F.lit(0))))
    return conform(out.orderBy("branch_id", F.asc_nulls_last("status")),
                   "branch_id bigint, branch_name string, status string, total_accounts bigint")


def branch_deposits(bank: Bank) -> DataFrame:
    """Balance held at each branch over all accounts; null when there is none."""
    sums = (bank.accounts.where(F.col("branch_id").isNotNull())
            .groupBy("branch_id").agg(F.sum("balance").alias("total_diposit_balance")))
    out = bank.branches.select("branch_id", "branch_name").join(sums, "branch_id", "left")
    return conform(out.orderBy(F.desc_nulls_first("total_diposit_balance"), "branch_id"),
                   "branch_id bigint, branch_name string, total_diposit_balance decimal(24,2)")


def top_customers_by_balance(bank: Bank, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest summed balance (all-null sums rank first)."""
    sums = (bank.accounts.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.sum("balance").alias("total_balance")))
    joined = bank.customers.select("customer_id", "full_name", "city").join(sums, "customer_id")
    return conform(top_k(joined, "total_balance", n, "customer_id"),
                   "customer_id bigint, full_name string, city string, total_balance decimal(24,2)")


def avg_balance_by_type(bank: Bank) -> DataFrame:
    """Average non-null balance per account type, rounded once to 2 decimals."""
    out = bank.accounts.groupBy("account_type").agg(avg2("balance").alias("avg_balance"))
    return conform(out.orderBy(F.asc_nulls_last("account_type")),
                   "account_type string, avg_balance decimal(38,2)")


def accounts_opened_by_month(bank: Bank) -> DataFrame:
    """Accounts per opening month; the period column keeps the name ``date_trunc``."""
    out = (bank.accounts.groupBy(month_of("opened_on").alias("date_trunc"))
           .agg(F.count(F.lit(1)).alias("accounts_opened")))
    return conform(out.orderBy(F.asc_nulls_last("date_trunc")),
                   "date_trunc date, accounts_opened bigint")


def product_penetration(bank: Bank) -> DataFrame:
    """Every customer with independent counts of accounts, cards and loans."""
    return conform(product_counts_by_customer(bank),
                   "customer_id bigint, full_name string, accounts bigint, cards bigint, loans bigint")


def non_active_account_holders(bank: Bank) -> DataFrame:
    """Each customer with each distinct non-null account status other than exactly 'active'.

    Customers who also hold an active account still appear; customers with no
    account do not (see :func:`customers_without_active_account`).
    """
    pairs = (bank.accounts
             .where(F.col("status").isNotNull() & (F.col("status") != "active")
                    & F.col("customer_id").isNotNull())
             .select("customer_id", "status").distinct())
    out = bank.customers.select("customer_id", "full_name").join(pairs, "customer_id")
    return conform(out, "customer_id bigint, full_name string, status string")


def customers_without_active_account(bank: Bank) -> DataFrame:
    """Customers with no account whose status is exactly 'active', account-less ones included."""
    active = (bank.accounts.where((F.col("status") == "active") & F.col("customer_id").isNotNull())
              .select("customer_id").distinct())
    out = bank.customers.select("customer_id", "full_name").join(active, "customer_id", "left_anti")
    return conform(out, "customer_id bigint, full_name string")
