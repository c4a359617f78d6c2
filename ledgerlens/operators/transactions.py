"""Account-transaction reports: channel mix, cash flow, activity and recency.

Every report reads the ledger through :func:`account_ledger`, which filters
and prunes before removing re-sent copies, and reduces postings to one row
per account (or account and channel) before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (calendar_age, date_lit, last_month_bounds, padded_name, since,
                                        trailing_start)
from ledgerlens.functions.money import avg2
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import account_ledger, customer_accounts, inflow, outflow
from ledgerlens.sources.bank import Bank

PAYMENT_DESCRIPTIONS = ["Withdrawal", "Transfer Out", "Interest", "Fee"]


def channel_mix(bank: Bank, as_of: dt.date, days: int = 90) -> DataFrame:
    """Count and signed sum per channel from ``as_of - days`` on (no upper bound)."""
    recent = account_ledger(bank, "channel", "amount", start=trailing_start(as_of, days))
    out = recent.groupBy("channel").agg(F.count(F.lit(1)).alias("txn_count"),
                                        F.sum("amount").alias("total_amount"))
    return conform(out.orderBy(F.desc("txn_count"), F.asc_nulls_last("channel")),
                   "channel string, txn_count bigint, total_amount decimal(24,2)")


def channel_counts(bank: Bank, as_of: dt.date, days: int = 90) -> DataFrame:
    """Transaction count per channel over the same window as :func:`channel_mix`."""
    recent = account_ledger(bank, "channel", start=trailing_start(as_of, days))
    out = recent.groupBy("channel").agg(F.count(F.lit(1)).alias("transaction_count"))
    return conform(out.orderBy(F.desc("transaction_count"), F.asc_nulls_last("channel")),
                   "channel string, transaction_count bigint")


def payments_by_channel(bank: Bank) -> DataFrame:
    """Per account and channel, the amount of postings described exactly as
    Withdrawal, Transfer Out, Interest or Fee (the description, not the type)."""
    per_account = (account_ledger(bank, "account_id", "channel", "amount",
                                  where=F.col("description").isin(PAYMENT_DESCRIPTIONS))
                   .where(F.col("account_id").isNotNull())
                   .groupBy("account_id", "channel").agg(F.sum("amount").alias("sum")))
    out = per_account.join(customer_accounts(bank, "full_name"), "account_id")
    return conform(out, "account_id bigint, full_name string, channel string, sum decimal(24,2)")


def monthly_txn_counts(bank: Bank) -> DataFrame:
    """Postings per year and English month name (blank-padded to 9 characters)."""
    ts = F.col("txn_timestamp")
    counts = (account_ledger(bank, "txn_timestamp")
              .groupBy(F.year(ts).alias("t_year"), F.month(ts).alias("m"))
              .agg(F.count(F.lit(1)).alias("total_transactions")))
    out = counts.withColumn("t_month", padded_name(F.make_date("t_year", "m", F.lit(1)), "MMMM"))
    return conform(out.orderBy("t_year", "m"),
                   "t_year int, t_month string, total_transactions bigint")


def avg_txn_by_type(bank: Bank) -> DataFrame:
    """Average signed amount per transaction type, rounded once to 2 decimals."""
    out = (account_ledger(bank, "txn_type", "amount")
           .groupBy("txn_type").agg(avg2("amount").alias("avg_transaction")))
    return conform(out.orderBy(F.asc_nulls_last("txn_type")),
                   "txn_type string, avg_transaction decimal(38,2)")


def weekend_txns(bank: Bank) -> DataFrame:
    """All-time postings on Saturdays and on Sundays (names padded to 9 characters)."""
    dow = F.dayofweek("txn_timestamp")  # Sunday = 1, Saturday = 7
    counts = (account_ledger(bank, "txn_timestamp", where=dow.isin(1, 7))
              .groupBy(F.dayofweek("txn_timestamp").alias("d"))
              .agg(F.count(F.lit(1)).alias("txn_count")))
    out = counts.withColumn(
        "txn_day", F.when(F.col("d") == 7, "Saturday ").otherwise("Sunday   "))
    return conform(out.orderBy(F.desc("d")), "txn_day string, txn_count bigint")


def account_net_inflow(bank: Bank, as_of: dt.date, days: int = 90) -> DataFrame:
    """Every customer-owned account with its lifetime posting count and its net
    amount from ``as_of - days`` on; both 0 when there is nothing.

    One pass over the ledger computes both figures with a conditional sum.
    """
    start = trailing_start(as_of, days)
    per_account = (account_ledger(bank, "account_id", "txn_timestamp", "amount")
                   .where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.when(since("txn_timestamp", start), F.col("amount"))).alias("s")))
    out = (customer_accounts(bank, "full_name").join(per_account, "account_id", "left")
           .select("account_id", "full_name",
                   F.coalesce("n", F.lit(0)).alias("total_transaction"),
                   F.coalesce("s", F.lit(0)).alias("total_netflow")))
    return conform(out, "account_id bigint, full_name string, total_transaction bigint, "
                        "total_netflow decimal(24,2)")


def null_id_transactions(bank: Bank) -> DataFrame:
    """Customer postings whose transaction id is null.

    Ids are never null in a valid ledger, so the result is empty; the filter
    is pushed into the scan, so checking costs one pass over a single column.
    """
    nulls = (bank.account_transactions.where(F.col("transaction_id").isNull())
             .select("account_id", "transaction_id"))
    out = customer_accounts(bank, "full_name").join(nulls, "account_id")
    return conform(out, "customer_id bigint, full_name string, account_id bigint, "
                        "transaction_id bigint")


def branch_txns_last_month(bank: Bank, as_of: dt.date) -> DataFrame:
    """Postings per branch during the calendar month before ``as_of``'s month."""
    start, end = last_month_bounds(as_of)
    per_account = (account_ledger(bank, "account_id", start=start, end=end)
                   .where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
    per_branch = (per_account.join(bank.accounts.select("account_id", "branch_id"), "account_id")
                  .groupBy("branch_id").agg(F.sum("n").alias("txn_count")))
    out = bank.branches.select("branch_id", "branch_name").join(per_branch, "branch_id")
    return conform(out.orderBy("branch_id"), "branch_id bigint, branch_name string, txn_count bigint")


def _last_txn_dates(bank: Bank) -> DataFrame:
    # The latest posting is the same with or without re-sent copies, so this
    # needs no de-duplication; partial aggregation absorbs busy accounts.
    return (bank.account_transactions.groupBy("account_id")
            .agg(F.max("txn_timestamp").cast("date").alias("last_txn_date")))


def age_of_last_txn(bank: Bank, as_of: dt.date) -> DataFrame:
    """Calendar age (years, months, days and its text) from each account's
    latest posting date to ``as_of``; null and unknown account ids included."""
    last = _last_txn_dates(bank)
    age = calendar_age(F.col("last_txn_date"), as_of)
    out = last.select("account_id", age["text"].alias("days_since_last_transaction"),
                      age["years"].alias("age_years"), age["months"].alias("age_months"),
                      age["days"].alias("age_days"))
    return conform(out, "account_id bigint, days_since_last_transaction string, age_years int, "
                        "age_months int, age_days int")


def days_since_last_txn(bank: Bank, as_of: dt.date) -> DataFrame:
    """Whole days from each account's latest posting date to ``as_of``."""
    last = _last_txn_dates(bank).where(F.col("account_id").isNotNull())
    out = last.withColumn("days_since", F.datediff(date_lit(as_of), F.col("last_txn_date")))
    return conform(out, "account_id bigint, last_txn_date date, days_since int")


def _cash_flow(bank: Bank, as_of: dt.date, days: int, by_channel: bool) -> DataFrame:
    keys = ["account_id", "channel"] if by_channel else ["account_id"]
    recent = account_ledger(bank, "account_id", "channel", "txn_type", "amount",
                            start=trailing_start(as_of, days))
    per_account = (recent.where(F.col("account_id").isNotNull()).groupBy(*keys)
                   .agg(F.sum(outflow()).alias("o"), F.sum(inflow()).alias("i")))
    group = ["branch_id", "channel"] if by_channel else ["branch_id"]
    per_branch = (per_account.join(bank.accounts.select("account_id", "branch_id"), "account_id")
                  .groupBy(*group).agg(F.sum("o").alias("outflows"), F.sum("i").alias("inflows")))
    return bank.branches.select("branch_id", "branch_name").join(per_branch, "branch_id")


def branch_cash_flow(bank: Bank, as_of: dt.date, days: int = 60) -> DataFrame:
    """Money out (shown positive) and in per branch from ``as_of - days`` on."""
    out = _cash_flow(bank, as_of, days, by_channel=False)
    return conform(out.orderBy("branch_id"), "branch_id bigint, branch_name string, "
                                             "outflows decimal(24,2), inflows decimal(24,2)")


def branch_channel_cash_flow(bank: Bank, as_of: dt.date, days: int = 60) -> DataFrame:
    """:func:`branch_cash_flow` split by channel."""
    out = _cash_flow(bank, as_of, days, by_channel=True)
    return conform(out.orderBy("branch_id", F.asc_nulls_last("channel")),
                   "branch_id bigint, branch_name string, channel string, "
                   "outflows decimal(24,2), inflows decimal(24,2)")


def accounts_without_txns(bank: Bank) -> DataFrame:
    """Customer-owned accounts that never had a posting.

    The ledger side is reduced to its distinct account ids first, so a busy
    account contributes one row to the anti-join instead of all its postings.
    """
    used = bank.account_transactions.select("account_id").where(
        F.col("account_id").isNotNull()).distinct()
    out = customer_accounts(bank, "full_name").join(used, "account_id", "left_anti")
    return conform(out, "customer_id bigint, full_name string, account_id bigint")
