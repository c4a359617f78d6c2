"""Time series and operational lists: monthly KPIs, daily balances, dormant
accounts, branch flows by month, card usage by hour, instalment schedules,
maturing loans and the audit of re-sent feed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, month_of, since, trailing_start
from ledgerlens.functions.shape import conform
from ledgerlens.functions.shares import in_shares
from ledgerlens.operators.loans import flat_rate_instalment
from ledgerlens.operators.measures import account_ledger, card_ledger, inflow, ledgers_in_shares, outflow
from ledgerlens.sources.bank import Bank

# English day names, Sunday first, in the numbering of Spark's dayofweek (1 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def monthly_kpi_trend(bank: Bank) -> DataFrame:
    """Per calendar month: new customers, accounts opened, postings and their
    net amount, card transactions and purchase amount (0 when none).

    Each source is reduced to months on its own and the four small results
    are stacked and summed, so no join between facts is needed.
    """
    zero = F.lit(Decimal("0.00")).cast("decimal(24,2)")
    cols = ["new_customers", "accounts_opened", "n_txns", "net_amount", "n_card_txns",
            "purchase_amount"]

    def frame(df: DataFrame, **values) -> DataFrame:
        base = {c: (zero if c in ("net_amount", "purchase_amount") else F.lit(0).cast("bigint"))
                for c in cols}
        base.update(values)
        return df.select("month", *[base[c].alias(c) for c in cols])

    customers = (bank.customers.where(F.col("created_at").isNotNull())
                 .groupBy(month_of("created_at").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    accounts = (bank.accounts.where(F.col("opened_on").isNotNull())
                .groupBy(month_of("opened_on").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    txns = (account_ledger(bank, "txn_timestamp", "amount")
            .groupBy(month_of("txn_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    cards = (card_ledger(bank, "txn_timestamp", "txn_type", "amount")
             .groupBy(month_of("txn_timestamp").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(F.col("txn_type") == "purchase", F.col("amount"))).alias("s")))
    stacked = (frame(customers, new_customers=F.col("n"))
               .unionByName(frame(accounts, accounts_opened=F.col("n")))
               .unionByName(frame(txns, n_txns=F.col("n"),
                                  net_amount=F.coalesce(F.col("s"), zero)))
               .unionByName(frame(cards, n_card_txns=F.col("n"),
                                  purchase_amount=F.coalesce(F.col("s"), zero))))
    out = stacked.groupBy("month").agg(*[F.sum(c).alias(c) for c in cols])
    return conform(out.orderBy("month"),
                   "month date, new_customers bigint, accounts_opened bigint, n_txns bigint, "
                   "net_amount decimal(24,2), n_card_txns bigint, purchase_amount decimal(24,2)")


def daily_account_balance_history(bank: Bank) -> DataFrame:
    """End-of-day balance per account on each day it has postings.

    The stored balance is the opening balance.  Postings are first summed per
    (account, day); the running total then runs over at most one row per day
    of an account, so even the busiest account forms a small window.
    """
    daily = (account_ledger(bank, "account_id", "txn_timestamp", "amount")
             .where(F.col("account_id").isNotNull())
             .groupBy("account_id", F.col("txn_timestamp").cast("date").alias("txn_date"))
             .agg(F.count(F.lit(1)).alias("n_txns"),
                  F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).alias("day_amount")))
    opening = bank.accounts.where(F.col("balance").isNotNull()).select("account_id", "balance")
    running = Window.partitionBy("account_id").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (daily.join(opening, "account_id")
           .withColumn("closing_balance", F.col("balance") + F.sum("day_amount").over(running)))
    return conform(out, "account_id bigint, txn_date date, n_txns bigint, day_amount decimal(24,2), "
                        "closing_balance decimal(38,2)")


def average_monthly_balance(bank: Bank, as_of: dt.date) -> DataFrame:
    """Average and lowest end-of-day balance per account and month, quiet days included.

    The stored balance is the opening balance.  Months run from an account's
    first posting to ``as_of``.  Each stretch between two posting days is one
    row until it is split at the month's ends, so days are never unfolded.
    """
    account = Window.partitionBy("account_id").orderBy("day")
    after = dt.timedelta(days=1) + as_of
    daily = (account_ledger(ledgers_in_shares(bank, "account_transactions"), "account_id", "txn_timestamp", "amount", end=after)
             .where(F.col("account_id").isNotNull())
             .groupBy("account_id", F.col("txn_timestamp").cast("date").alias("day"))
             .agg(F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).alias("net")))
    opening = (daily.groupBy("account_id").agg(F.trunc(F.min("day"), "month").alias("day"))
               .withColumn("net", F.lit(Decimal("0.00"))))
    stretches = (in_shares(daily.unionByName(opening), bank.account_transactions, "account_id")
                 .groupBy("account_id", "day").agg(F.sum("net").alias("net"))
                 .withColumn("net", F.sum("net").over(account).cast("decimal(24,2)"))
                 .withColumn("until", F.coalesce(F.lead("day").over(account), date_lit(after)))
                 .withColumn("month", F.explode(F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"),
                                                           F.expr("interval 1 month")))))
    days = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("day", "month"))
    monthly = (stretches.withColumn("days", days).groupBy("account_id", "month")
               .agg((F.sum(F.col("net") * F.col("days")) / F.sum("days").cast("decimal(4,0)")).alias("mean"),
                    F.min("net").alias("least")))
    out = (monthly.join(bank.accounts.where(F.col("balance").isNotNull()).select("account_id", "balance"), "account_id")
           .withColumn("avg_balance", F.round(F.col("balance") + F.col("mean"), 2))
           .withColumn("min_balance", F.col("balance") + F.col("least")))
    return conform(out, "account_id bigint, month date, avg_balance decimal(38,2), min_balance decimal(38,2)")


def dormancy_candidates(bank: Bank, as_of: dt.date, days: int = 365) -> DataFrame:
    """Accounts marked exactly 'active' without a posting since ``as_of - days``.

    Postings dated after ``as_of`` count as activity.  The latest posting per
    account needs no de-duplication.
    """
    last = (bank.account_transactions.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.max("txn_timestamp").alias("last_ts")))
    out = (bank.accounts.where(F.col("status") == "active")
           .select("account_id", "customer_id", "branch_id")
           .join(last, "account_id", "left")
           .where(F.col("last_ts").isNull() | ~since("last_ts", trailing_start(as_of, days)))
           .withColumn("last_txn_date", F.col("last_ts").cast("date")))
    return conform(out, "account_id bigint, customer_id bigint, branch_id bigint, last_txn_date date")


def branch_monthly_cash_flow(bank: Bank) -> DataFrame:
    """Money out and in per branch and calendar month, over all time."""
    per_account = (account_ledger(bank, "account_id", "txn_timestamp", "txn_type", "amount")
                   .where(F.col("account_id").isNotNull())
                   .groupBy("account_id", month_of("txn_timestamp").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(outflow()).alias("o"),
                        F.sum(inflow()).alias("i")))
    per_branch = (per_account.join(bank.accounts.select("account_id", "branch_id"), "account_id")
                  .groupBy("branch_id", "month")
                  .agg(F.sum("n").alias("n_txns"), F.sum("o").alias("outflows"),
                       F.sum("i").alias("inflows")))
    out = bank.branches.select("branch_id", "branch_name").join(per_branch, "branch_id")
    return conform(out, "branch_id bigint, branch_name string, month date, n_txns bigint, "
                        "outflows decimal(24,2), inflows decimal(24,2)")


def card_usage_by_hour_weekday(bank: Bank) -> DataFrame:
    """Card counts and purchase amounts by weekday and hour of day."""
    is_purchase = F.col("txn_type") == "purchase"
    counts = (card_ledger(bank, "txn_timestamp", "txn_type", "amount")
              .groupBy(F.dayofweek("txn_timestamp").alias("d"), F.hour("txn_timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_txns"), F.count_if(is_purchase).alias("n_purchases"),
                   F.coalesce(F.sum(F.when(is_purchase, F.col("amount"))), F.lit(Decimal("0.00")))
                   .alias("purchase_amount")))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    out = counts.withColumn("weekday", F.element_at(names, F.col("d")))
    return conform(out.orderBy("d", "hour"), "weekday string, hour int, n_txns bigint, "
                                             "n_purchases bigint, purchase_amount decimal(24,2)")


def loan_instalment_schedule(bank: Bank) -> DataFrame:
    """One row per instalment of every active loan at its flat-rate instalment.

    Due dates are the start date plus k calendar months, clamped to the last
    day of the month.
    """
    loans = bank.loans.where((F.col("status") == "active") & (F.col("term_months") >= 1)
                             & F.col("principal").isNotNull() & F.col("interest_rate").isNotNull()
                             & F.col("start_date").isNotNull())
    out = (loans.select("loan_id", "start_date", flat_rate_instalment().alias("amount"),
                        F.explode(F.sequence(F.lit(1), F.col("term_months"))).alias("instalment_no"))
           .withColumn("due_date", F.add_months("start_date", F.col("instalment_no"))))
    return conform(out, "loan_id bigint, instalment_no int, due_date date, amount decimal(38,2)")


def loans_maturing(bank: Bank, as_of: dt.date, days: int = 90) -> DataFrame:
    """Active loans whose last month of term ends after ``as_of`` and within ``days`` days."""
    maturity = F.add_months("start_date", F.col("term_months"))
    out = (bank.loans.where((F.col("status") == "active") & F.col("start_date").isNotNull()
                            & F.col("term_months").isNotNull())
           .withColumn("maturity_date", maturity)
           .where((F.col("maturity_date") > date_lit(as_of))
                  & (F.col("maturity_date") <= date_lit(as_of + dt.timedelta(days=days)))))
    return conform(out, "loan_id bigint, account_id bigint, loan_type string, "
                        "principal decimal(14,2), maturity_date date")


def _resent(df: DataFrame, key: str, source: str) -> DataFrame:
    # Group by whole rows first: each distinct version of an id, with how many
    # rows carry it.  Map-side partial aggregation folds identical copies
    # before the shuffle, and grouping treats nulls as equal.  Per id, the
    # copies are then the sum of those counts and are identical exactly when
    # there is one version.  Both steps pre-aggregate, so an id re-sent so
    # often that it holds a large share of the feed never gathers in one task.
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows"))
    return (versions.groupBy(key)
            .agg(F.sum("rows").alias("n_copies"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_copies") > 1)
            .select(F.lit(source).alias("source"), F.col(key).alias("txn_id"), "n_copies",
                    (F.col("n_versions") == 1).alias("identical")))


def resent_transaction_audit(bank: Bank) -> DataFrame:
    """Ids the feeds delivered more than once, with the number of copies and
    whether all copies are identical (nulls equal to nulls)."""
    out = (_resent(bank.account_transactions, "transaction_id", "account_transactions")
           .unionByName(_resent(bank.card_transactions, "card_txn_id", "card_transactions")))
    return conform(out, "source string, txn_id bigint, n_copies bigint, identical boolean")
