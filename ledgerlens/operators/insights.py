"""Further bank insights: early churn signals, where card spend goes by
region, branch liquidity day by day, cards used in two states at once, and
how long customers of each joining month stay active."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.functions.money import percent, rounded_ratio
from ledgerlens.functions.shape import conform
from ledgerlens.functions.shares import in_shares
from ledgerlens.operators.measures import INFLOW_TYPES, account_ledger, card_ledger, ledgers_in_shares
from ledgerlens.sources.bank import Bank


def customer_churn_signals(bank: Bank, as_of: dt.date, days: int = 90) -> DataFrame:
    """Active accounts whose money coming in fell by more than half.

    Inflows (deposits, incoming transfers, interest) over the ``days`` days up
    to and including ``as_of`` are compared with the ``days`` days before
    them.  Accounts with no inflow in the earlier period are not judged.
    """
    end = as_of + dt.timedelta(days=1)
    mid = end - dt.timedelta(days=days)
    start = mid - dt.timedelta(days=days)
    rows = account_ledger(bank, "account_id", "txn_timestamp", "amount",
                          where=F.col("txn_type").isin(INFLOW_TYPES), start=start, end=end)
    recent = F.col("txn_timestamp") >= F.lit(mid.isoformat()).cast("timestamp_ntz")
    zero = F.lit(Decimal("0.00"))
    per_account = (rows.where(F.col("account_id").isNotNull()).groupBy("account_id")
                   .agg(F.coalesce(F.sum(F.when(~recent, F.col("amount"))), zero).alias("prior_inflow"),
                        F.coalesce(F.sum(F.when(recent, F.col("amount"))), zero).alias("recent_inflow")))
    out = (bank.accounts.where(F.col("status") == "active")
           .select("account_id", "customer_id", "branch_id").join(per_account, "account_id")
           .where((F.col("prior_inflow") > 0) & (F.col("recent_inflow") * 2 < F.col("prior_inflow")))
           .withColumn("drop_pct", percent(F.col("prior_inflow") - F.col("recent_inflow"),
                                           F.col("prior_inflow"))))
    return conform(out, "account_id bigint, customer_id bigint, branch_id bigint, "
                        "prior_inflow decimal(24,2), recent_inflow decimal(24,2), drop_pct decimal(38,2)")


def category_share_by_state(bank: Bank) -> DataFrame:
    """Card purchase amount per customer state, month and merchant category,
    with the category's share of the state's purchases that month.

    Purchases are summed per (card, merchant, month) first; the chain of
    lookups to account, customer and merchant then joins one row per group.
    """
    per_card = (card_ledger(bank, "card_id", "merchant_id", "txn_timestamp", "amount",
                            where=F.col("txn_type") == "purchase")
                .where(F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull())
                .groupBy("card_id", "merchant_id", month_of("txn_timestamp").alias("month"))
                .agg(F.sum("amount").alias("s")))
    located = (per_card.join(bank.cards.select("card_id", "account_id"), "card_id")
               .join(bank.accounts.select("account_id", "customer_id"), "account_id")
               .join(bank.customers.select("customer_id", "state"), "customer_id")
               .groupBy("state", "merchant_id", "month").agg(F.sum("s").alias("s")))
    amounts = (located.join(bank.merchants.select("merchant_id", "category"), "merchant_id")
               .groupBy("state", "month", "category").agg(F.sum("s").alias("purchase_amount")))
    total = F.sum("purchase_amount").over(Window.partitionBy("state", "month"))
    out = amounts.withColumn("share_pct", rounded_ratio(F.col("purchase_amount") * 100, total))
    return conform(out, "state string, month date, category string, purchase_amount decimal(24,2), "
                        "share_pct decimal(38,2)")


def branch_daily_liquidity(bank: Bank) -> DataFrame:
    """Per branch and day with postings: postings, net flow and end-of-day balance.

    The end-of-day balance is the branch's stored balances (as opening
    balances, accounts with a balance only) plus every posting of those
    accounts up to that day.  Postings are reduced to (branch, day) before the
    running total, so each branch's window holds one row per day.
    """
    accounts = (bank.accounts.where(F.col("balance").isNotNull() & F.col("branch_id").isNotNull())
                .select("account_id", "branch_id", "balance"))
    opening = accounts.groupBy("branch_id").agg(F.sum("balance").alias("opening"))
    daily_account = (account_ledger(bank, "account_id", "txn_timestamp", "amount")
                     .where(F.col("account_id").isNotNull())
                     .groupBy("account_id", F.col("txn_timestamp").cast("date").alias("txn_date"))
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    daily = (daily_account.join(accounts.select("account_id", "branch_id"), "account_id")
             .groupBy("branch_id", "txn_date")
             .agg(F.sum("n").alias("n_txns"),
                  F.coalesce(F.sum("s"), F.lit(Decimal("0.00"))).alias("net_flow")))
    running = Window.partitionBy("branch_id").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (daily.join(opening, "branch_id")
           .withColumn("closing_balance", F.col("opening") + F.sum("net_flow").over(running)))
    return conform(out, "branch_id bigint, txn_date date, n_txns bigint, net_flow decimal(24,2), "
                        "closing_balance decimal(38,2)")


# Origin of the microsecond clock; a zone-free literal, so times count as wall-clock.
EPOCH = "1970-01-01 00:00:00"


def card_geo_mismatch(bank: Bank, minutes: int = 30) -> DataFrame:
    """Card transactions away from the holder's state close in time to one at home.

    A card transaction is at home when its merchant's state is the state of
    the customer holding the card (card, account, customer), and away when
    both states are known and differ.  An away transaction is reported when
    the same card has a home transaction at most ``minutes`` minutes before or
    after it, since one card is rarely in two states that quickly; one of the
    two may be a copied card.  ``gap_seconds`` is the distance to the nearest
    such home transaction.

    No rows are paired.  Time is cut into buckets ``minutes`` long, so a home
    transaction within reach lies in the away transaction's own bucket or in
    one of its two neighbours.  Every home transaction is also copied into
    both neighbouring buckets as a marker row, and a running max and min of
    home times over the (card, bucket) window give the nearest home times
    before and after each row.  A window holds one card's activity over a few
    minutes, so even the busiest card spreads over many tasks, and the ledger
    is read and shuffled once.
    """
    if minutes < 1:
        raise ValueError(f"minutes must be at least 1, got {minutes}")
    width = minutes * 60 * 1_000_000
    merchants = bank.merchants.select("merchant_id", F.col("state").alias("merchant_state"))
    holders = (bank.cards.select("card_id", "account_id")
               .join(bank.accounts.select("account_id", "customer_id"), "account_id")
               .join(bank.customers.select("customer_id", F.col("state").alias("home_state")),
                     "customer_id"))
    us = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("txn_timestamp"))
    located = (card_ledger(ledgers_in_shares(bank, "card_transactions"), "card_id", "merchant_id", "txn_timestamp")
               .join(merchants, "merchant_id").join(holders, "card_id")
               .where(F.col("merchant_state").isNotNull() & F.col("home_state").isNotNull())
               .withColumn("us", us)
               .withColumn("home", F.col("merchant_state") == F.col("home_state")))
    # A marker (shift -1 or +1) keeps only the card, bucket and home time; its
    # home time precedes every row of the next bucket and follows every row of
    # the bucket before.
    shift = F.explode(F.when(F.col("home"), F.array(F.lit(0), F.lit(-1), F.lit(1)))
                      .otherwise(F.array(F.lit(0))))
    own = F.col("shift") == 0
    rows = (located.select("*", shift.alias("shift"))
            .select("card_id", "us",
                    (((F.col("us") - F.pmod("us", F.lit(width))) / width).cast("long")
                     + F.col("shift")).alias("bucket"),
                    F.when(F.col("home"), F.col("us")).alias("home_us"),
                    *[F.when(own, F.col(c)).alias(c)
                      for c in ("card_txn_id", "customer_id", "txn_timestamp", "merchant_id",
                                "merchant_state", "home_state")],
                    (own & ~F.col("home")).alias("away")))
    rows = in_shares(rows, bank.card_transactions, "card_id", "bucket")
    ordered = Window.partitionBy("card_id", "bucket").orderBy("us")
    before = F.max("home_us").over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    # Running back in time, as a frame that ends in the unbounded future is recomputed for every row.
    backwards = Window.partitionBy("card_id", "bucket").orderBy(F.col("us").desc())
    after = F.min("home_us").over(backwards.rangeBetween(Window.unboundedPreceding, 0))
    gap = F.least(F.col("us") - F.col("before"), F.col("after") - F.col("us"))
    out = (rows.withColumn("before", before).withColumn("after", after)
           .where(F.col("away")).withColumn("gap", gap).where(F.col("gap") <= width)
           .withColumn("gap_seconds", F.col("gap") / 1_000_000))
    return conform(out, "card_txn_id bigint, card_id bigint, customer_id bigint, "
                        "txn_timestamp timestamp_ntz, merchant_id bigint, merchant_state string, "
                        "home_state string, gap_seconds double")


def customer_cohort_retention(bank: Bank) -> DataFrame:
    """Per joining month, how many of its customers post in each later month.

    A customer's cohort is the month of ``created_at`` (the earliest, should
    a customer appear twice).  A customer is active in a month when any of
    their accounts has a posting in it; months before the cohort month are
    ignored.  ``months_since`` counts from the cohort month (0 is the joining
    month) and ``retention_pct`` is the active share of the whole cohort.

    Activity needs no de-duplication: a re-sent copy falls in the month of its
    original.  The ledger is reduced to distinct (account, month) pairs with a
    map-side partial aggregate before anything is joined, so the busiest
    account adds one row per month.
    """
    cohorts = (bank.customers.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("customer_id").agg(F.min(month_of("created_at")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    account_months = (bank.account_transactions.where(F.col("account_id").isNotNull())
                      .select("account_id", month_of("txn_timestamp").alias("month")).distinct())
    customer_months = (account_months
                       .join(bank.accounts.select("account_id", "customer_id")
                             .where(F.col("customer_id").isNotNull()), "account_id")
                       .select("customer_id", "month").distinct())
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month"))
    active = (customer_months.join(cohorts, "customer_id")
              .withColumn("months_since", since).where(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    out = (active.join(sizes, "cohort_month")
           .withColumn("retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))))
    return conform(out, "cohort_month date, months_since int, active_customers bigint, "
                        "cohort_size bigint, retention_pct decimal(38,2)")
