"""Savings interest recomputed from daily balances, to find wrong credits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import add_months, date_lit
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import account_ledger
from ledgerlens.sources.bank import Bank

MONEY = "decimal(38,2)"


def _interest(parts: Column, carried: Column, rate: Decimal) -> Column:
    """A quarter's interest on ``parts`` (balance and days) with ``carried`` on top, halves rounded up.

    Counted in whole cents, so that nothing is rounded twice.
    """
    nothing = F.lit(0).cast(MONEY)
    total = F.aggregate(parts, nothing, lambda sum_, part: (
        sum_ + F.greatest(part["balance"] + carried, nothing) * part["days"]).cast(MONEY))
    share, whole = int(rate * 10_000), F.lit(2 * 36_500 * 10_000).cast("decimal(12,0)")
    twice = ((total * 100).cast("decimal(26,0)") * F.lit(2 * share).cast("decimal(10,0)") + whole / 2).cast("decimal(37,0)")
    return (((twice - twice % whole) / whole).cast("decimal(30,0)") / 100).cast(MONEY)


def savings_interest_audit(bank: Bank, as_of: dt.date, rate: Decimal | str = "3.50") -> DataFrame:
    """Interest due and credited per savings account and whole calendar quarter through ``as_of``.

    ``rate`` is in percent a year, to 4 decimals.  Interest due in earlier quarters earns interest,
    so an account's quarters are worked through in order.  By then it has at most one entry per
    day with postings, whatever the number of postings.
    """
    following = as_of + dt.timedelta(days=1)
    after = add_months(following.replace(day=1), -((following.month - 1) % 3))
    interest, nothing = F.coalesce(F.col("txn_type") == "interest", F.lit(False)), F.lit(0).cast("decimal(24,2)")
    savings = bank.accounts.where("account_type = 'savings' AND balance IS NOT NULL").select("account_id", "balance")
    daily = (account_ledger(bank, "account_id", "txn_timestamp", "txn_type", "amount", end=after)
             .where(F.col("account_id").isNotNull()).groupBy("account_id", F.col("txn_timestamp").cast("date").alias("day"))
             .agg(F.coalesce(F.sum(F.when(~interest, F.col("amount"))), nothing).alias("net"),
                  F.coalesce(F.sum(F.when(interest, F.col("amount"))), nothing).alias("credited"))
             .join(savings, "account_id"))
    opening = daily.groupBy("account_id", "balance").agg(F.trunc(F.min("day"), "quarter").alias("day")).select(
        "account_id", "day", nothing.alias("net"), nothing.alias("credited"), "balance")
    by_day = Window.partitionBy("account_id").orderBy("day")
    stretches = (daily.unionByName(opening).groupBy("account_id", "day", "balance")
                 .agg(F.sum("net").alias("net"), F.sum("credited").alias("credited"))
                 .withColumn("balance", (F.col("balance") + F.sum("net").over(by_day)).cast(MONEY))
                 .withColumn("until", F.coalesce(F.lead("day").over(by_day), date_lit(after)))
                 .withColumn("quarter", F.explode(F.sequence(F.trunc("day", "quarter"), F.trunc(F.date_sub("until", 1), "quarter"),
                                                             F.expr("interval 3 months"))))
                 .withColumn("days", F.datediff(F.least("until", F.add_months("quarter", 3)), F.greatest("day", "quarter"))))
    quarters = (stretches.groupBy("account_id", "quarter")
                .agg(F.collect_list(F.struct("balance", "days")).alias("parts"),
                     F.sum(F.when(F.col("day") >= F.col("quarter"), F.col("credited")).otherwise(nothing)).alias("credited"))
                .groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct("quarter", "credited", "parts"))).alias("quarters")))

    def add_quarter(state: Column, quarter: Column) -> Column:
        due = _interest(quarter["parts"], state["carried"], Decimal(str(rate)))
        return F.struct((state["carried"] + due).cast(MONEY).alias("carried"), F.concat(state["dues"], F.array(due)).alias("dues"))

    start = F.struct(F.lit(0).cast(MONEY).alias("carried"), F.array().cast(f"array<{MONEY}>").alias("dues"))
    dues = F.aggregate("quarters", start, add_quarter, lambda state: state["dues"])
    out = (quarters.select("account_id", "quarters", dues.alias("dues"))
           .select("account_id", "dues", F.posexplode("quarters").alias("k", "q"))
           .select("account_id", "q.quarter", F.get("dues", F.col("k")).alias("interest_due"),
                   F.col("q.credited").alias("interest_credited"))
           .withColumn("difference", F.col("interest_credited") - F.col("interest_due")))
    return conform(out, f"account_id bigint, quarter date, interest_due {MONEY}, interest_credited decimal(24,2), difference {MONEY}")
