"""Approximate distribution and cardinality figures for charts.

Spark's sketch aggregates (``percentile_approx`` and HyperLogLog) merge partial sketches from every task, so a hot
group costs no more than any other and no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import account_ledger
from ledgerlens.sources.bank import Bank

# Rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 10_000
# Logarithm of the distinct-count sketch's slots: a relative error of about 0.8%.
# Sketches of small groups stay small.
SKETCH_BITS = 14


def balance_quantiles_by_account_type(bank: Bank) -> DataFrame:
    """Approximate balance quartiles per account type, with the exact count."""
    out = (bank.accounts.where(F.col("balance").isNotNull()).groupBy("account_type")
           .agg(F.count(F.lit(1)).alias("n_accounts"),
                F.percentile_approx("balance", [0.25, 0.5, 0.75], ACCURACY).alias("q")))
    out = out.select("account_type", "n_accounts", *[F.col("q")[i].alias(n)
                                                     for i, n in enumerate(["p25", "p50", "p75"])])
    return conform(out, "account_type string, n_accounts bigint, p25 decimal(14,2), "
                        "p50 decimal(14,2), p75 decimal(14,2)")


def txn_amount_quantiles_by_type(bank: Bank) -> DataFrame:
    """Approximate median and tail quantiles of posting amounts per type."""
    rows = account_ledger(bank, "txn_type", "amount").where(F.col("amount").isNotNull())
    out = (rows.groupBy("txn_type")
           .agg(F.count(F.lit(1)).alias("n_txns"),
                F.percentile_approx("amount", [0.5, 0.9, 0.99], ACCURACY).alias("q")))
    out = out.select("txn_type", "n_txns", *[F.col("q")[i].alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])
    return conform(out, "txn_type string, n_txns bigint, p50 decimal(14,2), p90 decimal(14,2), "
                        "p99 decimal(14,2)")


def distinct_cardholders_by_merchant_month(bank: Bank) -> DataFrame:
    """Approximate number of distinct cards used per merchant and month.

    Re-sent copies repeat a card and so leave a distinct count unchanged;
    no de-duplication is needed.
    """
    out = (bank.card_transactions
           .where(F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull())
           .groupBy("merchant_id", month_of("txn_timestamp").alias("month"))
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_id", SKETCH_BITS)).alias("approx_cards")))
    return conform(out, "merchant_id bigint, month date, approx_cards bigint")
