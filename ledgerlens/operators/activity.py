"""What was known of an account's postings on a given day.

Models that learn from the past must see each case as it stood then, so the days differ from
account to account.  Postings are first summed by account and day, and every day asked for joins
them as a row of its own; a sliding window over at most one row per calendar day then answers all
of them without pairing postings with questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shares import in_shares
from ledgerlens.operators.measures import account_ledger, ledgers_in_shares
from ledgerlens.sources.bank import Bank

FIGURES = ["n_txns", "inflow", "outflow"]


def activity_up_to(bank: Bank, asked: DataFrame, days: int) -> DataFrame:
    """Postings of the ``days`` days that end with ``day``, for each ``account_id`` and ``day`` asked for.

    ``n_txns`` counts them, ``inflow`` and ``outflow`` add up positive and negative amounts, both
    without sign; null amounts add nothing.  Repeated questions get one row, and those without an
    account or a day none.
    """
    nothing = F.lit(0).cast("decimal(14,2)")
    daily = (account_ledger(ledgers_in_shares(bank, "account_transactions"), "account_id", "txn_timestamp", "amount").where("account_id IS NOT NULL")
             .groupBy("account_id", F.col("txn_timestamp").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_txns"), F.sum(F.greatest("amount", nothing)).alias("inflow"),
                  F.sum(F.greatest(-F.col("amount"), nothing)).alias("outflow")))
    questions = asked.select("account_id", "day").dropna().distinct().withColumn("asked", F.lit(True))
    window = (Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0))
    return (in_shares(daily.unionByName(questions, allowMissingColumns=True), bank.account_transactions, "account_id")
            .select("account_id", "day", "asked", *[F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in FIGURES])
            .where("asked").drop("asked"))
