"""Card refunds beyond what was spent, for refund-fraud review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import card_ledger
from ledgerlens.sources.bank import Bank


def uncovered_card_refunds(bank: Bank) -> DataFrame:
    """Refunds that exceed what the card had spent at the merchant and not yet got back.

    A refund takes from the pair's spending so far, but never more than is there, so what can be
    refunded is a running sum that stops at zero.  It lies above the plain running sum by as much as
    the lowest point so far lies below zero; a refund is uncovered by as much as it lowers that point.
    Sums and lowest points are found per day first and carried over from day to day, so a pair
    with very many transactions is spread over its days.
    """
    wanted = (F.col("txn_type").isin("purchase", "refund") & F.col("card_id").isNotNull()
              & F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    pair = ["card_id", "merchant_id"]
    of_day = Window.partitionBy(*pair, "day").orderBy("txn_timestamp", "card_txn_id")
    size = F.abs("amount")
    moves = (card_ledger(bank, *pair, "txn_timestamp", "txn_type", "amount", where=wanted)
             .withColumn("day", F.col("txn_timestamp").cast("date"))
             .withColumn("sum", F.sum(F.when(F.col("txn_type") == "refund", -size).otherwise(size)).over(of_day))
             .withColumn("low", F.min("sum").over(of_day))
             .withColumn("low_before", F.lag("low").over(of_day)))
    before = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("decimal(24,2)")
    days = (moves.groupBy(*pair, "day").agg(F.max_by("sum", F.struct("txn_timestamp", "card_txn_id")).alias("total"),
                                            F.min("low").alias("day_low"))
            .withColumn("start", F.coalesce(F.sum("total").over(before), nothing))
            .withColumn("start_low", F.least(nothing, F.min(F.col("start") + F.col("day_low")).over(before)))
            .select(*pair, "day", "start", "start_low"))
    lowest = F.least("start_low", F.col("start") + F.col("low_before"))
    out = (moves.where("txn_type = 'refund'").join(days, [*pair, "day"])
           .withColumn("uncovered_amount", lowest - F.least(lowest, F.col("start") + F.col("sum")))
           .where("uncovered_amount > 0").withColumn("refund_amount", size))
    return conform(out, "card_txn_id bigint, card_id bigint, merchant_id bigint, txn_timestamp timestamp_ntz, "
                        "refund_amount decimal(14,2), uncovered_amount decimal(14,2)")
