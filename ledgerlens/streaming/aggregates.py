"""Streaming aggregates over the de-duplicated ledgers.

Each function turns a ledger stream into an aggregate to run in ``update``
mode.  Windowed aggregates carry a watermark: once event time has moved on
by the allowed lateness, a window's state is dropped and rows for it are
ignored, so state stays bounded however long the stream runs.

Card alerts keep no state: nearly every use of a card opens windows of its own,
so state would hold more rows than the ledger.  The windows that new uses fall
into are counted again from the ledger instead (:func:`changed_card_alerts`).

Feed timestamps are wall-clock times without a zone, while watermarks need
instants.  The streaming jobs therefore run with the session time zone set to
UTC (:func:`require_utc`), where a wall-clock time and its instant coincide;
window bounds are returned as zone-less timestamps again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LATENESS = "11 days"


def require_utc(spark: SparkSession) -> None:
    """Evaluate event time in UTC so zone-less feed times map one-to-one to instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _event(df: DataFrame, lateness: str) -> DataFrame:
    return df.withColumn("event_time", F.col("txn_timestamp").cast("timestamp")).withWatermark(
        "event_time", lateness)


def _bound(col: str) -> Column:
    return F.col(col).cast("timestamp_ntz")


def account_running_totals(ledger: DataFrame) -> DataFrame:
    """Per account: postings, net amount and latest posting time, kept current."""
    return (ledger.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n_txns"),
                 F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).alias("net_amount"),
                 F.max("txn_timestamp").alias("last_txn_at")))


def channel_hourly_counts(ledger: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Postings and net amount per hour and channel."""
    return (_event(ledger, lateness)
            .groupBy(F.window("event_time", "1 hour"), "channel")
            .agg(F.count(F.lit(1)).alias("n_txns"),
                 F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).alias("net_amount"))
            .select(_bound("window.start").alias("window_start"),
                    _bound("window.end").alias("window_end"), "channel", "n_txns", "net_amount"))


def card_velocity_alerts(card_ledger: DataFrame, width: str = "10 minutes",
                         slide: str = "5 minutes", threshold: int = 3) -> DataFrame:
    """Cards used at least ``threshold`` times within a sliding window.

    Windows start at every multiple of ``slide`` since the epoch.
    """
    counts = (card_ledger.where(F.col("card_id").isNotNull())
              .groupBy("card_id", F.window(F.col("txn_timestamp").cast("timestamp"), width, slide))
              .agg(F.count(F.lit(1)).alias("n_txns"), F.sum("amount").alias("total_amount")))
    return (counts.where(F.col("n_txns") >= threshold)
            .select("card_id", _bound("window.start").alias("window_start"),
                    _bound("window.end").alias("window_end"), "n_txns", "total_amount"))


def changed_card_alerts(new: DataFrame, card_ledger: DataFrame, width: str = "10 minutes",
                        slide: str = "5 minutes", threshold: int = 3) -> DataFrame:
    """The alerts of all windows between the first and the last of the ``new`` uses.

    ``card_ledger`` holds the new uses too.  It is read only as far as these windows reach,
    so a delivery costs what its own span of time holds, however long the ledger is.
    """
    span = new.agg(F.min("txn_timestamp").cast("string"), F.max("txn_timestamp").cast("string")).first()
    first, last = [F.lit(bound).cast("timestamp_ntz") for bound in span]
    reach = F.expr(f"INTERVAL {width}")
    near = card_ledger.where(F.col("txn_timestamp").between(first - reach, last + reach))
    return (card_velocity_alerts(near, width, slide, threshold)
            .where((F.col("window_end") > first) & (F.col("window_start") <= last)))


def category_daily_card_spend(card_ledger: DataFrame, merchants: DataFrame,
                              lateness: str = LATENESS) -> DataFrame:
    """Daily purchase and refund totals per merchant category.

    The merchants table is a static side of a stream-static left join; an
    unknown or null merchant gives a null category.
    """
    zero = F.lit(Decimal("0.00"))
    purchase = F.col("txn_type") == "purchase"
    refund = F.col("txn_type") == "refund"
    enriched = card_ledger.join(merchants.select("merchant_id", "category"), "merchant_id", "left")
    return (_event(enriched, lateness)
            .groupBy(F.window("event_time", "1 day"), "category")
            .agg(F.count_if(purchase).alias("n_purchases"),
                 F.coalesce(F.sum(F.when(purchase, F.col("amount"))), zero).alias("purchase_amount"),
                 F.count_if(refund).alias("n_refunds"),
                 F.coalesce(F.sum(F.when(refund, F.col("amount"))), zero).alias("refund_amount"))
            .select(_bound("window.start").cast("date").alias("day"), "category", "n_purchases",
                    "purchase_amount", "n_refunds", "refund_amount"))
