"""Segments of similar customers, by k-means over four figures.

Balances, borrowing, card spend and activity spread over many orders of magnitude, so each
figure is taken on a signed logarithmic scale and then standardised.  Spark's k-means draws
its starting centres anew for each attempt; the attempt that leaves the least spread within
segments is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.dashboards import customer_360
from ledgerlens.operators.measures import account_ledger
from ledgerlens.sources.bank import Bank

FIGURES = ["total_account_balance", "loan_principal", "card_spend", "recent_txns"]
DAYS = 90
ATTEMPTS = 4


def customer_figures(bank: Bank, as_of: dt.date) -> DataFrame:
    """Every customer's balance, borrowing, card spend, and number of postings in the ``DAYS`` days up to ``as_of``."""
    postings = account_ledger(bank, "account_id", start=as_of - dt.timedelta(days=DAYS - 1), end=as_of + dt.timedelta(days=1))
    recent = (postings.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
              .join(bank.accounts.select("account_id", "customer_id"), "account_id")
              .groupBy("customer_id").agg(F.sum("n").alias("recent_txns")))
    return (customer_360(bank, as_of).join(recent, "customer_id", "left")
            .select("customer_id", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in FIGURES]))


def customer_segments(figures: DataFrame, k: int = 8) -> DataFrame:
    """``figures`` with each customer's ``segment``, from 1 to at most ``k``.

    ``figures`` is read several times, so it should be stored.
    """
    if figures.isEmpty():
        return figures.withColumn("segment", F.lit(0))
    logs = figures.select("*", *[(F.signum(c) * F.log1p(F.abs(c))).alias(f"_{c}") for c in FIGURES])
    gathered = VectorAssembler(inputCols=[f"_{c}" for c in FIGURES], outputCol="_logs").transform(logs)
    scaled = StandardScaler(inputCol="_logs", outputCol="_scaled", withMean=True).fit(gathered).transform(gathered).persist()
    models = [KMeans(k=k, featuresCol="_scaled", predictionCol="_segment", seed=seed, maxIter=100, tol=1e-6).fit(scaled)
              for seed in range(ATTEMPTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    scaled.unpersist()
    return best.transform(scaled).select(*figures.columns, (F.col("_segment") + 1).alias("segment"))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Each segment's size and average figures."""
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"), *[F.round(F.avg(c), 2).alias(f"avg_{c}") for c in FIGURES])


def segments_only(segmented: DataFrame) -> DataFrame:
    return conform(segmented, "customer_id bigint, segment int")
