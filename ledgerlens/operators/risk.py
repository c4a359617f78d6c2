"""Default risk: scores for the active loan book, and a training table by month-end.

The scores come from a logistic regression (Spark ML, fitted with distributed
gradient steps) trained on loans whose outcome is known: status exactly
'defaulted' (label 1) or 'closed' (label 0).  It scores every loan whose status
is exactly 'active' with a probability of default.

Every loan is seen as it stood on the day before it began, whatever became of
it: principal, rate, term, loan and account type, the customer's age, how long
the account had been open, and its postings in the 90 days before.  Balances
and statuses are left out, since they are known only as of today, after the
outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.activity import activity_up_to
from ledgerlens.operators.arrears import BUCKETS, month_ends
from ledgerlens.sources.bank import Bank

CATEGORICAL = ["loan_type", "account_type"]
NUMERIC = ["principal", "interest_rate", "term_months", "customer_age_years", "account_age_months",
           "n_txns", "inflow", "outflow", "before_ledger"]
# Probability cut-offs of the three risk bands.
BANDS = [(0.2, "low"), (0.5, "medium")]


def first_posting(bank: Bank) -> Column:
    """The date of the earliest account posting, null without any."""
    return F.lit(bank.account_transactions.agg(F.min("txn_timestamp").cast("date")).first()[0]).cast("date")


def loan_features(bank: Bank) -> DataFrame:
    """One row per loan as of the day before it began, with its outcome label (null unless closed or defaulted)."""
    eve = F.date_sub("start_date", 1)
    accounts = bank.accounts.select("account_id", "customer_id", "account_type", "opened_on")
    loans = bank.loans.withColumn("day", eve)
    rows = (loans.join(accounts, "account_id", "left").join(bank.customers.select("customer_id", "dob"), "customer_id", "left")
            .join(activity_up_to(bank, loans, 90), ["account_id", "day"], "left"))

    def num(c: str | Column) -> Column:
        return F.coalesce((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(0.0))

    return rows.select(
        "loan_id", "account_id", "customer_id", "status", F.col("loan_type").alias("stored_type"),
        F.col("principal").alias("stored_principal"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        *[num(c).alias(c) for c in ("principal", "interest_rate", "term_months", "n_txns", "inflow", "outflow")],
        num(F.months_between("day", "dob") / 12).alias("customer_age_years"),
        num(F.greatest(F.months_between("day", "opened_on"), F.lit(0.0))).alias("account_age_months"),
        num(F.date_sub("day", 89) < first_posting(bank)).alias("before_ledger"),
        F.when(F.col("status") == "defaulted", 1.0).when(F.col("status") == "closed", 0.0).alias("label"))


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def _weighted(labelled: DataFrame) -> DataFrame:
    # Weight the classes equally; defaults are rare.
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    total = sum(counts.values())
    weight = F.when(F.col("label") == 1.0, total / (2.0 * max(counts.get(1.0, 0), 1))).otherwise(
        total / (2.0 * max(counts.get(0.0, 0), 1)))
    return labelled.withColumn("weight", weight)


def train_default_model(features: DataFrame, holdout: float = 0.2,
                        seed: int = 7) -> tuple[PipelineModel, float | None]:
    """Fit on the labelled loans; return the model and its area under the ROC
    curve on a held-out share of them (None when the split leaves a class out)."""
    labelled = features.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([1.0 - holdout, holdout], seed=seed)
    model = _pipeline().fit(_weighted(train))
    auc = None
    if test.select("label").distinct().count() == 2:
        scored = model.transform(test.withColumn("weight", F.lit(1.0)))
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return model, auc


def loan_default_risk_scores(features: DataFrame) -> DataFrame:
    """Every active loan of :func:`loan_features` with its probability of default and risk band.

    Fitting passes over the loans several times, so they should come from a written table.
    """
    model = _pipeline().fit(_weighted(features.where(F.col("label").isNotNull())))
    active = features.where(F.col("status") == "active").withColumn("weight", F.lit(1.0))
    scored = model.transform(active).withColumn("risk_score", vector_to_array("probability")[1])
    band = F.when(F.col("risk_score") < BANDS[0][0], BANDS[0][1]).when(
        F.col("risk_score") < BANDS[1][0], BANDS[1][1]).otherwise("high")
    out = scored.withColumn("risk_band", band).select(
        "loan_id", "account_id", "customer_id", F.col("stored_type").alias("loan_type"),
        F.col("stored_principal").alias("principal"), "risk_score", "risk_band")
    return conform(out, "loan_id bigint, account_id bigint, customer_id bigint, loan_type string, "
                        "principal decimal(14,2), risk_score double, risk_band string")


def loan_default_training_set(bank: Bank, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """What was known of each loan at each month-end, and whether it defaulted within the next twelve months.

    A loan takes part at the month-ends of its term at which it is not in default yet, from the
    first one with 90 days of postings before it through the last one whose twelve months have
    passed by ``as_of``.  Only ``defaulted`` looks past the month-end.
    """
    year = Window.partitionBy("loan_id").orderBy("month").rowsBetween(1, 12)
    cases = (month_ends(bank, repayments, as_of, later=12)
             .withColumn("day", F.last_day("month"))
             .withColumn("n_ahead", F.count(F.lit(1)).over(year))
             .withColumn("defaulted", F.max(F.col("bucket") == BUCKETS[-1]).over(year))
             .where(F.col("in_term") & (F.col("bucket") != BUCKETS[-1]) & (F.col("n_ahead") == 12)
                    & (F.date_sub("day", 89) >= first_posting(bank))))
    book = 12 * (F.year("day") - F.year("start_date")) + F.month("day") - F.month("start_date")
    out = (cases.join(activity_up_to(bank, cases, 90), ["account_id", "day"], "left")
           .select("loan_id", F.col("day").alias("month_end"), book.alias("months_on_book"), "days_past_due",
                   F.coalesce("n_txns", F.lit(0)).alias("n_txns_90d"),
                   F.coalesce("inflow", F.lit(0)).alias("inflow_90d"), "defaulted"))
    return conform(out, "loan_id bigint, month_end date, months_on_book int, days_past_due int, n_txns_90d bigint, "
                        "inflow_90d decimal(24,2), defaulted boolean")
