"""Loans in arrears: instalments due against repayments received.

Repayments settle the oldest instalments first.  How many instalments are due
on a day, and which of them is the oldest open one, follow from the dates and
sums alone, so no schedule is unfolded and each loan stays one row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, month_of
from ledgerlens.functions.shape import conform
from ledgerlens.operators.loans import flat_rate_instalment
from ledgerlens.sources.bank import Bank

NOTHING = Decimal("0.00")
# Ageing buckets by days past due, the last one counting as default.
BUCKETS = ["0", "30", "60", "90+"]


def scheduled(bank: Bank) -> DataFrame:
    """Loans with a complete schedule, and their instalment ``emi``."""
    return (bank.loans.where((F.col("term_months") >= 1) & F.col("principal").isNotNull()
                             & F.col("interest_rate").isNotNull() & F.col("start_date").isNotNull())
            .select("loan_id", "account_id", "loan_type", "status", "start_date", "term_months",
                    flat_rate_instalment().alias("emi")))


def received(repayments: DataFrame, as_of: dt.date, *by: Column) -> DataFrame:
    """Sum of repayments (``paid``) by loan; re-sent copies count once."""
    return (repayments.where((F.col("paid_on") <= date_lit(as_of)) & F.col("loan_id").isNotNull())
            .select("repayment_id", "loan_id", "paid_on", "amount").distinct()
            .groupBy("loan_id", *by).agg(F.coalesce(F.sum("amount"), F.lit(NOTHING)).alias("paid")))


def _standing(loans: DataFrame, day: Column) -> DataFrame:
    """``amount_due``, ``days_past_due`` and ``bucket`` on ``day``, given ``paid`` by then."""
    months = 12 * (F.year(day) - F.year("start_date")) + F.month(day) - F.month("start_date")
    reached = months - (F.add_months("start_date", months) > day).cast("int")
    oldest_open = (F.when((F.col("emi") > F.col("paid")), F.lit(1))
                   .when(F.col("emi") > 0, F.expr("paid div emi") + 1))
    late = F.datediff(day, F.add_months("start_date", F.col("oldest_open").cast("int")))
    return (loans.withColumn("n_due", F.greatest(F.lit(0), F.least(reached, "term_months")))
            .withColumn("amount_due", F.col("n_due") * F.col("emi"))
            .withColumn("oldest_open", oldest_open)
            .withColumn("days_past_due", F.when(F.col("oldest_open") <= F.col("n_due"), late).otherwise(0))
            .withColumn("bucket", F.when(F.col("days_past_due") < 30, "0").when(F.col("days_past_due") < 60, "30")
                        .when(F.col("days_past_due") < 90, "60").otherwise("90+")))


def active_loans(bank: Bank, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Active loans with a complete schedule, and their standing on ``as_of``."""
    active = scheduled(bank).where(F.col("status") == "active")
    loans = (active.join(received(repayments, as_of), "loan_id", "left")
             .withColumn("paid", F.coalesce("paid", F.lit(NOTHING))))
    return _standing(loans, date_lit(as_of))


def loan_arrears_ageing(bank: Bank, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per active loan: what was due and paid by ``as_of``, days past due and ageing bucket."""
    out = (active_loans(bank, repayments, as_of).withColumnRenamed("paid", "amount_paid")
           .withColumn("arrears", F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(NOTHING))))
    return conform(out, "loan_id bigint, account_id bigint, amount_due decimal(38,2), amount_paid decimal(24,2), "
                        "arrears decimal(38,2), days_past_due int, bucket string")


def month_ends(bank: Bank, repayments: DataFrame, as_of: dt.date, later: int = 0) -> DataFrame:
    """Every loan's standing at each month-end from its start through ``as_of``.

    ``in_term`` marks those up to the last instalment; ``later`` more follow them.  Each row knows
    only what was paid by its own month-end.
    """
    loans = scheduled(bank)
    last = F.add_months("start_date", F.col("term_months"))
    begun = loans.where(F.col("start_date") <= date_lit(as_of))
    until = F.least(F.last_day(F.add_months(last, later)), date_lit(as_of))
    ends = (begun.select("loan_id", last.alias("last"), until.alias("until"), F.explode(F.sequence(
                F.trunc("start_date", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))).alias("month"))
            .where(F.last_day("month") <= F.col("until"))
            .select("loan_id", "month", (F.last_day("month") <= F.col("last")).alias("in_term"), F.lit(NOTHING).alias("paid")))
    paid = received(repayments, as_of, month_of("paid_on").alias("month"))
    by_loan = Window.partitionBy("loan_id").orderBy("month")
    sums = (ends.unionByName(paid, allowMissingColumns=True)
            .groupBy("loan_id", "month").agg(F.max("in_term").alias("in_term"), F.sum("paid").alias("paid"))
            .withColumn("paid", F.sum("paid").over(by_loan)).where("in_term is not null"))
    return _standing(sums.join(loans, "loan_id"), F.last_day("month"))


def loan_roll_rates(bank: Bank, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """How many loans moved from each ageing bucket to each other one, by month.

    Loans of any status count at every month-end of their term up to ``as_of``.
    """
    by_loan = Window.partitionBy("loan_id").orderBy("month")
    moves = (month_ends(bank, repayments, as_of).where("in_term")
             .withColumn("from_bucket", F.lag("bucket").over(by_loan)).where("from_bucket is not null")
             .groupBy("month", "from_bucket", F.col("bucket").alias("to_bucket")).agg(F.count(F.lit(1)).alias("n_loans")))
    of_bucket = F.sum("n_loans").over(Window.partitionBy("month", "from_bucket"))
    out = moves.withColumn("share_pct", F.round((100 * F.col("n_loans")).cast("decimal(20,0)") / of_bucket, 2))
    return conform(out, "month date, from_bucket string, to_bucket string, n_loans bigint, share_pct decimal(5,2)")


def default_chances(moves: dict[tuple[str, str], int], months: int) -> dict[str, float]:
    """The chance that a loan of each bucket is in '90+' after ``months`` moves like those counted in ``moves``.

    '90+' is never left, and neither is a bucket from which no move was seen.
    """
    started = {a: sum(n for (b, _), n in moves.items() if b == a) for a in BUCKETS}
    chances = {bucket: float(bucket == BUCKETS[-1]) for bucket in BUCKETS}
    for _ in range(months):
        chances = {a: chances[a] if a == BUCKETS[-1] or not started[a] else
                   sum(moves.get((a, b), 0) * chances[b] for b in BUCKETS) / started[a] for a in BUCKETS}
    return chances


def loan_loss_forecast(bank: Bank, repayments: DataFrame, as_of: dt.date, lgd: float = 0.45) -> DataFrame:
    """Expected loss of every active loan over the next twelve months, for provisions.

    What is left to pay counts as exposed, and ``lgd`` of it is lost on default.  Chances come from
    all monthly moves between ageing buckets so far, at most 16 sums.
    """
    moves = loan_roll_rates(bank, repayments, as_of).groupBy("from_bucket", "to_bucket").agg(F.sum("n_loans")).collect()
    chances = default_chances({(a, b): n for a, b, n in moves}, 12)
    chance = F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])[F.col("bucket")]
    out = (active_loans(bank, repayments, as_of)
           .withColumn("exposure", F.greatest(F.col("term_months") * F.col("emi") - F.col("paid"), F.lit(NOTHING)))
           .withColumn("default_probability", chance)
           .withColumn("expected_loss", F.col("exposure").cast("double") * F.col("default_probability") * lgd))
    return conform(out, "loan_id bigint, loan_type string, bucket string, exposure decimal(38,2), "
                        "default_probability double, expected_loss double")
