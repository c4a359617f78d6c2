"""Default risk: what a model may know of each loan, and what it learns."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.arrears import BUCKETS, default_chances, loan_arrears_ageing, loan_loss_forecast
from ledgerlens.operators.risk import (loan_default_risk_scores, loan_default_training_set, loan_features,
                                       train_default_model)
from ledgerlens.sources.bank import Bank, read_bank, read_repayments
from test_arrears_and_balances import loans_and_payments, months_after, standing

AS_OF = dt.date(2025, 12, 17)


def test_scores_every_active_loan(spark, sf001):
    bank = read_bank(spark, sf001)
    scores = loan_default_risk_scores(loan_features(bank))
    active = bank.loans.where(F.col("status") == "active").count()
    assert scores.count() == active
    assert scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert scores.select("loan_id").distinct().count() == active


def test_features_end_before_the_loan_begins(spark, sf001):
    bank = read_bank(spark, sf001)
    bank = bank.with_tables(loans=bank.loans.where("start_date >= '2023-06-01' AND account_id IS NOT NULL"))
    starts = bank.loans.select("loan_id", "account_id", "start_date")
    postings = (bank.account_transactions.distinct().join(starts, "account_id")
                .where("to_date(txn_timestamp) BETWEEN date_sub(start_date, 90) AND date_sub(start_date, 1)"))
    want = {r[0]: r[1:] for r in postings.groupBy("loan_id").agg(
        F.count(F.lit(1)), F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(0))).collect()}
    got = {r.loan_id: (r.n_txns, r.inflow) for r in loan_features(bank).collect()}
    assert want and len(got) == bank.loans.count()
    for loan, (n, inflow) in got.items():
        assert (n, inflow) == pytest.approx(tuple(map(float, want.get(loan, (0, 0)))))


def test_held_out_auc_on_planted_signal(spark, sf001):
    # Made-up loan book: loans above 15% interest default, others close.
    rng = random.Random(3)
    rows = []
    for i in range(1, 801):
        rate = round(rng.uniform(6, 24), 2)
        status = "defaulted" if rate > 15 else "closed"
        rows.append((i, None, "personal", 100000.0, rate, 36, dt.date(2022, 1, 1), status))
    loans = spark.createDataFrame(rows, "loan_id bigint, account_id bigint, loan_type string, "
                                        "principal double, interest_rate double, term_months int, "
                                        "start_date date, status string")
    loans = loans.select(*[F.col(c).cast("decimal(14,2)") if c == "principal" else
                           F.col(c).cast("decimal(5,2)") if c == "interest_rate" else F.col(c)
                           for c in loans.columns])
    base = read_bank(spark, sf001)
    bank = Bank(**{**base.tables(), "loans": loans})
    _, auc = train_default_model(loan_features(bank))
    assert auc is not None and auc > 0.95


def test_training_set_matches_a_walk_through_the_months(spark, sf001):
    bank, repayments, loans, payments = loans_and_payments(spark, sf001)
    keep = [x for x in loans if x.loan_id % 5 == 0]
    accounts = dict(bank.loans.select("loan_id", "account_id").collect())
    postings, first = defaultdict(list), dt.date.max
    for r in {tuple(r) for r in bank.account_transactions.select(
            "transaction_id", "account_id", F.to_date("txn_timestamp"), "amount").collect()}:
        postings[r[1]].append(r[2:])
        first = min(first, r[2])
    want = {}
    for x in keep:
        month = x.start_date.replace(day=1)

        def end(k, month=month):
            return months_after(month, k + 1) - dt.timedelta(days=1)

        k = 0
        while end(k) <= months_after(x.start_date, x.term_months) and end(k + 12) <= AS_OF:
            day, since = end(k), end(k) - dt.timedelta(days=89)
            late, bucket = standing(x, payments[x.loan_id], day)[2:]
            if bucket != "90+" and since >= first:
                near = [a or 0 for on, a in postings[accounts[x.loan_id]] if since <= on <= day] if accounts[x.loan_id] else []
                ahead = any(standing(x, payments[x.loan_id], end(k + j))[3] == "90+" for j in range(1, 13))
                want[x.loan_id, day] = (k, late, len(near), sum(a for a in near if a > 0), ahead)
            k += 1
    some = bank.with_tables(loans=bank.loans.where("loan_id % 5 = 0"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in loan_default_training_set(some, repayments, AS_OF).collect()}
    assert got == want and {x[-1] for x in want.values()} == {True, False}


def test_default_chances():
    # One in ten moves on from each bucket; nobody was seen to start from '60'.
    moves = {("0", "0"): 9, ("0", "30"): 1, ("30", "0"): 8, ("30", "90+"): 2, ("90+", "0"): 5}
    assert default_chances(moves, 1) == {"0": 0.0, "30": 0.2, "60": 0.0, "90+": 1.0}
    two = default_chances(moves, 2)
    assert two["0"] == pytest.approx(0.02) and two["30"] == pytest.approx(0.2) and two["90+"] == 1


def test_loss_forecast_covers_active_loans(spark, sf001):
    bank, repayments = read_bank(spark, sf001), read_repayments(spark, sf001)
    ageing = {r.loan_id: r.bucket for r in loan_arrears_ageing(bank, repayments, AS_OF).collect()}
    rows = loan_loss_forecast(bank, repayments, AS_OF, lgd=0.5).collect()
    assert {r.loan_id: r.bucket for r in rows} == ageing
    by_bucket = {r.bucket: r.default_probability for r in rows}
    assert list(by_bucket[b] for b in BUCKETS) == sorted(by_bucket.values()) and by_bucket["90+"] == 1
    assert all(r.exposure >= 0 and r.expected_loss == pytest.approx(float(r.exposure) * r.default_probability * 0.5) for r in rows)
