"""Arrears, roll rates and monthly balances against plain day-by-day and instalment-by-instalment sums."""

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.arrears import loan_arrears_ageing, loan_roll_rates
from ledgerlens.operators.loans import loan_monthly_instalment
from ledgerlens.operators.trends import average_monthly_balance
from ledgerlens.sources.bank import read_bank, read_repayments

AS_OF = dt.date(2025, 12, 17)
CENT = Decimal("0.01")


def months_after(day, k):
    year, month = divmod(day.year * 12 + day.month - 1 + k, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def standing(loan, payments, day):
    """Due, paid, days past due and bucket, by walking through the schedule."""
    paid = sum((a for on, a in payments if on <= day and a is not None), Decimal("0.00"))
    due = [d for k in range(1, loan.term_months + 1) if (d := months_after(loan.start_date, k)) <= day]
    open_ = [d for k, d in enumerate(due, 1) if k * loan.emi > paid]
    late = (day - open_[0]).days if open_ else 0
    return len(due) * loan.emi, paid, late, ["0", "30", "60", "90+"][min(late // 30, 3)]


def loans_and_payments(spark, folder):
    bank, repayments = read_bank(spark, folder), read_repayments(spark, folder)
    loans = [r for r in loan_monthly_instalment(bank).collect()
             if (r.term_months or 0) >= 1 and None not in (r.principal, r.interest_rate, r.start_date)]
    payments = defaultdict(list)
    for r in {tuple(r) for r in repayments.collect()}:
        payments[r[1]].append(r[2:])
    return bank, repayments, loans, payments


def test_arrears_match_unfolded_schedules(spark, sf001):
    bank, repayments, loans, payments = loans_and_payments(spark, sf001)
    want = {}
    for x in loans:
        if x.status == "active":
            due, paid, late, bucket = standing(x, payments[x.loan_id], AS_OF)
            want[x.loan_id] = (x.account_id, due, paid, max(due - paid, Decimal(0)), late, bucket)
    got = {r[0]: tuple(r[1:]) for r in loan_arrears_ageing(bank, repayments, AS_OF).collect()}
    assert got == want and len({x[-1] for x in want.values()}) == 4


def test_roll_rates_match_month_by_month_buckets(spark, sf001):
    bank, repayments, loans, payments = loans_and_payments(spark, sf001)
    keep = [x for x in loans if x.loan_id % 9 == 0]
    moves = Counter()
    for x in keep:
        before, first = None, x.start_date.replace(day=1)
        last = min(AS_OF, months_after(x.start_date, x.term_months))
        while (end := months_after(first, 1) - dt.timedelta(days=1)) <= last:
            now = standing(x, payments[x.loan_id], end)[-1]
            if before is not None:
                moves[first, before, now] += 1
            before, first = now, months_after(first, 1)
    some = bank.with_tables(loans=bank.loans.where("loan_id % 9 = 0"))
    rows = loan_roll_rates(some, repayments, AS_OF).collect()
    assert {tuple(r)[:3]: r.n_loans for r in rows} == dict(moves)
    shares = Counter()
    for r in rows:
        shares[r.month, r.from_bucket] += r.share_pct
    assert all(abs(x - 100) < Decimal("0.03") for x in shares.values())


def test_monthly_balances_match_daily_ones(spark, sf001):
    bank = read_bank(spark, sf001)
    bank = bank.with_tables(accounts=bank.accounts.where("account_id % 97 = 0"))
    postings = defaultdict(list)
    for r in {tuple(r) for r in bank.account_transactions.where("account_id % 97 = 0")
              .select("transaction_id", "account_id", F.to_date("txn_timestamp"), "amount").collect()}:
        if r[2] <= AS_OF:
            postings[r[1]].append((r[2], r[3] or 0))
    want = {}
    for a in bank.accounts.where("balance is not null").collect():
        nets = Counter()
        for day, amount in postings[a.account_id]:
            nets[day] += amount
        day = min(nets, default=dt.date.max).replace(day=1)
        balance, months = a.balance, defaultdict(list)
        while day <= AS_OF:
            balance += nets[day]
            months[day.replace(day=1)].append(balance)
            day += dt.timedelta(days=1)
        for month, values in months.items():
            want[a.account_id, month] = ((sum(values) / len(values)).quantize(CENT, ROUND_HALF_UP), min(values))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in average_monthly_balance(bank, AS_OF).collect()}
    assert want and got == want
