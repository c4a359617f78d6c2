"""Savings interest against a plain walk through every day."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.interest import savings_interest_audit
from ledgerlens.sources.bank import read_bank


def cents(value):
    return (Decimal(value.numerator) / value.denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("as_of, rate", [(dt.date(2025, 12, 31), "3.50"), (dt.date(2025, 11, 30), "12.125")])
def test_interest_matches_a_daily_walk(spark, sf001, as_of, rate):
    bank = read_bank(spark, sf001)
    bank = bank.with_tables(accounts=bank.accounts.where("account_id % 23 = 0"))
    last = dt.date(2025, 12, 31) if as_of.month == 12 else dt.date(2025, 9, 30)
    postings = defaultdict(list)
    for r in {tuple(r) for r in bank.account_transactions.where("account_id % 23 = 0").select(
            "transaction_id", "account_id", F.to_date("txn_timestamp"), "txn_type", "amount").collect()}:
        if r[2] <= last:
            postings[r[1]].append((r[2], r[3], r[4] or 0))
    want = {}
    for a in bank.accounts.where("account_type = 'savings' AND balance IS NOT NULL").collect():
        if not postings[a.account_id]:
            continue
        nets, credits = defaultdict(Decimal), defaultdict(Decimal)
        for day, kind, amount in postings[a.account_id]:
            quarter = dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
            (credits if kind == "interest" else nets)[quarter if kind == "interest" else day] += amount
        first = min(day for day, *_ in postings[a.account_id])
        day = quarter = dt.date(first.year, (first.month - 1) // 3 * 3 + 1, 1)
        balance, carried, total = a.balance, Decimal(0), Decimal(0)
        while day <= last:
            balance += nets[day]
            total += max(Decimal(0), balance + carried)
            day += dt.timedelta(days=1)
            if day.day == 1 and day.month in (1, 4, 7, 10):
                due = cents(Fraction(total) * Fraction(rate) / 36500)
                want[a.account_id, quarter] = (due, credits[quarter], credits[quarter] - due)
                carried, total, quarter = carried + due, Decimal(0), day
    got = {tuple(r)[:2]: tuple(r)[2:] for r in savings_interest_audit(bank, as_of, rate).collect()}
    assert len(want) > 50 and got == want
