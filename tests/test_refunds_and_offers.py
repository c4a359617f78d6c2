"""Uncovered refunds and product offers against plain walks through the same tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerlens.operators.offers import PRODUCTS, next_best_product
from ledgerlens.operators.refunds import uncovered_card_refunds
from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.bank import read_bank


def walk(rows):
    left, found = defaultdict(Decimal), {}
    for i, card, merchant, ts, kind, amount in sorted(set(rows), key=lambda r: (r[3], r[0])):
        if kind not in ("purchase", "refund") or None in (card, merchant, amount):
            continue
        if kind == "purchase":
            left[card, merchant] += abs(amount)
            continue
        taken = min(left[card, merchant], abs(amount))
        left[card, merchant] -= taken
        if taken < abs(amount):
            found[i] = (card, merchant, ts, abs(amount), abs(amount) - taken)
    return found


def test_uncovered_refunds_match_a_walk(spark, sf001):
    # Made-up card uses: few cards and merchants, many refunds, equal times, re-sent copies, nulls.
    rng = random.Random(11)
    rows = [(i, rng.choice([1, 1, 2, None]), rng.choice([5, 5, 6, None]),
             dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randrange(200)),
             rng.choice(["purchase", "refund", "refund", "cash_advance", "Refund"]),
             rng.choice([None, *[Decimal(rng.randrange(-5000, 5000)) / 100 for _ in range(9)]])) for i in range(1500)]
    rows += rows[::7]
    bank = read_bank(spark, sf001)
    made = bank.with_tables(card_transactions=spark.createDataFrame(rows, SCHEMAS["card_transactions"]))
    for given, source in ((made, rows), (bank, [tuple(r) for r in bank.card_transactions.collect()])):
        want = walk(source)
        got = {r[0]: tuple(r)[1:] for r in uncovered_card_refunds(given).collect()}
        assert want and got == want


@pytest.mark.parametrize("n", [1, 3])
def test_offers_match_plain_counts(spark, sf001, odd_dir, n):
    for folder in (sf001, odd_dir):
        bank = read_bank(spark, folder)
        held = {r.customer_id: set() for r in bank.customers.collect()}
        owner = {r.account_id: r.customer_id for r in bank.accounts.collect()}
        for table, kind in (("accounts", "account_type"), ("cards", "card_type"), ("loans", "loan_type")):
            for r in bank.table(table).collect():
                if r.status == "active" and r[kind] in PRODUCTS[kind] and owner.get(r.account_id) in held:
                    held[owner[r.account_id]].add(r[kind])
        everything = [p for products in PRODUCTS.values() for p in products]
        having = {p: [x for x in held.values() if p in x] for p in everything}
        shares = {(h, p): Fraction(100 * sum(p in x for x in having[h]), max(1, len(having[h]))) for h in everything for p in everything}
        want = set()
        for customer, own in held.items():
            scores = {p: max((shares[h, p] for h in own), default=Fraction(100 * len(having[p]), len(held)))
                      for p in everything if p not in own}
            best = sorted((p for p in scores if scores[p] > 0), key=lambda p: (-scores[p], p))[:n]
            want |= {(customer, k, p, Decimal(int(scores[p] * 100 + Fraction(1, 2))) / 100) for k, p in enumerate(best, 1)}
        assert {tuple(r) for r in next_best_product(bank, n).collect()} == want
