"""Cards used in two states at once, on built rows, against a pairwise check."""

import datetime as dt
import random

from ledgerlens.operators.insights import card_geo_mismatch
from ledgerlens.sources.bank import Bank, read_bank

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _bank(spark, base, txns):
    customers = spark.createDataFrame([(1, "KA"), (2, "MH"), (3, None)],
                                      "customer_id bigint, state string")
    accounts = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "account_id bigint, customer_id bigint")
    cards = spark.createDataFrame([(100, 10), (200, 20), (300, 30)], "card_id bigint, account_id bigint")
    merchants = spark.createDataFrame([(1000, "KA"), (2000, "MH"), (3000, None)],
                                      "merchant_id bigint, state string")
    ledger = spark.createDataFrame(txns, "card_txn_id bigint, card_id bigint, merchant_id bigint, "
                                         "txn_timestamp timestamp_ntz")
    return Bank(**{**base.tables(), "customers": customers, "accounts": accounts, "cards": cards,
                   "merchants": merchants, "card_transactions": ledger})


def pairwise(txns, minutes=30):
    """Every away row against every home row of its card."""
    home_of = {100: "KA", 200: "MH", 300: None}
    state_of = {1000: "KA", 2000: "MH", 3000: None}
    holder = {100: 1, 200: 2, 300: 3}
    rows = set(txns)
    out = set()
    for tid, card, merchant, ts in rows:
        home, where = home_of[card], state_of[merchant]
        if home is None or where is None or home == where:
            continue
        gaps = [abs((ts - ts2).total_seconds()) for _, card2, merchant2, ts2 in rows
                if card2 == card and state_of[merchant2] == home]
        near = [g for g in gaps if g <= minutes * 60]
        if near:
            out.add((tid, card, holder[card], ts, merchant, where, home, float(min(near))))
    return out


def _got(bank, minutes=30):
    return {tuple(r) for r in card_geo_mismatch(bank, minutes).collect()}


def test_window_edges(spark, sf001):
    s = dt.timedelta(seconds=1)
    m = dt.timedelta(minutes=1)
    txns = [
        (1, 100, 1000, T0),                      # home
        (2, 100, 2000, T0 + 30 * m),             # away, exactly 30 minutes later: reported
        (2, 100, 2000, T0 + 30 * m),             # re-sent copy of 2
        (3, 100, 2000, T0 + 60 * m + s),         # away, 30 min 1 s from both homes: not reported
        (4, 100, 1000, T0 + 90 * m + 2 * s),     # home
        (5, 100, 1000, T0 + 120 * m),            # home and away in the same second
        (6, 100, 2000, T0 + 120 * m),
        (7, 100, 2000, T0 + 150 * m - s),        # 29 min 59 s after 5
        (8, 100, 3000, T0 + 130 * m),            # merchant without a state
        (20, 200, 1000, dt.datetime(2025, 3, 1, 23, 50)),   # away before midnight,
        (21, 200, 2000, dt.datetime(2025, 3, 2, 0, 10)),    # home after it
        (22, 200, 1000, dt.datetime(2025, 3, 2, 0, 50, 1)),  # 40 min 1 s after 21
        (30, 300, 1000, T0), (31, 300, 2000, T0),           # holder without a state
    ]
    bank = _bank(spark, read_bank(spark, sf001), txns)
    got = _got(bank)
    assert {r[0] for r in got} == {2, 6, 7, 20}
    assert {r[0]: r[-1] for r in got} == {2: 1800.0, 6: 0.0, 7: 1799.0, 20: 1200.0}
    assert got == pairwise(txns)


def test_busy_card_matches_pairwise(spark, sf001):
    # One card carries most rows, spread over many buckets with random gaps.
    rng = random.Random(11)
    txns, ts = [], T0
    for tid in range(1, 1201):
        ts = ts + dt.timedelta(seconds=rng.choice([0, 1, 59, 600, 1799, 1800, 1801, 3600]))
        card = 100 if rng.random() < 0.8 else 200
        txns.append((tid, card, rng.choice([1000, 2000, 3000]), ts))
    txns += rng.sample(txns, 20)   # re-sent copies
    bank = _bank(spark, read_bank(spark, sf001), txns)
    for minutes in (1, 30):
        assert _got(bank, minutes) == pairwise(txns, minutes)


def test_cohort_retention_on_built_rows(spark, sf001):
    from decimal import Decimal
    from ledgerlens.operators.insights import customer_cohort_retention
    d = dt.date
    customers = spark.createDataFrame(
        [(1, d(2025, 1, 15)), (1, d(2025, 2, 1)),   # listed twice: the earlier month counts
         (2, d(2025, 1, 31)), (3, d(2025, 1, 2)), (4, None)],
        "customer_id bigint, created_at date")
    accounts = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (40, 4), (50, None)],
                                     "account_id bigint, customer_id bigint")
    t = dt.datetime
    postings = spark.createDataFrame(
        [(1, 10, t(2025, 1, 20)), (2, 11, t(2025, 1, 21)),   # two accounts, one customer
         (3, 10, t(2025, 3, 1)), (3, 10, t(2025, 3, 1)),     # a re-sent copy
         (4, 20, t(2024, 12, 31, 23, 59)),                   # before the cohort month
         (5, 20, t(2025, 3, 31, 23, 59, 59)),
         (6, 40, t(2025, 2, 1)), (7, 50, t(2025, 2, 1)), (8, None, t(2025, 2, 1))],
        "transaction_id bigint, account_id bigint, txn_timestamp timestamp_ntz")
    base = read_bank(spark, sf001)
    bank = Bank(**{**base.tables(), "customers": customers, "accounts": accounts,
                   "account_transactions": postings})
    got = sorted(tuple(r) for r in customer_cohort_retention(bank).collect())
    jan = d(2025, 1, 1)
    assert got == [(jan, 0, 1, 3, Decimal("33.33")), (jan, 2, 2, 3, Decimal("66.67"))]


def test_geo_window_must_be_positive(spark, sf001):
    import pytest
    with pytest.raises(ValueError):
        card_geo_mismatch(read_bank(spark, sf001), minutes=0)
