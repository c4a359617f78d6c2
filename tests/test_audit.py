"""The audit of re-sent feed rows, on built rows with differing copies and busy ids."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.trends import resent_transaction_audit
from ledgerlens.sources.bank import Bank, read_bank

T = dt.datetime(2025, 6, 1, 9, 0)
COLUMNS = ("transaction_id bigint, account_id bigint, txn_timestamp timestamp_ntz, "
           "txn_type string, amount decimal(14,2), channel string, description string")


def test_copies_compared_column_by_column(spark, sf001):
    a = Decimal("10.00")
    rows = [
        (1, 10, T, "deposit", a, "atm", None), (1, 10, T, "deposit", a, "atm", None),  # nulls match
        (2, 10, T, "deposit", a, "atm", None), (2, 10, T, "deposit", a, "atm", "late"),  # null vs text
        (3, 10, T, "deposit", a, "atm", "x"), (3, 10, T, "deposit", Decimal("10.01"), "atm", "x"),
        (3, 10, T, "deposit", a, "atm", "x"),
        (4, 10, T, "deposit", a, "atm", "x"),                                         # sent once
    ]
    # One id re-sent 3,000 times unchanged and one sent 3,000 times with a new
    # amount each time, spread over several partitions.
    rows += [(5, 20, T, "fee", a, "branch", "busy")] * 3000
    rows += [(6, 20, T, "fee", Decimal(i) / 100, "branch", "busy") for i in range(3000)]
    ledger = spark.createDataFrame(rows, COLUMNS).repartition(7)
    empty = spark.createDataFrame([], "card_txn_id bigint, card_id bigint, merchant_id bigint, "
                                      "txn_timestamp timestamp_ntz, txn_type string, amount decimal(14,2)")
    base = read_bank(spark, sf001)
    bank = Bank(**{**base.tables(), "account_transactions": ledger, "card_transactions": empty})
    got = sorted(tuple(r) for r in resent_transaction_audit(bank).collect())
    src = "account_transactions"
    assert got == [(src, 1, 2, True), (src, 2, 2, False), (src, 3, 3, False),
                   (src, 5, 3000, True), (src, 6, 3000, False)]
