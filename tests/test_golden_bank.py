"""Reports on a hand-sized bank, against answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans.catalog import REPORTS
from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.bank import Bank

AS_OF = dt.date(2025, 3, 15)
D, T = dt.date.fromisoformat, dt.datetime.fromisoformat


def rows(columns, *values):
    return [dict(zip(columns.split(), v)) for v in values]


# A made-up bank; columns that are left out are null.
TABLES = {
    "branches": rows("branch_id branch_name", (1, "A"), (2, "B"), (3, "C")),
    "customers": rows("customer_id full_name", (1, "P"), (2, "Q"), (3, "R"), (4, "S")),
    "merchants": rows("merchant_id merchant_name category", (1, "M", "grocery")),
    "accounts": rows("account_id customer_id branch_id account_type opened_on status balance",
                     (1, 1, 1, "savings", D("2024-01-10"), "active", 20000),
                     (2, 1, 1, "salary", D("2025-01-01"), "dormant", 5000),
                     (3, 2, 2, "current", D("2023-06-01"), "closed", 10000),
                     (4, 3, 2, "savings", D("2025-02-01"), "active", None)),
    "account_transactions": rows("transaction_id account_id txn_timestamp txn_type amount channel description",
                                 (1, 1, T("2024-12-15 00:00:00"), "deposit", 1000, "UPI", "Deposit"),
                                 (2, 1, T("2024-12-14 23:59:59"), "withdrawal", -200, "ATM", "Withdrawal"),
                                 (3, 2, T("2025-01-31 12:00:00"), "fee", -10, "branch", "Fee"),
                                 (4, 1, T("2025-02-28 23:59:59"), "interest", "25.50", "branch", "Interest"),
                                 (5, 4, T("2025-03-20 09:00:00"), "deposit", 300, "UPI", "Deposit")),
    "loans": rows("loan_id account_id loan_type principal interest_rate term_months start_date status",
                  (1, 1, "home", 100000, 10, 18, D("2024-02-01"), "active"),
                  (3, 1, "auto", 50000, 12, 6, D("2024-11-15"), "defaulted")),
    "cards": rows("card_id account_id card_type network issued_on expires_on status credit_limit",
                  (1, 1, "debit", "VISA", D("2024-01-10"), D("2025-03-15"), "active", None),
                  (2, 1, "credit", "RuPay", D("2024-06-01"), D("2025-05-14"), "active", 50000),
                  (3, 3, "debit", "VISA", D("2025-01-01"), D("2025-05-15"), "blocked", None)),
    "card_transactions": rows("card_txn_id card_id merchant_id txn_timestamp txn_type amount",
                              (1, 1, 1, T("2025-02-10 10:00:00"), "purchase", 400),
                              (2, 1, 1, T("2025-02-11 10:00:00"), "refund", -100),
                              (3, 2, None, T("2024-12-20 10:00:00"), "cash_advance", 500)),
}

# What each row must hold, in this order; names and other columns may stand between.
ANSWERS = {
    "branch_account_status": [(1, "active", 1), (1, "dormant", 1), (2, "active", 1), (2, "closed", 1), (3, None, 0)],
    "product_penetration": [(1, 2, 2, 2), (2, 1, 1, 0), (3, 1, 0, 0), (4, 0, 0, 0)],
    "payments_by_channel": [(1, "ATM", -200), (1, "branch", 25.5), (2, "branch", -10)],
    "branch_deposits": [(3, None), (1, 25000), (2, 10000)],
    "top_customers_by_balance": [(1, 25000), (2, 10000)],
    "non_active_account_holders": [(1, "dormant"), (2, "closed")],
    "channel_mix": [("UPI", 2, 1300), ("branch", 2, 15.5)],
    "account_net_inflow": [(1, 3, 1025.5), (2, 1, -10), (3, 0, 0), (4, 1, 300)],
    "null_id_transactions": [],
    "branch_cash_flow": [(1, 10, 25.5), (2, 0, 300)],
    "top_principal_by_loan_id": [(1, 100000), (2, 50000)],
    "defaulted_avg_rate": [("auto", 12)],
    "closed_loans": [],
    "avg_limit_by_network": [("RuPay", 50000), ("VISA", None)],
    "top_merchants": [(1, "grocery", 300)],
    "null_count_cardholders": [],
    "loan_and_card_holders": [(1, 4, 4)],
    "customer_net_balance": [(1, 25015.5), (2, 10000), (3, 300)],
    "account_net_balance": [(1, 20025.5), (2, 4990), (3, 10000), (4, None)],
}


@pytest.fixture(scope="module")
def golden(spark):
    def typed(schema, row):
        return tuple(Decimal(str(v)) if v is not None and "decimal" in f.dataType.simpleString() else v
                     for f in schema.fields for v in [row.get(f.name)])

    return Bank(**{t: spark.createDataFrame([typed(SCHEMAS[t], r) for r in found], SCHEMAS[t]) for t, found in TABLES.items()})


def holds(row, wanted):
    """Whether the wanted values stand in the row in this order."""
    values = iter(row)
    return all(any((v is None) if w is None else v == (Decimal(str(w)) if isinstance(w, float) else w) for v in values)
               for w in wanted)


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_answers(golden, name):
    got = REPORTS[name].run(golden, AS_OF).collect()
    left = list(got)
    for wanted in ANSWERS[name]:
        match = next((r for r in left if holds(r, wanted)), None)
        assert match is not None, (wanted, got)
        left.remove(match)
    if name != "top_customers_by_balance":
        assert not left
