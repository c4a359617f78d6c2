"""Account history, master customers, star schema, segments and settlement against plain Python on the same rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.identity import customer_duplicate_clusters
from ledgerlens.operators.loans import flat_rate_instalment
from ledgerlens.operators.settlement import loan_instalment_settlement
from ledgerlens.operators.star import UNKNOWN
from ledgerlens.plans import models
from ledgerlens.plans.history import load_snapshot, read_history
from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.bank import read_bank, read_repayments, read_table, table_path
from ledgerlens.session import job_folder

AS_OF = dt.date(2025, 12, 31)


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def account(i, balance, status="active"):
    return (i, 1, None, "savings", None, status, None if balance is None else Decimal(balance), "INR")


def test_history_of_changed_vanished_and_returned_accounts(spark):
    root = job_folder(spark, "history_test", fresh=True)
    days = [dt.date(2025, 1, d) for d in (1, 2, 4, 5)]
    snapshots = [
        [account(1, "5.00"), account(2, None), account(3, "1.00")],
        [account(1, "5.00"), account(2, None), account(4, "9.00")],
        [account(1, "6.00"), account(2, None), account(3, "1.00"), account(4, "9.00")],
        [account(1, "5.00"), account(3, "1.00"), account(4, "9.00", None), account(4, "9.00", None)]]
    for day, rows in zip(days, snapshots):
        for _ in range(2):  # a repeated load changes nothing
            load_snapshot(spark, root, "accounts", spark.createDataFrame(rows, SCHEMAS["accounts"]), day)
    load_snapshot(spark, root, "accounts", spark.createDataFrame([], SCHEMAS["accounts"]), days[1])
    with pytest.raises(ValueError):
        load_snapshot(spark, root, "accounts", spark.createDataFrame([], SCHEMAS["accounts"]), dt.date(2025, 1, 3))
    found = sorted(tuple(r) for r in read_history(spark, root, "accounts").select(
        "account_id", "valid_from", "valid_to", F.col("balance").cast("string"), F.coalesce("status", F.lit("-"))).collect())
    a, b, c, d = days
    assert found == [(1, a, c, "5.00", "active"), (1, c, d, "6.00", "active"), (1, d, None, "5.00", "active"), (2, a, d, None, "active"),
                     (3, a, b, "1.00", "active"), (3, c, None, "1.00", "active"), (4, b, d, "9.00", "active"), (4, d, None, "9.00", "-")]


def test_history_before_any_snapshot_is_empty(spark):
    assert read_history(spark, job_folder(spark, "history_test", fresh=True), "accounts").count() == 0


def test_master_customers_take_the_first_values_and_all_accounts(spark, folder):
    bank, out = read_bank(spark, folder), job_folder(spark, "masters_test", fresh=True)
    found = {r["customer_id"]: r for r in models.customer_master_merge(spark, folder, out).collect()}
    cluster = {r[0]: r[1] for r in customer_duplicate_clusters(bank).select("customer_id", "cluster_id").collect()}
    groups, owned = defaultdict(list), defaultdict(int)
    for row in sorted(bank.customers.collect(), key=lambda r: r["customer_id"]):
        groups[cluster.get(row["customer_id"], row["customer_id"])].append(row)
    accounts = {r["account_id"]: r for r in bank.accounts.collect()}
    for row in accounts.values():
        owned[cluster.get(row["customer_id"], row["customer_id"])] += 1
    assert found.keys() == groups.keys() and max(map(len, groups.values())) > 1
    for key, rows in groups.items():
        want = [next((r[c] for r in rows if r[c] is not None), None) for c in SCHEMAS["customers"].fieldNames()[1:]]
        assert tuple(found[key]) == (key, *want, len(rows), owned[key])
    moved = {r["account_id"]: r for r in read_table(spark, out, "accounts").collect()}
    assert moved.keys() == accounts.keys()
    for key, row in accounts.items():
        assert moved[key].asDict() == row.asDict() | {"customer_id": cluster.get(row["customer_id"], row["customer_id"])}


def test_star_schema_resolves_every_key(spark, folder):
    bank, out = read_bank(spark, folder), job_folder(spark, "star_test", fresh=True)
    found = {r["card_txn_id"]: r for r in models.star_schema_build(spark, folder, out).collect()}
    ids = {t: {r[0] for r in getattr(bank, t).select(F.col(SCHEMAS[t].fieldNames()[0])).collect()} for t in ("branches", "customers", "merchants")}
    accounts = {r["account_id"]: r for r in bank.accounts.collect()}
    cards = {r["card_id"]: r for r in bank.cards.collect()}
    txns = {r["card_txn_id"]: r for r in bank.card_transactions.collect()}
    assert found.keys() == txns.keys()
    unknown = 0
    for key, txn in txns.items():
        card = cards.get(txn["card_id"])
        owner = accounts.get(card["account_id"]) if card else None
        known = lambda row, column, table: row[column] if row and row[column] in ids[table] else UNKNOWN
        want = (key, txn["txn_timestamp"].date(), card["card_id"] if card else UNKNOWN, owner["account_id"] if owner else UNKNOWN,
                known(owner, "customer_id", "customers"), known(owner, "branch_id", "branches"), known(txn, "merchant_id", "merchants"),
                txn["txn_type"], txn["amount"])
        unknown += UNKNOWN in want
        assert tuple(found[key]) == want
    assert unknown
    for table, key in (("account_transactions", "transaction_id"), ("loans", "loan_id")):
        rows = spark.read.parquet(f"{out}/facts/{table}")
        assert rows.count() == getattr(bank, table).select(key).distinct().count()
    for table in ("branches", "customers", "accounts", "cards", "merchants"):
        rows = spark.read.parquet(f"{out}/dimensions/{table}")
        assert rows.count() == getattr(bank, table).count() + 1 and rows.where(f"{rows.columns[0]} = {UNKNOWN}").count() == 1


def test_segments_are_near_their_means_and_apart(spark, sf001):
    out = job_folder(spark, "segments_test", fresh=True)
    rows = models.customer_segments(spark, sf001, AS_OF, out_folder=out)
    assert rows.count() == read_bank(spark, sf001).customers.count()
    stored = spark.read.parquet(f"{out}/customers").toPandas()
    x = stored[["total_account_balance", "loan_principal", "card_spend", "recent_txns"]].to_numpy()
    x = np.sign(x) * np.log1p(np.abs(x))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    segment = stored["segment"].to_numpy()
    names = np.unique(segment)
    means = np.stack([x[segment == s].mean(axis=0) for s in names])
    distance = ((x[:, None] - means) ** 2).sum(axis=2)
    own = distance[np.arange(len(x)), np.searchsorted(names, segment)]
    assert names.min() >= 1 and names.max() <= 8
    assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.98
    assert own.sum() <= 0.25 * (x ** 2).sum()
    profiles = spark.read.parquet(f"{out}/profiles").toPandas().set_index("segment")
    assert profiles["n_customers"].sum() == len(x)
    assert np.allclose(profiles["avg_recent_txns"].sort_index(), stored.groupby("segment")["recent_txns"].mean(), atol=0.01)


def settled_by_walking(loans, paid, as_of):
    """Day by day: what is settled for good on a day is what the totals of all later days cover too."""
    out = {}
    for loan in loans:
        days = sorted(paid.get(loan["loan_id"], {}).items())
        days = [(day, amount) for day, amount in days if day <= as_of]
        totals = np.cumsum([amount for _, amount in days]).tolist()
        for k in range(1, loan["term_months"] + 1):
            on = None
            for (day, _), total in zip(reversed(days), reversed(totals)):
                if total < k * loan["emi"]:
                    break
                on = day
            out[loan["loan_id"], k] = on
    return out


def check_settlement(bank, repayments, as_of):
    whole = bank.loans.where("term_months >= 1 and principal is not null and interest_rate is not null and start_date is not null")
    loans = whole.select("loan_id", "start_date", "term_months", flat_rate_instalment().alias("emi")).collect()
    paid = defaultdict(lambda: defaultdict(Decimal))
    for row in set(tuple(r) for r in repayments.select("repayment_id", "loan_id", "paid_on", "amount").collect()):
        paid[row[1]][row[2]] += row[3] or 0
    want = settled_by_walking(loans, paid, as_of)
    found = loan_instalment_settlement(bank, repayments, as_of).collect()
    assert {(r["loan_id"], r["instalment_no"]): r["settled_on"] for r in found} == want and len(found) == len(want)
    emi = {r["loan_id"]: r["emi"] for r in loans}
    for row in found:
        assert row["amount"] == emi[row["loan_id"]]
        assert row["days_late"] == (None if row["settled_on"] is None else (row["settled_on"] - row["due_date"]).days)
    return found


def test_settlement_equals_a_walk_over_all_days(spark, folder):
    found = check_settlement(read_bank(spark, folder), read_repayments(spark, folder), AS_OF)
    assert any(r["days_late"] and r["days_late"] > 0 for r in found)


def test_settlement_with_bounced_payments_and_odd_instalments(spark, sf001):
    day = lambda n: dt.date(2024, 1, n)
    loan = lambda i, principal, months: (i, 1, "home", Decimal(principal), Decimal("0.00"), months, dt.date(2023, 12, 31), "active")
    bank = read_bank(spark, sf001).with_tables(loans=spark.createDataFrame(
        [loan(1, "300.00", 3), loan(2, "0.00", 2), loan(3, "-200.00", 2), loan(4, "300.00", 3), loan(5, "0.00", 2)], SCHEMAS["loans"]))
    payments = [(1, 1, day(1), "200.00"), (2, 1, day(2), "-100.00"), (3, 1, day(5), "150.00"), (3, 1, day(5), "150.00"), (4, 1, day(5), None),
                (5, 2, day(3), "-5.00"), (6, 2, day(4), "5.00"), (7, 3, day(1), "-150.00"), (8, 3, day(2), "60.00"), (9, None, day(2), "60.00")]
    repayments = spark.createDataFrame([(i, x, d, None if a is None else Decimal(a)) for i, x, d, a in payments],
                                       "repayment_id bigint, loan_id bigint, paid_on date, amount decimal(14,2)")
    found = {(r["loan_id"], r["instalment_no"]): r["settled_on"] for r in check_settlement(bank, repayments, AS_OF)}
    assert found[1, 1] == day(1) and found[1, 2] == day(5) and found[1, 3] is None
