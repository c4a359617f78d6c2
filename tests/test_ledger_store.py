"""Deliveries to the stored ledgers, and nightly runs over them."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerlens.functions.dates import resolve_as_of
from ledgerlens.operators.cards import cards_by_network_status
from ledgerlens.operators.periods import cards_expiring
from ledgerlens.plans import nightly
from ledgerlens.plans.ledger_store import close_date, deliver, month_totals, read_ledger, stored_bank
from ledgerlens.schema import SCHEMAS
from ledgerlens.session import job_folder
from ledgerlens.sources.bank import read_bank


def posting(i, *when, amount="1.00"):
    return (i, 1, dt.datetime(*when), "deposit", None if amount is None else Decimal(amount), "UPI", None)


def card_txn(i, *when):
    return (i, 1, 1, dt.datetime(*when), "purchase", Decimal("2.00"))


def delivery(spark, postings, card_txns):
    return {"account_transactions": spark.createDataFrame(postings, SCHEMAS["account_transactions"]),
            "card_transactions": spark.createDataFrame(card_txns, SCHEMAS["card_transactions"])}


def files_of(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_only_months_with_new_transactions_are_written(spark):
    root = job_folder(spark, "ledger_test", fresh=True)
    first = delivery(spark, [posting(1, 2025, 1, 5), posting(1, 2025, 1, 5), posting(2, 2025, 2, 3, amount=None)], [card_txn(1, 2025, 1, 9)])
    second = delivery(spark, [posting(2, 2025, 2, 3, amount=None), posting(3, 2025, 1, 31, 23), posting(4, 2025, 4, 1)], [card_txn(1, 2025, 1, 9)])
    a, b = dt.date(2025, 2, 28), dt.date(2025, 3, 31)
    deliver(spark, root, first, a)
    before = files_of(root)
    assert deliver(spark, root, second, b) == [("account_transactions", dt.date(2025, 1, 1)), ("account_transactions", dt.date(2025, 4, 1))]
    after = files_of(root)
    assert before.items() <= after.items()
    jan, feb, apr = (dt.date(2025, m, 1) for m in (1, 2, 4))
    want = [("account_transactions", jan, 2, Decimal("2.00"), b), ("account_transactions", feb, 1, Decimal("0.00"), a),
            ("account_transactions", apr, 1, Decimal("1.00"), b), ("card_transactions", jan, 1, Decimal("2.00"), a)]
    for again in (None, first, second):  # a repeated delivery changes nothing
        if again:
            assert deliver(spark, root, again, a if again is first else b) == []
        assert sorted(tuple(r) for r in month_totals(spark, root).collect()) == want
        assert files_of(root) == after and close_date(spark, root) == b


def test_reports_over_stored_ledgers_use_the_close_date(spark, sf001):
    root, bank = job_folder(spark, "ledger_test", fresh=True), read_bank(spark, sf001)
    day = dt.date(2025, 11, 30)
    deliver(spark, root, {t: bank.table(t) for t in ("account_transactions", "card_transactions")}, day)
    stored = stored_bank(spark, root, bank)
    assert resolve_as_of(spark, None, stored) == day
    assert read_ledger(spark, root, "card_transactions").count() == bank.card_transactions.distinct().count()
    files = cards_expiring(stored, resolve_as_of(spark, None, stored)).inputFiles()
    assert files and all("cards.parquet" in f for f in files)


def test_a_repeated_nightly_run_gives_the_same_reports(spark, sf001):
    out = job_folder(spark, "nightly_test", fresh=True)
    first = rows_of_spark(nightly.nightly_report_run(spark, sf001, "2025-12-31", out))
    before = files_of(f"{out}/_ledgers")
    assert rows_of_spark(nightly.nightly_report_run(spark, sf001, "2025-12-31", out)) == first
    assert files_of(f"{out}/_ledgers") == before
    stored = spark.read.parquet(f"{out}/cards_by_network_status/as_of=2025-12-31")
    assert rows_of_spark(stored) == rows_of_spark(cards_by_network_status(read_bank(spark, sf001)))


def test_dashboards_are_refreshed_by_date(spark, sf001):
    out = job_folder(spark, "dashboards_test", fresh=True)
    for day in ("2025-12-30", "2025-12-31"):
        found = nightly.dashboard_refresh(spark, sf001, day, out)
        assert sorted(r["dataset"] for r in found.collect()) == sorted(nightly.DASHBOARDS)
    both = spark.read.option("basePath", f"{out}/executive_kpis").parquet(f"{out}/executive_kpis")
    assert both.select(F.col("as_of").cast("string")).distinct().count() == 2


def test_reports_join_large_tables_by_shuffle(spark, sf001, tmp_path):
    plans = []

    def joined(bank, as_of):
        both = spark.range(300_000).join(spark.range(300_000), "id")
        plans.append(both._jdf.queryExecution().executedPlan().toString())
        return both

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    report = nightly.Report("joined", joined)
    found = nightly.run_reports(spark, None, dt.date(2025, 12, 31), str(tmp_path), {"joined": report})
    assert [r["n_rows"] for r in found.collect()] == [300_000]
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
