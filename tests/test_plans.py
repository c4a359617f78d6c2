"""Plan shape of every catalogued report: what its Parquet scans read.

Results are checked elsewhere; these tests keep the physical plans lean as
the reports change: each ledger is read once per report, windowed reports
push their time bound into the scan, and scans read only the columns a
report uses.
"""

import datetime as dt
import re

import pytest

from ledgerlens.plans.catalog import ANALYTICS, REPORTS
from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.bank import read_bank

ALL = {**REPORTS, **ANALYTICS}
PLANNED = sorted(ALL)
LEDGERS = ("account_transactions", "card_transactions")
AS_OF = dt.date(2025, 12, 31)

# Reports over a trailing window or a period to date.
WINDOWED = ["branch_cash_flow", "branch_channel_cash_flow", "branch_scorecard",
            "branch_txns_last_month", "card_cash_advances", "card_txns_ytd",
            "category_purchases_last_month", "channel_counts", "channel_mix",
            "customer_churn_signals", "executive_kpis", "interest_ytd",
            "top_card_purchasers_ytd", "top_card_spenders_window", "top_merchants"]

# Reports that use every column of a ledger: the audit compares whole rows,
# and the cube and the category shares need card, merchant, month, type and
# amount besides the id.
WHOLE_ROWS = {"resent_transaction_audit", "card_usage_cube", "category_share_by_state"}


def ledger_scans(df, capsys):
    """(table, pushed filters, number of columns read) per ledger scan."""
    capsys.readouterr()
    df.explain(mode="formatted")
    text = capsys.readouterr().out
    found = []
    for block in re.split(r"\n\(\d+\) ", text):
        if not block.startswith("Scan parquet"):
            continue
        table = re.search(r"Location: .*/([a-z_]+)\.parquet", block).group(1)
        if table in LEDGERS:
            pushed = re.search(r"PushedFilters: \[(.*)\]", block)
            columns = re.search(r"ReadSchema: struct<(.*)>", block).group(1).count(":")
            found.append((table, pushed.group(1) if pushed else "", columns))
    return found


def _plan(spark, folder, name):
    report = ALL[name]
    return report.run(read_bank(spark, folder), AS_OF if report.dated else None)


@pytest.mark.parametrize("name", PLANNED)
def test_each_ledger_read_once_and_pruned(spark, sf001, capsys, name):
    scans = ledger_scans(_plan(spark, sf001, name), capsys)
    for table in LEDGERS:
        mine = [s for s in scans if s[0] == table]
        assert len(mine) <= 1, f"{name} reads {table} {len(mine)} times"
        if name not in WHOLE_ROWS:
            assert all(cols < len(SCHEMAS[table].fields) for _, _, cols in mine), \
                f"{name} reads every column of {table}"


@pytest.mark.parametrize("name", WINDOWED)
def test_time_bound_reaches_the_scan(spark, sf001, capsys, name):
    scans = ledger_scans(_plan(spark, sf001, name), capsys)
    assert scans and all("GreaterThanOrEqual(txn_timestamp," in pushed for _, pushed, _ in scans)
