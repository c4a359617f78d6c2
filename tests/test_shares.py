"""Steps that hold rows in memory get more tasks, not larger ones, as ledgers grow; the rows are made up."""

import datetime as dt
import re

import pytest

from ledgerlens.functions import shares
from ledgerlens.operators.activity import activity_up_to
from ledgerlens.operators.insights import card_geo_mismatch
from ledgerlens.operators.trends import average_monthly_balance
from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.bank import Bank


@pytest.fixture
def bank(spark, monkeypatch):
    monkeypatch.setattr(shares, "TASK_ROWS", 10)
    values = {"transaction_id": "id", "card_txn_id": "id", "txn_timestamp": "'2025-03-01 10:00:00'"}
    return Bank(**{table: spark.range(1000).selectExpr(*[
        f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in schema])
        for table, schema in SCHEMAS.items()})


def task_counts(df):
    plan = df._jdf.queryExecution().analyzed().toString()
    return {int(n) for n in re.findall(r"RepartitionByExpression \[.*?\], (\d+)", plan)}


def test_monthly_balances(bank):
    assert task_counts(average_monthly_balance(bank, dt.date(2025, 12, 31))) == {100}


def test_cards_in_two_states(bank):
    assert task_counts(card_geo_mismatch(bank)) == {100}


def test_activity_before_a_day(bank):
    asked = bank.loans.selectExpr("account_id", "start_date as day")
    assert task_counts(activity_up_to(bank, asked, 90)) == {100}
