"""The copy for analysts: same figures, same links, no personal data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from ledgerlens.operators.identity import email_key, phone_key
from ledgerlens.plans.analyst_copy import analyst_copy_export
from ledgerlens.plans.catalog import REPORTS
from ledgerlens.sources.bank import read_bank, read_repayments

SECRET = "made-up secret for this test"


@pytest.fixture(scope="module")
def copy(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("copy"))
    return out, analyst_copy_export(spark, odd_dir, SECRET, out)


def test_rows_stay_and_personal_data_goes(spark, odd_dir, copy):
    before, after = read_bank(spark, odd_dir), read_bank(spark, copy[0])
    gone = {"branches": ["manager_name"], "cards": ["masked_pan"], "account_transactions": ["description"],
            "customers": ["full_name", "email", "phone", "dob"]}
    for table, rows in before.tables().items():
        hidden = gone.get(table, [])
        assert rows_of_spark(after.table(table).drop(*hidden)) == rows_of_spark(rows.drop(*hidden))
        if table != "account_transactions":
            assert all(after.table(table).where(F.col(c).isNotNull()).isEmpty() for c in hidden)
    assert rows_of_spark(read_repayments(spark, copy[0])) == rows_of_spark(read_repayments(spark, odd_dir))
    kept = {r[0].strip().lower() for r in after.account_transactions.select("description").dropna().distinct().collect()}
    assert kept <= {"deposit", "withdrawal", "transfer in", "transfer out", "fee", "interest"}
    for name in ("channel_mix", "customers_by_state", "payments_by_channel"):
        figures = [rows_of_spark(r.drop("full_name")) for bank in (before, after)
                   for r in [REPORTS[name].run(bank, dt.date(2025, 12, 31))]]
        assert figures[0] == figures[1]


def test_tokens_link_the_same_customers(spark, odd_dir, copy):
    people = read_bank(spark, odd_dir).customers.select("customer_id", email_key().alias("e"), phone_key().alias("p"))
    rows = people.join(copy[1], "customer_id").collect()
    for key, token in (("e", "email_token"), ("p", "phone_token")):
        pairs = {(r[key], r[token]) for r in rows}
        assert len(pairs) == len({k for k, _ in pairs}) == len({t for _, t in pairs}) > 1
        assert all((k is None) == (t is None) for k, t in pairs)
    again = analyst_copy_export(spark, odd_dir, SECRET, copy[0] + "-again")
    assert rows_of_spark(again) == rows_of_spark(copy[1])
    other = analyst_copy_export(spark, odd_dir, None, copy[0] + "-other")
    assert other.join(copy[1], "email_token").isEmpty()
    files = [os.path.join(folder, f) for folder, _, names in os.walk(copy[0]) for f in names]
    assert files and all(SECRET.encode() not in open(f, "rb").read() for f in files)
