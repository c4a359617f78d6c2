"""Approximate figures checked against exact ones computed by brute force."""

import math

import pandas as pd
import pytest

from ledgerlens.operators import approx
from ledgerlens.sources.bank import read_bank


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_balance_quartiles_hit_allowed_ranks(spark, request, folder):
    bank = read_bank(spark, request.getfixturevalue(folder))
    got = approx.balance_quantiles_by_account_type(bank).toPandas()
    raw = bank.accounts.where("balance IS NOT NULL").select("account_type", "balance").toPandas()
    for _, row in got.iterrows():
        key = row["account_type"]
        group = raw[raw["account_type"].isna()] if key is None else raw[raw["account_type"] == key]
        values = sorted(group["balance"])
        assert row["n_accounts"] == len(values)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(values, row[col], q), (key, col)


def test_txn_amount_quantiles_use_distinct_rows(spark, sf001):
    bank = read_bank(spark, sf001)
    got = approx.txn_amount_quantiles_by_type(bank).toPandas()
    raw = (bank.account_transactions.dropDuplicates(["transaction_id"])
           .where("amount IS NOT NULL").select("txn_type", "amount").toPandas())
    assert got["n_txns"].sum() == len(raw)
    for _, row in got.iterrows():
        key = row["txn_type"]
        group = raw[raw["txn_type"].isna()] if key is None else raw[raw["txn_type"] == key]
        values = sorted(group["amount"])
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, row[col], q), (key, col)


def test_distinct_cardholders_within_error(spark, sf001):
    bank = read_bank(spark, sf001)
    got = approx.distinct_cardholders_by_merchant_month(bank).toPandas()
    raw = (bank.card_transactions.where("card_id IS NOT NULL AND merchant_id IS NOT NULL")
           .selectExpr("merchant_id", "trunc(cast(txn_timestamp as date), 'month') AS month", "card_id")
           .toPandas())
    exact = raw.groupby(["merchant_id", "month"])["card_id"].nunique().rename("exact").reset_index()
    merged = got.merge(exact, on=["merchant_id", "month"], how="outer")
    assert not merged.isna().any().any()
    err = (merged["approx_cards"] - merged["exact"]).abs()
    assert (err <= merged["exact"] * 0.15 + 1).all()
    assert (err <= pd.concat([merged["exact"] * 0.05, pd.Series(1.0, index=merged.index)],
                             axis=1).max(axis=1)).mean() >= 0.99
