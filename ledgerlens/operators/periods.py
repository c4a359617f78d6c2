"""Period and KPI snapshots: year-to-date figures, yearly totals and cards
about to expire."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, year_start
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import OUTFLOW_TYPES, account_ledger, card_ledger
from ledgerlens.sources.bank import Bank


def interest_ytd(bank: Bank, as_of: dt.date) -> DataFrame:
    """Interest credited since 1 January of ``as_of``'s year; null when none."""
    rows = account_ledger(bank, "amount", where=F.col("txn_type") == "interest",
                          start=year_start(as_of))
    return conform(rows.agg(F.sum("amount").alias("ytd_interest")), "ytd_interest decimal(24,2)")


def accounts_by_year(bank: Bank) -> DataFrame:
    out = bank.accounts.groupBy(F.year("opened_on").alias("years")).agg(
        F.count(F.lit(1)).alias("n_accounts"))
    return conform(out.orderBy(F.asc_nulls_last("years")), "years int, n_accounts bigint")


def txn_totals_by_year(bank: Bank) -> DataFrame:
    """Amount per year and type, outflow types shown positive."""
    signed = F.when(F.col("txn_type").isin(OUTFLOW_TYPES), -F.col("amount")).otherwise(F.col("amount"))
    out = (account_ledger(bank, "txn_timestamp", "txn_type", "amount")
           .groupBy(F.year("txn_timestamp").alias("years"), "txn_type")
           .agg(F.sum(signed).alias("total_amount")))
    return conform(out.orderBy("years", F.asc_nulls_last("txn_type")),
                   "years int, txn_type string, total_amount decimal(24,2)")


def _opened_ytd(bank: Bank, as_of: dt.date) -> DataFrame:
    return bank.accounts.where(F.col("opened_on") >= date_lit(year_start(as_of)))


def customers_opening_ytd(bank: Bank, as_of: dt.date) -> DataFrame:
    """Customers who opened accounts since 1 January of ``as_of``'s year, with how many."""
    per_customer = (_opened_ytd(bank, as_of).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_accounts")))
    out = bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
    return conform(out, "customer_id bigint, full_name string, n_accounts bigint")


def accounts_opened_ytd(bank: Bank, as_of: dt.date) -> DataFrame:
    """One row: customer-owned accounts opened since 1 January; 0 when none."""
    owned = _opened_ytd(bank, as_of).join(bank.customers.select("customer_id"), "customer_id",
                                          "left_semi")
    return conform(owned.agg(F.count(F.lit(1)).alias("total_ytd_accounts")),
                   "total_ytd_accounts bigint")


def card_txns_ytd(bank: Bank, as_of: dt.date) -> DataFrame:
    """One row: card transactions of every type since 1 January."""
    rows = card_ledger(bank, start=year_start(as_of))
    return conform(rows.agg(F.count(F.lit(1)).alias("ytd_transactions")), "ytd_transactions bigint")


def cards_issued_ytd(bank: Bank, as_of: dt.date) -> DataFrame:
    """Customers who received cards since 1 January, with how many."""
    per_account = (bank.cards.where(F.col("issued_on") >= date_lit(year_start(as_of)))
                   .where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
    per_customer = (per_account.join(bank.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id").agg(F.sum("n").alias("n_cards")))
    out = bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
    return conform(out, "customer_id bigint, full_name string, n_cards bigint")


def cards_expiring(bank: Bank, as_of: dt.date, days: int = 60) -> DataFrame:
    """Cards of any status expiring after ``as_of`` and within ``days`` days."""
    out = bank.cards.where((F.col("expires_on") > date_lit(as_of))
                           & (F.col("expires_on") <= date_lit(as_of + dt.timedelta(days=days))))
    return conform(out.orderBy("expires_on", "card_id"),
                   "card_id bigint, account_id bigint, network string, expires_on date")
