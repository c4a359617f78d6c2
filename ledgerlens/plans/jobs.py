"""One job per report: open a bank folder, run the report, return its DataFrame.

Each job takes ``(spark, path)`` where ``path`` is a folder holding the eight
tables as ``<table>.parquet``.  Jobs that depend on a report date take
``as_of``; when it is omitted the date is resolved by
:func:`ledgerlens.functions.dates.resolve_as_of` (the session setting
``spark.ledgerlens.asOf``, else the feeds' common close date).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import sources
from ledgerlens.functions.dates import resolve_as_of
from ledgerlens.operators import (approx, arrears, balances, cards, customers, dashboards, holdings, identity,
                                  insights, integrity, interest, loans, offers, periods, refunds, transactions, trends)
from ledgerlens.plans import layout, load
from ledgerlens.session import job_folder
from ledgerlens.sources.bank import read_bank, read_repayments

AsOf = dt.date | str | None


def customers_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Customers per state as stored (null is a group), largest first."""
    bank = read_bank(spark, path)
    return customers.customers_by_state(bank)


def new_customers_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Customers created per calendar month; null created_at is one group."""
    bank = read_bank(spark, path)
    return customers.new_customers_by_month(bank)


def branch_account_status(spark: SparkSession, path: str) -> DataFrame:
    """Accounts per branch and status; a branch without accounts shows (null, 0)."""
    bank = read_bank(spark, path)
    return customers.branch_account_status(bank)


def branch_deposits(spark: SparkSession, path: str) -> DataFrame:
    """Balance held at each branch over all accounts; null when there is none."""
    bank = read_bank(spark, path)
    return customers.branch_deposits(bank)


def top_customers_by_balance(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest summed balance (all-null sums rank first)."""
    bank = read_bank(spark, path)
    return customers.top_customers_by_balance(bank, n)


def avg_balance_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Average non-null balance per account type, rounded once to 2 decimals."""
    bank = read_bank(spark, path)
    return customers.avg_balance_by_type(bank)


def accounts_opened_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Accounts per opening month; the period column keeps the name ``date_trunc``."""
    bank = read_bank(spark, path)
    return customers.accounts_opened_by_month(bank)


def product_penetration(spark: SparkSession, path: str) -> DataFrame:
    """Every customer with independent counts of accounts, cards and loans."""
    bank = read_bank(spark, path)
    return customers.product_penetration(bank)


def non_active_account_holders(spark: SparkSession, path: str) -> DataFrame:
    """Each customer with each distinct non-null account status other than exactly 'active'."""
    bank = read_bank(spark, path)
    return customers.non_active_account_holders(bank)


def customers_without_active_account(spark: SparkSession, path: str) -> DataFrame:
    """Customers with no account whose status is exactly 'active', account-less ones included."""
    bank = read_bank(spark, path)
    return customers.customers_without_active_account(bank)


def channel_mix(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    """Count and signed sum per channel from ``as_of - days`` on (no upper bound)."""
    bank = read_bank(spark, path)
    return transactions.channel_mix(bank, resolve_as_of(spark, as_of, bank), days)


def payments_by_channel(spark: SparkSession, path: str) -> DataFrame:
    """Per account and channel, the amount of postings described exactly as"""
    bank = read_bank(spark, path)
    return transactions.payments_by_channel(bank)


def monthly_txn_counts(spark: SparkSession, path: str) -> DataFrame:
    """Postings per year and English month name (blank-padded to 9 characters)."""
    bank = read_bank(spark, path)
    return transactions.monthly_txn_counts(bank)


def avg_txn_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Average signed amount per transaction type, rounded once to 2 decimals."""
    bank = read_bank(spark, path)
    return transactions.avg_txn_by_type(bank)


def channel_counts(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    """Transaction count per channel over the same window as :func:`channel_mix`."""
    bank = read_bank(spark, path)
    return transactions.channel_counts(bank, resolve_as_of(spark, as_of, bank), days)


def weekend_txns(spark: SparkSession, path: str) -> DataFrame:
    """All-time postings on Saturdays and on Sundays (names padded to 9 characters)."""
    bank = read_bank(spark, path)
    return transactions.weekend_txns(bank)


def account_net_inflow(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    """Every customer-owned account with its lifetime posting count and its net"""
    bank = read_bank(spark, path)
    return transactions.account_net_inflow(bank, resolve_as_of(spark, as_of, bank), days)


def null_id_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Customer postings whose transaction id is null."""
    bank = read_bank(spark, path)
    return transactions.null_id_transactions(bank)


def branch_txns_last_month(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Postings per branch during the calendar month before ``as_of``'s month."""
    bank = read_bank(spark, path)
    return transactions.branch_txns_last_month(bank, resolve_as_of(spark, as_of, bank))


def age_of_last_txn(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Calendar age (years, months, days and its text) from each account's"""
    bank = read_bank(spark, path)
    return transactions.age_of_last_txn(bank, resolve_as_of(spark, as_of, bank))


def branch_cash_flow(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 60) -> DataFrame:
    """Money out (shown positive) and in per branch from ``as_of - days`` on."""
    bank = read_bank(spark, path)
    return transactions.branch_cash_flow(bank, resolve_as_of(spark, as_of, bank), days)


def accounts_without_txns(spark: SparkSession, path: str) -> DataFrame:
    """Customer-owned accounts that never had a posting."""
    bank = read_bank(spark, path)
    return transactions.accounts_without_txns(bank)


def days_since_last_txn(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Whole days from each account's latest posting date to ``as_of``."""
    bank = read_bank(spark, path)
    return transactions.days_since_last_txn(bank, resolve_as_of(spark, as_of, bank))


def branch_channel_cash_flow(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 60) -> DataFrame:
    """:func:`branch_cash_flow` split by channel."""
    bank = read_bank(spark, path)
    return transactions.branch_channel_cash_flow(bank, resolve_as_of(spark, as_of, bank), days)


def loans_by_type(spark: SparkSession, path: str) -> DataFrame:
    """"""
    bank = read_bank(spark, path)
    return loans.loans_by_type(bank)


def avg_rate_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Unweighted average interest rate per loan type, rounded once."""
    bank = read_bank(spark, path)
    return loans.avg_rate_by_type(bank)


def loans_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    """Loans per starting quarter (first day of the quarter)."""
    bank = read_bank(spark, path)
    return loans.loans_by_quarter(bank)


def loan_simple_interest(spark: SparkSession, path: str) -> DataFrame:
    """Every loan with its total simple interest, under the column name ``emi``."""
    bank = read_bank(spark, path)
    return loans.loan_simple_interest(bank)


def customer_loan_interest(spark: SparkSession, path: str) -> DataFrame:
    """Per borrowing customer: loans and the sum of each loan's rounded simple interest."""
    bank = read_bank(spark, path)
    return loans.customer_loan_interest(bank)


def account_holders_without_loans(spark: SparkSession, path: str) -> DataFrame:
    """Customers with at least one account and no loan on any of them."""
    bank = read_bank(spark, path)
    return loans.account_holders_without_loans(bank)


def top_principal_by_loan_id(spark: SparkSession, path: str, n: int = 50) -> DataFrame:
    """Top customers by principal when account ids are matched to *loan* ids."""
    bank = read_bank(spark, path)
    return loans.top_principal_by_loan_id(bank, n)


def defaulted_avg_rate(spark: SparkSession, path: str) -> DataFrame:
    """Average interest rate of loans whose status is exactly 'defaulted', per type."""
    bank = read_bank(spark, path)
    return loans.defaulted_avg_rate(bank)


def closed_loans(spark: SparkSession, path: str) -> DataFrame:
    """The number of closed loans (the column name says customers; it counts loans)."""
    bank = read_bank(spark, path)
    return loans.closed_loans(bank)


def loan_monthly_instalment(spark: SparkSession, path: str) -> DataFrame:
    """Every loan with its flat-rate monthly instalment ``emi``."""
    bank = read_bank(spark, path)
    return loans.loan_monthly_instalment(bank)


def customer_monthly_instalments(spark: SparkSession, path: str) -> DataFrame:
    """Per borrowing customer: loans and the sum of their monthly instalments."""
    bank = read_bank(spark, path)
    return loans.customer_monthly_instalments(bank)


def customers_without_loans(spark: SparkSession, path: str) -> DataFrame:
    """Every customer with no loan on any account, account-less customers included."""
    bank = read_bank(spark, path)
    return loans.customers_without_loans(bank)


def top_borrowers(spark: SparkSession, path: str, n: int = 50) -> DataFrame:
    """Top customers by the principal of loans on their accounts, any status."""
    bank = read_bank(spark, path)
    return loans.top_borrowers(bank, n)


def default_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of loans in default per type, in percent (rounded once)."""
    bank = read_bank(spark, path)
    return loans.default_rate(bank)


def cards_by_network_status(spark: SparkSession, path: str) -> DataFrame:
    """"""
    bank = read_bank(spark, path)
    return cards.cards_by_network_status(bank)


def avg_limit_by_network(spark: SparkSession, path: str) -> DataFrame:
    """Average credit limit per network over every card that has one."""
    bank = read_bank(spark, path)
    return cards.avg_limit_by_network(bank)


def category_purchases_last_month(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Purchase amount per merchant category in the month before ``as_of``'s month."""
    bank = read_bank(spark, path)
    return cards.category_purchases_last_month(bank, resolve_as_of(spark, as_of, bank))


def top_card_spenders(spark: SparkSession, path: str, n: int = 50) -> DataFrame:
    """Top customers by all-time purchases, with their count of card transactions of every type."""
    bank = read_bank(spark, path)
    return cards.top_card_spenders(bank, n)


def top_card_spenders_window(spark: SparkSession, path: str, as_of: AsOf = None, before: dt.date | str = '2025-01-01', n: int = 100) -> DataFrame:
    """:func:`top_card_spenders` over ``[as_of - 1 year, before)``."""
    bank = read_bank(spark, path)
    return cards.top_card_spenders_window(bank, resolve_as_of(spark, as_of, bank), before, n)


def card_cash_advances(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    """Cash-advance amount per card from ``as_of - days`` on; cards with only"""
    bank = read_bank(spark, path)
    return cards.card_cash_advances(bank, resolve_as_of(spark, as_of, bank), days)


def top_merchants(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 60, n: int = 30) -> DataFrame:
    """Top merchants by card amount of every type from ``as_of - days`` on."""
    bank = read_bank(spark, path)
    return cards.top_merchants(bank, resolve_as_of(spark, as_of, bank), days, n)


def null_count_cardholders(spark: SparkSession, path: str) -> DataFrame:
    """Cardholders whose count of card transactions is null."""
    bank = read_bank(spark, path)
    return cards.null_count_cardholders(bank)


def top_card_purchasers(spark: SparkSession, path: str, n: int = 50) -> DataFrame:
    """Top customers by all-time purchases, counting purchases only."""
    bank = read_bank(spark, path)
    return cards.top_card_purchasers(bank, n)


def top_card_purchasers_ytd(spark: SparkSession, path: str, as_of: AsOf = None, n: int = 100) -> DataFrame:
    """:func:`top_card_purchasers` from 1 January through the end of ``as_of``."""
    bank = read_bank(spark, path)
    return cards.top_card_purchasers_ytd(bank, resolve_as_of(spark, as_of, bank), n)


def idle_cardholders(spark: SparkSession, path: str) -> DataFrame:
    """Customers holding cards none of which has a card transaction."""
    bank = read_bank(spark, path)
    return cards.idle_cardholders(bank)


def cards_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Every customer's number of cards, 0 included."""
    bank = read_bank(spark, path)
    return holdings.cards_per_customer(bank)


def lifetime_card_spend(spark: SparkSession, path: str) -> DataFrame:
    """Per customer, the all-time sum of card amounts of every type."""
    bank = read_bank(spark, path)
    return holdings.lifetime_card_spend(bank)


def loan_and_card_holders(spark: SparkSession, path: str) -> DataFrame:
    """Customers with a loan and a card, with the counts a join of every account"""
    bank = read_bank(spark, path)
    return holdings.loan_and_card_holders(bank)


def salary_accounts_by_branch(spark: SparkSession, path: str) -> DataFrame:
    """Salary accounts (type exactly 'salary') at every branch, 0 included."""
    bank = read_bank(spark, path)
    return holdings.salary_accounts_by_branch(bank)


def loan_and_card_counts(spark: SparkSession, path: str) -> DataFrame:
    """Customers holding both a loan and a card, with their true counts."""
    bank = read_bank(spark, path)
    return holdings.loan_and_card_counts(bank)


def interest_ytd(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Interest credited since 1 January of ``as_of``'s year; null when none."""
    bank = read_bank(spark, path)
    return periods.interest_ytd(bank, resolve_as_of(spark, as_of, bank))


def accounts_by_year(spark: SparkSession, path: str) -> DataFrame:
    """"""
    bank = read_bank(spark, path)
    return periods.accounts_by_year(bank)


def txn_totals_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Amount per year and type, outflow types shown positive."""
    bank = read_bank(spark, path)
    return periods.txn_totals_by_year(bank)


def customers_opening_ytd(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Customers who opened accounts since 1 January of ``as_of``'s year, with how many."""
    bank = read_bank(spark, path)
    return periods.customers_opening_ytd(bank, resolve_as_of(spark, as_of, bank))


def accounts_opened_ytd(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """One row: customer-owned accounts opened since 1 January; 0 when none."""
    bank = read_bank(spark, path)
    return periods.accounts_opened_ytd(bank, resolve_as_of(spark, as_of, bank))


def card_txns_ytd(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """One row: card transactions of every type since 1 January."""
    bank = read_bank(spark, path)
    return periods.card_txns_ytd(bank, resolve_as_of(spark, as_of, bank))


def cards_issued_ytd(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Customers who received cards since 1 January, with how many."""
    bank = read_bank(spark, path)
    return periods.cards_issued_ytd(bank, resolve_as_of(spark, as_of, bank))


def cards_expiring(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 60) -> DataFrame:
    """Cards of any status expiring after ``as_of`` and within ``days`` days."""
    bank = read_bank(spark, path)
    return periods.cards_expiring(bank, resolve_as_of(spark, as_of, bank), days)


def customer_net_balance(spark: SparkSession, path: str) -> DataFrame:
    """Customers with any non-zero sum, with their balances, flows and net."""
    bank = read_bank(spark, path)
    return balances.customer_net_balance(bank)


def account_net_balance(spark: SparkSession, path: str) -> DataFrame:
    """Every customer-owned account with its net; a null balance gives a null net."""
    bank = read_bank(spark, path)
    return balances.account_net_balance(bank)


def richest_customers(spark: SparkSession, path: str, n: int = 50) -> DataFrame:
    """Top ``n`` customers by net balance among those whose stored balances do not sum to 0."""
    bank = read_bank(spark, path)
    return balances.richest_customers(bank, n)


def low_balance_accounts(spark: SparkSession, path: str, threshold: Decimal | str = Decimal("10000.00")) -> DataFrame:
    """Customer accounts whose net is at or below ``threshold``, with the phone."""
    bank = read_bank(spark, path)
    return balances.low_balance_accounts(bank, threshold)


def account_count(spark: SparkSession, path: str) -> DataFrame:
    """One row: the number of accounts."""
    bank = read_bank(spark, path)
    return balances.account_count(bank)


def executive_kpis(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """One row: customers, accounts, active accounts, balances, active lending,"""
    bank = read_bank(spark, path)
    return dashboards.executive_kpis(bank, resolve_as_of(spark, as_of, bank))


def card_usage_cube(spark: SparkSession, path: str) -> DataFrame:
    """Card counts and purchase amounts by network, category and month with every subtotal."""
    bank = read_bank(spark, path)
    return dashboards.card_usage_cube(bank)


def loan_portfolio_risk(spark: SparkSession, path: str) -> DataFrame:
    """Exposure and default share per loan type and starting year."""
    bank = read_bank(spark, path)
    return dashboards.loan_portfolio_risk(bank)


def branch_scorecard(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 60) -> DataFrame:
    """Every branch's size, lending and recent flows, ranked by balance within its state."""
    bank = read_bank(spark, path)
    return dashboards.branch_scorecard(bank, resolve_as_of(spark, as_of, bank), days)


def geo_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Branch, account and balance totals by (state, city), by state and for the bank."""
    bank = read_bank(spark, path)
    return dashboards.geo_rollup(bank)


def customer_360(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """One profile row per customer: products, balances, borrowing, card spend and recency."""
    bank = read_bank(spark, path)
    return dashboards.customer_360(bank, resolve_as_of(spark, as_of, bank))


# Data loading, quality and storage jobs.  Each writes under the session's
# shared folder (``spark.checkpoint.dir``) in a location derived from the input
# folder, so re-running a job replaces its earlier output.

def _out(spark: SparkSession, job: str, path: str) -> str:
    digest = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, job, digest)


def table_scan(spark: SparkSession, path: str, table: str = "accounts") -> DataFrame:
    """Every row of one bank table, also registered for SQL under its name."""
    return sources.table_scan(read_bank(spark, path), table)


def bank_integrity_checks(spark: SparkSession, path: str) -> DataFrame:
    """Violations of every declared rule, one row per (table, rule, column)."""
    return integrity.integrity_checks(read_bank(spark, path))


def bank_typed_load(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Load the raw tables with their declared schema and defaults; rows read and written."""
    day = resolve_as_of(spark, as_of, read_bank(spark, path))
    return load.typed_load(spark, path, _out(spark, "typed_load", path), day)


def bank_quarantine_load(spark: SparkSession, path: str) -> DataFrame:
    """Write accepted tables and return the reject list of the quarantine load."""
    return load.quarantine_load(spark, read_bank(spark, path), _out(spark, "quarantine", path))


def account_statement_layout(spark: SparkSession, path: str, account_id: int | None = None,
                             start: str | None = None, end: str | None = None) -> DataFrame:
    """Store postings clustered by month and account, then read a statement from the store.

    Without ``account_id`` the statement covers every account.
    """
    store = _out(spark, "statement_layout", path)
    layout.write_statement_layout(read_bank(spark, path).account_transactions, store)
    return layout.statement(spark, store, account_id, start, end)


# Analytics beyond the published reports.


def monthly_kpi_trend(spark: SparkSession, path: str) -> DataFrame:
    """Per calendar month: new customers, accounts opened, postings and their"""
    bank = read_bank(spark, path)
    return trends.monthly_kpi_trend(bank)


def daily_account_balance_history(spark: SparkSession, path: str) -> DataFrame:
    """End-of-day balance per account on each day it has postings."""
    bank = read_bank(spark, path)
    return trends.daily_account_balance_history(bank)


def dormancy_candidates(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 365) -> DataFrame:
    """Accounts marked exactly 'active' without a posting since ``as_of - days``."""
    bank = read_bank(spark, path)
    return trends.dormancy_candidates(bank, resolve_as_of(spark, as_of, bank), days)


def branch_monthly_cash_flow(spark: SparkSession, path: str) -> DataFrame:
    """Money out and in per branch and calendar month, over all time."""
    bank = read_bank(spark, path)
    return trends.branch_monthly_cash_flow(bank)


def card_usage_by_hour_weekday(spark: SparkSession, path: str) -> DataFrame:
    """Card counts and purchase amounts by weekday and hour of day."""
    bank = read_bank(spark, path)
    return trends.card_usage_by_hour_weekday(bank)


def loan_instalment_schedule(spark: SparkSession, path: str) -> DataFrame:
    """One row per instalment of every active loan at its flat-rate instalment."""
    bank = read_bank(spark, path)
    return trends.loan_instalment_schedule(bank)


def loans_maturing(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    """Active loans whose last month of term ends after ``as_of`` and within ``days`` days."""
    bank = read_bank(spark, path)
    return trends.loans_maturing(bank, resolve_as_of(spark, as_of, bank), days)


def resent_transaction_audit(spark: SparkSession, path: str) -> DataFrame:
    """Ids the feeds delivered more than once, with the number of copies and"""
    bank = read_bank(spark, path)
    return trends.resent_transaction_audit(bank)


def balance_quantiles_by_account_type(spark: SparkSession, path: str) -> DataFrame:
    """Approximate balance quartiles per account type, with the exact count."""
    return approx.balance_quantiles_by_account_type(read_bank(spark, path))


def txn_amount_quantiles_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and tail quantiles of posting amounts per type."""
    return approx.txn_amount_quantiles_by_type(read_bank(spark, path))


def distinct_cardholders_by_merchant_month(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct cards used per merchant and month."""
    return approx.distinct_cardholders_by_merchant_month(read_bank(spark, path))


def customer_duplicate_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Customers linked by shared e-mail or phone, with cluster id and size."""
    return identity.customer_duplicate_clusters(read_bank(spark, path))


def customer_churn_signals(spark: SparkSession, path: str, as_of: AsOf = None,
                           days: int = 90) -> DataFrame:
    """Active accounts whose inflows fell by more than half against the period before."""
    bank = read_bank(spark, path)
    return insights.customer_churn_signals(bank, resolve_as_of(spark, as_of, bank), days)


def category_share_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Card purchases per customer state, month and category, with each category's share."""
    return insights.category_share_by_state(read_bank(spark, path))


def branch_daily_liquidity(spark: SparkSession, path: str) -> DataFrame:
    """Per branch and day: postings, net flow and end-of-day balance."""
    return insights.branch_daily_liquidity(read_bank(spark, path))


def card_geo_mismatch(spark: SparkSession, path: str, minutes: int = 30) -> DataFrame:
    """Card transactions outside the holder's state within minutes of one at home."""
    return insights.card_geo_mismatch(read_bank(spark, path), minutes)


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Per joining month, the customers active in each later month and their share."""
    return insights.customer_cohort_retention(read_bank(spark, path))


def average_monthly_balance(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Average and lowest end-of-day balance per account and calendar month."""
    bank = read_bank(spark, path)
    return trends.average_monthly_balance(bank, resolve_as_of(spark, as_of, bank))


def loan_arrears_ageing(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Per active loan, instalments due against repayments received, with its ageing bucket."""
    bank = read_bank(spark, path)
    return arrears.loan_arrears_ageing(bank, read_repayments(spark, path), resolve_as_of(spark, as_of, bank))


def loan_roll_rates(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    """Loans moving between ageing buckets, month by month."""
    bank = read_bank(spark, path)
    return arrears.loan_roll_rates(bank, read_repayments(spark, path), resolve_as_of(spark, as_of, bank))


def loan_loss_forecast(spark: SparkSession, path: str, as_of: AsOf = None, lgd: float = 0.45) -> DataFrame:
    """Expected loss of every active loan over the next twelve months."""
    bank = read_bank(spark, path)
    return arrears.loan_loss_forecast(bank, read_repayments(spark, path), resolve_as_of(spark, as_of, bank), lgd)


def uncovered_card_refunds(spark: SparkSession, path: str) -> DataFrame:
    """Card refunds that exceed what the card had spent at the merchant and not yet got back."""
    return refunds.uncovered_card_refunds(read_bank(spark, path))


def next_best_product(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """The products that each customer lacks and is most likely to want."""
    return offers.next_best_product(read_bank(spark, path), n)


def savings_interest_audit(spark: SparkSession, path: str, as_of: AsOf = None, rate: str = "3.50") -> DataFrame:
    """Interest due against interest credited, per savings account and quarter."""
    bank = read_bank(spark, path)
    return interest.savings_interest_audit(bank, resolve_as_of(spark, as_of, bank), rate)
