"""The catalog of reports: every report's name, how to run it and its SQL.

The nightly run walks this catalog, and the test-suite checks every entry
that has SQL against DuckDB.  A report function takes ``(bank, as_of)``;
reports that do not depend on the date ignore ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerlens.operators import (balances, balances_sql, cards, cards_sql, customers, customers_sql,
                                  dashboards, dashboards_sql, holdings, holdings_sql, loans, loans_sql,
                                  insights, insights_sql, periods, periods_sql, transactions,
                                  transactions_sql, trends, trends_sql)
from ledgerlens.sources.bank import Bank


@dataclass(frozen=True)
class Report:
    name: str
    run: Callable[[Bank, dt.date], DataFrame]
    sql: str | None = None
    dated: bool = False


def _plain(fn):
    return lambda bank, as_of: fn(bank)


def _dated(fn):
    return lambda bank, as_of: fn(bank, as_of)


# The bank's published reports and dashboard datasets, run by the nightly job.
REPORTS: dict[str, Report] = {}
# Further analytics over the same tables, run on demand.
ANALYTICS: dict[str, Report] = {}


def register(name: str, fn, sql: str | None = None, dated: bool = False,
             into: dict[str, Report] = REPORTS) -> None:
    into[name] = Report(name, _dated(fn) if dated else _plain(fn), sql, dated)


register("customers_by_state", customers.customers_by_state, customers_sql.CUSTOMERS_BY_STATE_SQL)
register("new_customers_by_month", customers.new_customers_by_month,
         customers_sql.NEW_CUSTOMERS_BY_MONTH_SQL)
register("branch_account_status", customers.branch_account_status)
register("branch_deposits", customers.branch_deposits)
register("top_customers_by_balance", customers.top_customers_by_balance)
register("avg_balance_by_type", customers.avg_balance_by_type, customers_sql.AVG_BALANCE_BY_TYPE_SQL)
register("accounts_opened_by_month", customers.accounts_opened_by_month,
         customers_sql.ACCOUNTS_OPENED_BY_MONTH_SQL)
register("product_penetration", customers.product_penetration)
register("non_active_account_holders", customers.non_active_account_holders,
         customers_sql.NON_ACTIVE_ACCOUNT_HOLDERS_SQL)
register("customers_without_active_account", customers.customers_without_active_account,
         customers_sql.CUSTOMERS_WITHOUT_ACTIVE_ACCOUNT_SQL)


register("channel_mix", transactions.channel_mix, transactions_sql.CHANNEL_MIX_SQL, dated=True)
register("payments_by_channel", transactions.payments_by_channel)
register("monthly_txn_counts", transactions.monthly_txn_counts,
         transactions_sql.MONTHLY_TXN_COUNTS_SQL)
register("avg_txn_by_type", transactions.avg_txn_by_type, transactions_sql.AVG_TXN_BY_TYPE_SQL)
register("channel_counts", transactions.channel_counts, transactions_sql.CHANNEL_COUNTS_SQL,
         dated=True)
register("weekend_txns", transactions.weekend_txns, transactions_sql.WEEKEND_TXNS_SQL)
register("account_net_inflow", transactions.account_net_inflow,
         transactions_sql.ACCOUNT_NET_INFLOW_SQL, dated=True)
register("null_id_transactions", transactions.null_id_transactions)
register("branch_txns_last_month", transactions.branch_txns_last_month,
         transactions_sql.BRANCH_TXNS_LAST_MONTH_SQL, dated=True)
register("age_of_last_txn", transactions.age_of_last_txn, transactions_sql.AGE_OF_LAST_TXN_SQL,
         dated=True)
register("branch_cash_flow", transactions.branch_cash_flow, transactions_sql.BRANCH_CASH_FLOW_SQL,
         dated=True)
register("accounts_without_txns", transactions.accounts_without_txns,
         transactions_sql.ACCOUNTS_WITHOUT_TXNS_SQL)
register("days_since_last_txn", transactions.days_since_last_txn,
         transactions_sql.DAYS_SINCE_LAST_TXN_SQL, dated=True)
register("branch_channel_cash_flow", transactions.branch_channel_cash_flow,
         transactions_sql.BRANCH_CHANNEL_CASH_FLOW_SQL, dated=True)

register("loans_by_type", loans.loans_by_type, loans_sql.LOANS_BY_TYPE_SQL)
register("avg_rate_by_type", loans.avg_rate_by_type, loans_sql.AVG_RATE_BY_TYPE_SQL)
register("loans_by_quarter", loans.loans_by_quarter, loans_sql.LOANS_BY_QUARTER_SQL)
register("loan_simple_interest", loans.loan_simple_interest, loans_sql.LOAN_SIMPLE_INTEREST_SQL)
register("customer_loan_interest", loans.customer_loan_interest, loans_sql.CUSTOMER_LOAN_INTEREST_SQL)
register("account_holders_without_loans", loans.account_holders_without_loans,
         loans_sql.ACCOUNT_HOLDERS_WITHOUT_LOANS_SQL)
register("top_principal_by_loan_id", loans.top_principal_by_loan_id)
register("defaulted_avg_rate", loans.defaulted_avg_rate, loans_sql.DEFAULTED_AVG_RATE_SQL)
register("closed_loans", loans.closed_loans, loans_sql.CLOSED_LOANS_SQL)
register("loan_monthly_instalment", loans.loan_monthly_instalment,
         loans_sql.LOAN_MONTHLY_INSTALMENT_SQL)
register("customer_monthly_instalments", loans.customer_monthly_instalments,
         loans_sql.CUSTOMER_MONTHLY_INSTALMENTS_SQL)
register("customers_without_loans", loans.customers_without_loans,
         loans_sql.CUSTOMERS_WITHOUT_LOANS_SQL)
register("top_borrowers", loans.top_borrowers, loans_sql.TOP_BORROWERS_SQL)
register("default_rate", loans.default_rate, loans_sql.DEFAULT_RATE_SQL)
register("cards_by_network_status", cards.cards_by_network_status,
         cards_sql.CARDS_BY_NETWORK_STATUS_SQL)
register("avg_limit_by_network", cards.avg_limit_by_network, cards_sql.AVG_LIMIT_BY_NETWORK_SQL)
register("category_purchases_last_month", cards.category_purchases_last_month,
         cards_sql.CATEGORY_PURCHASES_LAST_MONTH_SQL, dated=True)
register("top_card_spenders", cards.top_card_spenders, cards_sql.TOP_CARD_SPENDERS_SQL)
register("top_card_spenders_window", cards.top_card_spenders_window,
         cards_sql.TOP_CARD_SPENDERS_WINDOW_SQL, dated=True)
register("card_cash_advances", cards.card_cash_advances, cards_sql.CARD_CASH_ADVANCES_SQL, dated=True)
register("top_merchants", cards.top_merchants, cards_sql.TOP_MERCHANTS_SQL, dated=True)
register("null_count_cardholders", cards.null_count_cardholders)
register("top_card_purchasers", cards.top_card_purchasers, cards_sql.TOP_CARD_PURCHASERS_SQL)
register("top_card_purchasers_ytd", cards.top_card_purchasers_ytd,
         cards_sql.TOP_CARD_PURCHASERS_YTD_SQL, dated=True)
register("idle_cardholders", cards.idle_cardholders, cards_sql.IDLE_CARDHOLDERS_SQL)


register("cards_per_customer", holdings.cards_per_customer, holdings_sql.CARDS_PER_CUSTOMER_SQL)
register("lifetime_card_spend", holdings.lifetime_card_spend, holdings_sql.LIFETIME_CARD_SPEND_SQL)
register("loan_and_card_holders", holdings.loan_and_card_holders)
register("salary_accounts_by_branch", holdings.salary_accounts_by_branch,
         holdings_sql.SALARY_ACCOUNTS_BY_BRANCH_SQL)
register("loan_and_card_counts", holdings.loan_and_card_counts, holdings_sql.LOAN_AND_CARD_COUNTS_SQL)
register("interest_ytd", periods.interest_ytd, periods_sql.INTEREST_YTD_SQL, dated=True)
register("accounts_by_year", periods.accounts_by_year, periods_sql.ACCOUNTS_BY_YEAR_SQL)
register("txn_totals_by_year", periods.txn_totals_by_year, periods_sql.TXN_TOTALS_BY_YEAR_SQL)
register("customers_opening_ytd", periods.customers_opening_ytd, periods_sql.CUSTOMERS_OPENING_YTD_SQL,
         dated=True)
register("accounts_opened_ytd", periods.accounts_opened_ytd, periods_sql.ACCOUNTS_OPENED_YTD_SQL,
         dated=True)
register("card_txns_ytd", periods.card_txns_ytd, periods_sql.CARD_TXNS_YTD_SQL, dated=True)
register("cards_issued_ytd", periods.cards_issued_ytd, periods_sql.CARDS_ISSUED_YTD_SQL, dated=True)
register("cards_expiring", periods.cards_expiring, periods_sql.CARDS_EXPIRING_SQL, dated=True)
register("customer_net_balance", balances.customer_net_balance, balances_sql.CUSTOMER_NET_BALANCE_SQL)
register("account_net_balance", balances.account_net_balance, balances_sql.ACCOUNT_NET_BALANCE_SQL)
register("richest_customers", balances.richest_customers, balances_sql.RICHEST_CUSTOMERS_SQL)
register("low_balance_accounts", balances.low_balance_accounts, balances_sql.LOW_BALANCE_ACCOUNTS_SQL)
register("account_count", balances.account_count, balances_sql.ACCOUNT_COUNT_SQL)

register("executive_kpis", dashboards.executive_kpis, dashboards_sql.EXECUTIVE_KPIS_SQL, dated=True)
register("card_usage_cube", dashboards.card_usage_cube, dashboards_sql.CARD_USAGE_CUBE_SQL)
register("loan_portfolio_risk", dashboards.loan_portfolio_risk, dashboards_sql.LOAN_PORTFOLIO_RISK_SQL)
register("branch_scorecard", dashboards.branch_scorecard, dashboards_sql.BRANCH_SCORECARD_SQL,
         dated=True)
register("geo_rollup", dashboards.geo_rollup, dashboards_sql.GEO_ROLLUP_SQL)
register("customer_360", dashboards.customer_360, dashboards_sql.CUSTOMER_360_SQL, dated=True)

register("monthly_kpi_trend", trends.monthly_kpi_trend, trends_sql.MONTHLY_KPI_TREND_SQL, into=ANALYTICS)
register("daily_account_balance_history", trends.daily_account_balance_history,
         trends_sql.DAILY_ACCOUNT_BALANCE_HISTORY_SQL, into=ANALYTICS)
register("dormancy_candidates", trends.dormancy_candidates, trends_sql.DORMANCY_CANDIDATES_SQL,
         dated=True, into=ANALYTICS)
register("branch_monthly_cash_flow", trends.branch_monthly_cash_flow,
         trends_sql.BRANCH_MONTHLY_CASH_FLOW_SQL, into=ANALYTICS)
register("card_usage_by_hour_weekday", trends.card_usage_by_hour_weekday,
         trends_sql.CARD_USAGE_BY_HOUR_WEEKDAY_SQL, into=ANALYTICS)
register("loan_instalment_schedule", trends.loan_instalment_schedule,
         trends_sql.LOAN_INSTALMENT_SCHEDULE_SQL, into=ANALYTICS)
register("loans_maturing", trends.loans_maturing, trends_sql.LOANS_MATURING_SQL, dated=True,
         into=ANALYTICS)
register("resent_transaction_audit", trends.resent_transaction_audit,
         trends_sql.RESENT_TRANSACTION_AUDIT_SQL, into=ANALYTICS)
register("customer_churn_signals", insights.customer_churn_signals,
         insights_sql.CUSTOMER_CHURN_SIGNALS_SQL, dated=True, into=ANALYTICS)
register("category_share_by_state", insights.category_share_by_state,
         insights_sql.CATEGORY_SHARE_BY_STATE_SQL, into=ANALYTICS)
register("branch_daily_liquidity", insights.branch_daily_liquidity,
         insights_sql.BRANCH_DAILY_LIQUIDITY_SQL, into=ANALYTICS)
register("card_geo_mismatch", insights.card_geo_mismatch, insights_sql.CARD_GEO_MISMATCH_SQL,
         into=ANALYTICS)
register("customer_cohort_retention", insights.customer_cohort_retention,
         insights_sql.CUSTOMER_COHORT_RETENTION_SQL, into=ANALYTICS)
