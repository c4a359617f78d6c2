"""Datasets behind the bank's dashboard pages.

Five pages: an executive overview, card usage by network, category and
time, the loan portfolio's risk, branch performance by place, and a
customer-360 profile.  Each dataset is built from the same per-entity
reductions as the reports, so its totals reconcile with them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, month_of, trailing_start, year_start
from ledgerlens.functions.money import percent, rounded_ratio
from ledgerlens.functions.shape import conform
from ledgerlens.operators.measures import (account_ledger, account_money_totals, card_ledger, inflow,
                                           outflow)
from ledgerlens.sources.bank import Bank


def _one_row(df: DataFrame) -> DataFrame:
    # A constant key lets single-row aggregates be combined with equi-joins.
    return df.withColumn("_row", F.lit(0))


def executive_kpis(bank: Bank, as_of: dt.date) -> DataFrame:
    """One row: customers, accounts, active accounts, balances, active lending,
    cards and the year-to-date interest, account openings and card volume."""
    ytd = year_start(as_of)
    customers = bank.customers.agg(F.count(F.lit(1)).alias("n_customers"))
    accounts = bank.accounts.agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(F.col("status") == "active").alias("n_active_accounts"),
        F.sum("balance").alias("total_balance"))
    loans = bank.loans.agg(F.sum(F.when(F.col("status") == "active", F.col("principal")))
                           .alias("active_loan_principal"))
    cards = bank.cards.agg(F.count(F.lit(1)).alias("n_cards"))
    interest = account_ledger(bank, "amount", where=F.col("txn_type") == "interest",
                              start=ytd).agg(F.sum("amount").alias("ytd_interest"))
    opened = (bank.accounts.where(F.col("opened_on") >= date_lit(ytd))
              .join(bank.customers.select("customer_id"), "customer_id", "left_semi")
              .agg(F.count(F.lit(1)).alias("total_ytd_accounts")))
    card_ytd = card_ledger(bank, start=ytd).agg(
        F.count(F.lit(1)).alias("ytd_transactions"))
    out = _one_row(customers)
    for part in (accounts, loans, cards, interest, opened, card_ytd):
        out = out.join(_one_row(part), "_row")
    return conform(out, "n_customers bigint, n_accounts bigint, n_active_accounts bigint, "
                        "total_balance decimal(24,2), active_loan_principal decimal(24,2), "
                        "n_cards bigint, ytd_interest decimal(24,2), total_ytd_accounts bigint, "
                        "ytd_transactions bigint")


def card_usage_cube(bank: Bank) -> DataFrame:
    """Card counts and purchase amounts by network, category and month with every subtotal.

    The transactions are first reduced to (card, merchant, month), then to
    (network, merchant, month) and (network, category, month); the cube runs
    over that last, small frame.  ``grouping_level`` is 4·network + 2·category
    + 1·month rolled up, so a subtotal is told apart from a real null.
    """
    is_purchase = F.col("txn_type") == "purchase"
    per_card = (card_ledger(bank, "card_id", "merchant_id", "txn_timestamp", "txn_type", "amount")
                .groupBy("card_id", "merchant_id", month_of("txn_timestamp").alias("month"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(is_purchase, F.col("amount"))).alias("p")))
    per_network = (per_card.join(bank.cards.select("card_id", "network"), "card_id", "left")
                   .groupBy("network", "merchant_id", "month")
                   .agg(F.sum("n").alias("n"), F.sum("p").alias("p")))
    finest = (per_network.join(bank.merchants.select("merchant_id", "category"), "merchant_id", "left")
              .groupBy("network", "category", "month")
              .agg(F.sum("n").alias("n"), F.sum("p").alias("p")))
    out = (finest.cube("network", "category", "month")
           .agg(F.grouping_id().alias("grouping_level"),
                F.sum("n").alias("n_transactions"),
                F.coalesce(F.sum("p"), F.lit(Decimal("0.00"))).alias("purchase_amount")))
    return conform(out, "network string, category string, month date, grouping_level int, "
                        "n_transactions bigint, purchase_amount decimal(24,2)")


def loan_portfolio_risk(bank: Bank) -> DataFrame:
    """Exposure and default share per loan type and starting year.

    ``weighted_rate`` weights each loan's rate by its principal.
    """
    both = F.col("principal").isNotNull() & F.col("interest_rate").isNotNull()
    zero = F.lit(Decimal("0.00"))
    out = (bank.loans.groupBy("loan_type", F.year("start_date").alias("start_year"))
           .agg(F.count(F.lit(1)).alias("n_loans"),
                F.sum("principal").alias("total_principal"),
                F.coalesce(F.sum(F.when(F.col("status") == "active", F.col("principal"))), zero)
                .alias("active_principal"),
                F.coalesce(F.sum(F.when(F.col("status") == "defaulted", F.col("principal"))), zero)
                .alias("defaulted_principal"),
                F.count_if(F.col("status") == "defaulted").alias("n_defaulted"),
                F.sum(F.when(both, F.col("principal") * F.col("interest_rate"))).alias("pr"),
                F.sum(F.when(both, F.col("principal"))).alias("p"))
           .withColumn("default_rate_pct", percent(F.col("n_defaulted"), F.col("n_loans")))
           .withColumn("weighted_rate", rounded_ratio(F.col("pr"), F.col("p"))))
    return conform(out, "loan_type string, start_year int, n_loans bigint, "
                        "total_principal decimal(24,2), active_principal decimal(24,2), "
                        "defaulted_principal decimal(24,2), default_rate_pct decimal(38,2), "
                        "weighted_rate decimal(38,2)")


def branch_scorecard(bank: Bank, as_of: dt.date, days: int = 60) -> DataFrame:
    """Every branch's size, lending and recent flows, ranked by balance within its state."""
    recent = account_ledger(bank, "account_id", "txn_type", "amount",
                            start=trailing_start(as_of, days))
    flows = (recent.where(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.sum(outflow()).alias("o"), F.sum(inflow()).alias("i")))
    lending = (bank.loans.where(F.col("account_id").isNotNull()).groupBy("account_id")
               .agg(F.sum("principal").alias("lp")))
    per_branch = (bank.accounts.select("account_id", "customer_id", "branch_id", "balance")
                  .where(F.col("branch_id").isNotNull())
                  .join(flows, "account_id", "left").join(lending, "account_id", "left")
                  .groupBy("branch_id")
                  .agg(F.count(F.lit(1)).alias("n_accounts"),
                       F.count_distinct("customer_id").alias("n_customers"),
                       F.sum("balance").alias("total_balance"), F.sum("lp").alias("loan_principal"),
                       F.sum("i").alias("inflows"), F.sum("o").alias("outflows")))
    zero = F.lit(Decimal("0.00"))
    out = (bank.branches.select("branch_id", "branch_name", "state")
           .join(per_branch, "branch_id", "left")
           .select("branch_id", "branch_name", "state",
                   F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
                   F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
                   *[F.coalesce(c, zero).alias(c)
                     for c in ("total_balance", "loan_principal", "inflows", "outflows")]))
    ranked = out.withColumn("rank_in_state", F.rank().over(
        Window.partitionBy("state").orderBy(F.desc("total_balance"))))
    return conform(ranked, "branch_id bigint, branch_name string, state string, n_accounts bigint, "
                           "n_customers bigint, total_balance decimal(24,2), "
                           "loan_principal decimal(24,2), inflows decimal(24,2), "
                           "outflows decimal(24,2), rank_in_state int")


def geo_rollup(bank: Bank) -> DataFrame:
    """Branch, account and balance totals by (state, city), by state and for the bank."""
    per_branch = (bank.accounts.where(F.col("branch_id").isNotNull()).groupBy("branch_id")
                  .agg(F.count("account_id").alias("n"), F.sum("balance").alias("s")))
    rows = bank.branches.select("branch_id", "state", "city").join(per_branch, "branch_id", "left")
    out = (rows.rollup("state", "city")
           .agg(F.grouping_id().alias("grouping_level"),
                F.count_distinct("branch_id").alias("n_branches"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_accounts"),
                F.coalesce(F.sum("s"), F.lit(Decimal("0.00"))).alias("total_balance")))
    return conform(out, "state string, city string, grouping_level int, n_branches bigint, "
                        "n_accounts bigint, total_balance decimal(24,2)")


def customer_360(bank: Bank, as_of: dt.date) -> DataFrame:
    """One profile row per customer: products, balances, borrowing, card spend and recency."""
    money = account_money_totals(bank, last_posting=True)
    cards = bank.cards.groupBy("account_id").agg(F.count("card_id").alias("n_cards"))
    lending = (bank.loans.groupBy("account_id")
               .agg(F.count("loan_id").alias("n_loans"), F.sum("principal").alias("lp")))
    per_customer = (money.where(F.col("customer_id").isNotNull())
                    .join(cards, "account_id", "left").join(lending, "account_id", "left")
                    .fillna(0, subset=["n_cards", "n_loans"])
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("accounts"), F.sum("n_cards").alias("cards"),
                         F.sum("n_loans").alias("loans"), F.sum("balance").alias("b"),
                         F.sum("txn_sum").alias("t"), F.sum("card_sum").alias("c"),
                         F.sum("lp").alias("lp"), F.max("last_date").alias("last_txn_date")))
    zero = F.lit(Decimal("0.00"))
    b, t, c = (F.coalesce(x, zero) for x in ("b", "t", "c"))
    out = (bank.customers.select("customer_id", "full_name", "city", "state", "kyc_status")
           .join(per_customer, "customer_id", "left")
           .select("customer_id", "full_name", "city", "state", "kyc_status",
                   *[F.coalesce(x, F.lit(0)).alias(x) for x in ("accounts", "cards", "loans")],
                   b.alias("total_account_balance"), (b + t - c).alias("net_balance"),
                   F.coalesce("lp", zero).alias("loan_principal"), c.alias("card_spend"),
                   "last_txn_date",
                   F.datediff(date_lit(as_of), F.col("last_txn_date")).alias("days_since")))
    return conform(out, "customer_id bigint, full_name string, city string, state string, "
                        "kyc_status string, accounts bigint, cards bigint, loans bigint, "
                        "total_account_balance decimal(24,2), net_balance decimal(38,2), "
                        "loan_principal decimal(24,2), card_spend decimal(24,2), "
                        "last_txn_date date, days_since int")
