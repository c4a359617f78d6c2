"""Loan book reports: mix, pricing, vintages, interest, borrowers and defaults.

The loan book is small next to the ledgers, but it still grows with the bank,
so borrower figures are summed per account before meeting accounts and
customers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import avg2, percent, rounded_ratio
from ledgerlens.functions.ordering import top_k
from ledgerlens.functions.shape import conform
from ledgerlens.sources.bank import Bank

LOAN_COLUMNS = ("loan_id bigint, account_id bigint, loan_type string, principal decimal(14,2), "
                "interest_rate decimal(5,2), term_months int, start_date date, status string")


def simple_interest(principal: str = "principal", rate: str = "interest_rate",
                    term: str = "term_months") -> Column:
    """principal × rate × whole years of term ÷ 100, rounded to 2 decimals.

    Whole years truncate (an 18-month loan counts 1 year).  The product is
    exact in decimal arithmetic, so a single ``round`` rounds halves away from
    zero.
    """
    years = F.expr(f"`{term}` div 12")
    exact = F.col(principal) * F.col(rate) * years * F.lit(Decimal("0.01"))
    return F.round(exact, 2).cast("decimal(38,2)")


def flat_rate_instalment(principal: str = "principal", rate: str = "interest_rate",
                         term: str = "term_months") -> Column:
    """Monthly instalment of a flat-rate loan: P × (1200 + r·n) ÷ (1200·n).

    Rounded once to 2 decimals; null for a zero term or a null input.
    """
    n = F.col(term).cast("bigint")
    numerator = F.col(principal) * (F.lit(1200) + F.col(rate) * n)
    return rounded_ratio(numerator, F.lit(1200) * n)


def loans_by_type(bank: Bank) -> DataFrame:
    out = bank.loans.groupBy("loan_type").agg(F.count(F.lit(1)).alias("ln_count"))
    return conform(out.orderBy(F.desc("ln_count"), F.asc_nulls_last("loan_type")),
                   "loan_type string, ln_count bigint")


def avg_rate_by_type(bank: Bank) -> DataFrame:
    """Unweighted average interest rate per loan type, rounded once."""
    out = bank.loans.groupBy("loan_type").agg(avg2("interest_rate").alias("avg_intersest"))
    return conform(out.orderBy(F.asc_nulls_last("loan_type")),
                   "loan_type string, avg_intersest decimal(38,2)")


def loans_by_quarter(bank: Bank) -> DataFrame:
    """Loans per starting quarter (first day of the quarter)."""
    out = (bank.loans.groupBy(F.trunc("start_date", "quarter").alias("str_qtr"))
           .agg(F.count(F.lit(1)).alias("ln_count")))
    return conform(out.orderBy(F.asc_nulls_last("str_qtr")), "str_qtr date, ln_count bigint")


def loan_simple_interest(bank: Bank) -> DataFrame:
    """Every loan with its total simple interest, under the column name ``emi``."""
    out = bank.loans.withColumn("emi", simple_interest())
    return conform(out, LOAN_COLUMNS + ", emi decimal(38,2)")


def loan_monthly_instalment(bank: Bank) -> DataFrame:
    """Every loan with its flat-rate monthly instalment ``emi``."""
    out = bank.loans.withColumn("emi", flat_rate_instalment())
    return conform(out, LOAN_COLUMNS + ", emi decimal(38,2)")


def _per_customer_loans(bank: Bank, figure: Column) -> DataFrame:
    per_account = (bank.loans.where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(figure).alias("s")))
    per_customer = (per_account.join(bank.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id")
                    .agg(F.sum("n").alias("total_loans"), F.sum("s").alias("total_emi")))
    out = bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
    return conform(out, "customer_id bigint, full_name string, total_loans bigint, "
                        "total_emi decimal(38,2)")


def customer_loan_interest(bank: Bank) -> DataFrame:
    """Per borrowing customer: loans and the sum of each loan's rounded simple interest."""
    return _per_customer_loans(bank, simple_interest())


def customer_monthly_instalments(bank: Bank) -> DataFrame:
    """Per borrowing customer: loans and the sum of their monthly instalments."""
    return _per_customer_loans(bank, flat_rate_instalment())


def _borrowers(bank: Bank) -> DataFrame:
    loan_accounts = bank.loans.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return (bank.accounts.select("account_id", "customer_id")
            .join(loan_accounts, "account_id", "left_semi")
            .select("customer_id").where(F.col("customer_id").isNotNull()).distinct())


def account_holders_without_loans(bank: Bank) -> DataFrame:
    """Customers with at least one account and no loan on any of them."""
    holders = bank.accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    out = (bank.customers.select("customer_id", "full_name")
           .join(holders, "customer_id", "left_semi")
           .join(_borrowers(bank), "customer_id", "left_anti"))
    return conform(out, "customer_id bigint, full_name string")


def customers_without_loans(bank: Bank) -> DataFrame:
    """Every customer with no loan on any account, account-less customers included."""
    out = bank.customers.select("customer_id", "full_name").join(_borrowers(bank), "customer_id",
                                                                 "left_anti")
    return conform(out, "customer_id bigint, full_name string")


def top_principal_by_loan_id(bank: Bank, n: int = 50) -> DataFrame:
    """Top customers by principal when account ids are matched to *loan* ids.

    This reproduces a report whose join pairs ``accounts.account_id`` with
    ``loans.loan_id``; :func:`top_borrowers` is the question it meant to ask.
    """
    loans = bank.loans.select(F.col("loan_id").alias("account_id"), "principal")
    per_customer = (bank.accounts.select("account_id", "customer_id").join(loans, "account_id")
                    .groupBy("customer_id").agg(F.sum("principal").alias("loan_principal")))
    out = bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
    return conform(top_k(out, "loan_principal", n, "customer_id"),
                   "customer_id bigint, full_name string, loan_principal decimal(24,2)")


def top_borrowers(bank: Bank, n: int = 50) -> DataFrame:
    """Top customers by the principal of loans on their accounts, any status."""
    per_account = (bank.loans.where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.sum("principal").alias("p"),
                                              F.count(F.lit(1)).alias("n")))
    per_customer = (per_account.join(bank.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id").agg(F.sum("p").alias("loan_principal")))
    out = bank.customers.select("customer_id", "full_name").join(per_customer, "customer_id")
    return conform(top_k(out, "loan_principal", n, "customer_id"),
                   "customer_id bigint, full_name string, loan_principal decimal(24,2)")


def defaulted_avg_rate(bank: Bank) -> DataFrame:
    """Average interest rate of loans whose status is exactly 'defaulted', per type."""
    out = (bank.loans.where(F.col("status") == "defaulted")
           .groupBy("loan_type").agg(avg2("interest_rate").alias("default_rate")))
    return conform(out.orderBy(F.asc_nulls_last("loan_type")),
                   "loan_type string, default_rate decimal(38,2)")


def default_rate(bank: Bank) -> DataFrame:
    """Share of loans in default per type, in percent (rounded once)."""
    out = (bank.loans.groupBy("loan_type")
           .agg(F.count(F.lit(1)).alias("n_loans"),
                F.count_if(F.col("status") == "defaulted").alias("n_defaulted"))
           .withColumn("default_rate_pct", percent(F.col("n_defaulted"), F.col("n_loans"))))
    return conform(out.orderBy(F.asc_nulls_last("loan_type")),
                   "loan_type string, n_loans bigint, n_defaulted bigint, "
                   "default_rate_pct decimal(38,2)")


def closed_loans(bank: Bank) -> DataFrame:
    """The number of closed loans (the column name says customers; it counts loans)."""
    out = (bank.loans.where(F.col("status") == "closed").groupBy("status")
           .agg(F.count(F.lit(1)).alias("no_of_customers")))
    return conform(out, "status string, no_of_customers bigint")
