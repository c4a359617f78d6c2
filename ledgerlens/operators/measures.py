"""Per-account, per-card and per-customer building blocks.

The two transaction tables dominate the data and one account or merchant may
hold a large share of their rows.  Every report therefore filters and reduces
them to the grain of an account, card or merchant *before* joining any
dimension: partial aggregation collapses a hot key inside each map task, and
the joins that follow see one row per entity, so no task receives a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, month_start, since, ts_lit
from ledgerlens.functions.shares import in_shares
from ledgerlens.schema import RESENT_FEEDS
from ledgerlens.sources.bank import Bank

OUTFLOW_TYPES = ["withdrawal", "transfer_out", "fee"]
INFLOW_TYPES = ["deposit", "transfer_in", "interest"]


def _window(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Keep rows with ``start <= txn_timestamp < end`` (midnights; either side open).

    When the ledger is stored partitioned by month (a ``month`` column, as in
    the statement layout), the bounds are also stated on ``month`` so that
    Spark skips the folders of months outside the window.
    """
    if start is not None:
        df = df.where(since("txn_timestamp", start))
        if "month" in df.columns:
            df = df.where(F.col("month") >= date_lit(month_start(start)))
    if end is not None:
        df = df.where(F.col("txn_timestamp") < ts_lit(end))
        if "month" in df.columns:
            df = df.where(F.col("month") < date_lit(end) if end.day == 1 else
                          F.col("month") <= date_lit(month_start(end)))
    return df


def account_ledger(bank: Bank, *columns: str, where: Column | None = None,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct account postings with only ``columns`` (plus the id).

    ``start`` and ``end`` bound ``txn_timestamp`` (from midnight of ``start``
    to before midnight of ``end``); ``where`` adds any other filter.  Filters
    and the projection are applied before de-duplication so that the Parquet
    scan reads only the needed columns, row groups and month folders, and the
    de-duplication shuffle moves only those columns.  Copies are exact, so a
    row and its copy pass or fail a filter together, and ``distinct`` over the
    id and the kept columns removes exactly the copies.  ``distinct`` plans as
    a hash aggregate with grouping keys only; keeping one row per id with
    ``dropDuplicates`` would need ``first()`` over string columns, which Spark
    runs as a sort-based aggregate, sorting the whole ledger twice.
    """
    df = _window(bank.account_transactions, start, end)
    if where is not None:
        df = df.where(where)
    df = df.select("transaction_id", *[c for c in columns if c != "transaction_id"])
    return df if bank.ledgers_distinct else df.distinct()


def card_ledger(bank: Bank, *columns: str, where: Column | None = None,
                start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct card transactions with only ``columns`` (plus the id); see :func:`account_ledger`."""
    df = _window(bank.card_transactions, start, end)
    if where is not None:
        df = df.where(where)
    df = df.select("card_txn_id", *[c for c in columns if c != "card_txn_id"])
    return df if bank.ledgers_distinct else df.distinct()


def ledgers_in_shares(bank: Bank, *ledgers: str) -> Bank:
    """``bank`` with ``ledgers`` dealt by id, so that each task removes the copies among a bounded number of rows."""
    if bank.ledgers_distinct:
        return bank
    return bank.with_tables(**{x: in_shares(bank.table(x), bank.table(x), RESENT_FEEDS[x]) for x in ledgers})


def customer_accounts(bank: Bank, *columns: str) -> DataFrame:
    """Accounts whose customer_id matches a customer, with the customer's columns."""
    acc = bank.accounts.select("account_id", "customer_id")
    cust = bank.customers.select("customer_id", *columns)
    return acc.join(cust, "customer_id")


def per_account_to_customer(per_account: DataFrame, bank: Bank,
                            aggs: list[Column]) -> DataFrame:
    """Roll a one-row-per-account frame up to customers through ``accounts``.

    Accounts without a customer_id fall out of the inner join.
    """
    acc = bank.accounts.select("account_id", "customer_id").where(F.col("customer_id").isNotNull())
    return per_account.join(acc, "account_id").groupBy("customer_id").agg(*aggs)


def per_card_to_account(per_card: DataFrame, bank: Bank, aggs: list[Column]) -> DataFrame:
    """Roll a one-row-per-card frame up to accounts through ``cards``."""
    cards = bank.cards.select("card_id", "account_id").where(F.col("account_id").isNotNull())
    return per_card.join(cards, "card_id").groupBy("account_id").agg(*aggs)


def product_counts_by_account(bank: Bank) -> DataFrame:
    """Per account: its customer, and how many cards and loans reference it."""
    cards = bank.cards.groupBy("account_id").agg(F.count("card_id").alias("n_cards"))
    loans = bank.loans.groupBy("account_id").agg(F.count("loan_id").alias("n_loans"))
    return (bank.accounts.select("account_id", "customer_id")
            .join(cards, "account_id", "left")
            .join(loans, "account_id", "left")
            .select("account_id", "customer_id",
                    F.coalesce("n_cards", F.lit(0)).alias("n_cards"),
                    F.coalesce("n_loans", F.lit(0)).alias("n_loans")))


def product_counts_by_customer(bank: Bank) -> DataFrame:
    """Every customer with their numbers of accounts, cards and loans (0 when none)."""
    per_customer = (product_counts_by_account(bank)
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("account_id").alias("accounts"),
                         F.sum("n_cards").alias("cards"),
                         F.sum("n_loans").alias("loans")))
    return (bank.customers.select("customer_id", "full_name")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "full_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("accounts", "cards", "loans")]))


def account_money_totals(bank: Bank, last_posting: bool = False) -> DataFrame:
    """Per account: all-time sums of its postings and of its cards' transactions.

    Both sums ignore null amounts and are 0 when there is nothing to add.  With
    ``last_posting`` the same pass over the ledger also returns the date of the
    account's latest posting (``last_date``, null when it has none).
    """
    cols = ["account_id", "amount"] + (["txn_timestamp"] if last_posting else [])
    aggs = [F.sum("amount").alias("txn_sum")]
    if last_posting:
        aggs.append(F.max("txn_timestamp").cast("date").alias("last_date"))
    txn = account_ledger(bank, *cols).groupBy("account_id").agg(*aggs)
    card = per_card_to_account(
        card_ledger(bank, "card_id", "amount").groupBy("card_id").agg(F.sum("amount").alias("s")),
        bank, [F.sum("s").alias("card_sum")])
    zero = F.lit(0).cast("decimal(24,2)")
    return (bank.accounts.select("account_id", "customer_id", "balance")
            .join(txn, "account_id", "left")
            .join(card, "account_id", "left")
            .select("account_id", "customer_id", "balance",
                    F.coalesce("txn_sum", zero).alias("txn_sum"),
                    F.coalesce("card_sum", zero).alias("card_sum"),
                    *(["last_date"] if last_posting else [])))


def outflow(amount: str = "amount", txn_type: str = "txn_type") -> Column:
    """Money leaving an account, shown positive; other types and null amounts add 0."""
    return F.when(F.col(txn_type).isin(OUTFLOW_TYPES), -F.coalesce(amount, F.lit(0))).otherwise(F.lit(0))


def inflow(amount: str = "amount", txn_type: str = "txn_type") -> Column:
    """Money entering an account; other types and null amounts add 0."""
    return F.when(F.col(txn_type).isin(INFLOW_TYPES), F.coalesce(amount, F.lit(0))).otherwise(F.lit(0))
