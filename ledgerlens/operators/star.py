"""The dashboards' data model: dimensions with an unknown member, and facts whose keys resolve.

Keys that are null or that no row has become ``UNKNOWN``.  They are resolved from branches and
customers down to accounts and cards, so a fact takes all its keys from the last link, and
whatever follows from an unknown key is unknown too.  Joining a fact with a dimension
therefore never loses a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.measures import account_ledger, card_ledger
from ledgerlens.schema import PRIMARY_KEYS, SCHEMAS
from ledgerlens.sources.bank import Bank

UNKNOWN = -1
DIMENSIONS = ["branches", "customers", "accounts", "cards", "merchants"]


def _resolved(rows: DataFrame, key: str, parents: DataFrame, *follow: str) -> DataFrame:
    """``rows`` with ``key`` unknown where ``parents`` lack it, and the parents' columns ``follow`` beside it."""
    known = parents.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in follow])
    found = rows.join(known, rows[key] == known["_key"], "left")
    column = lambda c: F.coalesce(F.col(f"_{c}"), F.lit(UNKNOWN).cast("bigint")).alias(c)
    return found.select(*[c for c in rows.columns if c != key], F.coalesce("_key", F.lit(UNKNOWN).cast("bigint")).alias(key), *map(column, follow))


def _with_unknown(rows: DataFrame, table: str) -> DataFrame:
    """The dimension with one more row, whose keys are ``UNKNOWN`` and whose texts are 'unknown'."""

    def value(name: str, kind: str) -> Column:
        if name.endswith("_id"):
            return F.lit(UNKNOWN).cast(kind)
        return (F.lit("unknown") if kind == "string" else F.lit(None)).cast(kind).alias(name)

    columns = SCHEMAS[table].fields
    member = rows.sparkSession.range(1).select(*[value(f.name, f.dataType.simpleString()).alias(f.name) for f in columns])
    return rows.select(*[f.name for f in columns]).unionByName(member)


def dimensions(bank: Bank) -> dict[str, DataFrame]:
    """The five dimension tables by name."""
    accounts = _resolved(_resolved(bank.accounts, "customer_id", bank.customers), "branch_id", bank.branches)
    rows = {"branches": bank.branches, "customers": bank.customers, "accounts": accounts,
            "cards": _resolved(bank.cards, "account_id", bank.accounts), "merchants": bank.merchants}
    return {name: _with_unknown(rows[name], name) for name in DIMENSIONS}


def facts(bank: Bank, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Account transactions, card transactions and loans with all keys of their dimensions, each id once."""
    day = F.col("txn_timestamp").cast("date").alias("txn_date")
    owner = ["customer_id", "branch_id"]
    accounts = dims["accounts"].select("account_id", *owner)
    cards = dims["cards"].select("card_id", "account_id").join(accounts, "account_id")
    postings = _resolved(account_ledger(bank, "account_id", "txn_timestamp", "txn_type", "channel", "amount"), "account_id", accounts, *owner)
    card_txns = card_ledger(bank, "card_id", "merchant_id", "txn_timestamp", "txn_type", "amount")
    card_txns = _resolved(_resolved(card_txns, "card_id", cards, "account_id", *owner), "merchant_id", dims["merchants"])
    loans = _resolved(bank.loans.distinct(), "account_id", accounts, *owner)
    return {
        "account_transactions": postings.select("transaction_id", day, "account_id", *owner, "txn_type", "channel", "amount"),
        "card_transactions": card_txns.select("card_txn_id", day, "card_id", "account_id", *owner, "merchant_id", "txn_type", "amount"),
        "loans": loans.select("loan_id", "start_date", "account_id", *owner, "loan_type", "principal", "interest_rate", "term_months", "status"),
    }


def unresolved_keys(dims: dict[str, DataFrame], fact_tables: dict[str, DataFrame]) -> list[str]:
    """``fact.key`` of each key column with a value that its dimension lacks."""
    keys = {PRIMARY_KEYS[name]: name for name in DIMENSIONS}
    return [f"{name}.{key}" for name, rows in fact_tables.items() for key in rows.columns if key in keys
            and not rows.select(key).distinct().join(dims[keys[key]], key, "left_anti").isEmpty()]
