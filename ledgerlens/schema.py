"""Declared schemas and integrity rules of the eight bank tables.

Everything a rule needs is kept as data here, so that loading, checking and
quarantining all read one definition.  Ids are 64-bit integers, money is
``decimal(14,2)`` in rupees, rates are ``decimal(5,2)`` percent per year and
timestamps carry no time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(5, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "branches": _struct(
        ("branch_id", T.LongType()), ("branch_name", T.StringType()),
        ("ifsc_code", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("manager_name", T.StringType()),
        ("opened_on", T.DateType())),
    "customers": _struct(
        ("customer_id", T.LongType()), ("full_name", T.StringType()),
        ("email", T.StringType()), ("phone", T.StringType()),
        ("city", T.StringType()), ("state", T.StringType()),
        ("dob", T.DateType()), ("kyc_status", T.StringType()),
        ("created_at", T.DateType())),
    "accounts": _struct(
        ("account_id", T.LongType()), ("customer_id", T.LongType()),
        ("branch_id", T.LongType()), ("account_type", T.StringType()),
        ("opened_on", T.DateType()), ("status", T.StringType()),
        ("balance", MONEY), ("currency", T.StringType())),
    "account_transactions": _struct(
        ("transaction_id", T.LongType()), ("account_id", T.LongType()),
        ("txn_timestamp", T.TimestampNTZType()), ("txn_type", T.StringType()),
        ("amount", MONEY), ("channel", T.StringType()),
        ("description", T.StringType())),
    "loans": _struct(
        ("loan_id", T.LongType()), ("account_id", T.LongType()),
        ("loan_type", T.StringType()), ("principal", MONEY),
        ("interest_rate", RATE), ("term_months", T.IntegerType()),
        ("start_date", T.DateType()), ("status", T.StringType())),
    "merchants": _struct(
        ("merchant_id", T.LongType()), ("merchant_name", T.StringType()),
        ("category", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType())),
    "cards": _struct(
        ("card_id", T.LongType()), ("account_id", T.LongType()),
        ("card_type", T.StringType()), ("network", T.StringType()),
        ("masked_pan", T.StringType()), ("issued_on", T.DateType()),
        ("expires_on", T.DateType()), ("status", T.StringType()),
        ("credit_limit", MONEY)),
    "card_transactions": _struct(
        ("card_txn_id", T.LongType()), ("card_id", T.LongType()),
        ("merchant_id", T.LongType()), ("txn_timestamp", T.TimestampNTZType()),
        ("txn_type", T.StringType()), ("amount", MONEY)),
}

# Parents come before children, the order in which tables are loaded and
# quarantined.
TABLE_ORDER = ["branches", "customers", "merchants", "accounts",
               "account_transactions", "loans", "cards", "card_transactions"]

# Primary key of every table (its first column).
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns declared UNIQUE besides the key.  Repeated NULLs are allowed.
UNIQUE = [("branches", "ifsc_code"), ("customers", "email")]

# Columns declared NOT NULL besides the keys.
NOT_NULL = [
    ("branches", "branch_name"), ("branches", "ifsc_code"),
    ("customers", "full_name"),
    ("account_transactions", "txn_timestamp"), ("account_transactions", "amount"),
    ("loans", "principal"), ("loans", "interest_rate"),
    ("loans", "term_months"), ("loans", "start_date"),
    ("merchants", "merchant_name"),
    ("card_transactions", "txn_timestamp"), ("card_transactions", "amount"),
]

# Allowed values of the CHECK constraints, compared exactly (case-sensitive);
# NULL passes a CHECK.
DOMAINS = {
    ("customers", "kyc_status"): ["verified", "pending", "rejected"],
    ("accounts", "account_type"): ["savings", "current", "salary", "fixed_deposit"],
    ("accounts", "status"): ["active", "dormant", "closed"],
    ("account_transactions", "txn_type"):
        ["deposit", "withdrawal", "transfer_in", "transfer_out", "fee", "interest"],
    ("loans", "loan_type"): ["home", "auto", "personal", "education", "gold", "business"],
    ("loans", "status"): ["active", "closed", "defaulted"],
    ("cards", "card_type"): ["debit", "credit"],
    ("cards", "network"): ["VISA", "RuPay", "Mastercard"],
    ("cards", "status"): ["active", "blocked", "expired"],
    ("card_transactions", "txn_type"): ["purchase", "refund", "cash_advance"],
}

# References: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("accounts", "customer_id", "customers", "customer_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("account_transactions", "account_id", "accounts", "account_id"),
    ("loans", "account_id", "accounts", "account_id"),
    ("cards", "account_id", "accounts", "account_id"),
    ("card_transactions", "card_id", "cards", "card_id"),
    ("card_transactions", "merchant_id", "merchants", "merchant_id"),
]

# Declared character limits of the VARCHAR and CHAR columns.
MAX_LENGTHS = {
    ("branches", "branch_name"): 100, ("branches", "ifsc_code"): 20,
    ("branches", "city"): 60, ("branches", "state"): 60,
    ("branches", "manager_name"): 100,
    ("customers", "full_name"): 120, ("customers", "email"): 120,
    ("customers", "phone"): 20, ("customers", "city"): 60,
    ("customers", "state"): 60, ("customers", "kyc_status"): 20,
    ("accounts", "account_type"): 30, ("accounts", "status"): 20,
    ("accounts", "currency"): 3,
    ("account_transactions", "txn_type"): 30, ("account_transactions", "channel"): 20,
    ("loans", "loan_type"): 30, ("loans", "status"): 20,
    ("merchants", "merchant_name"): 120, ("merchants", "category"): 40,
    ("merchants", "city"): 60, ("merchants", "state"): 60,
    ("cards", "card_type"): 20, ("cards", "network"): 20,
    ("cards", "masked_pan"): 32, ("cards", "status"): 20,
    ("card_transactions", "txn_type"): 20,
}


@dataclass(frozen=True)
class ColumnDefault:
    """A value the database supplies when an insert omits the column."""
    table: str
    column: str
    value: object = None
    as_of: bool = False  # the load date (CURRENT_DATE) rather than a constant


DEFAULTS = [
    ColumnDefault("customers", "created_at", as_of=True),
    ColumnDefault("accounts", "balance", value="0.00"),
    ColumnDefault("accounts", "currency", value="INR"),
]

# Transaction tables whose feeds may deliver exact copies of a row.
RESENT_FEEDS = {"account_transactions": "transaction_id",
                "card_transactions": "card_txn_id"}


@dataclass(frozen=True)
class TableRules:
    """All rules of one table, gathered from the lists above."""
    table: str
    key: str
    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    domains: dict[str, list[str]] = field(default_factory=dict)
    foreign_keys: list[tuple[str, str, str]] = field(default_factory=list)
    max_lengths: dict[str, int] = field(default_factory=dict)


def rules_for(table: str) -> TableRules:
    return TableRules(
        table=table,
        key=PRIMARY_KEYS[table],
        unique=[c for t, c in UNIQUE if t == table],
        not_null=[c for t, c in NOT_NULL if t == table],
        domains={c: v for (t, c), v in DOMAINS.items() if t == table},
        foreign_keys=[(c, p, pk) for t, c, p, pk in FOREIGN_KEYS if t == table],
        max_lengths={c: n for (t, c), n in MAX_LENGTHS.items() if t == table},
    )
