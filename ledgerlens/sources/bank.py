"""The eight bank tables as one value.

A :class:`Bank` holds one lazy DataFrame per table.  Reports take a ``Bank``
and never open files themselves, so the same report runs over raw feeds,
over validated tables from the quarantine load, or over test rows built in
memory.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.schema import SCHEMAS, TABLE_ORDER


def table_path(folder: str, table: str) -> str:
    """Where a table lives inside a bank folder: ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, by_month: bool = False) -> DataFrame:
    """Read one table with its declared schema; the schema is never inferred.

    With ``by_month`` the table is stored in ``month=YYYY-MM-01`` folders and
    the frame carries that ``month`` column, on which filters prune folders.
    CSV files are read with their header row, whose names must match the
    declared columns in order; a file laid out differently fails instead of
    loading shifted values (``plans.load.typed_load`` matches by name).
    """
    if table not in SCHEMAS:
        raise ValueError(f"unknown bank table {table!r}; expected one of {TABLE_ORDER}")
    schema = SCHEMAS[table]
    if by_month:
        schema = T.StructType(schema.fields + [T.StructField("month", T.DateType())])
    if options is None:
        options = {"header": "true", "enforceSchema": "false"} if fmt == "csv" else {}
    reader = spark.read.schema(schema).format(fmt).options(**options)
    path = table_path(folder, table) if fmt == "parquet" else f"{folder.rstrip('/')}/{table}"
    return reader.load(path)


def read_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments received for loans, from ``<folder>/loan_repayments.parquet``; re-sent copies included."""
    return spark.read.schema("repayment_id bigint, loan_id bigint, paid_on date, amount decimal(14,2)").parquet(
        table_path(folder, "loan_repayments"))


@dataclass(frozen=True)
class Bank:
    """The bank's tables.

    ``ledgers_distinct`` is true when both transaction tables are known to
    hold every id once (for example after the quarantine load or the
    streaming ingest).  Reports then skip the de-duplication shuffle that raw
    feeds with re-sent copies need (see ``operators.measures.account_ledger``).
    ``closed_on`` is the date on which the ledgers' books were closed, if known.
    """

    branches: DataFrame
    customers: DataFrame
    accounts: DataFrame
    account_transactions: DataFrame
    loans: DataFrame
    merchants: DataFrame
    cards: DataFrame
    card_transactions: DataFrame
    ledgers_distinct: bool = False
    closed_on: dt.date | None = None

    @property
    def spark(self) -> SparkSession:
        return self.accounts.sparkSession

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise ValueError(f"unknown bank table {name!r}; expected one of {TABLE_ORDER}")
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_ORDER}

    def with_tables(self, **tables) -> "Bank":
        return replace(self, **tables)

    def register_views(self, prefix: str = "") -> None:
        """Make every table available to ``spark.sql`` under its own name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


LEDGERS = ("account_transactions", "card_transactions")


def read_bank(spark: SparkSession, folder: str, fmt: str = "parquet",
              ledgers_distinct: bool = False, ledgers_by_month: bool = False) -> Bank:
    """Open the eight tables of a bank folder lazily.

    ``ledgers_by_month`` says the two transaction tables are stored in month
    folders (as written by the ledger layout), so date windows prune them.
    """
    tables = {name: read_table(spark, folder, name, fmt,
                               by_month=ledgers_by_month and name in LEDGERS)
              for name in TABLE_ORDER}
    return Bank(ledgers_distinct=ledgers_distinct, **tables)


def table_scan(bank: Bank, table: str) -> DataFrame:
    """Every row of one table, repeated rows included, also registered for SQL."""
    df = bank.table(table).select(*SCHEMAS[table].fieldNames())
    df.createOrReplaceTempView(table)
    return df


BANK_FIELDS = [f.name for f in fields(Bank) if f.name in SCHEMAS]
