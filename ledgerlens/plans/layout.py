"""Account statements: a month- and account-clustered store of postings.

The store is partitioned into one folder per calendar month; within a month
the rows are range-partitioned and sorted by (account_id, txn_timestamp), so
every file and row group covers a narrow account range.  A statement lookup
filters on the month folder (partition pruning) and on account and time,
which Parquet answers from row-group statistics.  Range partitioning includes
the timestamp, so a very busy account is spread over several files rather
than forced into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import month_of, to_date
from ledgerlens.schema import SCHEMAS

LEDGER_COLUMNS = [f.name for f in SCHEMAS["account_transactions"].fields]
# The entity each ledger is clustered by within a month.
CLUSTER_KEYS = {"account_transactions": "account_id", "card_transactions": "card_id"}


def write_ledger_layout(rows: DataFrame, path: str, table: str, distinct: bool = False) -> None:
    """Store a ledger once per row, in month folders clustered by entity and time.

    Copies are exact rows, so ``distinct`` keeps every transaction once.
    """
    key = CLUSTER_KEYS[table]
    rows = rows if distinct else rows.distinct()
    (rows.withColumn("month", month_of("txn_timestamp"))
     .repartitionByRange("month", key, "txn_timestamp")
     .sortWithinPartitions("month", key, "txn_timestamp")
     .write.mode("overwrite").partitionBy("month").parquet(path))


def write_statement_layout(postings: DataFrame, path: str, distinct: bool = False) -> None:
    """Store postings once each, clustered by month, account and time."""
    write_ledger_layout(postings, path, "account_transactions", distinct)


def read_statement_layout(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["account_transactions"].fields
                          + [T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def _ts(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def statement(spark: SparkSession, path: str, account_id: int | None = None,
              start: dt.datetime | dt.date | str | None = None,
              end: dt.datetime | dt.date | str | None = None) -> DataFrame:
    """Postings of one account (or of every account when ``account_id`` is
    None) with ``start <= txn_timestamp < end``; either bound may be open.

    Only the month folders overlapping the range are read.  Rows without an
    account are never returned.
    """
    df = read_statement_layout(spark, path).where(F.col("account_id").isNotNull())
    if account_id is not None:
        df = df.where(F.col("account_id") == F.lit(account_id).cast("bigint"))
    if start is not None:
        lo = _ts(start)
        df = df.where((F.col("month") >= F.lit(to_date(lo.date()).replace(day=1)))
                      & (F.col("txn_timestamp") >= F.lit(lo.isoformat()).cast("timestamp_ntz")))
    if end is not None:
        hi = _ts(end)
        last_month = (hi - dt.timedelta(microseconds=1)).date().replace(day=1)
        df = df.where((F.col("month") <= F.lit(last_month))
                      & (F.col("txn_timestamp") < F.lit(hi.isoformat()).cast("timestamp_ntz")))
    return df.select(*LEDGER_COLUMNS)
