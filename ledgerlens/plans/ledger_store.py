"""Both transaction ledgers, stored by month, that grow by deliveries.

A delivery brings rows of any months: new days, late postings and rows that are stored
already.  Only months that get a transaction id they did not hold are written anew::

    <root>/<ledger>/delivery=<n>/month=<first day>

``<root>/_changes`` says which delivery wrote each month last, and when the books were closed.
Its rows are written last and in one file, so a delivery counts as a whole or not at all; one
that died is simply repeated.  Folders of earlier versions stay until they are cleared away.

Reports over the stored ledgers need no de-duplication, and take the close date as theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import month_of
from ledgerlens.plans.layout import CLUSTER_KEYS
from ledgerlens.schema import RESENT_FEEDS, SCHEMAS
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.bank import LEDGERS, Bank

CHANGES = "delivery int, closed_on date, ledger string, month date"


def changes(spark: SparkSession, root: str) -> DataFrame:
    """A row per delivery, ledger and month written; a delivery's first row has neither ledger nor month."""
    try:
        return spark.read.schema(CHANGES).parquet(f"{root}/_changes")
    except AnalysisException:
        return spark.createDataFrame([], CHANGES)


def close_date(spark: SparkSession, root: str) -> dt.date | None:
    """When the books of the latest delivery were closed; rows dated later do not move it."""
    return changes(spark, root).agg(F.max("closed_on")).first()[0]


def last_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each ledger and month, the delivery that wrote it last (``delivery``, ``last_change``)."""
    return (changes(spark, root).where("month is not null").groupBy("ledger", "month")
            .agg(F.max(F.struct("delivery", "closed_on")).alias("last"))
            .select("ledger", "month", "last.delivery", F.col("last.closed_on").alias("last_change")))


def read_ledger(spark: SparkSession, root: str, ledger: str, months: list[dt.date] | None = None) -> DataFrame:
    """The stored rows with their ``month``; of ``months`` only, if given."""
    schema = T.StructType([*SCHEMAS[ledger].fields, T.StructField("month", T.DateType())])
    latest = [(r["delivery"], r["month"]) for r in last_changes(spark, root).where(F.col("ledger") == ledger).collect()
              if months is None or r["month"] in months]
    if not latest:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{ledger}/delivery={n}/month={month.isoformat()}" for n, month in latest]
    return spark.read.schema(schema).option("basePath", f"{root}/{ledger}").parquet(*paths).select(schema.names)


def deliver(spark: SparkSession, root: str, rows: dict[str, DataFrame], closed_on: dt.date) -> list[tuple[str, dt.date]]:
    """Add what ``rows`` (by ledger) has and the store lacks; the ledgers and months written anew.

    Re-sent copies count once.  One delivery may be loaded at a time.
    """
    ensure_checkpoint_dir(spark)
    number = (changes(spark, root).agg(F.max("delivery")).first()[0] or 0) + 1
    written: list[tuple[str, dt.date]] = []
    for ledger, delivered in rows.items():
        columns, key = SCHEMAS[ledger].fieldNames(), RESENT_FEEDS[ledger]
        delivered = delivered.select(*columns, month_of("txn_timestamp").alias("month"))
        touched = [r["month"] for r in delivered.select("month").distinct().collect()]
        stored = read_ledger(spark, root, ledger, touched)
        new = delivered.distinct().join(stored.select("month", key), ["month", key], "left_anti").select(*columns, "month").checkpoint()
        months = sorted(r["month"] for r in new.select("month").distinct().collect())
        if not months:
            continue
        order = ["month", CLUSTER_KEYS[ledger], "txn_timestamp"]
        (new.unionByName(stored.where(F.col("month").isin(months))).repartitionByRange(*order).sortWithinPartitions(*order)
         .write.mode("overwrite").partitionBy("month").parquet(f"{root}/{ledger}/delivery={number}"))
        written += [(ledger, month) for month in months]
    if written or close_date(spark, root) is None or closed_on > close_date(spark, root):
        log = [(number, closed_on, None, None), *((number, closed_on, ledger, month) for ledger, month in written)]
        spark.createDataFrame(log, CHANGES).coalesce(1).write.mode("append").parquet(f"{root}/_changes")
    return written


def stored_bank(spark: SparkSession, root: str, bank: Bank) -> Bank:
    """``bank`` with the stored ledgers, and their close date as its report date."""
    return bank.with_tables(**{ledger: read_ledger(spark, root, ledger) for ledger in LEDGERS},
                            ledgers_distinct=True, closed_on=close_date(spark, root))


def month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each stored month's transactions, their amount, and the close date of the delivery that changed it last."""
    rows = [read_ledger(spark, root, ledger).select(F.lit(ledger).alias("ledger"), "month", "amount") for ledger in LEDGERS]
    totals = rows[0].unionByName(rows[1]).groupBy("ledger", "month").agg(
        F.count(F.lit(1)).alias("n_txns"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)").alias("total_amount"))
    return totals.join(last_changes(spark, root), ["ledger", "month"]).select("ledger", "month", "n_txns", "total_amount", "last_change")
