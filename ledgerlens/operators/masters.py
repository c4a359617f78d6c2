"""One master record for each party that has several customer records.

Records belong together as :func:`ledgerlens.operators.identity.customer_duplicate_clusters`
says.  The master takes the group's smallest id, and for each column the value of the
smallest id that has one, so a later record only fills gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.identity import customer_duplicate_clusters
from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.bank import Bank


def master_ids(bank: Bank) -> DataFrame:
    """``customer_id`` and ``master_id`` of the customers whose master is another record."""
    clusters = customer_duplicate_clusters(bank)
    return clusters.where("customer_id != cluster_id").select("customer_id", F.col("cluster_id").alias("master_id"))


def accounts_of_masters(bank: Bank, moved: DataFrame) -> DataFrame:
    """The accounts with their owner's master id; null and unknown owners stay as they are."""
    owner = F.coalesce("master_id", "customer_id").alias("customer_id")
    return bank.accounts.join(moved, "customer_id", "left").select(
        *[owner if c == "customer_id" else c for c in SCHEMAS["accounts"].fieldNames()])


def master_customers(bank: Bank, moved: DataFrame) -> DataFrame:
    """One row per group of customer records, with how many records and accounts it has."""
    columns = [c for c in SCHEMAS["customers"].fieldNames() if c != "customer_id"]
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("customer_id", c)))[c].alias(c)
    held = bank.accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("held"))
    records = bank.customers.join(moved, "customer_id", "left").join(held, "customer_id", "left")
    masters = records.groupBy(F.coalesce("master_id", "customer_id").alias("master")).agg(
        *map(first, columns), F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("held"), F.lit(0)).alias("n_accounts"))
    return conform(masters.withColumnRenamed("master", "customer_id"),
                   "customer_id bigint, full_name string, email string, phone string, city string, state string, dob date, "
                   "kyc_status string, created_at date, n_records bigint, n_accounts bigint")
