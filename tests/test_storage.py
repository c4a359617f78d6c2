"""Statement layout, surrogate keys and the versioned merge."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans.keys import assign_surrogate_keys
from ledgerlens.plans.layout import statement, write_statement_layout
from ledgerlens.plans.merge import merge_into_table
from ledgerlens.sources.bank import read_bank

from conftest import rows_of_spark


def test_statement_lookup_prunes_months_and_matches_brute_force(spark, sf001):
    bank = read_bank(spark, sf001)
    store = tempfile.mkdtemp(prefix="layout-")
    write_statement_layout(bank.account_transactions, store)
    busiest = (bank.account_transactions.groupBy("account_id").count()
               .orderBy(F.desc("count")).first()["account_id"])
    got = statement(spark, store, busiest, "2025-02-10", dt.datetime(2025, 4, 1))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    want = (bank.account_transactions.dropDuplicates(["transaction_id"])
            .where((F.col("account_id") == busiest)
                   & (F.col("txn_timestamp") >= F.lit("2025-02-10").cast("timestamp_ntz"))
                   & (F.col("txn_timestamp") < F.lit("2025-04-01").cast("timestamp_ntz"))))
    assert got.count() > 0
    assert rows_of_spark(got) == rows_of_spark(want)
    everything = statement(spark, store)
    assert everything.count() == bank.account_transactions.where("account_id IS NOT NULL") \
        .dropDuplicates(["transaction_id"]).count()


def test_surrogate_keys_follow_order_and_are_consecutive(spark):
    # Made-up batch with ties and nulls in the order columns.
    rows = [(5, "b"), (1, "a"), (3, "c"), (1, "a"), (None, "n"), (2, "x"), (3, "c"), (4, None)]
    batch = spark.createDataFrame(rows, "k int, v string").repartition(3)
    out = assign_surrogate_keys(batch, "id", ["k", "v"], existing_max=100).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(101, 109))
    by_id = [(r.k, r.v) for r in sorted(out, key=lambda r: r.id)]
    expect = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert by_id == expect


def test_merge_is_an_idempotent_upsert(spark, sf001):
    accounts = read_bank(spark, sf001).accounts
    update = (accounts.where("account_id % 7 = 0").withColumn("status", F.lit("dormant"))
              .unionByName(accounts.limit(3).withColumn("account_id", F.col("account_id") + 10 ** 12)))
    root = tempfile.mkdtemp(prefix="merge-")
    once = merge_into_table(spark, root, "accounts", update, initial=accounts)
    first = rows_of_spark(once)
    twice = rows_of_spark(merge_into_table(spark, root, "accounts", update))
    assert first == twice
    assert once.count() == accounts.count() + 3
    assert once.where("account_id % 7 = 0 AND account_id < 1000000000000 AND status <> 'dormant'").count() == 0


def test_merge_ignores_a_version_whose_write_never_finished(spark, sf001):
    from ledgerlens.plans.merge import latest_version
    accounts = read_bank(spark, sf001).accounts
    root = tempfile.mkdtemp(prefix="merge-")
    update = accounts.where("account_id % 5 = 0").withColumn("status", F.lit("frozen"))
    merge_into_table(spark, root, "accounts", update, initial=accounts)
    assert latest_version(spark, root) == 1
    # Rows left in the next version's folder by a run that died before committing.
    accounts.limit(2).write.parquet(f"{root}/version=2")
    assert latest_version(spark, root) == 1
    merged = merge_into_table(spark, root, "accounts", update)
    assert latest_version(spark, root) == 2
    assert merged.count() == accounts.count()
    assert merged.where("account_id % 5 = 0 AND status <> 'frozen'").count() == 0
