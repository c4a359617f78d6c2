"""Loading text with unfit values, and appending deliveries to a stored ledger."""

import csv
import os

from ledgerlens.plans.keys import append_batch


def test_a_batch_is_numbered_after_the_ledger_and_appended_once(spark, tmp_path):
    path, columns = str(tmp_path / "ledger"), "id bigint, ref bigint, amount int"
    spark.createDataFrame([(7, None, 1), (3, None, 2)], columns).write.parquet(path)
    batch = spark.createDataFrame([(30, 5), (10, 6), (30, 5), (20, 7)], "ref bigint, amount int")
    want = [(3, None, 2), (7, None, 1), (8, 10, 6), (9, 20, 7), (10, 30, 5)]
    for _ in range(2):
        assert sorted(map(tuple, append_batch(spark, path, batch, "id", "ref").collect())) == want
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], columns).write.parquet(empty)
    assert sorted(r.id for r in append_batch(spark, empty, batch, "id", "ref").collect()) == [1, 2, 3]
