"""Surrogate keys for appended batches.

New rows get the ids ``existing_max + 1 .. existing_max + n`` in the order of
chosen columns.  Nothing is sent to a single task: the batch is
range-partitioned and sorted on the order columns and checkpointed, so its
partitions are fixed; each partition's row count (one small number per
partition) gives its id offset, and inside a partition the row's position
comes from ``monotonically_increasing_id``, which numbers the rows of a
partition consecutively in their stored order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def assign_surrogate_keys(batch: DataFrame, key: str, order_by: list[str],
                          existing_max: int = 0) -> DataFrame:
    """Add ``key`` numbering ``batch`` from ``existing_max + 1`` in ``order_by`` order.

    Rows tied on every order column get consecutive ids in an unspecified
    order; the same batch and ``existing_max`` give the same ids otherwise.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    # Ties on the order columns may be numbered in any order, so a row number
    # breaks them; range partitioning can then split even a very large group of
    # tied rows across tasks.
    tagged = batch.withColumn("_tie", F.monotonically_increasing_id())
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_tie")]
    ordered = tagged.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    part = F.spark_partition_id()
    sizes = sorted(tuple(r) for r in ordered.groupBy(part.alias("p")).count().collect())
    offsets, running = [], existing_max
    for pid, count in sizes:
        offsets.append((pid, running))
        running += count
    offset_frame = spark.createDataFrame(offsets, "p int, base bigint")
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    numbered = (ordered.withColumn("p", part).withColumn("pos", position)
                .join(F.broadcast(offset_frame), "p")
                .withColumn(key, F.col("base") + F.col("pos") + 1))
    return numbered.select(key, *[c for c in batch.columns if c != key])


def append_batch(spark: SparkSession, ledger_path: str, batch: DataFrame, key: str, reference: str) -> DataFrame:
    """Append the rows of ``batch`` that the stored ledger lacks, and return the whole ledger.

    Rows are known by the sender's ``reference``: each is appended once, however
    often it is delivered, and numbered in its order after the ledger's largest
    ``key``.  Stored rows stay as they are.  One append may run at a time.
    """
    ledger = spark.read.parquet(ledger_path)
    known = ledger.where(F.col(reference).isNotNull()).select(reference)
    new = batch.where(F.col(reference).isNotNull()).distinct().dropDuplicates([reference]).join(known, reference, "left_anti")
    largest = ledger.agg(F.max(key)).first()[0] or 0
    numbered = assign_surrogate_keys(new, key, [reference], largest)
    numbered.select(*ledger.columns).write.mode("append").parquet(ledger_path)
    return spark.read.schema(ledger.schema).parquet(ledger_path)
