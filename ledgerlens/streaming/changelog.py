"""Keeping a streaming aggregate current in a table.

An aggregate in ``update`` mode emits, for every micro-batch, the new value
of each key that changed.  :func:`maintain` writes those rows to a folder
``batch_id=N``, overwriting that folder, so a batch that is retried after a
failure replaces its own output instead of adding to it.  The current value of
a key is its row from the highest batch (:func:`current`).

:func:`compact` writes the current rows into one base table, after which
batches are written beside it, so a reader opens the base and the batches
since then, however many came before::

    <path>/batch_id=N                                  before the first compaction
    <path>_compacted/generation=G/base
    <path>_compacted/generation=G/changes/batch_id=N   since compaction G

A generation counts once its base is complete.  One that was stopped halfway is
ignored, and the next takes a new number.  Older generations stay, since readers
may still be in them; all but the newest complete one can be cleared away.
Compact between batches, not while a stream is writing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, found by name without opening anything."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _generations(spark: SparkSession, path: str, complete: bool) -> list[int]:
    found = _folders(spark, f"{path}_compacted/generation=*" + ("/base/_SUCCESS" if complete else ""))
    return [int(name.rsplit("generation=", 1)[1].split("/")[0]) for name in found]


def _parts(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """The newest complete base, if any, and the folder of the batches since then."""
    newest = max(_generations(spark, path, complete=True), default=None)
    if newest is None:
        return None, path
    folder = f"{path}_compacted/generation={newest}"
    return f"{folder}/base", f"{folder}/changes"


def maintain(stream: DataFrame, path: str, checkpoint: str, once: bool = True,
             changed: Callable[[DataFrame], DataFrame] | None = None):
    """Run ``stream`` in update mode into the changelog at ``path``.

    The stream is an aggregate, or ``changed`` gives the new values of the keys that a batch of it changes.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = _parts(batch.sparkSession, path)[1]
        rows = changed(batch) if changed else batch
        rows.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key with the batch it came from."""
    full = f"{schema}, batch_id bigint"
    base, changes = _parts(spark, path)
    rows = spark.read.schema(full).parquet(base) if base else spark.createDataFrame([], full)
    if _folders(spark, f"{changes}/batch_id=*"):
        rows = rows.unionByName(spark.read.schema(full).parquet(changes))
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key in the changelog at ``path``.

    ``schema`` lists the changelog's columns (without ``batch_id``).
    """
    return _latest(spark, path, keys, schema).drop("batch_id")


def compact(spark: SparkSession, path: str, keys: list[str], schema: str) -> bool:
    """Write the current rows as a new base; false if no batch has come since the last one."""
    if not _folders(spark, f"{_parts(spark, path)[1]}/batch_id=*"):
        return False
    number = max(_generations(spark, path, complete=False), default=0) + 1
    _latest(spark, path, keys, schema).write.parquet(f"{path}_compacted/generation={number}/base")
    return True
