"""Exactly-once ingest of feed files into a ledger table.

The feed is read as a stream of files with the declared schema (never
inferred).  ``dropDuplicates`` on the id keeps every id seen in the state
store, so a re-sent copy is dropped however late it arrives; that state
grows with the number of ids, which is why the session should use the
RocksDB state store.  The Parquet file sink commits each micro-batch through
its metadata log together with the checkpoint, so a restarted query neither
loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import RESENT_FEEDS, SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk), not in executor memory.

    Counting the stored rows costs a second lookup for every row written, so it is off.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def feed_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file pattern) of feed files as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ledger_stream(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    """Read a ledger written by :func:`ingest` as a stream of its committed files."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(ledger)


def ingest(spark: SparkSession, source: str, ledger: str, checkpoint: str, table: str,
           max_files_per_trigger: int | None = None, once: bool = True):
    """Append each new id of the feed at ``source`` to the ledger at ``ledger``.

    With ``once`` the query processes everything available and stops
    (``availableNow``), which suits scheduled runs; otherwise it keeps running
    and the started query is returned.
    """
    use_rocksdb_state(spark)
    key = RESENT_FEEDS[table]
    stream = feed_stream(spark, source, table, max_files_per_trigger).dropDuplicates([key])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start(ledger)
    if once:
        query.awaitTermination()
    return query


def read_ledger(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    """The ledger's committed rows (files of unfinished batches are ignored)."""
    return spark.read.schema(SCHEMAS[table]).parquet(ledger)
