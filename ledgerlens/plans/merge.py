"""Merging a snapshot of changed and new rows into a keyed table.

The table lives under one root folder as numbered versions
(``<root>/version=N``).  Every merge writes the next version; earlier ones
stay for audit.  A version counts once its write has finished: its number is
then appended to the small ``<root>/_committed`` table, and readers take the
highest number listed there.  A run that dies while writing leaves no entry,
and the next merge simply writes that version again.  Finding the latest
version reads only that table, never the data.  The merge is an upsert on
the key: a row of the update replaces the table's row with the same key
entirely, new keys are inserted and other rows are kept, so the same update
merged twice gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import SCHEMAS


def upsert(target: DataFrame, update: DataFrame, key: str) -> DataFrame:
    """Update rows win by key; target rows whose key the update lacks are kept.

    The target is anti-joined with the update's keys only, so Spark can
    broadcast a small update (after checking its size) and otherwise shuffles
    both sides by the key.
    """
    kept = target.join(update.select(key), key, "left_anti")
    return update.select(*target.columns).unionByName(kept)


def _committed(root: str) -> str:
    return f"{root.rstrip('/')}/_committed"


def _commit(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(_committed(root))


def latest_version(spark: SparkSession, root: str, table: str | None = None) -> int | None:
    """The highest committed version under ``root``, or None when there is none."""
    try:
        committed = spark.read.schema("version int").parquet(_committed(root))
    except AnalysisException:
        return None
    return committed.select(F.max("version")).first()[0]


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The newest version of the table, or None when it has none."""
    version = latest_version(spark, root, table)
    if version is None:
        return None
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/version={version}")


def merge_into_table(spark: SparkSession, root: str, table: str, update: DataFrame,
                     initial: DataFrame | None = None) -> DataFrame:
    """Upsert ``update`` into the versioned table at ``root`` and return the new version.

    When the table has no version yet, ``initial`` (for example the current
    snapshot) becomes version 0 first.
    """
    key = SCHEMAS[table].fields[0].name
    version = latest_version(spark, root, table)
    if version is None:
        if initial is None:
            raise ValueError(f"no version of {table} under {root} and no initial rows given")
        initial.select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(f"{root}/version=0")
        _commit(spark, root, 0)
        version = 0
    current = spark.read.schema(SCHEMAS[table]).parquet(f"{root}/version={version}")
    merged = upsert(current, update, key)
    merged.write.mode("overwrite").parquet(f"{root}/version={version + 1}")
    _commit(spark, root, version + 1)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/version={version + 1}")
