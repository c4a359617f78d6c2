"""The history of a table that is delivered as a full snapshot every day.

Each version of a row holds from the first snapshot that has it (``valid_from``) to the first
that does not (``valid_to``, null while it holds).  A load compares the snapshot with the
versions that still hold and writes one folder for its day::

    <root>/day=<date>/holds=true    versions that hold as of that day
    <root>/day=<date>/holds=false   versions that ended on that day

The history is what ended on any day and what holds on the last.  So a load never reads or
rewrites what ended before, however long the history is.  A day counts once it stands in
``<root>/_loaded``; a load that died leaves none, and is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import date_lit
from ledgerlens.schema import SCHEMAS


def loaded_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days of all snapshots loaded so far, in order."""
    try:
        return sorted(r["loaded"] for r in spark.read.schema("loaded date").parquet(f"{root}/_loaded").distinct().collect())
    except AnalysisException:
        return []


def _versions(spark: SparkSession, root: str, table: str, days: list[dt.date]) -> DataFrame:
    bounds = [T.StructField(c, T.DateType()) for c in ("valid_from", "valid_to")]
    schema = T.StructType([*SCHEMAS[table].fields, *bounds, T.StructField("day", T.DateType()), T.StructField("holds", T.BooleanType())])
    if not days:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/day={d.isoformat()}" for d in days])


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All versions of all rows, with the dates between which each held."""
    days = loaded_days(spark, root)
    current = date_lit(days[-1]) if days else F.lit(None)
    return _versions(spark, root, table, days).where(~F.col("holds") | (F.col("day") == current)).drop("day", "holds")


def load_snapshot(spark: SparkSession, root: str, table: str, snapshot: DataFrame, day: dt.date) -> None:
    """Bring the history up to the snapshot of ``day``; one that was loaded before changes nothing.

    Snapshots are loaded in the order of their days.
    """
    days = loaded_days(spark, root)
    if day in days:
        return
    if days and day < days[-1]:
        raise ValueError(f"the snapshot of {days[-1]} is loaded already, which is later than {day}")
    columns = SCHEMAS[table].fieldNames()
    key = columns[0]
    old = _versions(spark, root, table, days[-1:]).where("holds")
    before = old.select(F.col(key).alias("_key"), F.struct(*columns).alias("old"), F.col("valid_from").alias("_since"))
    after = snapshot.select(*columns).distinct().select(F.col(key).alias("_key"), F.struct(*columns).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    version = lambda row, since, until, holds: F.struct(row.alias("row"), since.alias("valid_from"), until.alias("valid_to"), F.lit(holds).alias("holds"))
    today, never = date_lit(day), F.lit(None).cast("date")
    ended = F.when(F.col("old").isNotNull() & ~same, version(F.col("old"), F.col("_since"), today, False))
    holding = F.when(F.col("new").isNotNull(), version(F.col("new"), F.when(same, F.col("_since")).otherwise(today), never, True))
    versions = (before.join(after, "_key", "full_outer").select(F.explode(F.array_compact(F.array(ended, holding))).alias("v"))
                .select("v.row.*", "v.valid_from", "v.valid_to", "v.holds"))
    versions.write.mode("overwrite").partitionBy("holds").parquet(f"{root}/day={day.isoformat()}")
    spark.createDataFrame([(day,)], "loaded date").write.mode("append").parquet(f"{root}/_loaded")
