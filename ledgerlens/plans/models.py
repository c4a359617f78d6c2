"""Jobs that write whole data models: master customers, the star schema, customer segments and default risk.

Each takes ``(spark, path)`` with the folder of the bank's tables, and ``out_folder``, by default
a folder of its own under the shared one that a later run replaces.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import resolve_as_of
from ledgerlens.operators import masters, risk, segments, settlement, star
from ledgerlens.session import ensure_checkpoint_dir, job_folder
from ledgerlens.sources.bank import read_bank, read_repayments, table_path


def _out(spark: SparkSession, job: str, path: str) -> str:
    return job_folder(spark, job, hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12])


def customer_master_merge(spark: SparkSession, path: str, out_folder: str | None = None) -> DataFrame:
    """Write master customers, and the accounts with their ids, as bank tables; the master customers."""
    ensure_checkpoint_dir(spark)
    bank, out = read_bank(spark, path), out_folder or _out(spark, "master_customers", path)
    moved = masters.master_ids(bank).checkpoint()
    masters.master_customers(bank, moved).write.mode("overwrite").parquet(table_path(out, "customers"))
    masters.accounts_of_masters(bank, moved).write.mode("overwrite").parquet(table_path(out, "accounts"))
    return spark.read.parquet(table_path(out, "customers"))


def star_schema_build(spark: SparkSession, path: str, out_folder: str | None = None) -> DataFrame:
    """Write the dimension and fact tables and check their keys; the card facts."""
    bank, out = read_bank(spark, path), out_folder or _out(spark, "star_schema", path)

    def stored(tables: dict[str, DataFrame], kind: str) -> dict[str, DataFrame]:
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{out}/{kind}/{name}")
        return {name: spark.read.schema(rows.schema).parquet(f"{out}/{kind}/{name}") for name, rows in tables.items()}

    dims = stored(star.dimensions(bank), "dimensions")
    fact_tables = stored(star.facts(bank, dims), "facts")
    if missing := star.unresolved_keys(dims, fact_tables):
        raise ValueError(f"keys without a row in their dimension: {', '.join(missing)}")
    return fact_tables["card_transactions"]


def customer_segments(spark: SparkSession, path: str, as_of: dt.date | str | None = None, k: int = 8,
                      out_folder: str | None = None) -> DataFrame:
    """Write every customer's segment with their figures, and each segment's profile; the segments."""
    bank, out = read_bank(spark, path), out_folder or _out(spark, "segments", path)
    day = resolve_as_of(spark, as_of, bank)
    segments.customer_figures(bank, day).write.mode("overwrite").parquet(f"{out}/figures")
    segments.customer_segments(spark.read.parquet(f"{out}/figures"), k).write.mode("overwrite").parquet(f"{out}/customers")
    segmented = spark.read.parquet(f"{out}/customers")
    segments.segment_profiles(segmented).write.mode("overwrite").parquet(f"{out}/profiles")
    return segments.segments_only(segmented)


def loan_instalment_settlement(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    """When each instalment of each loan was settled, and how many days late."""
    bank = read_bank(spark, path)
    return settlement.loan_instalment_settlement(bank, read_repayments(spark, path), resolve_as_of(spark, as_of, bank))


def loan_default_training_set(spark: SparkSession, path: str, as_of: dt.date | str | None = None,
                              out_folder: str | None = None) -> DataFrame:
    """Write each loan's standing at each month-end with whether it defaulted within the next year; the table."""
    bank, out = read_bank(spark, path), out_folder or _out(spark, "default_training", path)
    cases = risk.loan_default_training_set(bank, read_repayments(spark, path), resolve_as_of(spark, as_of, bank))
    cases.write.mode("overwrite").parquet(f"{out}/cases")
    return spark.read.schema(cases.schema).parquet(f"{out}/cases")


def loan_default_risk_scores(spark: SparkSession, path: str, out_folder: str | None = None) -> DataFrame:
    """Write every loan's features as of its start; the active loans' probability of default."""
    bank, out = read_bank(spark, path), out_folder or _out(spark, "default_risk", path)
    risk.loan_features(bank).write.mode("overwrite").parquet(f"{out}/features")
    return risk.loan_default_risk_scores(spark.read.parquet(f"{out}/features"))
