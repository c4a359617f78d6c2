"""Nightly runs: every report, or every dashboard dataset, for one date.

A run first brings the stored ledgers up to date, of which only the months with
new transactions are written, and copies the other tables.  Every report runs
against these.  This gives all reports the same input even if feeds land during
the run, and de-duplicates each transaction once in its life.  Each result is written to
``<out>/<name>/as_of=<date>`` with ``overwrite``, so re-running a date
replaces its folders and leaves other dates alone.

Reports are submitted from a few driver threads at once; Spark schedules
their jobs side by side, which keeps the executors busy while small reports
finish.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import resolve_as_of
from ledgerlens.plans.catalog import REPORTS, Report
from ledgerlens.plans.ledger_store import deliver, stored_bank
from ledgerlens.session import job_folder
from ledgerlens.sources.bank import LEDGERS, Bank, read_bank, read_table, table_path

DASHBOARDS = ["executive_kpis", "card_usage_cube", "loan_portfolio_risk", "branch_scorecard",
              "geo_rollup", "customer_360"]
#: Larger tables are joined by shuffle: a broadcast passes through the driver, once for every report.
BROADCAST_BYTES = 1 << 20


def snapshot_bank(spark: SparkSession, bank: Bank, root: str, day: dt.date) -> Bank:
    """Write a consistent copy of the tables and open it.

    The ledgers grow in ``<root>/_ledgers``, by month and clustered by account or
    card, so every windowed report of the run reads only the months it needs.
    """
    deliver(spark, f"{root}/_ledgers", {ledger: bank.table(ledger) for ledger in LEDGERS}, day)
    folder, copies = f"{root}/_snapshot/as_of={day.isoformat()}", {}
    for table, df in bank.tables().items():
        if table not in LEDGERS:
            df.write.mode("overwrite").parquet(table_path(folder, table))
            copies[table] = read_table(spark, folder, table)
    return stored_bank(spark, f"{root}/_ledgers", bank.with_tables(**copies))


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Broadcast tables of up to ``BROADCAST_BYTES`` only, or fewer if the session says so."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    own = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(name, str(min(own, BROADCAST_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_reports(spark: SparkSession, bank: Bank, as_of: dt.date, out_folder: str,
                reports: dict[str, Report], label: str = "report", threads: int = 4,
                names: dict[str, str] | None = None) -> DataFrame:
    """Write every report for ``as_of`` and return (name, as_of, n_rows) per report.

    ``names`` may give reports other names for their folders and the result.
    """

    def one(report: Report) -> tuple[str, dt.date, int]:
        name = (names or {}).get(report.name, report.name)
        target = f"{out_folder.rstrip('/')}/{name}/as_of={as_of.isoformat()}"
        report.run(bank, as_of).write.mode("overwrite").parquet(target)
        return name, as_of, spark.read.parquet(target).count()

    with small_broadcasts(spark), ThreadPoolExecutor(max_workers=threads) as pool:
        rows = list(pool.map(one, reports.values()))
    return spark.createDataFrame(rows, f"{label} string, as_of date, n_rows bigint")


def _root(spark: SparkSession, job: str, path: str) -> str:
    return job_folder(spark, job, hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12])


def nightly_report_run(spark: SparkSession, path: str, as_of: dt.date | str | None = None,
                       out_folder: str | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Run every published report and dashboard dataset for one date."""
    bank = read_bank(spark, path)
    day = resolve_as_of(spark, as_of, bank)
    root = out_folder or _root(spark, "nightly", path)
    snap = snapshot_bank(spark, bank, root, day)
    return run_reports(spark, snap, day, root, REPORTS, names=names)


def dashboard_refresh(spark: SparkSession, path: str, as_of: dt.date | str | None = None,
                      out_folder: str | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Rebuild the six dashboard datasets for one date from one consistent read."""
    bank = read_bank(spark, path)
    day = resolve_as_of(spark, as_of, bank)
    root = out_folder or _root(spark, "dashboards", path)
    snap = snapshot_bank(spark, bank, root, day)
    chosen = {name: REPORTS[name] for name in DASHBOARDS}
    return run_reports(spark, snap, day, root, chosen, label="dataset", names=names)
