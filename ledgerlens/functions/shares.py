"""Shares of large tables that fit into the memory of a task.

De-duplication, sorts and windows hold much of their task's rows in memory.
Spark sizes tasks by compressed bytes, of which narrow ledger rows need very
few, so jobs that stack such steps deal their rows by number instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 500_000


def in_shares(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` among one task for every ``TASK_ROWS`` rows of ``table``, from which they stem.

    The rows of a Parquet table are counted from its footers.
    """
    tasks = -(-table.count() // TASK_ROWS)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)
