"""Ranking helpers.

A top-k report keeps ``orderBy(...).limit(n)`` together so that Spark plans it
as ``TakeOrderedAndProject``: every partition keeps its own best ``n`` rows and
only those are merged, instead of sorting the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, n: int, tie_key: str) -> DataFrame:
    """The ``n`` rows with the largest ``metric``.

    A null metric ranks above every number (the ordering of the SQL the
    reports come from); ties are broken by ``tie_key`` ascending so that the
    kept rows do not depend on partitioning.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(F.col(metric).desc_nulls_first(), F.col(tie_key).asc_nulls_last()).limit(n)
