"""Giving a report its published column names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, columns: str) -> DataFrame:
    """Select ``columns`` (a DDL list such as ``"id bigint, name string"``) in order,
    casting each to its declared type.  Casts of matching types are free."""
    schema = T._parse_datatype_string(columns)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
