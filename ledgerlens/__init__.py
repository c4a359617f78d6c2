"""Retail-bank analytics on Spark.

The package turns the eight tables of a retail bank (branches, customers,
accounts, account transactions, loans, merchants, cards and card
transactions) into reports, dashboard datasets, data-quality checks and
streaming ledgers.  Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from native Spark expressions, so Catalyst can prune
columns, push filters into the Parquet scans and choose join strategies.
"""

from ledgerlens.sources.bank import Bank, read_bank

__all__ = ["Bank", "read_bank"]
