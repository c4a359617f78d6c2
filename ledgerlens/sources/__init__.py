"""Reading the bank's tables and exposing them to DataFrame and SQL users."""

from ledgerlens.sources.bank import Bank, read_bank, read_table, table_scan

__all__ = ["Bank", "read_bank", "read_table", "table_scan"]
