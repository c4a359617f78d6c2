"""Reference SQL (DuckDB) for the loading and storage jobs."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T
from ledgerlens.schema import TABLE_ORDER

# A typed load keeps every row: rows read and written both equal the input's count.
TYPED_LOAD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_read, count(*) AS n_written FROM {t}" for t in TABLE_ORDER)

# The statement store read back without an account or time bound.
ALL_STATEMENTS_SQL = f"SELECT * FROM {T} t WHERE account_id IS NOT NULL"

ACCOUNTS_SCAN_SQL = "SELECT * FROM accounts"
