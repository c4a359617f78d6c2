"""DuckDB SQL fragments used by the reference SQL of the reports.

Each report can be stated as one SQL query over the bank's tables registered
as views under their own names.  These fragments spell the arithmetic that
must agree exactly with the Spark side: de-duplicated ledgers and ratios
rounded once, halves away from zero, in integer arithmetic.
"""

from __future__ import annotations

from ledgerlens.functions.dates import CLOSE_DATE_SQL

# The ledgers with re-sent copies removed (copies are exact rows).
ACCOUNT_LEDGER = "(SELECT DISTINCT * FROM account_transactions)"
CARD_LEDGER = "(SELECT DISTINCT * FROM card_transactions)"


def ratio_sql(num: str, num_scale: int, den: str, den_scale: int = 0, scale: int = 2) -> str:
    """``num / den`` rounded once to ``scale`` decimals, halves away from zero."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    up = 10 ** scale
    down = 10 ** num_scale
    return (f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {up} * {10 ** den_scale} "
            f"+ abs({d}) * {down}) // (2 * abs({d}) * {down})) AS DECIMAL(36,0)) "
            f"* CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale})) "
            f"AS DECIMAL(38,{scale})) END")


def avg2_sql(col: str) -> str:
    """Average of the non-null values of a decimal(…,2) column, rounded once."""
    return ratio_sql(f"sum({col})", 2, f"count({col})", 0, 2)


def as_of_sql(as_of: str | None = None) -> str:
    """A date literal, or the feeds' common close date when none is given."""
    return f"DATE '{as_of}'" if as_of else CLOSE_DATE_SQL
