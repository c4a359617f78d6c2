"""Reference SQL (DuckDB) for the card and merchant reports, at default parameters."""

from ledgerlens.functions.sqltext import CARD_LEDGER as K, as_of_sql, avg2_sql

P = f"p AS (SELECT {as_of_sql()} AS as_of)"

CARDS_BY_NETWORK_STATUS_SQL = """
SELECT network, status, count(*) AS n_cards FROM cards GROUP BY network, status
"""

AVG_LIMIT_BY_NETWORK_SQL = f"""
SELECT network, {avg2_sql('credit_limit')} AS avg_credit_limit FROM cards GROUP BY network
"""

CATEGORY_PURCHASES_LAST_MONTH_SQL = f"""
WITH {P}
SELECT m.category, CAST(sum(t.amount) AS DECIMAL(24,2)) AS total_purchase_amount
FROM merchants m JOIN {K} t ON t.merchant_id = m.merchant_id, p
WHERE t.txn_type = 'purchase'
  AND t.txn_timestamp >= date_trunc('month', p.as_of) - INTERVAL 1 MONTH
  AND t.txn_timestamp < date_trunc('month', p.as_of)
GROUP BY m.category
"""


def _spenders_sql(where: str, purchases_only: bool, n: int) -> str:
    spent = ("sum(t.amount)" if purchases_only
             else "sum(CASE WHEN t.txn_type = 'purchase' THEN t.amount ELSE 0 END)")
    cond = where + (" AND t.txn_type = 'purchase'" if purchases_only else "")
    return f"""
WITH {P}
SELECT c.customer_id, c.full_name, count(*) AS n_transactions,
       CAST({spent} AS DECIMAL(24,2)) AS total_spent
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id
JOIN cards k ON k.account_id = a.account_id JOIN {K} t ON t.card_id = k.card_id, p
WHERE {cond}
GROUP BY c.customer_id, c.full_name
ORDER BY total_spent DESC NULLS FIRST, c.customer_id LIMIT {n}
"""


TOP_CARD_SPENDERS_SQL = _spenders_sql("TRUE", False, 50)
TOP_CARD_SPENDERS_WINDOW_SQL = _spenders_sql(
    "t.txn_timestamp >= p.as_of - INTERVAL 1 YEAR AND t.txn_timestamp < TIMESTAMP '2025-01-01'",
    False, 100)
TOP_CARD_PURCHASERS_SQL = _spenders_sql("TRUE", True, 50)
TOP_CARD_PURCHASERS_YTD_SQL = _spenders_sql(
    "t.txn_timestamp >= date_trunc('year', p.as_of) AND t.txn_timestamp < p.as_of + INTERVAL 1 DAY",
    True, 100)

CARD_CASH_ADVANCES_SQL = f"""
WITH {P}
SELECT card_id, CAST(sum(CASE WHEN txn_type = 'cash_advance' THEN amount ELSE 0 END) AS DECIMAL(24,2))
       AS total_spent
FROM {K} t, p WHERE t.txn_timestamp >= p.as_of - INTERVAL 90 DAY GROUP BY card_id
"""

TOP_MERCHANTS_SQL = f"""
WITH {P}
SELECT m.merchant_id, m.merchant_name, m.category, CAST(sum(t.amount) AS DECIMAL(24,2)) AS total_spent
FROM merchants m JOIN {K} t ON t.merchant_id = m.merchant_id, p
WHERE t.txn_timestamp >= p.as_of - INTERVAL 60 DAY
GROUP BY m.merchant_id, m.merchant_name, m.category
ORDER BY total_spent DESC NULLS FIRST, m.merchant_id LIMIT 30
"""

IDLE_CARDHOLDERS_SQL = """
SELECT c.customer_id, c.full_name FROM customers c
WHERE EXISTS (SELECT 1 FROM accounts a JOIN cards k ON k.account_id = a.account_id
              WHERE a.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM accounts a JOIN cards k ON k.account_id = a.account_id
                  JOIN card_transactions t ON t.card_id = k.card_id WHERE a.customer_id = c.customer_id)
"""
