"""Reference SQL (DuckDB) for the customer and account reports."""

from ledgerlens.functions.sqltext import avg2_sql

CUSTOMERS_BY_STATE_SQL = """
SELECT state, count(*) AS total_customers FROM customers GROUP BY state
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS new_customers
FROM customers GROUP BY 1
"""

AVG_BALANCE_BY_TYPE_SQL = f"""
SELECT account_type, {avg2_sql('balance')} AS avg_balance FROM accounts GROUP BY account_type
"""

ACCOUNTS_OPENED_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', opened_on) AS DATE) AS date_trunc, count(*) AS accounts_opened
FROM accounts GROUP BY 1
"""

NON_ACTIVE_ACCOUNT_HOLDERS_SQL = """
SELECT DISTINCT c.customer_id, c.full_name, a.status
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id
WHERE a.status <> 'active'
"""

CUSTOMERS_WITHOUT_ACTIVE_ACCOUNT_SQL = """
SELECT c.customer_id, c.full_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.customer_id AND a.status = 'active')
"""
