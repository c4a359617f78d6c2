"""Reference SQL (DuckDB) for the customer-360 reports."""

from ledgerlens.functions.sqltext import CARD_LEDGER as K

CARDS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.full_name, count(k.card_id) AS n_cards
FROM customers c LEFT JOIN accounts a ON a.customer_id = c.customer_id
LEFT JOIN cards k ON k.account_id = a.account_id
GROUP BY c.customer_id, c.full_name
"""

LIFETIME_CARD_SPEND_SQL = f"""
SELECT c.customer_id, c.full_name, CAST(sum(t.amount) AS DECIMAL(24,2)) AS n_cards
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id
JOIN cards k ON k.account_id = a.account_id JOIN {K} t ON t.card_id = k.card_id
GROUP BY c.customer_id, c.full_name HAVING sum(t.amount) IS NOT NULL
"""

LOAN_AND_CARD_COUNTS_SQL = """
WITH crd AS (SELECT a.customer_id, count(*) AS n FROM cards k JOIN accounts a ON a.account_id = k.account_id
             GROUP BY a.customer_id),
     lon AS (SELECT a.customer_id, count(*) AS n FROM loans l JOIN accounts a ON a.account_id = l.account_id
             GROUP BY a.customer_id)
SELECT c.customer_id, c.full_name, lon.n AS n_loans, crd.n AS n_cards
FROM customers c JOIN crd ON crd.customer_id = c.customer_id JOIN lon ON lon.customer_id = c.customer_id
"""

SALARY_ACCOUNTS_BY_BRANCH_SQL = """
SELECT b.branch_id, b.branch_name, count(*) FILTER (WHERE a.account_type = 'salary') AS salary_accounts
FROM branches b LEFT JOIN accounts a ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
"""
