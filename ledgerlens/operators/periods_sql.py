"""Reference SQL (DuckDB) for the period and KPI snapshots, at default parameters."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T, CARD_LEDGER as K, as_of_sql

P = f"p AS (SELECT {as_of_sql()} AS as_of)"

INTEREST_YTD_SQL = f"""
WITH {P}
SELECT CAST(sum(amount) AS DECIMAL(24,2)) AS ytd_interest FROM {T} t, p
WHERE t.txn_type = 'interest' AND t.txn_timestamp >= date_trunc('year', p.as_of)
"""

ACCOUNTS_BY_YEAR_SQL = """
SELECT CAST(year(opened_on) AS INTEGER) AS years, count(*) AS n_accounts FROM accounts GROUP BY 1
"""

TXN_TOTALS_BY_YEAR_SQL = f"""
SELECT CAST(year(txn_timestamp) AS INTEGER) AS years, txn_type,
       CAST(sum(CASE WHEN txn_type IN ('fee', 'transfer_out', 'withdrawal') THEN -amount ELSE amount END)
            AS DECIMAL(24,2)) AS total_amount
FROM {T} GROUP BY 1, 2
"""

CUSTOMERS_OPENING_YTD_SQL = f"""
WITH {P}
SELECT c.customer_id, c.full_name, count(*) AS n_accounts
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id, p
WHERE a.opened_on >= date_trunc('year', p.as_of)
GROUP BY c.customer_id, c.full_name
"""

ACCOUNTS_OPENED_YTD_SQL = f"""
WITH {P}
SELECT count(*) AS total_ytd_accounts FROM accounts a, p
WHERE a.opened_on >= date_trunc('year', p.as_of)
  AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
"""

CARD_TXNS_YTD_SQL = f"""
WITH {P}
SELECT count(*) AS ytd_transactions FROM {K} t, p WHERE t.txn_timestamp >= date_trunc('year', p.as_of)
"""

CARDS_ISSUED_YTD_SQL = f"""
WITH {P}
SELECT c.customer_id, c.full_name, count(*) AS n_cards
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id JOIN cards k ON k.account_id = a.account_id, p
WHERE k.issued_on >= date_trunc('year', p.as_of)
GROUP BY c.customer_id, c.full_name
"""

CARDS_EXPIRING_SQL = f"""
WITH {P}
SELECT card_id, account_id, network, expires_on FROM cards, p
WHERE expires_on > p.as_of AND expires_on <= p.as_of + INTERVAL 60 DAY
"""
