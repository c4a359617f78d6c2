"""Reference SQL (DuckDB) for the time series and operational lists."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T, CARD_LEDGER as K, as_of_sql, ratio_sql

P = f"p AS (SELECT {as_of_sql()} AS as_of)"

MONTHLY_KPI_TREND_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n FROM customers
           WHERE created_at IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, count(*) AS n FROM accounts
      WHERE opened_on IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, count(*) AS n, sum(amount) AS s
      FROM {T} GROUP BY 1),
k AS (SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, count(*) AS n,
             sum(amount) FILTER (WHERE txn_type = 'purchase') AS s FROM {K} GROUP BY 1),
m AS (SELECT month FROM c UNION SELECT month FROM a UNION SELECT month FROM t UNION SELECT month FROM k)
SELECT m.month, coalesce(c.n, 0) AS new_customers, coalesce(a.n, 0) AS accounts_opened,
       coalesce(t.n, 0) AS n_txns, CAST(coalesce(t.s, 0) AS DECIMAL(24,2)) AS net_amount,
       coalesce(k.n, 0) AS n_card_txns, CAST(coalesce(k.s, 0) AS DECIMAL(24,2)) AS purchase_amount
FROM m LEFT JOIN c USING (month) LEFT JOIN a USING (month) LEFT JOIN t USING (month)
LEFT JOIN k USING (month)
"""

DAILY_ACCOUNT_BALANCE_HISTORY_SQL = f"""
WITH d AS (SELECT account_id, CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS n_txns,
                  coalesce(sum(amount), 0) AS day_amount
           FROM {T} WHERE account_id IS NOT NULL GROUP BY 1, 2)
SELECT d.account_id, d.txn_date, d.n_txns, CAST(d.day_amount AS DECIMAL(24,2)) AS day_amount,
       CAST(a.balance + sum(d.day_amount) OVER (PARTITION BY d.account_id ORDER BY d.txn_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS closing_balance
FROM d JOIN accounts a ON a.account_id = d.account_id WHERE a.balance IS NOT NULL
"""

DORMANCY_CANDIDATES_SQL = f"""
WITH {P}, last AS (SELECT account_id, max(txn_timestamp) AS ts FROM account_transactions GROUP BY account_id)
SELECT a.account_id, a.customer_id, a.branch_id, CAST(last.ts AS DATE) AS last_txn_date
FROM accounts a LEFT JOIN last ON last.account_id = a.account_id, p
WHERE a.status = 'active' AND (last.ts IS NULL OR last.ts < p.as_of - INTERVAL 365 DAY)
"""

BRANCH_MONTHLY_CASH_FLOW_SQL = f"""
SELECT b.branch_id, b.branch_name, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month,
  count(*) AS n_txns,
  CAST(sum(CASE WHEN t.txn_type IN ('withdrawal', 'transfer_out', 'fee') THEN -coalesce(t.amount, 0) ELSE 0 END)
       AS DECIMAL(24,2)) AS outflows,
  CAST(sum(CASE WHEN t.txn_type IN ('deposit', 'transfer_in', 'interest') THEN coalesce(t.amount, 0) ELSE 0 END)
       AS DECIMAL(24,2)) AS inflows
FROM branches b JOIN accounts a ON a.branch_id = b.branch_id JOIN {T} t ON t.account_id = a.account_id
GROUP BY 1, 2, 3
"""

CARD_USAGE_BY_HOUR_WEEKDAY_SQL = f"""
SELECT dayname(txn_timestamp) AS weekday, CAST(hour(txn_timestamp) AS INTEGER) AS hour, count(*) AS n_txns,
       count(*) FILTER (WHERE txn_type = 'purchase') AS n_purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'purchase'), 0) AS DECIMAL(24,2)) AS purchase_amount
FROM {K} GROUP BY 1, 2
"""

_FLAT = ratio_sql("principal * (1200 + interest_rate * CAST(term_months AS BIGINT))", 4,
                  "1200 * CAST(term_months AS BIGINT)", 0)

LOAN_INSTALMENT_SCHEDULE_SQL = f"""
WITH l AS (SELECT loan_id, start_date, term_months, {_FLAT} AS amount FROM loans
           WHERE status = 'active' AND term_months >= 1 AND principal IS NOT NULL
             AND interest_rate IS NOT NULL AND start_date IS NOT NULL)
SELECT loan_id, CAST(k AS INTEGER) AS instalment_no, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE)
       AS due_date, amount
FROM l, range(1, term_months + 1) r(k)
"""

LOANS_MATURING_SQL = f"""
WITH {P}, l AS (SELECT *, CAST(start_date + to_months(term_months) AS DATE) AS maturity_date FROM loans
                WHERE status = 'active' AND start_date IS NOT NULL AND term_months IS NOT NULL)
SELECT loan_id, account_id, loan_type, principal, maturity_date FROM l, p
WHERE maturity_date > p.as_of AND maturity_date <= p.as_of + INTERVAL 90 DAY
"""

RESENT_TRANSACTION_AUDIT_SQL = """
SELECT 'account_transactions' AS source, transaction_id AS txn_id, count(*) AS n_copies,
       count(DISTINCT (account_id, txn_timestamp, txn_type, amount, channel, description)) = 1 AS identical
FROM account_transactions GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'card_transactions', card_txn_id, count(*),
       count(DISTINCT (card_id, merchant_id, txn_timestamp, txn_type, amount)) = 1
FROM card_transactions GROUP BY card_txn_id HAVING count(*) > 1
"""
