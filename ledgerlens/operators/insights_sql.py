"""Reference SQL (DuckDB) for the further insights, at default parameters."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T, CARD_LEDGER as K, as_of_sql, ratio_sql

P = f"p AS (SELECT {as_of_sql()} AS as_of)"

CUSTOMER_CHURN_SIGNALS_SQL = f"""
WITH {P},
b AS (SELECT CAST(as_of + INTERVAL 1 DAY AS TIMESTAMP) AS e,
             CAST(as_of + INTERVAL 1 DAY - INTERVAL 90 DAY AS TIMESTAMP) AS m,
             CAST(as_of + INTERVAL 1 DAY - INTERVAL 180 DAY AS TIMESTAMP) AS s FROM p),
f AS (SELECT t.account_id,
        CAST(coalesce(sum(t.amount) FILTER (WHERE t.txn_timestamp < b.m), 0) AS DECIMAL(24,2)) AS prior_inflow,
        CAST(coalesce(sum(t.amount) FILTER (WHERE t.txn_timestamp >= b.m), 0) AS DECIMAL(24,2)) AS recent_inflow
      FROM {T} t, b
      WHERE t.txn_type IN ('deposit', 'transfer_in', 'interest') AND t.txn_timestamp >= b.s
        AND t.txn_timestamp < b.e AND t.account_id IS NOT NULL
      GROUP BY t.account_id)
SELECT a.account_id, a.customer_id, a.branch_id, f.prior_inflow, f.recent_inflow,
       {ratio_sql('100 * (f.prior_inflow - f.recent_inflow)', 2, 'f.prior_inflow', 2)} AS drop_pct
FROM accounts a JOIN f ON f.account_id = a.account_id
WHERE a.status = 'active' AND f.prior_inflow > 0 AND f.recent_inflow * 2 < f.prior_inflow
"""

CATEGORY_SHARE_BY_STATE_SQL = f"""
WITH g AS (
  SELECT c.state, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month, m.category,
         sum(t.amount) AS purchase_amount
  FROM {K} t JOIN cards k ON k.card_id = t.card_id JOIN accounts a ON a.account_id = k.account_id
  JOIN customers c ON c.customer_id = a.customer_id JOIN merchants m ON m.merchant_id = t.merchant_id
  WHERE t.txn_type = 'purchase'
  GROUP BY 1, 2, 3),
w AS (SELECT *, sum(purchase_amount) OVER (PARTITION BY state, month) AS total FROM g)
SELECT state, month, category, CAST(purchase_amount AS DECIMAL(24,2)) AS purchase_amount,
       {ratio_sql('100 * purchase_amount', 2, 'total', 2)} AS share_pct
FROM w
"""

BRANCH_DAILY_LIQUIDITY_SQL = f"""
WITH acc AS (SELECT account_id, branch_id, balance FROM accounts
             WHERE balance IS NOT NULL AND branch_id IS NOT NULL),
o AS (SELECT branch_id, sum(balance) AS opening FROM acc GROUP BY branch_id),
d AS (SELECT acc.branch_id, CAST(t.txn_timestamp AS DATE) AS txn_date, count(*) AS n_txns,
             coalesce(sum(t.amount), 0) AS net_flow
      FROM {T} t JOIN acc ON acc.account_id = t.account_id GROUP BY 1, 2)
SELECT d.branch_id, d.txn_date, d.n_txns, CAST(d.net_flow AS DECIMAL(24,2)) AS net_flow,
       CAST(o.opening + sum(d.net_flow) OVER (PARTITION BY d.branch_id ORDER BY d.txn_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS closing_balance
FROM d JOIN o ON o.branch_id = d.branch_id
"""

CARD_GEO_MISMATCH_SQL = f"""
WITH l AS (SELECT t.card_txn_id, t.card_id, a.customer_id, t.txn_timestamp, t.merchant_id,
                  m.state AS merchant_state, cu.state AS home_state
           FROM {K} t JOIN merchants m ON m.merchant_id = t.merchant_id
           JOIN cards c ON c.card_id = t.card_id
           JOIN accounts a ON a.account_id = c.account_id
           JOIN customers cu ON cu.customer_id = a.customer_id
           WHERE m.state IS NOT NULL AND cu.state IS NOT NULL)
SELECT w.card_txn_id, w.card_id, w.customer_id, w.txn_timestamp, w.merchant_id,
       w.merchant_state, w.home_state,
       min(abs(epoch_us(w.txn_timestamp) - epoch_us(h.txn_timestamp))) / 1000000.0 AS gap_seconds
FROM l w JOIN l h ON h.card_id = w.card_id AND h.merchant_state = h.home_state
 AND abs(epoch_us(w.txn_timestamp) - epoch_us(h.txn_timestamp)) <= 30 * CAST(60000000 AS BIGINT)
WHERE w.merchant_state <> w.home_state
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, min(CAST(date_trunc('month', created_at) AS DATE)) AS cohort_month
           FROM customers WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
           GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
m AS (SELECT DISTINCT a.customer_id, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month
      FROM account_transactions t JOIN accounts a ON a.account_id = t.account_id
      WHERE a.customer_id IS NOT NULL),
x AS (SELECT c.cohort_month,
             CAST((year(m.month) - year(c.cohort_month)) * 12
                  + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM m JOIN c ON c.customer_id = m.customer_id
      WHERE m.month >= c.cohort_month
      GROUP BY ALL)
SELECT x.cohort_month, x.months_since, x.active_customers, s.cohort_size,
       {ratio_sql('100 * x.active_customers', 0, 's.cohort_size')} AS retention_pct
FROM x JOIN s ON s.cohort_month = x.cohort_month
"""
