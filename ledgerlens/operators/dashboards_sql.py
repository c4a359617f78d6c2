"""Reference SQL (DuckDB) for the dashboard datasets, at default parameters."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T, CARD_LEDGER as K, as_of_sql, ratio_sql

P = f"p AS (SELECT {as_of_sql()} AS as_of)"

EXECUTIVE_KPIS_SQL = f"""
WITH {P}
SELECT (SELECT count(*) FROM customers) AS n_customers,
       (SELECT count(*) FROM accounts) AS n_accounts,
       (SELECT count(*) FROM accounts WHERE status = 'active') AS n_active_accounts,
       (SELECT CAST(sum(balance) AS DECIMAL(24,2)) FROM accounts) AS total_balance,
       (SELECT CAST(sum(principal) AS DECIMAL(24,2)) FROM loans WHERE status = 'active')
         AS active_loan_principal,
       (SELECT count(*) FROM cards) AS n_cards,
       (SELECT CAST(sum(amount) AS DECIMAL(24,2)) FROM {T} t
         WHERE t.txn_type = 'interest' AND t.txn_timestamp >= date_trunc('year', p.as_of)) AS ytd_interest,
       (SELECT count(*) FROM accounts a WHERE a.opened_on >= date_trunc('year', p.as_of)
         AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)) AS total_ytd_accounts,
       (SELECT count(*) FROM {K} t WHERE t.txn_timestamp >= date_trunc('year', p.as_of)) AS ytd_transactions
FROM p
"""

CARD_USAGE_CUBE_SQL = f"""
SELECT k.network, m.category, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month,
       CAST(GROUPING(k.network, m.category, CAST(date_trunc('month', t.txn_timestamp) AS DATE)) AS INTEGER)
         AS grouping_level,
       count(*) AS n_transactions,
       CAST(coalesce(sum(CASE WHEN t.txn_type = 'purchase' THEN t.amount END), 0) AS DECIMAL(24,2))
         AS purchase_amount
FROM {K} t LEFT JOIN cards k ON k.card_id = t.card_id LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
GROUP BY CUBE (k.network, m.category, CAST(date_trunc('month', t.txn_timestamp) AS DATE))
"""

LOAN_PORTFOLIO_RISK_SQL = f"""
SELECT loan_type, CAST(year(start_date) AS INTEGER) AS start_year, count(*) AS n_loans,
  CAST(sum(principal) AS DECIMAL(24,2)) AS total_principal,
  CAST(coalesce(sum(principal) FILTER (WHERE status = 'active'), 0) AS DECIMAL(24,2)) AS active_principal,
  CAST(coalesce(sum(principal) FILTER (WHERE status = 'defaulted'), 0) AS DECIMAL(24,2))
    AS defaulted_principal,
  {ratio_sql("100 * count(*) FILTER (WHERE status = 'defaulted')", 0, 'count(*)', 0)} AS default_rate_pct,
  {ratio_sql("sum(principal * interest_rate) FILTER (WHERE principal IS NOT NULL AND interest_rate IS NOT NULL)",
             4, "sum(principal) FILTER (WHERE principal IS NOT NULL AND interest_rate IS NOT NULL)", 2)}
    AS weighted_rate
FROM loans GROUP BY 1, 2
"""

BRANCH_SCORECARD_SQL = f"""
WITH {P},
flows AS (
  SELECT a.branch_id,
    sum(CASE WHEN t.txn_type IN ('withdrawal', 'transfer_out', 'fee') THEN -coalesce(t.amount, 0) ELSE 0 END) AS o,
    sum(CASE WHEN t.txn_type IN ('deposit', 'transfer_in', 'interest') THEN coalesce(t.amount, 0) ELSE 0 END) AS i
  FROM {T} t JOIN accounts a ON a.account_id = t.account_id, p
  WHERE t.txn_timestamp >= p.as_of - INTERVAL 60 DAY GROUP BY a.branch_id),
acc AS (SELECT branch_id, count(*) AS n, count(DISTINCT customer_id) AS nc, sum(balance) AS b
        FROM accounts GROUP BY branch_id),
lend AS (SELECT a.branch_id, sum(l.principal) AS lp FROM loans l JOIN accounts a ON a.account_id = l.account_id
         GROUP BY a.branch_id),
s AS (
  SELECT b.branch_id, b.branch_name, b.state, coalesce(acc.n, 0) AS n_accounts,
    coalesce(acc.nc, 0) AS n_customers, CAST(coalesce(acc.b, 0) AS DECIMAL(24,2)) AS total_balance,
    CAST(coalesce(lend.lp, 0) AS DECIMAL(24,2)) AS loan_principal,
    CAST(coalesce(flows.i, 0) AS DECIMAL(24,2)) AS inflows,
    CAST(coalesce(flows.o, 0) AS DECIMAL(24,2)) AS outflows
  FROM branches b LEFT JOIN acc ON acc.branch_id = b.branch_id LEFT JOIN lend ON lend.branch_id = b.branch_id
  LEFT JOIN flows ON flows.branch_id = b.branch_id)
SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY total_balance DESC) AS INTEGER) AS rank_in_state FROM s
"""

GEO_ROLLUP_SQL = """
SELECT b.state, b.city, CAST(GROUPING(b.state, b.city) AS INTEGER) AS grouping_level,
       count(DISTINCT b.branch_id) AS n_branches, count(a.account_id) AS n_accounts,
       CAST(coalesce(sum(a.balance), 0) AS DECIMAL(24,2)) AS total_balance
FROM branches b LEFT JOIN accounts a ON a.branch_id = b.branch_id
GROUP BY ROLLUP (b.state, b.city)
"""

CUSTOMER_360_SQL = f"""
WITH {P},
tx AS (SELECT account_id, sum(amount) AS s FROM {T} GROUP BY account_id),
cx AS (SELECT k.account_id, sum(t.amount) AS s FROM {K} t JOIN cards k ON k.card_id = t.card_id
       GROUP BY k.account_id),
kc AS (SELECT account_id, count(*) AS n FROM cards GROUP BY account_id),
lc AS (SELECT account_id, count(*) AS n, sum(principal) AS lp FROM loans GROUP BY account_id),
lt AS (SELECT account_id, CAST(max(txn_timestamp) AS DATE) AS d FROM account_transactions GROUP BY account_id),
pa AS (
  SELECT a.customer_id, count(*) AS accounts, sum(coalesce(kc.n, 0)) AS cards, sum(coalesce(lc.n, 0)) AS loans,
    sum(a.balance) AS b, sum(tx.s) AS t, sum(cx.s) AS c, sum(lc.lp) AS lp, max(lt.d) AS last_txn_date
  FROM accounts a LEFT JOIN tx ON tx.account_id = a.account_id LEFT JOIN cx ON cx.account_id = a.account_id
  LEFT JOIN kc ON kc.account_id = a.account_id LEFT JOIN lc ON lc.account_id = a.account_id
  LEFT JOIN lt ON lt.account_id = a.account_id
  GROUP BY a.customer_id)
SELECT c.customer_id, c.full_name, c.city, c.state, c.kyc_status,
  coalesce(pa.accounts, 0) AS accounts, CAST(coalesce(pa.cards, 0) AS BIGINT) AS cards,
  CAST(coalesce(pa.loans, 0) AS BIGINT) AS loans,
  CAST(coalesce(pa.b, 0) AS DECIMAL(24,2)) AS total_account_balance,
  CAST(coalesce(pa.b, 0) + coalesce(pa.t, 0) - coalesce(pa.c, 0) AS DECIMAL(38,2)) AS net_balance,
  CAST(coalesce(pa.lp, 0) AS DECIMAL(24,2)) AS loan_principal,
  CAST(coalesce(pa.c, 0) AS DECIMAL(24,2)) AS card_spend,
  pa.last_txn_date, CAST(p.as_of - pa.last_txn_date AS INTEGER) AS days_since
FROM customers c LEFT JOIN pa ON pa.customer_id = c.customer_id, p
"""
