"""Reference SQL (DuckDB) for the net balance reports."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T, CARD_LEDGER as K

_PER_ACCOUNT = f"""
tx AS (SELECT account_id, sum(amount) AS s FROM {T} GROUP BY account_id),
cx AS (SELECT k.account_id, sum(t.amount) AS s FROM {K} t JOIN cards k ON k.card_id = t.card_id
       GROUP BY k.account_id)"""

_CUSTOMER_NET = f"""
WITH {_PER_ACCOUNT},
bal AS (SELECT customer_id, sum(balance) AS s FROM accounts GROUP BY customer_id),
ctx AS (SELECT a.customer_id, sum(tx.s) AS s FROM tx JOIN accounts a ON a.account_id = tx.account_id
        GROUP BY a.customer_id),
ccx AS (SELECT a.customer_id, sum(cx.s) AS s FROM cx JOIN accounts a ON a.account_id = cx.account_id
        GROUP BY a.customer_id),
net AS (
  SELECT c.customer_id, c.full_name,
         CAST(coalesce(bal.s, 0) AS DECIMAL(24,2)) AS total_account_balance,
         CAST(coalesce(ctx.s, 0) AS DECIMAL(24,2)) AS total_transactions,
         CAST(coalesce(ccx.s, 0) AS DECIMAL(24,2)) AS total_card_transactions
  FROM customers c LEFT JOIN bal ON bal.customer_id = c.customer_id
  LEFT JOIN ctx ON ctx.customer_id = c.customer_id LEFT JOIN ccx ON ccx.customer_id = c.customer_id)
SELECT *, CAST(total_account_balance + total_transactions - total_card_transactions AS DECIMAL(38,2))
          AS net_balance
FROM net"""

CUSTOMER_NET_BALANCE_SQL = f"""
SELECT * FROM ({_CUSTOMER_NET}) q
WHERE total_account_balance <> 0 OR total_transactions <> 0 OR total_card_transactions <> 0
"""

RICHEST_CUSTOMERS_SQL = f"""
SELECT * FROM ({_CUSTOMER_NET}) q WHERE total_account_balance <> 0
ORDER BY net_balance DESC NULLS FIRST, customer_id LIMIT 50
"""

_ACCOUNT_NET = f"""
WITH {_PER_ACCOUNT}
SELECT c.customer_id, c.full_name, c.phone, a.account_id, a.balance AS account_balance,
       CAST(a.balance + coalesce(tx.s, 0) - coalesce(cx.s, 0) AS DECIMAL(38,2)) AS net_balance
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id
LEFT JOIN tx ON tx.account_id = a.account_id LEFT JOIN cx ON cx.account_id = a.account_id"""

ACCOUNT_NET_BALANCE_SQL = f"""
SELECT customer_id, full_name, account_id, account_balance, net_balance FROM ({_ACCOUNT_NET}) q
"""

LOW_BALANCE_ACCOUNTS_SQL = f"""
SELECT customer_id, full_name, phone, account_id, account_balance, net_balance FROM ({_ACCOUNT_NET}) q
WHERE net_balance <= 10000.00
"""

ACCOUNT_COUNT_SQL = "SELECT count(account_id) AS count FROM accounts"
