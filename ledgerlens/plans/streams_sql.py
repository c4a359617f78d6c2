"""Reference SQL (DuckDB) for the streaming jobs: the batch result over the distinct rows
that the streams must reach once all input is consumed."""

from ledgerlens.functions.sqltext import ACCOUNT_LEDGER as T, CARD_LEDGER as K

ACCOUNT_LEDGER_SQL = f"SELECT * FROM {T} t"

CARD_LEDGER_SQL = f"SELECT * FROM {K} t"

ACCOUNT_RUNNING_TOTALS_SQL = f"""
SELECT account_id, count(*) AS n_txns, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS net_amount,
       max(txn_timestamp) AS last_txn_at
FROM {T} t WHERE account_id IS NOT NULL GROUP BY account_id
"""

CHANNEL_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', txn_timestamp) AS window_start,
       date_trunc('hour', txn_timestamp) + INTERVAL 1 HOUR AS window_end, channel, count(*) AS n_txns,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS net_amount
FROM {T} t GROUP BY 1, 2, 3
"""

CARD_VELOCITY_ALERTS_SQL = f"""
WITH w AS (SELECT card_id, amount, time_bucket(INTERVAL 5 MINUTE, txn_timestamp) AS b
           FROM {K} t WHERE card_id IS NOT NULL),
x AS (SELECT card_id, amount, b AS window_start FROM w
      UNION ALL SELECT card_id, amount, b - INTERVAL 5 MINUTE FROM w)
SELECT card_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_txns,
       CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount
FROM x GROUP BY 1, 2 HAVING count(*) >= 3
"""

CATEGORY_DAILY_CARD_SPEND_SQL = f"""
SELECT CAST(t.txn_timestamp AS DATE) AS day, m.category,
       count(*) FILTER (WHERE t.txn_type = 'purchase') AS n_purchases,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.txn_type = 'purchase'), 0) AS DECIMAL(24,2))
         AS purchase_amount,
       count(*) FILTER (WHERE t.txn_type = 'refund') AS n_refunds,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.txn_type = 'refund'), 0) AS DECIMAL(24,2)) AS refund_amount
FROM {K} t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
GROUP BY 1, 2
"""
