"""Reference SQL (DuckDB) for the loan book reports."""

from ledgerlens.functions.sqltext import avg2_sql, ratio_sql

_LOAN_COLS = "loan_id, account_id, loan_type, principal, interest_rate, term_months, start_date, status"
_SIMPLE = "round(principal * interest_rate * (term_months // 12) * 0.01, 2)"
_FLAT = ratio_sql("principal * (1200 + interest_rate * CAST(term_months AS BIGINT))", 4,
                  "1200 * CAST(term_months AS BIGINT)", 0)

LOANS_BY_TYPE_SQL = "SELECT loan_type, count(*) AS ln_count FROM loans GROUP BY loan_type"

AVG_RATE_BY_TYPE_SQL = f"""
SELECT loan_type, {avg2_sql('interest_rate')} AS avg_intersest FROM loans GROUP BY loan_type
"""

LOANS_BY_QUARTER_SQL = """
SELECT CAST(date_trunc('quarter', start_date) AS DATE) AS str_qtr, count(*) AS ln_count
FROM loans GROUP BY 1
"""

LOAN_SIMPLE_INTEREST_SQL = f"""
SELECT {_LOAN_COLS}, CAST({_SIMPLE} AS DECIMAL(38,2)) AS emi FROM loans
"""

LOAN_MONTHLY_INSTALMENT_SQL = f"SELECT {_LOAN_COLS}, {_FLAT} AS emi FROM loans"

CUSTOMER_LOAN_INTEREST_SQL = f"""
SELECT c.customer_id, c.full_name, count(*) AS total_loans,
       CAST(sum({_SIMPLE.replace('principal', 'l.principal').replace('interest_rate', 'l.interest_rate')
                .replace('term_months', 'l.term_months')}) AS DECIMAL(38,2)) AS total_emi
FROM accounts a JOIN customers c ON c.customer_id = a.customer_id JOIN loans l ON l.account_id = a.account_id
GROUP BY c.customer_id, c.full_name
"""

CUSTOMER_MONTHLY_INSTALMENTS_SQL = f"""
WITH l AS (SELECT account_id, {_FLAT} AS emi FROM loans)
SELECT c.customer_id, c.full_name, count(*) AS total_loans, CAST(sum(l.emi) AS DECIMAL(38,2)) AS total_emi
FROM accounts a JOIN customers c ON c.customer_id = a.customer_id JOIN l ON l.account_id = a.account_id
GROUP BY c.customer_id, c.full_name
"""

ACCOUNT_HOLDERS_WITHOUT_LOANS_SQL = """
SELECT c.customer_id, c.full_name FROM customers c
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM accounts a JOIN loans l ON l.account_id = a.account_id
                  WHERE a.customer_id = c.customer_id)
"""

CUSTOMERS_WITHOUT_LOANS_SQL = """
SELECT c.customer_id, c.full_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM accounts a JOIN loans l ON l.account_id = a.account_id
                  WHERE a.customer_id = c.customer_id)
"""

TOP_BORROWERS_SQL = """
SELECT c.customer_id, c.full_name, CAST(sum(l.principal) AS DECIMAL(24,2)) AS loan_principal
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id JOIN loans l ON l.account_id = a.account_id
GROUP BY c.customer_id, c.full_name
ORDER BY loan_principal DESC NULLS FIRST, c.customer_id LIMIT 50
"""

DEFAULTED_AVG_RATE_SQL = f"""
SELECT loan_type, {avg2_sql('interest_rate')} AS default_rate FROM loans
WHERE status = 'defaulted' GROUP BY loan_type
"""

DEFAULT_RATE_SQL = f"""
SELECT loan_type, count(*) AS n_loans, count(*) FILTER (WHERE status = 'defaulted') AS n_defaulted,
       {ratio_sql("100 * count(*) FILTER (WHERE status = 'defaulted')", 0, 'count(*)', 0)}
         AS default_rate_pct
FROM loans GROUP BY loan_type
"""

CLOSED_LOANS_SQL = """
SELECT status, count(*) AS no_of_customers FROM loans WHERE status = 'closed' GROUP BY status
"""
