"""Reference SQL (DuckDB dialect) for the audits and store reports.

Plain-SQL statements of what each audit returns, used by the tests to check
the Spark plans; they read views named like the input tables and use the
standard window, excluded items and as-of clock.
"""

from tillroll.operators.summary_sql import AS_OF_SQL, NET_SALES_LINES_SQL

_LINES = f"WITH lines AS ({NET_SALES_LINES_SQL})"


def _money(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(28,2))"


STORE_SPEND_SPLIT_SQL = f"""{_LINES}
SELECT store_name,
  {_money("sum(amount) FILTER (WHERE customer_id IS NOT NULL AND customer_id <> '')")} AS identified_spend,
  {_money("sum(amount) FILTER (WHERE customer_id = '')")} AS anonymous_spend,
  {_money("sum(amount) FILTER (WHERE customer_id IS NULL)")} AS null_id_spend,
  count(DISTINCT (trx_key, date_id)) AS receipts,
  count(*) AS lines
FROM lines GROUP BY store_name"""

STORE_DISCOUNT_MIX_SQL = f"""{_LINES}
SELECT store_name, total_spend, full_price_spend, loyalty_spend, senior_spend,
       other_discount_spend, sale_price_spend,
       CAST(full_price_spend AS DOUBLE) / NULLIF(CAST(total_spend AS DOUBLE), 0) * 100 AS full_price_pct
FROM (
  SELECT store_name,
    {_money("sum(amount)")} AS total_spend,
    {_money("sum(amount) FILTER (WHERE discount_type = 'No Discount' AND price_type = 'REG')")} AS full_price_spend,
    {_money("sum(amount) FILTER (WHERE discount_type = 'Fare Point')")} AS loyalty_spend,
    {_money("sum(amount) FILTER (WHERE discount_type = 'Seniors Discount')")} AS senior_spend,
    {_money("sum(amount) FILTER (WHERE discount_type NOT IN ('No Discount', 'Fare Point', 'Seniors Discount'))")} AS other_discount_spend,
    {_money("sum(amount) FILTER (WHERE discount_type = 'No Discount' AND price_type <> 'REG')")} AS sale_price_spend
  FROM lines GROUP BY store_name) s"""


def _growth(last: str, prior: str) -> str:
    return (f"CASE WHEN {prior} <> 0 THEN CAST({last} AS DOUBLE) / CAST({prior} AS DOUBLE) - 1 "
            f"WHEN {prior} = 0 AND {last} = 0 THEN 0.0 WHEN {prior} = 0 THEN 1.0 END")


_TS = "CAST(sale_date AS TIMESTAMP)"

STORE_PERIOD_GROWTH_SQL = f"""{_LINES}
SELECT store_name, last_3m_spend, prior_3m_spend, last_6m_spend, prior_6m_spend,
       {_growth('last_3m_spend', 'prior_3m_spend')} AS spend_growth_3m,
       {_growth('last_6m_spend', 'prior_6m_spend')} AS spend_growth_6m
FROM (
  SELECT store_name,
    {_money(f"sum(amount) FILTER (WHERE {_TS} >= {AS_OF_SQL} - INTERVAL 3 MONTH)")} AS last_3m_spend,
    {_money(f"sum(amount) FILTER (WHERE {_TS} >= {AS_OF_SQL} - INTERVAL 6 MONTH AND {_TS} < {AS_OF_SQL} - INTERVAL 3 MONTH)")} AS prior_3m_spend,
    {_money(f"sum(amount) FILTER (WHERE {_TS} >= {AS_OF_SQL} - INTERVAL 6 MONTH)")} AS last_6m_spend,
    {_money(f"sum(amount) FILTER (WHERE {_TS} >= {AS_OF_SQL} - INTERVAL 12 MONTH AND {_TS} < {AS_OF_SQL} - INTERVAL 6 MONTH)")} AS prior_6m_spend
  FROM lines GROUP BY store_name) s"""

DEPARTMENT_SPEND_MIX_SQL = f"""{_LINES}
SELECT customer_id, department_id, department_name, spend, lines, receipts,
       CAST(spend AS DOUBLE)
         / NULLIF(CAST(sum(spend) OVER (PARTITION BY customer_id) AS DOUBLE), 0) * 100 AS spend_share_pct
FROM (
  SELECT l.customer_id, dp.department_id, rtrim(dp.department_name) AS department_name,
    CAST(sum(l.amount) AS DECIMAL(28,2)) AS spend, count(*) AS lines,
    count(DISTINCT (l.trx_key, l.date_id)) AS receipts
  FROM lines l
  JOIN item_detail i ON l.item_id = i.item_id
  JOIN subdepartment sd ON i.subdepartment_id = sd.subdepartment_id
  JOIN department dp ON sd.department_id = dp.department_id
  GROUP BY l.customer_id, dp.department_id, rtrim(dp.department_name)) s"""

_CHECKED = """
h AS (SELECT DISTINCT ON (trx_key, date_id) trx_key, date_id, store_id, is_net_sales
      FROM sales_header),
j AS (
  SELECT d.*, h.trx_key IS NOT NULL AS has_header, h.is_net_sales AS header_net,
         c.date_id IS NOT NULL AS has_day, c.calendar_date,
         s.store_id IS NOT NULL AS has_store, i.item_id IS NOT NULL AS has_item,
         sd.subdepartment_id IS NOT NULL AS has_sub, dp.department_id IS NOT NULL AS has_dept
  FROM sales_detail d
  LEFT JOIN h ON d.trx_key = h.trx_key AND d.date_id = h.date_id
  LEFT JOIN fiscal_calendar c ON d.date_id = c.date_id
  LEFT JOIN stores s ON h.store_id = s.store_id
  LEFT JOIN item_detail i ON d.item_id = i.item_id
  LEFT JOIN subdepartment sd ON i.subdepartment_id = sd.subdepartment_id
  LEFT JOIN department dp ON sd.department_id = dp.department_id)"""

NET_SALES_FILTER_AUDIT_SQL = f"""
WITH {_CHECKED}
SELECT reason, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM (
  SELECT amount, CASE
    WHEN NOT has_header THEN 'no_header'
    WHEN rtrim(header_net) IS DISTINCT FROM 'Yes' THEN 'header_not_net'
    WHEN rtrim(is_net_sales) IS DISTINCT FROM 'Yes' THEN 'line_not_net'
    WHEN NOT has_day THEN 'no_calendar_day'
    WHEN calendar_date IS NULL OR calendar_date NOT BETWEEN DATE '2024-01-01' AND DATE '2025-03-31' THEN 'outside_window'
    WHEN item_id IN (29084, 6417) THEN 'excluded_item'
    WHEN NOT has_store THEN 'unknown_store'
    WHEN NOT has_item THEN 'unknown_item'
    WHEN NOT has_sub THEN 'no_subdepartment'
    WHEN NOT has_dept THEN 'no_department'
    ELSE 'kept' END AS reason
  FROM j) r
GROUP BY reason"""

ORPHAN_LINE_QUARANTINE_SQL = f"""
WITH {_CHECKED}
SELECT * FROM (
  SELECT trx_key, date_id, line_no, item_id, quantity, amount, discount_type, price_type,
         is_net_sales, loaded_at, CASE
    WHEN NOT has_header THEN 'no_header'
    WHEN NOT has_day THEN 'no_calendar_day'
    WHEN NOT has_store THEN 'unknown_store'
    WHEN NOT has_item THEN 'unknown_item'
    WHEN NOT has_sub THEN 'no_subdepartment'
    WHEN NOT has_dept THEN 'no_department' END AS reason
  FROM j) r
WHERE reason IS NOT NULL"""


def _dup(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS copies, count(*) FILTER (WHERE n > 1) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) g"""


SALES_DUPLICATE_AUDIT_SQL = _dup("sales_header") + "\nUNION ALL" + _dup("sales_detail")

TRX_KEY_REUSE_SQL = """
SELECT trx_key, count(DISTINCT date_id) AS date_count, min(date_id) AS first_date_id,
       max(date_id) AS last_date_id, count(*) AS header_rows
FROM sales_header GROUP BY trx_key HAVING count(DISTINCT date_id) > 1"""


def _vocab(table: str, column: str) -> str:
    return (f"SELECT '{table}.{column}' AS source_column, {column} AS raw_value, "
            f"rtrim({column}) AS trimmed_value, count(*) AS rows FROM {table} GROUP BY {column}")


LABEL_VOCABULARY_AUDIT_SQL = "\nUNION ALL\n".join([
    _vocab("sales_header", "is_net_sales"), _vocab("sales_detail", "is_net_sales"),
    _vocab("sales_detail", "discount_type"), _vocab("sales_detail", "price_type")])

LATE_ARRIVALS_SQL = """
SELECT date_id, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= CAST(bdate AS TIMESTAMP) + INTERVAL 2 DAY) AS late_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE loaded_at >= CAST(bdate AS TIMESTAMP) + INTERVAL 2 DAY), 0)
            AS DECIMAL(28,2)) AS late_amount,
       CAST(max(date_diff('day', bdate, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM (SELECT *, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS bdate FROM sales_detail) d
GROUP BY date_id"""
