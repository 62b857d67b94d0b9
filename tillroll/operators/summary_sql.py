"""Reference SQL (DuckDB dialect) stating what the summary queries return.

These are plain-SQL formulations of the summary rules, used by the tests to
check the Spark plans.  They read views named like the input tables and use
the standard parameters: window 2024-01-01 to 2025-03-31, excluded items
29084 and 6417, as-of 2025-04-01 12:00:00.  Main-store ties resolve to the
smallest store name, then the smallest level with NULL first, as the Spark
plans do.
"""

# Standard as-of clock and its cut-offs as SQL expressions.
AS_OF_SQL = "TIMESTAMP '2025-04-01 12:00:00'"

def net_sales_lines_sql(window_end: str = "2025-03-31") -> str:
    return NET_SALES_LINES_TEMPLATE.replace("2025-03-31", window_end)


NET_SALES_LINES_TEMPLATE = """
SELECT d.trx_key, d.date_id, d.line_no, d.item_id, c.calendar_date AS sale_date,
       rtrim(h.customer_id) AS customer_id, h.discount_level,
       rtrim(s.store_name) AS store_name, d.amount,
       rtrim(d.discount_type) AS discount_type, rtrim(d.price_type) AS price_type
FROM sales_detail d
JOIN sales_header h ON d.trx_key = h.trx_key AND d.date_id = h.date_id
JOIN fiscal_calendar c ON d.date_id = c.date_id
JOIN stores s ON h.store_id = s.store_id
JOIN item_detail i ON d.item_id = i.item_id
JOIN subdepartment sd ON i.subdepartment_id = sd.subdepartment_id
JOIN department dp ON sd.department_id = dp.department_id
WHERE rtrim(h.is_net_sales) = 'Yes' AND rtrim(d.is_net_sales) = 'Yes'
  AND c.calendar_date BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
  AND d.item_id <> 29084 AND d.item_id <> 6417
"""

NET_SALES_LINES_SQL = net_sales_lines_sql()

def _periods(as_of: str) -> dict[str, str]:
    ts = "CAST(sale_date AS TIMESTAMP)"
    return {
        "l3": f"{ts} >= {as_of} - INTERVAL 3 MONTH",
        "p3": f"{ts} >= {as_of} - INTERVAL 6 MONTH AND {ts} < {as_of} - INTERVAL 3 MONTH",
        "l6": f"{ts} >= {as_of} - INTERVAL 6 MONTH",
        "p6": f"{ts} >= {as_of} - INTERVAL 12 MONTH AND {ts} < {as_of} - INTERVAL 6 MONTH",
    }


def _m28(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,2))"


def activity_select_sql(as_of: str = AS_OF_SQL) -> str:
    _PERIOD = _periods(as_of)
    return f"""
SELECT customer_id, discount_level, store_name,
  min(sale_date) AS first_visit, max(sale_date) AS last_visit,
  count(DISTINCT trx_key) AS total_visits,
  {_m28("sum(amount)")} AS total_spend,
  {_m28(f"sum(CASE WHEN {_PERIOD['l3']} THEN amount ELSE 0 END)")} AS last_3m_spend,
  {_m28(f"sum(CASE WHEN {_PERIOD['p3']} THEN amount ELSE 0 END)")} AS prior_3m_spend,
  {_m28(f"sum(CASE WHEN {_PERIOD['l6']} THEN amount ELSE 0 END)")} AS last_6m_spend,
  {_m28(f"sum(CASE WHEN {_PERIOD['p6']} THEN amount ELSE 0 END)")} AS prior_6m_spend,
  count(DISTINCT CASE WHEN {_PERIOD['l3']} THEN trx_key END) AS last_3m_visits,
  count(DISTINCT CASE WHEN {_PERIOD['p3']} THEN trx_key END) AS prior_3m_visits,
  count(DISTINCT item_id) AS distinct_items,
  {_m28("sum(CASE WHEN discount_type = 'No Discount' AND price_type = 'REG' THEN amount ELSE 0 END)")} AS full_price_spend,
  {_m28("sum(CASE WHEN discount_type = 'Fare Point' THEN amount ELSE 0 END)")} AS loyalty_spend,
  {_m28("sum(CASE WHEN discount_type = 'Seniors Discount' THEN amount ELSE 0 END)")} AS senior_spend,
  {_m28("sum(CASE WHEN discount_type <> 'No Discount' AND discount_type <> 'Fare Point' AND discount_type <> 'Seniors Discount' THEN amount ELSE 0 END)")} AS other_discount_spend,
  {_m28("sum(CASE WHEN discount_type = 'No Discount' AND price_type <> 'REG' THEN amount ELSE 0 END)")} AS sale_price_spend
FROM lines
GROUP BY customer_id, discount_level, store_name
"""


def _base_ctes(as_of: str = AS_OF_SQL, window_end: str = "2025-03-31") -> str:
    return f"lines AS ({net_sales_lines_sql(window_end)}), act AS ({activity_select_sql(as_of)})"


ACTIVITY_SELECT_SQL = activity_select_sql()
_BASE_CTES = _base_ctes()

CUSTOMER_STORE_ACTIVITY_SQL = f"WITH {_BASE_CTES} SELECT * FROM act"


def _sums(prefix: str = "") -> str:
    money = ["total_spend", "full_price_spend", "senior_spend", "loyalty_spend",
             "other_discount_spend", "sale_price_spend", "last_3m_spend", "prior_3m_spend",
             "last_6m_spend", "prior_6m_spend"]
    counts = ["total_visits", "last_3m_visits", "prior_3m_visits"]
    parts = [f"CAST(sum({prefix}{m}) AS DECIMAL(38,2)) AS {m}" for m in money]
    parts += [f"CAST(sum({prefix}{c}) AS BIGINT) AS {c}" for c in counts]
    parts += [f"min({prefix}first_visit) AS first_visit", f"max({prefix}last_visit) AS last_visit"]
    return ",\n  ".join(parts)


def _growth(last: str, prior: str, integer: bool) -> str:
    ratio = (f"CAST({last} // {prior} AS DOUBLE)" if integer
             else f"CAST({last} AS DOUBLE) / CAST({prior} AS DOUBLE)")
    return (f"CASE WHEN {prior} <> 0 THEN {ratio} - 1 "
            f"WHEN {prior} = 0 AND {last} = 0 THEN 0.0 "
            f"WHEN {prior} = 0 AND {last} <> 0 THEN 1.0 ELSE NULL END")


def _pct(part: str) -> str:
    return f"CAST({part} AS DOUBLE) / NULLIF(CAST(total_spend AS DOUBLE), 0) * 100"


def _metrics(integer: bool, as_of_date: str = "2025-04-01") -> str:
    gap = ("CAST(tenure_days // (total_visits - 1) AS DOUBLE)" if integer
           else "CAST(tenure_days AS DOUBLE) / CAST(total_visits - 1 AS DOUBLE)")
    return f"""
SELECT customer_id, main_store, customer_type, total_spend, total_visits,
  full_price_spend, {_pct('full_price_spend')} AS full_price_pct,
  senior_spend, {_pct('senior_spend')} AS senior_pct,
  loyalty_spend, {_pct('loyalty_spend')} AS loyalty_pct,
  other_discount_spend, {_pct('other_discount_spend')} AS other_discount_pct,
  sale_price_spend, {_pct('sale_price_spend')} AS sale_price_pct,
  last_visit, CAST(date_diff('day', last_visit, DATE '{as_of_date}') AS INTEGER) AS days_since_last_visit,
  first_visit, CAST(date_diff('day', first_visit, DATE '{as_of_date}') AS INTEGER) AS days_since_first_visit,
  tenure_days,
  CASE WHEN total_visits > 1 THEN {gap} ELSE NULL END AS avg_days_between_visits,
  CAST(total_spend AS DOUBLE) / NULLIF(CAST(total_visits AS DOUBLE), 0) AS avg_spend_per_visit,
  basket_diversity,
  last_3m_spend, prior_3m_spend, last_6m_spend, prior_6m_spend, last_3m_visits, prior_3m_visits,
  {_growth('last_3m_spend', 'prior_3m_spend', False)} AS spend_growth_3m,
  {_growth('last_6m_spend', 'prior_6m_spend', False)} AS spend_growth_6m,
  {_growth('last_3m_visits', 'prior_3m_visits', integer)} AS visit_growth_3m
FROM (SELECT *, CAST(date_diff('day', first_visit, last_visit) AS INTEGER) AS tenure_days FROM totals) t
"""


_MAIN_STORE_CTE = """
ms AS (
  SELECT customer_id, store_name AS main_store, discount_level FROM (
    SELECT customer_id, store_name, discount_level,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY total_spend DESC, store_name ASC, discount_level ASC NULLS FIRST) AS rn
    FROM act WHERE customer_id IS NOT NULL AND customer_id <> '') r
  WHERE rn = 1)
"""

_STORE_TOTAL_CTE = """
mst AS (
  SELECT customer_id, store_name AS main_store, store_spend FROM (
    SELECT customer_id, store_name, store_spend,
           row_number() OVER (PARTITION BY customer_id ORDER BY store_spend DESC, store_name ASC) AS rn
    FROM (SELECT customer_id, store_name, CAST(sum(total_spend) AS DECIMAL(38,2)) AS store_spend
          FROM act WHERE customer_id IS NOT NULL AND customer_id <> ''
          GROUP BY customer_id, store_name) s) r
  WHERE rn = 1)
"""


def _summary_sql(corrected: bool, as_of: str = "2025-04-01 12:00:00",
                 window_end: str = "2025-03-31") -> str:
    if corrected:
        extra_cte = "," + _STORE_TOTAL_CTE + """,
div_id AS (SELECT customer_id, count(DISTINCT item_id) AS n FROM lines
           WHERE customer_id <> '' GROUP BY customer_id),
div_anon AS (SELECT store_name, count(DISTINCT item_id) AS n FROM lines
             WHERE customer_id = '' GROUP BY store_name)"""
        ident_from = ("act a JOIN ms ON a.customer_id = ms.customer_id "
                      "JOIN mst ON a.customer_id = mst.customer_id "
                      "JOIN div_id ON a.customer_id = div_id.customer_id")
        ident_main, ident_div = "mst.main_store", "CAST(max(div_id.n) AS BIGINT)"
        anon_from = "act a JOIN div_anon ON a.store_name = div_anon.store_name"
        anon_div = "CAST(max(div_anon.n) AS BIGINT)"
    else:
        extra_cte = ""
        ident_from = "act a JOIN ms ON a.customer_id = ms.customer_id"
        ident_main, ident_div = "ms.main_store", "CAST(sum(a.distinct_items) AS BIGINT)"
        anon_from = "act a"
        anon_div = "CAST(sum(a.distinct_items) AS BIGINT)"
    identified = f"""
  SELECT a.customer_id, {ident_main} AS main_store,
         CASE WHEN ms.discount_level = 0 THEN 'FarePoint' ELSE 'Staff' END AS customer_type,
         {ident_div} AS basket_diversity,
         {_sums('a.')}
  FROM {ident_from}
  WHERE a.customer_id <> ''
  GROUP BY a.customer_id, {ident_main}, ms.discount_level"""
    anonymous = f"""
  SELECT a.customer_id, a.store_name AS main_store, 'NA' AS customer_type,
         {anon_div} AS basket_diversity,
         {_sums('a.')}
  FROM {anon_from} WHERE a.customer_id = ''
  GROUP BY a.customer_id, a.store_name"""
    base = _base_ctes(f"TIMESTAMP '{as_of}'", window_end)
    return (f"WITH {base}, {_MAIN_STORE_CTE}{extra_cte},\n"
            f"totals AS ({identified}\n  UNION ALL {anonymous})\n"
            f"{_metrics(not corrected, as_of[:10])}")


CUSTOMER_SUMMARY_SQL = _summary_sql(corrected=False)
CUSTOMER_SUMMARY_CORRECTED_SQL = _summary_sql(corrected=True)

IDENTIFIED_SUMMARY_SQL = f"SELECT * FROM ({CUSTOMER_SUMMARY_SQL}) s WHERE customer_id <> ''"
ANONYMOUS_SUMMARY_SQL = f"SELECT * FROM ({CUSTOMER_SUMMARY_SQL}) s WHERE customer_id = ''"

PERIOD_ACTIVITY_SQL = f"""
SELECT customer_id, last_3m_spend, prior_3m_spend, last_6m_spend, prior_6m_spend,
       last_3m_visits, prior_3m_visits FROM ({IDENTIFIED_SUMMARY_SQL}) s"""

SPEND_MIX_SQL = f"""
SELECT customer_id, total_spend, full_price_spend, full_price_pct, senior_spend, senior_pct,
       loyalty_spend, loyalty_pct, other_discount_spend, other_discount_pct,
       sale_price_spend, sale_price_pct FROM ({IDENTIFIED_SUMMARY_SQL}) s"""

VISIT_PATTERNS_SQL = f"""
SELECT customer_id, total_visits, first_visit, last_visit, days_since_last_visit,
       days_since_first_visit, tenure_days, avg_days_between_visits, avg_spend_per_visit,
       basket_diversity FROM ({IDENTIFIED_SUMMARY_SQL}) s"""

GROWTH_RATIOS_SQL = f"""
SELECT customer_id, spend_growth_3m, spend_growth_6m, visit_growth_3m
FROM ({IDENTIFIED_SUMMARY_SQL}) s"""

MAIN_STORE_SQL = f"""
WITH {_BASE_CTES}, {_MAIN_STORE_CTE}
SELECT customer_id, main_store, discount_level,
       CASE WHEN discount_level = 0 THEN 'FarePoint' ELSE 'Staff' END AS customer_type
FROM ms"""

MAIN_STORE_BY_STORE_TOTAL_SQL = f"""
WITH {_BASE_CTES}, {_MAIN_STORE_CTE}, {_STORE_TOTAL_CTE}
SELECT mst.customer_id, mst.main_store, mst.store_spend,
       CASE WHEN ms.discount_level = 0 THEN 'FarePoint' ELSE 'Staff' END AS customer_type
FROM mst JOIN ms ON mst.customer_id = ms.customer_id"""

STORE_RANKING_SQL = f"""
WITH {_BASE_CTES}
SELECT customer_id, discount_level, store_name, total_spend,
       CAST(row_number() OVER (PARTITION BY customer_id
            ORDER BY total_spend DESC, store_name ASC, discount_level ASC NULLS FIRST) AS INTEGER) AS store_rank
FROM act WHERE customer_id IS NOT NULL AND customer_id <> ''"""

CUSTOMER_SPREAD_SQL = f"""
WITH {_BASE_CTES}
SELECT customer_id, count(*) AS activity_rows, count(DISTINCT store_name) AS store_names,
       count(DISTINCT coalesce(CAST(discount_level AS VARCHAR), 'NULL')) AS discount_levels
FROM act WHERE customer_id IS NOT NULL AND customer_id <> ''
GROUP BY customer_id"""

TOP_SPENDERS_SQL = f"""
SELECT customer_id, main_store, customer_type, total_spend, total_visits,
       CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id ASC) AS INTEGER) AS spend_rank
FROM ({IDENTIFIED_SUMMARY_SQL}) s
QUALIFY spend_rank <= 100"""

CUSTOMER_TYPE_TOTALS_SQL = f"""
SELECT customer_type, count(*) AS summary_rows, CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend,
       CAST(sum(total_visits) AS BIGINT) AS total_visits
FROM ({CUSTOMER_SUMMARY_SQL}) s GROUP BY customer_type"""

MAIN_STORE_TOTALS_SQL = f"""
SELECT main_store, count(*) AS customers, CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend,
       CAST(sum(total_visits) AS BIGINT) AS total_visits
FROM ({IDENTIFIED_SUMMARY_SQL}) s GROUP BY main_store"""

SALES_CONTROL_TOTALS_SQL = f"""
WITH {_BASE_CTES},
summary AS ({CUSTOMER_SUMMARY_SQL}),
l AS (SELECT count(*) AS net_lines,
             count(*) FILTER (WHERE customer_id = '') AS blank_id_lines,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_id_lines,
             count(*) FILTER (WHERE amount < 0) AS negative_lines,
             count(*) FILTER (WHERE discount_type IS NULL) AS null_discount_type_lines,
             count(*) FILTER (WHERE sale_date IN (DATE '2024-04-01', DATE '2024-10-01', DATE '2025-01-01')) AS cutoff_day_lines,
             CAST(sum(amount) AS DECIMAL(28,2)) AS net_spend FROM lines)
SELECT l.*, (SELECT CAST(sum(total_spend) AS DECIMAL(38,2)) FROM summary) AS summary_spend,
       (SELECT count(*) FROM act) AS activity_rows,
       (SELECT count(*) FROM summary WHERE customer_id <> '') AS identified_customers,
       (SELECT count(*) FROM summary) AS summary_rows
FROM l"""

DATE_PERIOD_BUCKETS_SQL = f"""
SELECT date_id, calendar_date,
  CAST(calendar_date AS TIMESTAMP) >= {AS_OF_SQL} - INTERVAL 3 MONTH AS in_last_3m,
  CAST(calendar_date AS TIMESTAMP) >= {AS_OF_SQL} - INTERVAL 6 MONTH
    AND CAST(calendar_date AS TIMESTAMP) < {AS_OF_SQL} - INTERVAL 3 MONTH AS in_prior_3m,
  CAST(calendar_date AS TIMESTAMP) >= {AS_OF_SQL} - INTERVAL 6 MONTH AS in_last_6m,
  CAST(calendar_date AS TIMESTAMP) >= {AS_OF_SQL} - INTERVAL 12 MONTH
    AND CAST(calendar_date AS TIMESTAMP) < {AS_OF_SQL} - INTERVAL 6 MONTH AS in_prior_6m,
  CAST(date_diff('day', calendar_date, DATE '2025-04-01') AS INTEGER) AS days_to_as_of
FROM fiscal_calendar
WHERE calendar_date BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'"""


def _snapshot(month: str, previous_day: str) -> str:
    return (f"SELECT DATE '{month}' AS as_of_date, * FROM "
            f"({_summary_sql(False, f'{month} 12:00:00', previous_day)}) s_{month.replace('-', '')}")


# Month starts 2024-07-01 .. 2025-04-01, each with the window ending the day before.
SNAPSHOT_MONTHS = (("2024-07-01", "2024-06-30"), ("2024-08-01", "2024-07-31"),
                   ("2024-09-01", "2024-08-31"), ("2024-10-01", "2024-09-30"),
                   ("2024-11-01", "2024-10-31"), ("2024-12-01", "2024-11-30"),
                   ("2025-01-01", "2024-12-31"), ("2025-02-01", "2025-01-31"),
                   ("2025-03-01", "2025-02-28"), ("2025-04-01", "2025-03-31"))

CUSTOMER_SUMMARY_SNAPSHOTS_SQL = "\nUNION ALL\n".join(_snapshot(m, d) for m, d in SNAPSHOT_MONTHS)
