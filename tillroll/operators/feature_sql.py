"""Reference SQL (DuckDB dialect) for the clustering features.

Complete rows are identified summary rows whose nine features are present;
statistics are population statistics; a constant feature has scale 1 and
correlation NULL.
"""

from tillroll.config import FEATURES
from tillroll.operators.summary_sql import CUSTOMER_SUMMARY_SQL

_COMPLETE = " AND ".join(
    f"{f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))" for f in FEATURES)
_IDENTIFIED = "customer_id IS NOT NULL AND rtrim(customer_id) <> ''"

_SUMMARY = f"summary AS ({CUSTOMER_SUMMARY_SQL})"
_MATRIX = ("matrix AS (SELECT customer_id, "
           + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)
           + f" FROM summary WHERE {_IDENTIFIED} AND {_COMPLETE})")

CLEANING_AUDIT_SQL = f"""
WITH {_SUMMARY}
SELECT count(*) AS summary_rows,
       count(*) FILTER (WHERE {_IDENTIFIED}) AS identified_rows,
       count(*) FILTER (WHERE {_IDENTIFIED} AND {_COMPLETE}) AS complete_rows,
       count(*) FILTER (WHERE {_IDENTIFIED}) - count(*) FILTER (WHERE {_IDENTIFIED} AND {_COMPLETE}) AS removed_rows
FROM summary"""

FEATURE_MATRIX_SQL = f"WITH {_SUMMARY}, {_MATRIX} SELECT * FROM matrix"

FEATURE_SCALING_STATS_SQL = f"WITH {_SUMMARY}, {_MATRIX}\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {i + 1} AS position, avg({f}) AS mean, stddev_pop({f}) AS std, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM matrix"
    for i, f in enumerate(FEATURES))

_STATS = "stats AS (SELECT " + ", ".join(
    f"avg({f}) AS m_{i}, stddev_pop({f}) AS s_{i}" for i, f in enumerate(FEATURES)) + " FROM matrix)"
_Z = "z AS (SELECT customer_id, " + ", ".join(
    f"CASE WHEN s_{i} = 0 THEN 0.0 ELSE ({f} - m_{i}) / s_{i} END AS z_{f}"
    for i, f in enumerate(FEATURES)) + " FROM matrix, stats)"

STANDARDIZED_FEATURES_SQL = f"WITH {_SUMMARY}, {_MATRIX}, {_STATS}, {_Z} SELECT * FROM z"

SCALED_VARIANCE_SQL = f"WITH {_SUMMARY}, {_MATRIX}, {_STATS}, {_Z}\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, var_pop(z_{f}) AS variance FROM z" for f in FEATURES)


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
            f"greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END")


FEATURE_CORRELATION_SQL = f"WITH {_SUMMARY}, {_MATRIX}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr(a, b)} AS corr FROM matrix"
    for a in FEATURES for b in FEATURES)
