"""tillroll: customer analytics for point-of-sale data on Apache Spark.

The package turns receipt headers and receipt lines into a per-customer KPI
table (spend, visits, recency, discount mix, main store, period growth) and
segments customers with k-means on standardised KPIs.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from tillroll.config import SegmentConfig, SummaryConfig

__all__ = ["SegmentConfig", "SummaryConfig"]
