"""Declared schemas of the input tables and of the customer summary."""

from __future__ import annotations

from pyspark.sql import types as T

SALES_HEADER = T.StructType([
    T.StructField("trx_key", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("register_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("discount_level", T.IntegerType()),
    T.StructField("is_net_sales", T.StringType()),
    T.StructField("trx_time", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SALES_DETAIL = T.StructType([
    T.StructField("trx_key", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("quantity", T.DecimalType(9, 3)),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("discount_type", T.StringType()),
    T.StructField("price_type", T.StringType()),
    T.StructField("is_net_sales", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FISCAL_CALENDAR = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("fiscal_period", T.IntegerType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

ITEM_DETAIL = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("subdepartment_id", T.IntegerType()),
    T.StructField("item_description", T.StringType()),
    T.StructField("upc", T.StringType()),
    T.StructField("unit_size", T.StringType()),
])

SUBDEPARTMENT = T.StructType([
    T.StructField("subdepartment_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("subdepartment_name", T.StringType()),
])

DEPARTMENT = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
])

TABLE_SCHEMAS = {
    "sales_header": SALES_HEADER,
    "sales_detail": SALES_DETAIL,
    "fiscal_calendar": FISCAL_CALENDAR,
    "stores": STORES,
    "item_detail": ITEM_DETAIL,
    "subdepartment": SUBDEPARTMENT,
    "department": DEPARTMENT,
}

# Net sales lines: a receipt line resolved to its date, customer and store.
NET_SALES_LINES = T.StructType([
    T.StructField("trx_key", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("discount_level", T.IntegerType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("discount_type", T.StringType()),
    T.StructField("price_type", T.StringType()),
])

MONEY = T.DecimalType(38, 2)
ACTIVITY_MONEY = T.DecimalType(28, 2)

# The 32 summary columns in delivery order.
CUSTOMER_SUMMARY = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("main_store", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("total_spend", MONEY),
    T.StructField("total_visits", T.LongType()),
    T.StructField("full_price_spend", MONEY),
    T.StructField("full_price_pct", T.DoubleType()),
    T.StructField("senior_spend", MONEY),
    T.StructField("senior_pct", T.DoubleType()),
    T.StructField("loyalty_spend", MONEY),
    T.StructField("loyalty_pct", T.DoubleType()),
    T.StructField("other_discount_spend", MONEY),
    T.StructField("other_discount_pct", T.DoubleType()),
    T.StructField("sale_price_spend", MONEY),
    T.StructField("sale_price_pct", T.DoubleType()),
    T.StructField("last_visit", T.DateType()),
    T.StructField("days_since_last_visit", T.IntegerType()),
    T.StructField("first_visit", T.DateType()),
    T.StructField("days_since_first_visit", T.IntegerType()),
    T.StructField("tenure_days", T.IntegerType()),
    T.StructField("avg_days_between_visits", T.DoubleType()),
    T.StructField("avg_spend_per_visit", T.DoubleType()),
    T.StructField("basket_diversity", T.LongType()),
    T.StructField("last_3m_spend", MONEY),
    T.StructField("prior_3m_spend", MONEY),
    T.StructField("last_6m_spend", MONEY),
    T.StructField("prior_6m_spend", MONEY),
    T.StructField("last_3m_visits", T.LongType()),
    T.StructField("prior_3m_visits", T.LongType()),
    T.StructField("spend_growth_3m", T.DoubleType()),
    T.StructField("spend_growth_6m", T.DoubleType()),
    T.StructField("visit_growth_3m", T.DoubleType()),
])

SUMMARY_COLUMNS = tuple(f.name for f in CUSTOMER_SUMMARY.fields)
