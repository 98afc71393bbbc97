"""Declared schemas, defaults and limits of the order database.

Keys and log counts are 64-bit, money is decimal(10,2), percentages decimal(5,2) and
timestamps carry no zone. The first column of every table is its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_AVG = T.DecimalType(14, 6)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("cost", MONEY),
    T.StructField("supplier", T.StringType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("discount_percent", PERCENT),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("line_total", MONEY),
])

PRICING_HISTORY = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("old_price", MONEY),
    T.StructField("new_price", MONEY),
    T.StructField("effective_date", T.DateType()),
    T.StructField("updated_by", T.StringType()),
])

QUALITY_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("check_category", T.StringType()),
    T.StructField("records_checked", T.LongType()),
    T.StructField("issues_found", T.LongType()),
    T.StructField("severity", T.StringType()),
    T.StructField("issue_details", T.StringType()),
    T.StructField("checked_at", T.TimestampNTZType()),
])

CUSTOMER_INTAKE = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("source_channel", T.StringType()),
])

# File name of each table and its declared schema.
SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "pricing_history": PRICING_HISTORY,
    "data_quality_log": QUALITY_LOG,
    "customer_intake": CUSTOMER_INTAKE,
}

# Declared column defaults, used when a column is absent from an input.
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"loyalty_tier": "Bronze"},
    "products": {"stock_quantity": 0},
    "retail_orders": {"order_status": "Pending", "discount_percent": 0},
    "order_items": {"discount_amount": 0},
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"customer_name": 100, "email": 100, "phone": 20, "customer_segment": 50,
                  "city": 50, "state": 50, "loyalty_tier": 20},
    "products": {"product_name": 150, "category": 50, "subcategory": 50, "supplier": 100},
    "retail_orders": {"ship_mode": 50, "order_status": 50},
    "order_items": {},
    "pricing_history": {"updated_by": 50},
}

NOT_NULL: dict[str, list[str]] = {
    "customers": ["customer_name"],
    "products": ["product_name"],
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("retail_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "retail_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("pricing_history", "product_id", "products", "product_id"),
]

# Order-database tables in load order.
DATABASE_TABLES = ["customers", "products", "retail_orders", "order_items", "pricing_history"]


def key_column(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]
