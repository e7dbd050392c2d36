"""Column lists and schemas of the feed, the silver table and the warehouse."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(),
    "double": DoubleType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(), "binary": BinaryType(),
}


def schema(ddl: str) -> StructType:
    """A flat schema from 'name type, ...' text, without needing a session."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, dtype = item.split(None, 1)
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype.strip())
        fields.append(StructField(name, DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE_TYPES[dtype.strip()]))
    return StructType(fields)

# The 25 value columns of an export, in table order.
FEED_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "customer_segment",
    "customer_type", "region", "first_purchase_date", "last_purchase_date", "churn_flag",
    "product_id", "product_name", "category", "sub_category", "brand", "sales_rep",
    "sales_channel", "payment_method", "quantity", "unit_price", "discount_pct",
    "operating_expenses", "cash_balance", "debt_balance", "monthly_burn",
]
# Delivery columns the raw zone adds in front of the value columns.
DELIVERY_COLUMNS = ["source_file", "landed_at"]
RAW_COLUMNS = DELIVERY_COLUMNS + FEED_COLUMNS

ID_COLUMNS = ["customer_id", "product_id"]
LABEL_COLUMNS = ["category", "sub_category", "sales_channel", "payment_method", "region"]
DATE_COLUMNS = ["order_date", "first_purchase_date", "last_purchase_date"]
AMOUNT_COLUMNS = [
    "quantity", "unit_price", "discount_pct", "operating_expenses",
    "cash_balance", "debt_balance", "monthly_burn",
]
CUSTOMER_ATTRIBUTES = [
    "customer_name", "customer_segment", "customer_type", "region",
    "first_purchase_date", "last_purchase_date", "churn_flag",
]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category", "brand"]

RAW_SCHEMA = schema(
    "source_file string, landed_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in FEED_COLUMNS)
)

SCANNED_SCHEMA = schema(", ".join(
    f"{c} {'bigint' if c == 'order_id' else 'double' if c in AMOUNT_COLUMNS else 'string'}"
    for c in FEED_COLUMNS
))

SILVER_SCHEMA = schema(", ".join(
    f"{c} {'bigint' if c == 'order_id' else 'double' if c in AMOUNT_COLUMNS else 'timestamp_ntz' if c in DATE_COLUMNS else 'string'}"
    for c in FEED_COLUMNS
))

DIM_CUSTOMER = schema(
    "customer_id string, customer_name string, customer_segment string, customer_type string, "
    "region string, first_purchase_date date, last_purchase_date date, churn_flag string"
)
DIM_PRODUCT = schema(
    "product_id string, product_name string, category string, sub_category string, brand string"
)
DIM_REPRESENTATIVE = schema("rep_id bigint, sales_rep string")
DIM_TIME = schema(
    "time_id bigint, date date, day int, month int, year int, quarter int"
)
MONEY_COLUMNS = [
    "operating_expenses", "cash_balance", "debt_balance", "monthly_burn", "gross_revenue",
    "net_revenue", "cost_of_goods_sold", "gross_profit", "net_income",
]
FACT_ORDER = schema(
    "order_id bigint, customer_id string, rep_id bigint, product_id string, time_id bigint, "
    "sales_channel string, payment_method string, quantity int, unit_price decimal(12,2), "
    "discount_pct decimal(3,2), " + ", ".join(f"{c} decimal(12,2)" for c in MONEY_COLUMNS)
)
FACT_COLUMNS = FACT_ORDER.fieldNames()

# Warehouse relations, their schemas and keys.
DIMENSIONS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_representative": DIM_REPRESENTATIVE,
    "dim_time": DIM_TIME,
}
TABLES = {**DIMENSIONS, "fact_order": FACT_ORDER}
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_representative": "rep_id",
    "dim_time": "time_id",
    "fact_order": "order_id",
}
UNIQUE_KEYS = {"dim_representative": "sales_rep", "dim_time": "date"}

# Names of the stored tables as an earlier load left them in a table folder.
STORED_TABLE_FILES = {
    "dim_customer": "wh_customer",
    "dim_product": "wh_product",
    "dim_representative": "wh_rep",
    "dim_time": "wh_calendar",
    "fact_order": "wh_order",
}
