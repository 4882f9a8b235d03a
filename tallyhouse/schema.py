"""Table schemas, special values and the declared column rules of the warehouse.

Every table is flat. Money is ``decimal(10,2)`` and its sums ``decimal(20,2)``;
dates are calendar days and audit times are zone-less timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Validity end of an open (current) merchant version.
OPEN_END = dt.date(2999, 12, 31)
# Watermark of a warehouse that has never loaded anything.
INITIAL_WATERMARK = dt.datetime(2000, 1, 1)
# Control-table row that tracks the payments feed.
PAYMENTS_CONTROL_NAME = "merchants.payments"
# The only status name with a meaning for the KPIs; compared exactly.
REJECTED = "Rejected"
# The status of payments that went through.
APPROVED = "Approved"
# All four attributes of a placeholder (inferred) merchant version.
UNKNOWN = "unknown"

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

MERCHANT_ATTRS = ("merchant_name", "address", "phone_number", "email")

PAYMENT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("payment_amount", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
PAYMENT_COLUMNS = tuple(f.name for f in PAYMENT_FEED_SCHEMA.fields)

MERCHANT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
MERCHANT_COLUMNS = tuple(f.name for f in MERCHANT_FEED_SCHEMA.fields)

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("from_ts", T.TimestampNTZType()),
        T.StructField("to_ts", T.TimestampNTZType()),
        T.StructField("sys_loading_date", T.TimestampNTZType()),
    ]
)

METHOD_SCHEMA = T.StructType(
    [
        T.StructField("payment_method_pk", T.LongType()),
        T.StructField("payment_method_name", T.StringType()),
        T.StructField("sys_loading_date", T.TimestampNTZType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("payment_status_pk", T.LongType()),
        T.StructField("payment_status_name", T.StringType()),
        T.StructField("sys_loading_date", T.TimestampNTZType()),
    ]
)

MERCHANT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("merchant_pk", T.LongType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("date_created", T.TimestampNTZType()),
        T.StructField("data_modified", T.TimestampNTZType()),
    ]
)
MERCHANT_DIM_COLUMNS = tuple(f.name for f in MERCHANT_DIM_SCHEMA.fields)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("merchant_fk", T.LongType()),
        T.StructField("payment_method_fk", T.LongType()),
        T.StructField("payment_status_fk", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payment_amount", MONEY),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("sys_loading_date", T.TimestampNTZType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Declared column rules of the staged payments feed: required columns, and the
# maximum length in characters of text columns.
PAYMENT_REQUIRED = ("payment_id", "merchant_id", "payment_amount", "payment_method", "status", "payment_date")
PAYMENT_MAX_LENGTH = {"merchant_id": 100, "customer_id": 100, "payment_method": 20, "status": 20}

# Declared column rules of the staged merchant feed.
MERCHANT_REQUIRED = ("merchant_id", "ingestion_date")
MERCHANT_MAX_LENGTH = {"merchant_id": 100, "merchant_name": 50, "address": 100, "phone_number": 30, "email": 200}

# Accepted text forms of a date in the CSV feeds.
FEED_DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yyyy", "yyyy/MM/dd", "yyyy-MM-dd HH:mm:ss")
