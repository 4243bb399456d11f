"""Typed schemas of the three Bronze tables.

Every column is nullable and no key is declared: integrity is checked by the
cleaning rules at query time, never by the storage layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(38, 9)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_ts", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("deleted_ts", T.TimestampType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("sender_user_id", T.StringType()),
        T.StructField("receiver_user_id", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

APP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("button_id", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

USER_COLUMNS = USERS.fieldNames()
TRANSACTION_COLUMNS = TRANSACTIONS.fieldNames()
EVENT_COLUMNS = APP_EVENTS.fieldNames()

# Short table names used in reports, mapped to the stored Bronze table and its schema.
BRONZE = {
    "users": ("bronze_users", USERS),
    "transactions": ("bronze_transactions", TRANSACTIONS),
    "app_events": ("bronze_app_events", APP_EVENTS),
}

# The id column of each Bronze table.
ID_COLUMN = {"users": "user_id", "transactions": "transaction_id", "app_events": "event_id"}


def feed(short: str) -> T.StructType:
    """Schema of a live feed of Bronze rows."""
    return T.StructType([*BRONZE[short][1].fields, T.StructField("ingested_ts", T.TimestampType())])
