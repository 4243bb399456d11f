"""Small hand-written Bronze tables covering the rules' edge cases.

The rows are made up for the tests; each row's note says what it exercises.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from paytrail import schemas
from paytrail.sources.tables import Bronze

USERS_CSV = """user_id,signup_ts,country,kyc_status,device_os,is_deleted,deleted_ts,note
u1,2025-12-01T00:00:00Z,GB,approved,ios,False,,keep
u2,2026-01-10T00:00:00Z,US,rejected,android,False,,keep: KYC is never tested
u3,2025-12-01T00:00:00Z,DE,approved,web,True,2026-01-15T00:00:00Z,keep: deleted
u4,2025-12-01T00:00:00Z,FR,pending,ios,,2026-01-15T00:00:00Z,keep: NULL flag becomes false
u5,,ES,none,ios,False,,drop: no signup
,2025-12-01T00:00:00Z,BR,none,web,False,,drop: no id
u6,2025-12-01T00:00:00Z,IN,approved,android,True,,keep: deleted without a time
"""

TRANSACTIONS_CSV = """transaction_id,created_ts,sender_user_id,receiver_user_id,amount,currency,status,channel,note
t01,2026-01-05T10:00:00Z,u1,u3,10.00,GBP,succeeded,p2p_send,drop: superseded
t01,2026-01-05T11:00:00Z,u1,u3,20.00,GBP,succeeded,p2p_send,keep: latest
t01,,u1,u3,30.00,GBP,succeeded,p2p_send,drop: NULL time sorts last
t02,2026-01-06T10:00:00Z,u1,u3,40.00,GBP,succeeded,p2p_send,drop: valid but superseded
t02,2026-01-06T11:00:00Z,u1,u3,0.0,GBP,succeeded,p2p_send,drop: latest but zero
t03,2026-01-10T00:00:00Z,u2,u1,100000.00,USD,succeeded,p2p_qr,keep: at signup and at the cap
t04,2026-01-11T00:00:00Z,u1,u2,100000.01,GBP,succeeded,p2p_send,drop: over the cap
t05,2026-01-09T23:59:59Z,u1,u2,5.00,GBP,succeeded,p2p_send,drop: before receiver signup
t06,2026-01-09T23:59:59Z,u2,u1,6.00,GBP,succeeded,p2p_send,drop: before sender signup
t07,2026-01-12T00:00:00Z,u1,ghost,7.00,GBP,succeeded,p2p_send,drop: orphan
t08,2026-01-12T00:00:00Z,u1,,8.00,GBP,succeeded,p2p_send,drop: NULL receiver counts as orphan
t09,2026-01-12T00:00:00Z,u1,u5,9.00,GBP,succeeded,p2p_send,drop: receiver is in Bronze only
t10,2026-01-12T00:00:00Z,u1,u3,,GBP,succeeded,p2p_send,drop: NULL amount is not reported
t11,2026-01-13T00:00:00Z,u1,u3,11.00,GBP,failed,p2p_request,keep: only Gold tests status
t12,2026-02-01T00:00:00Z,u1,u1,40.00,EUR,succeeded,,keep: self-transfer outside the month
t13,2026-01-20T00:00:00Z,u3,u1,60.00,GBP,succeeded,p2p_send,keep: sender already deleted
,2026-01-20T00:00:00Z,u1,u3,14.00,GBP,succeeded,p2p_send,drop: no id
t14,2026-01-21T00:00:00Z,u1,u3,-5.00,GBP,succeeded,p2p_send,drop: negative
t15,2026-01-21T00:00:00Z,u1,u3,15.00,,succeeded,p2p_send,drop: no currency
t16,2026-01-21T00:00:00Z,u1,u3,16.00,GBP,,p2p_send,drop: no status
"""

EVENTS_CSV = """event_id,event_ts,user_id,event_type,session_id,page,button_id,platform,note
e01,2026-01-10T00:00:00Z,u1,login,s1,,,ios,keep
e01,2026-01-10T00:00:00Z,u1,login,s1,,,ios,keep: events are not deduplicated
e02,2026-01-10T00:00:00Z,u2,page_view,s2,/home,,android,keep: at signup
e03,2026-01-09T23:59:59Z,u2,login,s3,,,android,drop: before signup
e04,2026-01-15T00:00:00Z,u3,button_click,s4,,send_cta,web,keep: at deletion
e05,2026-01-15T00:00:01Z,u3,login,s5,,,web,drop: after deletion
e06,2026-01-16T00:00:00Z,u4,login,s6,,,ios,keep: NULL flag (the script variant drops it)
e07,2026-01-16T23:59:59Z,u6,login,s7,,,android,keep: no deletion time
e08,2026-01-16T00:00:00Z,ghost,login,s8,,,ios,drop: unknown user
e09,2026-01-16T00:00:00Z,,login,s9,,,ios,drop: NULL user is not reported
e10,,u1,login,s10,,,ios,drop: no time
e11,2026-01-17T00:00:00Z,u1,,s11,,,ios,drop: no type
,2026-01-17T00:00:00Z,u1,login,s12,,,ios,drop: no id
e12,2026-01-17T00:00:00Z,u5,login,s13,,,ios,drop: user is in Bronze only
"""


def _read(spark: SparkSession, text: str, schema) -> DataFrame:
    folder = tempfile.mkdtemp(prefix="paytrail-fixture-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write(text)
    full = schema.add("note", "string") if "note" not in schema.fieldNames() else schema
    df = (spark.read.option("header", "true").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssX")
          .schema(full).csv(path))
    return df.drop("note")


def edge_case_bronze(spark: SparkSession) -> Bronze:
    from pyspark.sql import types as T

    def copy(s):
        return T.StructType(list(s.fields))

    return Bronze(
        users=_read(spark, USERS_CSV, copy(schemas.USERS)).cache(),
        transactions=_read(spark, TRANSACTIONS_CSV, copy(schemas.TRANSACTIONS)).cache(),
        app_events=_read(spark, EVENTS_CSV, copy(schemas.APP_EVENTS)).cache(),
    )


def write_bronze(b: Bronze, folder: str) -> str:
    for name, df in zip(["bronze_users", "bronze_transactions", "bronze_app_events"], b):
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
    return folder
