"""The upload loaders against a character-by-character reading of the rules,
on the stored upload batches and on made-up awkward lines."""

from __future__ import annotations

import datetime as dt
import os
import decimal
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from paytrail.sources import upload_csv
from paytrail.sources.tables import UPLOAD_LINES, read_upload_lines


def split_fields(text: str):
    """Fields of one line, or None when a quote is left open or misplaced."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append((text[i:j], False))
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def parse_time(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", v):
        return False, None
    try:
        return True, dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return False, None


def expected(lines, kind):
    """{(file, line_no): (reason, typed values)} by the rules, in plain Python."""
    by_file = {}
    for f, no, line in lines:
        if f.endswith(kind.suffix):
            by_file.setdefault(f, []).append((no, line))
    out = {}
    for f, rows in by_file.items():
        text = {no: (line[:-1] if line.endswith("\r") else line) for no, line in rows}
        header_ok = text.get(1) == kind.header
        for no, t in text.items():
            if no == 1 or t == "":
                continue
            if not header_ok:
                out[(f, no)] = ("bad_header", None)
                continue
            fields = split_fields(t)
            if fields is None or len(fields) != len(kind.schema.fields):
                out[(f, no)] = ("field_count", None)
                continue
            values, reason = [], None
            for (raw, _), field in zip(fields, kind.schema.fields):
                v = None if raw == "" else raw
                kind_name = field.dataType.typeName()
                if v is not None and kind_name == "timestamp":
                    ok, v = parse_time(v)
                    if not ok:
                        reason = reason or "bad_timestamp"
                elif v is not None and kind_name == "decimal":
                    if re.fullmatch(r"-?\d+(\.\d{1,9})?", v) and len(v.lstrip("-").split(".")[0].lstrip("0")) <= 29:
                        v = Decimal(v).quantize(Decimal("0.000000001"), context=decimal.Context(prec=60))
                    else:
                        reason = reason or "bad_amount"
                elif v is not None and kind_name == "boolean":
                    if v in ("True", "False"):
                        v = v == "True"
                    else:
                        reason = reason or "bad_boolean"
                values.append(v)
            out[(f, no)] = (reason, None if reason else tuple(values))
    return out


def spark_result(parsed):
    out = {}
    for r in parsed.collect():
        d = r.asDict()
        vals = tuple(d[c] for c in list(d)[4:])
        out[(d["file_name"], d["line_no"])] = (d["reason"], None if d["reason"] else vals)
    return out


def _local(rows):
    return [(r["file_name"], r["line_no"], r["line"]) for r in rows]


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_loaders_match_plain_reading(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines = _local(pq.read_table(os.path.join(folder, "upload_lines.parquet")).to_pylist())
    df = read_upload_lines(spark, folder)
    for kind in upload_csv.KINDS:
        assert spark_result(upload_csv.parse_upload(df, kind)) == expected(lines, kind), kind.suffix


# Made-up awkward lines: quoting, escapes, bad headers, CR endings.
MADE_UP = [
    ("up/b1/app_events.csv", 1, "event_id,event_ts,user_id,event_type,session_id,page,button_id,platform\r"),
    ("up/b1/app_events.csv", 2, 'e1,2026-01-05T10:00:00Z,u1,page_view,s1,"/p2p?a=1,b=2",,ios'),
    ("up/b1/app_events.csv", 3, 'e2,2026-01-05T10:00:00Z,u1,page_view,s1,"say ""hi""","",ios\r'),
    ("up/b1/app_events.csv", 4, 'e3,2026-01-05T10:00:00Z,u1,page_view,s1,"open,,ios'),
    ("up/b1/app_events.csv", 5, ""),
    ("up/b1/app_events.csv", 6, "\r"),
    ("up/b1/app_events.csv", 7, "e4,2026-02-30T10:00:00Z,u1,login,s1,,,ios"),
    ("up/b1/app_events.csv", 8, "e5,2026-01-05T10:00:00Z,u1,login,s1,,,ios,extra"),
    ("up/b1/app_events.csv", 9, " e6 ,2026-01-05T10:00:00Z,U1 ,Page_View,s1,,,iOS"),
    ("up/b2/app_events.csv", 1, "event_id,event_ts,user_id,event_type,session_id,page,platform,button_id"),
    ("up/b2/app_events.csv", 2, "e7,2026-01-05T10:00:00Z,u1,login,s1,,,ios"),
    ("up/b3/transactions.csv", 1, "transaction_id,created_ts,sender_user_id,receiver_user_id,amount,currency,status,channel"),
    ("up/b3/transactions.csv", 2, "t1,2026-01-05T10:00:00Z,u1,u2,-0.5,GBP,succeeded,p2p_send"),
    ("up/b3/transactions.csv", 3, "t2,N/A,u1,u2,abc,GBP,succeeded,p2p_send"),
    ("up/b3/transactions.csv", 4, "t3,2026-01-05T10:00:00Z,u1,u2,99999999999999999999999999999.999999999,GBP,x,y"),
    ("up/b3/transactions.csv", 5, "t4,2026-01-05T10:00:00Z,u1,u2,100000000000000000000000000000,GBP,x,y"),
    ("up/b3/transactions.csv", 6, "t5,2026-01-05T10:00:00Z,u1,u2,1.,GBP,x,y"),
    ("up/b3/transactions.csv", 7, "t6,2026-01-05T10:00:00Z,u1,u2,1.1234567891,GBP,x,y"),
    ("up/b4/users.csv", 1, "user_id,signup_ts,country,kyc_status,device_os,is_deleted,deleted_ts"),
    ("up/b4/users.csv", 2, "u1,2026-01-05T10:00:00Z,GB,approved,ios,true,"),
    ("up/b4/users.csv", 3, "u2,,GB,approved,ios,,2026-01-31T23:59:59Z"),
    ("up/b4/users.csv", 4, 'u3,2026-01-05T10:00:00Z,GB,approved,ios,"False",'),
]


def test_made_up_lines(spark):
    df = spark.createDataFrame(MADE_UP, UPLOAD_LINES)
    for kind in upload_csv.KINDS:
        assert spark_result(upload_csv.parse_upload(df, kind)) == expected(MADE_UP, kind), kind.suffix
    q = {(r.file_name, r.line_no): r.reason for r in upload_csv.quarantine_bad_csv_lines(df).collect()}
    assert q[("up/b1/app_events.csv", 4)] == "field_count"
    assert q[("up/b1/app_events.csv", 7)] == "bad_timestamp"
    assert q[("up/b2/app_events.csv", 2)] == "bad_header"
    assert q[("up/b3/transactions.csv", 3)] == "bad_timestamp"
    assert q[("up/b3/transactions.csv", 5)] == "bad_amount"
    assert q[("up/b4/users.csv", 2)] == "bad_boolean"
    assert ("up/b1/app_events.csv", 5) not in q and ("up/b1/app_events.csv", 6) not in q
    events = {r.line_no: r for r in upload_csv.load_csv(df, upload_csv.APP_EVENTS_CSV).collect()}
    assert events[2].page == "/p2p?a=1,b=2"
    assert events[3].page == 'say "hi"' and events[3].button_id is None
    assert events[9].event_id == " e6 " and events[9].user_id == "U1 "
    stats = {r.file_name: r for r in upload_csv.file_stats(df, upload_csv.parse_upload(df, upload_csv.APP_EVENTS_CSV),
                                                            upload_csv.APP_EVENTS_CSV).collect()}
    s = stats["up/b1/app_events.csv"]
    assert (s.data_lines, s.rows_loaded + s.rows_rejected) == (6, 6)
