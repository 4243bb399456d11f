"""Plain-SQL statements of what queries return, to check the DataFrame operators with.

They are written for DuckDB over the tables registered as views under their own names, and state
each rule directly (window functions, joins, filters) rather than reusing the operators' plans.
The Silver tables themselves are checked row by row in plain Python instead.
"""

LATEST_USER_RECORDS = """
SELECT user_id, signup_ts, country, kyc_status, device_os, is_deleted, deleted_ts
FROM (
  SELECT u.*, ROW_NUMBER() OVER (
    PARTITION BY user_id
    ORDER BY signup_ts DESC NULLS LAST, country DESC NULLS LAST, kyc_status DESC NULLS LAST,
             device_os DESC NULLS LAST, is_deleted DESC NULLS LAST, deleted_ts DESC NULLS LAST) AS rn
  FROM bronze_users u WHERE user_id IS NOT NULL
) WHERE rn = 1
"""

MONTHLY_ACTIVE_USERS = """
SELECT CAST(date_trunc('month', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       COUNT(DISTINCT user_id) AS mau
FROM silver_app_events GROUP BY 1
"""

DAILY_PAYMENTS_SUMMARY = """
WITH pay AS (
  SELECT CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS succeeded_count,
         SUM(amount) AS succeeded_volume, COUNT(DISTINCT sender_user_id) AS distinct_senders
  FROM silver_transactions WHERE status = 'succeeded' GROUP BY 1
),
act AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT user_id) AS dau
  FROM silver_app_events GROUP BY 1
)
SELECT COALESCE(pay.day, act.day) AS day,
       COALESCE(succeeded_count, 0) AS succeeded_count,
       CAST(COALESCE(succeeded_volume, 0) AS DECIMAL(38,9)) AS succeeded_volume,
       COALESCE(distinct_senders, 0) AS distinct_senders,
       COALESCE(dau, 0) AS dau
FROM pay FULL OUTER JOIN act ON pay.day = act.day
"""


def _null_rows(table: str, source: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_rows, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {source}"
        for c in cols
    ]
    return "\nUNION ALL ".join(parts)


NULL_PROFILE = (
    "WITH p AS (\n"
    + _null_rows("users", "bronze_users",
                 ["user_id", "signup_ts", "country", "kyc_status", "device_os", "is_deleted", "deleted_ts"])
    + "\nUNION ALL "
    + _null_rows("transactions", "bronze_transactions",
                 ["transaction_id", "created_ts", "sender_user_id", "receiver_user_id", "amount",
                  "currency", "status", "channel"])
    + "\nUNION ALL "
    + _null_rows("app_events", "bronze_app_events",
                 ["event_id", "event_ts", "user_id", "event_type", "session_id", "page", "button_id", "platform"])
    + "\n)\nSELECT table_name, column_name, total_rows, null_rows,\n"
    + "  CASE WHEN total_rows > 0 THEN null_rows / total_rows END AS null_rate FROM p"
)


def _dup(table: str, source: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
  (SELECT COUNT(*) FROM {source}) AS total_rows,
  (SELECT COUNT(*) FROM {source} WHERE {key} IS NULL) AS null_ids,
  (SELECT COUNT(DISTINCT {key}) FROM {source}) AS distinct_ids,
  (SELECT COUNT(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)) AS repeated_ids,
  (SELECT COUNT({key}) - COUNT(DISTINCT {key}) FROM {source}) AS surplus_rows,
  (SELECT COUNT(*) FROM {source}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {source})) AS exact_copy_rows
"""


DUPLICATE_ID_REPORT = (
    _dup("users", "bronze_users", "user_id") + "UNION ALL"
    + _dup("transactions", "bronze_transactions", "transaction_id") + "UNION ALL"
    + _dup("app_events", "bronze_app_events", "event_id")
)

USER_REJECTS = """
SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user_id' ELSE 'missing_signup_ts' END AS reason
FROM bronze_users WHERE user_id IS NULL OR signup_ts IS NULL
"""

# A Bronze event yields a Silver row when some Silver user row admits its time.
_EVENT_LIVED = """EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id
    AND e.event_ts >= u.signup_ts
    AND NOT (u.is_deleted AND u.deleted_ts IS NOT NULL AND e.event_ts > u.deleted_ts))"""

EVENT_REJECTS = f"""
WITH r AS (
  SELECT e.*, CASE
    WHEN e.event_id IS NULL OR e.event_ts IS NULL OR e.event_type IS NULL OR e.user_id IS NULL THEN 'missing_field'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id) THEN 'unknown_user'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id AND u.signup_ts <= e.event_ts) THEN 'before_signup'
    WHEN NOT {_EVENT_LIVED} THEN 'after_deletion'
  END AS reason
  FROM bronze_app_events e
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_TXN_VERSION_REASON = """CASE
    WHEN created_ts IS NULL OR sender_user_id IS NULL OR receiver_user_id IS NULL OR amount IS NULL
         OR currency IS NULL OR status IS NULL THEN 'missing_field'
    WHEN amount <= 0 OR amount > 100000 THEN 'invalid_amount'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.sender_user_id)
      OR NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.receiver_user_id) THEN 'unknown_party'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.sender_user_id AND u.signup_ts <= t.created_ts)
      OR NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.receiver_user_id AND u.signup_ts <= t.created_ts)
      THEN 'before_signup'
  END"""

_NUMBERED_TXNS = """
numbered AS (
  SELECT t.*, ROW_NUMBER() OVER (
      PARTITION BY transaction_id
      ORDER BY created_ts DESC NULLS LAST, sender_user_id DESC NULLS LAST,
               receiver_user_id DESC NULLS LAST, amount DESC NULLS LAST,
               currency DESC NULLS LAST, status DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM bronze_transactions t
)
"""

TRANSACTION_REJECTS = "WITH" + _NUMBERED_TXNS + f"""
, r AS (
  SELECT transaction_id, created_ts, sender_user_id, receiver_user_id, amount, currency, status, channel,
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
         WHEN rn > 1 THEN 'superseded'
         ELSE {_TXN_VERSION_REASON} END AS reason
  FROM numbered t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS = "WITH" + _NUMBERED_TXNS + f"""
, tr AS (
  SELECT CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
              WHEN rn > 1 THEN 'superseded'
              ELSE {_TXN_VERSION_REASON} END AS reason
  FROM numbered t
),
er AS (
  SELECT CASE
    WHEN e.event_id IS NULL OR e.event_ts IS NULL OR e.event_type IS NULL OR e.user_id IS NULL THEN 'missing_field'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id) THEN 'unknown_user'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id AND u.signup_ts <= e.event_ts) THEN 'before_signup'
    WHEN NOT {_EVENT_LIVED} THEN 'after_deletion'
  END AS reason
  FROM bronze_app_events e
),
ur AS (
  SELECT CASE WHEN user_id IS NULL THEN 'missing_user_id' WHEN signup_ts IS NULL THEN 'missing_signup_ts' END AS reason
  FROM bronze_users
)
SELECT 'users' AS table_name, reason, COUNT(*) AS rejected_rows, (SELECT COUNT(*) FROM bronze_users) AS bronze_rows
FROM ur WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'transactions', reason, COUNT(*), (SELECT COUNT(*) FROM bronze_transactions)
FROM tr WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'app_events', reason, COUNT(*), (SELECT COUNT(*) FROM bronze_app_events)
FROM er WHERE reason IS NOT NULL GROUP BY reason
"""

ANOMALY_RATES_DAILY = f"""
WITH tf AS (
  SELECT CAST(t.created_ts AT TIME ZONE 'UTC' AS DATE) AS day,
    t.transaction_id IS NOT NULL AND (SELECT COUNT(*) FROM bronze_transactions x WHERE x.transaction_id = t.transaction_id) >= 2 AS duplicate_id,
    t.transaction_id IS NULL OR t.created_ts IS NULL OR t.sender_user_id IS NULL OR t.receiver_user_id IS NULL
      OR t.amount IS NULL OR t.currency IS NULL OR t.status IS NULL AS missing_field,
    COALESCE(t.amount <= 0 OR t.amount > 100000, FALSE) AS invalid_amount,
    (t.sender_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.sender_user_id))
      OR (t.receiver_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.receiver_user_id)) AS unknown_party,
    t.created_ts IS NOT NULL AND (
      (EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.sender_user_id)
       AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.sender_user_id AND u.signup_ts <= t.created_ts))
      OR (EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.receiver_user_id)
       AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = t.receiver_user_id AND u.signup_ts <= t.created_ts))
    ) AS before_signup
  FROM bronze_transactions t
),
ef AS (
  SELECT CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
    e.event_id IS NOT NULL AND (SELECT COUNT(*) FROM bronze_app_events x WHERE x.event_id = e.event_id) >= 2 AS duplicate_id,
    e.event_id IS NULL OR e.event_ts IS NULL OR e.event_type IS NULL OR e.user_id IS NULL AS missing_field,
    e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id) AS unknown_user,
    e.event_ts IS NOT NULL AND EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id)
      AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id AND u.signup_ts <= e.event_ts) AS before_signup,
    e.event_ts IS NOT NULL
      AND EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id AND u.signup_ts <= e.event_ts)
      AND NOT {_EVENT_LIVED} AS after_deletion
  FROM bronze_app_events e
),
tl AS (
  SELECT day, rule, bad FROM tf UNPIVOT (bad FOR rule IN (duplicate_id, missing_field, invalid_amount, unknown_party, before_signup))
),
el AS (
  SELECT day, rule, bad FROM ef UNPIVOT (bad FOR rule IN (duplicate_id, missing_field, unknown_user, before_signup, after_deletion))
)
SELECT 'transactions' AS table_name, day, rule, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE bad) AS bad_rows,
       COUNT(*) FILTER (WHERE bad) / COUNT(*) AS bad_rate
FROM tl GROUP BY day, rule
UNION ALL
SELECT 'app_events', day, rule, COUNT(*), COUNT(*) FILTER (WHERE bad), COUNT(*) FILTER (WHERE bad) / COUNT(*)
FROM el GROUP BY day, rule
"""

CLEANISH_TRANSACTIONS = """
SELECT * FROM bronze_transactions WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000
"""

RAW_DAILY_VOLUME = """
SELECT CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(38,9)) AS volume
FROM bronze_transactions
WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000 AND created_ts IS NOT NULL
GROUP BY 1
"""

RAW_DAILY_ACTIVE_USERS = """
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT user_id) AS dau
FROM bronze_app_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1
"""

# Bins by the definition lo <= v < hi, the maximum going to the last bin.
AMOUNT_HISTOGRAM = """
WITH v AS (
  SELECT LEAST(CAST(amount AS DOUBLE), 500.0) AS v FROM bronze_transactions
  WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000
),
s0 AS (SELECT MIN(v) AS a, MAX(v) AS b FROM v),
s AS (
  SELECT CASE WHEN a IS NULL THEN 0.0 WHEN a = b THEN a - 0.5 ELSE a END AS a,
         CASE WHEN b IS NULL THEN 1.0 WHEN a = b THEN b + 0.5 ELSE b END AS b,
         b AS top
  FROM s0
),
bins AS (
  SELECT k AS bin, a + (k - 1) * ((b - a) / 40) AS lo, a + k * ((b - a) / 40) AS hi, top
  FROM s, range(1, 41) r(k)
)
SELECT CAST(bin AS INTEGER) AS bin, lo, hi,
  (SELECT COUNT(*) FROM v WHERE (v.v >= bins.lo AND v.v < bins.hi) OR (bins.bin = 40 AND v.v = bins.top)) AS count
FROM bins
"""

HEADLINE_METRICS = """
SELECT CAST(COALESCE((SELECT SUM(amount) FROM bronze_transactions
                      WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000), 0) AS DECIMAL(38,9)) AS total_volume,
       (SELECT COUNT(DISTINCT user_id) FROM bronze_app_events) AS active_users
"""

KPI_DISTORTION_BY_DAY = """
WITH raw_v AS (
  SELECT CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, SUM(amount) AS raw_volume
  FROM bronze_transactions
  WHERE status = 'succeeded' AND amount > 0 AND amount <= 100000 AND created_ts IS NOT NULL GROUP BY 1
),
raw_u AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT user_id) AS raw_dau
  FROM bronze_app_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1
),
pay AS (
  SELECT CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, SUM(amount) AS clean_volume
  FROM silver_transactions WHERE status = 'succeeded' GROUP BY 1
),
act AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT user_id) AS clean_dau
  FROM silver_app_events GROUP BY 1
),
days AS (SELECT day FROM raw_v UNION SELECT day FROM raw_u UNION SELECT day FROM pay UNION SELECT day FROM act)
SELECT d.day,
  CAST(COALESCE(raw_volume, 0) AS DECIMAL(38,9)) AS raw_volume,
  CAST(COALESCE(clean_volume, 0) AS DECIMAL(38,9)) AS clean_volume,
  CAST(COALESCE(raw_volume, 0) - COALESCE(clean_volume, 0) AS DECIMAL(38,9)) AS volume_gap,
  COALESCE(raw_dau, 0) AS raw_dau, COALESCE(clean_dau, 0) AS clean_dau,
  COALESCE(raw_dau, 0) - COALESCE(clean_dau, 0) AS dau_gap
FROM days d LEFT JOIN raw_v USING (day) LEFT JOIN raw_u USING (day) LEFT JOIN pay USING (day) LEFT JOIN act USING (day)
"""

DAILY_STATUS_MIX = """
WITH per AS (
  SELECT CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, status, COUNT(*) AS transfers,
         CAST(SUM(amount) AS DECIMAL(38,9)) AS volume
  FROM silver_transactions GROUP BY 1, 2
)
SELECT day, status, transfers, volume, transfers / SUM(transfers) OVER (PARTITION BY day) AS share FROM per
"""

DAILY_ACTIVE_USERS_BY_PLATFORM = """
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, platform, COUNT(DISTINCT user_id) AS dau
FROM silver_app_events GROUP BY 1, 2
"""

# Each Bronze event that reaches Silver, once, then sessions split on gaps
# of more than 30 minutes by a plain window over each user's events.
USER_ACTIVITY_SESSIONS = f"""
WITH active AS (
  SELECT e.user_id, e.event_ts FROM bronze_app_events e
  WHERE e.event_id IS NOT NULL AND e.event_ts IS NOT NULL AND e.event_type IS NOT NULL
    AND e.user_id IS NOT NULL AND {_EVENT_LIVED}
),
gaps AS (
  SELECT user_id, event_ts,
    CASE WHEN LAG(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
           OR event_ts - LAG(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM active
),
numbered AS (
  SELECT user_id, event_ts,
    SUM(starts) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_index
  FROM gaps
)
SELECT user_id, CAST(session_index AS BIGINT), MIN(event_ts), MAX(event_ts), COUNT(*),
       (epoch_us(MAX(event_ts)) - epoch_us(MIN(event_ts))) / 1000000.0
FROM numbered GROUP BY user_id, session_index
"""

PARTY_CONCENTRATION = """
WITH ok AS (
  SELECT CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, sender_user_id, receiver_user_id, amount
  FROM silver_transactions WHERE status = 'succeeded'
),
sides AS (
  SELECT day, 'sender' AS side, sender_user_id AS party, amount FROM ok
  UNION ALL
  SELECT day, 'receiver', receiver_user_id, amount FROM ok
),
per_party AS (
  SELECT day, side, party, SUM(amount) AS v, COUNT(*) AS n FROM sides GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day, side ORDER BY v DESC, n DESC, party ASC) AS rk
  FROM per_party
)
SELECT day, side, 10, COUNT(*),
       list(party ORDER BY rk) FILTER (WHERE rk <= 10),
       CAST(SUM(v) FILTER (WHERE rk <= 10) AS DECIMAL(38,9)), CAST(SUM(v) AS DECIMAL(38,9)),
       CAST(SUM(v) FILTER (WHERE rk <= 10) AS DOUBLE) / CAST(SUM(v) AS DOUBLE),
       SUM(n) FILTER (WHERE rk <= 10), SUM(n),
       SUM(n) FILTER (WHERE rk <= 10) / SUM(n)
FROM ranked GROUP BY day, side
"""

# Every Bronze row labelled with its first failing rule (NULL when kept),
# counted per table and day next to the Silver rows of that day.
RECONCILE_BRONZE_SILVER = "WITH" + _NUMBERED_TXNS + f"""
, labelled AS (
  SELECT 'users' AS table_name, CAST(signup_ts AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN user_id IS NULL THEN 'missing_user_id' WHEN signup_ts IS NULL THEN 'missing_signup_ts' END AS reason
  FROM bronze_users
  UNION ALL
  SELECT 'transactions', CAST(created_ts AT TIME ZONE 'UTC' AS DATE),
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
         WHEN rn > 1 THEN 'superseded'
         ELSE {_TXN_VERSION_REASON} END
  FROM numbered t
  UNION ALL
  SELECT 'app_events', CAST(event_ts AT TIME ZONE 'UTC' AS DATE), CASE
    WHEN e.event_id IS NULL OR e.event_ts IS NULL OR e.event_type IS NULL OR e.user_id IS NULL THEN 'missing_field'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id) THEN 'unknown_user'
    WHEN NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id AND u.signup_ts <= e.event_ts) THEN 'before_signup'
    WHEN NOT {_EVENT_LIVED} THEN 'after_deletion'
  END
  FROM bronze_app_events e
),
per_reason AS (
  SELECT table_name, day, reason, COUNT(*) AS n FROM labelled GROUP BY ALL
),
produced AS (
  SELECT 'users' AS table_name, CAST(signup_ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS silver_rows
  FROM silver_users GROUP BY ALL
  UNION ALL
  SELECT 'transactions', CAST(created_ts AT TIME ZONE 'UTC' AS DATE), COUNT(*) FROM silver_transactions GROUP BY ALL
  UNION ALL
  SELECT 'app_events', CAST(event_ts AT TIME ZONE 'UTC' AS DATE), COUNT(*) FROM silver_app_events GROUP BY ALL
),
per_day AS (
  SELECT table_name, day, SUM(n) AS bronze_rows,
    COALESCE(SUM(n) FILTER (WHERE reason IS NULL), 0) AS kept_rows,
    COALESCE(SUM(n) FILTER (WHERE reason IS NOT NULL), 0) AS rejected_rows,
    COALESCE(map_from_entries(list((reason, n)) FILTER (WHERE reason IS NOT NULL)), MAP {{}}) AS by_reason
  FROM per_reason GROUP BY ALL
)
SELECT d.table_name, d.day, d.bronze_rows, d.kept_rows, d.rejected_rows, COALESCE(p.silver_rows, 0),
       d.by_reason, d.bronze_rows = d.kept_rows + d.rejected_rows
FROM per_day d LEFT JOIN produced p ON p.table_name = d.table_name AND p.day IS NOT DISTINCT FROM d.day
"""

USER_RECORD_CONFLICTS = """
WITH long AS (
  SELECT user_id, 'signup_ts' AS column_name, strftime(signup_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS value
  FROM bronze_users WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'country', country FROM bronze_users WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'kyc_status', kyc_status FROM bronze_users WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'device_os', device_os FROM bronze_users WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'is_deleted', CAST(is_deleted AS VARCHAR) FROM bronze_users WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, 'deleted_ts', strftime(deleted_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')
  FROM bronze_users WHERE user_id IS NOT NULL
),
per_value AS (
  SELECT user_id, column_name, value, COUNT(*) AS rows FROM long GROUP BY ALL
)
SELECT user_id, column_name, value, rows,
       SUM(rows) OVER (PARTITION BY user_id, column_name) AS id_rows
FROM per_value
QUALIFY COUNT(*) OVER (PARTITION BY user_id, column_name) >= 2
"""

# Sessions as above; each step is the earliest event of its type at or
# after the step before it, per session, counted per day of session start.
SESSION_FUNNEL = f"""
WITH active AS (
  SELECT e.user_id, e.event_ts, e.event_type FROM bronze_app_events e
  WHERE e.event_id IS NOT NULL AND e.event_ts IS NOT NULL AND e.event_type IS NOT NULL
    AND e.user_id IS NOT NULL AND {_EVENT_LIVED}
),
gaps AS (
  SELECT *, CASE WHEN LAG(event_ts) OVER w IS NULL OR event_ts - LAG(event_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM active WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
),
tagged AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS s FROM gaps
),
sess AS (SELECT user_id, s, MIN(event_ts) AS session_start FROM tagged GROUP BY ALL),
s1 AS (SELECT user_id, s, MIN(event_ts) AS t1 FROM tagged WHERE event_type = 'login' GROUP BY ALL),
s2 AS (
  SELECT t.user_id, t.s, MIN(t.event_ts) AS t2 FROM tagged t JOIN s1 USING (user_id, s)
  WHERE t.event_type = 'p2p_initiate' AND t.event_ts >= s1.t1 GROUP BY ALL
),
s3 AS (
  SELECT t.user_id, t.s, MIN(t.event_ts) AS t3 FROM tagged t JOIN s2 USING (user_id, s)
  WHERE t.event_type = 'p2p_confirm' AND t.event_ts >= s2.t2 GROUP BY ALL
),
per_day AS (
  SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS sessions,
         COUNT(t1) AS a, COUNT(t2) AS b, COUNT(t3) AS c
  FROM sess LEFT JOIN s1 USING (user_id, s) LEFT JOIN s2 USING (user_id, s) LEFT JOIN s3 USING (user_id, s)
  GROUP BY ALL
)
SELECT day, sessions, a, b, c, CASE WHEN a > 0 THEN c / a END FROM per_day
"""

SIGNUP_COHORT_RETENTION = f"""
WITH firsts AS (
  SELECT user_id, CAST(date_trunc('week', CAST(MIN(signup_ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort_week
  FROM silver_users GROUP BY user_id
),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM firsts GROUP BY cohort_week),
active AS (
  SELECT DISTINCT e.user_id, CAST(date_trunc('week', CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week
  FROM bronze_app_events e
  WHERE e.event_id IS NOT NULL AND e.event_ts IS NOT NULL AND e.event_type IS NOT NULL
    AND e.user_id IS NOT NULL AND {_EVENT_LIVED}
)
SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active_users,
       s.cohort_users, COUNT(*) / s.cohort_users AS retention
FROM active a JOIN firsts f USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY f.cohort_week, week_offset, s.cohort_users
"""

TRANSFER_CORRIDORS = "WITH records AS (" + LATEST_USER_RECORDS + """),
once AS (SELECT DISTINCT * FROM silver_transactions WHERE status = 'succeeded')
SELECT CAST(t.created_ts AT TIME ZONE 'UTC' AS DATE) AS day, us.country AS sender_country,
       ur.country AS receiver_country, COUNT(*) AS transfers, CAST(SUM(t.amount) AS DECIMAL(38,9)) AS volume,
       COALESCE(us.country <> ur.country, FALSE) AS cross_border
FROM once t
LEFT JOIN records us ON us.user_id = t.sender_user_id
LEFT JOIN records ur ON ur.user_id = t.receiver_user_id
GROUP BY ALL
"""

#: Statements over the Bronze tables.
BY_QUERY = {
    "latest_user_records": LATEST_USER_RECORDS,
    "null_profile": NULL_PROFILE,
    "duplicate_id_report": DUPLICATE_ID_REPORT,
    "user_rejects": USER_REJECTS,
    "cleanish_transactions": CLEANISH_TRANSACTIONS,
    "raw_daily_volume": RAW_DAILY_VOLUME,
    "raw_daily_active_users": RAW_DAILY_ACTIVE_USERS,
    "amount_histogram": AMOUNT_HISTOGRAM,
    "headline_metrics": HEADLINE_METRICS,
    "user_record_conflicts": USER_RECORD_CONFLICTS,
    "stream_raw_daily_active_users": RAW_DAILY_ACTIVE_USERS,
    "stream_raw_daily_volume": RAW_DAILY_VOLUME,
}

#: Statements that also read the Silver tables under their own names.
FROM_SILVER = {
    "monthly_active_users": MONTHLY_ACTIVE_USERS,
    "daily_payments_summary": DAILY_PAYMENTS_SUMMARY,
    "anomaly_rates_daily": ANOMALY_RATES_DAILY,
    "transaction_rejects": TRANSACTION_REJECTS,
    "event_rejects": EVENT_REJECTS,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "kpi_distortion_by_day": KPI_DISTORTION_BY_DAY,
    "daily_status_mix": DAILY_STATUS_MIX,
    "daily_active_users_by_platform": DAILY_ACTIVE_USERS_BY_PLATFORM,
    "user_activity_sessions": USER_ACTIVITY_SESSIONS,
    "party_concentration": PARTY_CONCENTRATION,
    "reconcile_bronze_silver": RECONCILE_BRONZE_SILVER,
    "session_funnel": SESSION_FUNNEL,
    "signup_cohort_retention": SIGNUP_COHORT_RETENTION,
    "transfer_corridors": TRANSFER_CORRIDORS,
}
