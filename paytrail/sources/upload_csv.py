"""Parsing of uploaded CSV files stored one row per line.

An upload batch arrives as ``upload_lines(file_name, line_no, line)``.  Each
file is read line by line with the Bronze column order:

* line 1 must be exactly the header, else every data line is rejected;
* a trailing carriage return is removed and empty lines are skipped;
* fields split on commas, a field may be double-quoted with ``""`` for a
  quote inside; an empty field, quoted or not, is NULL; text is kept as is;
* a line is accepted when it has exactly the expected number of fields and
  every typed field parses: times as ``YYYY-MM-DDTHH:MM:SSZ`` (UTC), amounts
  as plain decimals below 10^29 with at most 9 decimals, flags as
  ``True``/``False``.

Everything is a Column expression (regular expressions and safe casts), so
lines are parsed where they are stored, without a shuffle: only the files'
headers are sent to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import schemas

# One CSV field: a quoted field with "" escapes, or unquoted text without
# commas or quotes. The possessive loops don't recurse, however long the field.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
UTC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,9})?$"


@dataclass(frozen=True)
class UploadKind:
    """One kind of upload file: which files, which header, which table."""

    suffix: str
    table: str
    schema: T.StructType

    @property
    def header(self) -> str:
        return ",".join(self.schema.fieldNames())


USERS_CSV = UploadKind("/users.csv", "bronze_users", schemas.USERS)
TRANSACTIONS_CSV = UploadKind("/transactions.csv", "bronze_transactions", schemas.TRANSACTIONS)
APP_EVENTS_CSV = UploadKind("/app_events.csv", "bronze_app_events", schemas.APP_EVENTS)
KINDS = (USERS_CSV, TRANSACTIONS_CSV, APP_EVENTS_CSV)


def line_pattern(n_fields: int) -> str:
    return "^" + ",".join([f"({FIELD})"] * n_fields) + "$"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(raw: Column) -> Column:
    """Text of a field: quotes removed and doubled quotes undone; '' -> NULL."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(value != "", value)


def _typed(value: Column, dtype: T.DataType) -> tuple[Column, Column | None, str | None]:
    """(typed value, ok flag, reason) of one field; ok is None for free text."""
    if isinstance(dtype, T.TimestampType):
        well_formed = value.rlike(UTC_TIME)
        parsed = F.when(well_formed, F.try_to_timestamp(value, F.lit(UTC_TIME_FORMAT)))
        return parsed, value.isNull() | parsed.isNotNull(), "bad_timestamp"
    if isinstance(dtype, T.DecimalType):
        parsed = F.when(value.rlike(PLAIN_DECIMAL), value.try_cast(dtype))
        return parsed, value.isNull() | parsed.isNotNull(), "bad_amount"
    if isinstance(dtype, T.BooleanType):
        parsed = F.when(value == "True", F.lit(True)).when(value == "False", F.lit(False))
        return parsed, value.isNull() | parsed.isNotNull(), "bad_boolean"
    return value, None, None


def parse_upload(lines: DataFrame, kind: UploadKind) -> DataFrame:
    """Classify every non-empty data line of ``kind``'s files.

    Returns file_name, line_no, line, reason (NULL when accepted) and the
    typed Bronze columns (meaningful only when accepted).  The reason is
    'bad_header', else 'field_count' (wrong count or an open quote), else the
    first bad typed field from the left.
    """
    files = lines.filter(F.col("file_name").endswith(kind.suffix))
    text = files.select("file_name", "line_no", "line", _strip_cr(F.col("line")).alias("_text"))
    headers = text.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), (F.col("_text") == F.lit(kind.header)).alias("_header_ok")
    )
    # One short row a file goes to every task, so that the lines of a large file stay spread out.
    data = text.filter((F.col("line_no") > 1) & (F.col("_text") != "")).join(
        F.broadcast(headers), F.col("file_name") == F.col("_h_file"), "left"
    )

    fields = kind.schema.fields
    pattern = line_pattern(len(fields))
    shaped = F.col("_text").rlike(pattern)
    out = data.withColumn("_shaped", shaped)
    for i, field in enumerate(fields, start=1):
        raw = F.regexp_extract(F.col("_text"), pattern, i)
        out = out.withColumn(f"_raw_{field.name}", F.when(F.col("_shaped"), _unquote(raw)))
    reason = F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("bad_header")).when(
        ~F.col("_shaped"), F.lit("field_count")
    )
    typed_cols = []
    for field in fields:
        parsed, ok, why = _typed(F.col(f"_raw_{field.name}"), field.dataType)
        if ok is not None:
            reason = reason.when(~ok, F.lit(why))
        typed_cols.append(parsed.cast(field.dataType).alias(field.name))
    return out.select("file_name", "line_no", "line", reason.alias("reason"), *typed_cols)


def accepted_rows(parsed: DataFrame, kind: UploadKind) -> DataFrame:
    """Accepted lines: file_name, line_no and the typed Bronze columns."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *kind.schema.fieldNames()
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, the stored line and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_csv(lines: DataFrame, kind: UploadKind) -> DataFrame:
    return accepted_rows(parse_upload(lines, kind), kind)


def quarantine_bad_csv_lines(lines: DataFrame) -> DataFrame:
    """Every rejected data line of every known kind of upload file."""
    parts = [rejected_lines(parse_upload(lines, kind)) for kind in KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def file_stats(lines: DataFrame, parsed: DataFrame, kind: UploadKind) -> DataFrame:
    """Per file of ``kind``: data lines, loaded rows and rejected rows
    (a file with only a header gives zeros)."""
    names = lines.filter(F.col("file_name").endswith(kind.suffix)).select("file_name").distinct()
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    return names.join(counts, "file_name", "left").select(
        "file_name",
        F.lit(kind.table).alias("target_table"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["data_lines", "rows_loaded", "rows_rejected"]],
    )
