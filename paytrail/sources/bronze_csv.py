"""Loading whole CSV files (not line tables) into Bronze.

Files have a header naming the Bronze columns in table order; the header is
checked against the schema, fields are parsed with the Bronze types (times
as ISO-8601 with an offset), and a row that does not parse keeps its text
in ``_corrupt_record`` instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import schemas

CORRUPT = "_corrupt_record"


def read_bronze_csv_files(spark: SparkSession, path: str, short: str) -> DataFrame:
    """Rows of the CSV files under ``path`` for Bronze table ``short``
    ('users', 'transactions' or 'app_events'), with ``_corrupt_record``."""
    _, schema = schemas.BRONZE[short]
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')  # a quote inside a quoted field is doubled
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(with_corrupt)
        .csv(path)
    )


def load_bronze_csv(spark: SparkSession, path: str, short: str, table_path: str) -> DataFrame:
    """Appends the parsable rows of the CSV files under ``path`` to the
    Bronze table stored at ``table_path`` and returns the corrupt rows."""
    rows = read_bronze_csv_files(spark, path, short).cache()
    _, schema = schemas.BRONZE[short]
    good = rows.filter(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    good.write.mode("append").parquet(table_path)
    bad = rows.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return bad
