"""Uploaded transfers and events checked before they reach Bronze.

A row whose users are unknown is held back until a later batch brings them. The store keeps, by table:

* ``validated_*``: admitted rows, one partition per file, and released rows, one per file and releasing batch;
* ``set_aside_*``: rows with a missing field or an invalid amount, one partition per file;
* ``held_*`` and ``known_users``: what later runs need, replaced as a whole with each run.

So a run needs only the new files, and one that is repeated writes the same partitions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import clean
from paytrail.operators.users_index import same_id
from paytrail.plans.daily import batch_of
from paytrail.plans.ingest import load_id
from paytrail.plans.store import VersionedStore, write_loads
from paytrail.sources import upload_csv

#: The batch of users that were known before any upload; it sorts before all others.
BEFORE = ""
#: Kind of upload, fields that must be present, fields that name users, and amount.
CHECKED = [
    (upload_csv.TRANSACTIONS_CSV, ["transaction_id", *clean.TXN_REQUIRED], clean.PARTIES, "amount"),
    (upload_csv.APP_EVENTS_CSV, clean.EVENT_REQUIRED, ["user_id"], None),
]


def judge(rows: DataFrame, known: DataFrame, required: list[str], users: list[str], amount: str | None,
          cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``verdict`` and ``released_in`` to uploaded rows (with file_name).

    ``known`` has one row per user: user_id and since, the first batch by which the user is known.
    """
    ready: Column = F.lit(BEFORE)
    for i, key in enumerate(users):
        side = known.select(F.col("user_id").alias(f"_id{i}"), F.col("since").alias(f"_since{i}"))
        rows = rows.join(side, same_id(key, f"_id{i}"), "left")
        since = F.col(f"_since{i}")
        ready = F.when(ready.isNotNull() & since.isNotNull(), F.greatest(ready, since))
    verdict = F.when(~clean.all_present(required), "missing_field")
    if amount:
        verdict = verdict.when(clean.invalid_amount(F.col(amount), cfg), "invalid_amount")
    verdict = verdict.when(ready <= batch_of("file_name"), "admitted").when(ready.isNotNull(), "released").otherwise("held")
    rows = rows.withColumn("verdict", verdict).withColumn("released_in", F.when(F.col("verdict") == "released", ready))
    return rows.drop(*(f"{c}{i}" for i in range(len(users)) for c in ("_id", "_since")))


def validate_daily_uploads(spark: SparkSession, users: DataFrame, lines: DataFrame, root: str,
                           cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sorts the transfers and events of upload ``lines`` into the store under ``root``.

    One row per line that can be read: file_name, line_no, verdict ('missing_field', 'invalid_amount', 'admitted',
    'released' or 'held') and released_in, the batch that brought the missing users. Rows that
    earlier runs held back are released too, but are listed only if their file is in ``lines``.
    """
    store = VersionedStore(spark, root)
    last, run = store.current_run(), store.new_run()
    known = users.filter("user_id IS NOT NULL").select("user_id", F.lit(BEFORE).alias("since"))
    uploaded = upload_csv.load_csv(lines, upload_csv.USERS_CSV).filter("user_id IS NOT NULL").select("user_id", batch_of("file_name").alias("since"))
    if last:
        uploaded = uploaded.unionByName(store.read("known_users", last))
    uploaded = store.write("known_users", run, uploaded.groupBy("user_id").agg(F.min("since").alias("since")))
    known = known.unionByName(uploaded).groupBy("user_id").agg(F.min("since").alias("since"))

    files = F.broadcast(lines.select("file_name").distinct())
    listed = []
    for kind, required, parties, amount in CHECKED:
        name = kind.table.removeprefix("bronze_")
        rows = upload_csv.load_csv(lines, kind)
        if last:
            rows = rows.unionByName(store.read(f"held_{name}", last).join(files, "file_name", "left_anti"))
        judged = store.write(f"judged_{name}", run, judge(rows, known, required, parties, amount, cfg))
        columns = ["file_name", "line_no", *kind.schema.fieldNames()]
        by_file = load_id(F.col("file_name"))
        good = judged.filter(F.col("verdict").isin("admitted", "released")).select(
            *columns, F.concat_ws("-", by_file, load_id(F.col("released_in"))).alias("load"))
        write_loads(good, f"{root}/validated_{name}")
        write_loads(judged.filter(F.col("verdict").isin("missing_field", "invalid_amount")).select(*columns, "verdict", by_file.alias("load")),
                    f"{root}/set_aside_{name}")
        store.write(f"held_{name}", run, judged.filter("verdict = 'held'").select(*columns))
        listed.append(judged.join(files, "file_name", "left_semi").select("file_name", "line_no", "verdict", "released_in"))
    store.commit(run, {"known_users": uploaded.count(), **{f"judged_{k.table.removeprefix('bronze_')}": df.count() for (k, *_), df in zip(CHECKED, listed)}})
    return listed[0].unionByName(listed[1])
