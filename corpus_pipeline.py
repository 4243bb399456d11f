"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes a stage's result to the shared folder and gives it to the next one, so a
lost executor costs part of one stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from paytrail.llm.jobs import SEQUENCE_BYTES
from paytrail.llm.store import stored, whole_rows
from paytrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that resemble those labelled toxic."""
    return toxicity.score_rows(docs, read_table(spark, tables_dir, "labels")).filter("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest doc_id."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that hold benchmark items."""
    leaks = decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = stored(leaks.select(F.xxhash64("doc_id", "text_hash").alias("key")).distinct(), "leaks")
    return whole_rows(docs, key=F.xxhash64("doc_id", F.xxhash64("text"))).join(leaks, "key", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With personal data and the words that disclose it masked; n_chars follows the new text."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, stands in the training sequences."""
    return packing.pack_documents(docs, F.octet_length("text") + 1, F.xxhash64(F.lower("text")), SEQUENCE_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to the plan of the training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
