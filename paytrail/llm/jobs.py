"""One job per document operator: functions of (spark, tables_dir).

Each applies its operator to a whole stored table and returns the figures by
which results can be compared between runs; the operators themselves return
texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import (
    decontamination, language_model, licenses, near_duplicates, nearest_vectors, packing, personal_data, phrases, repeated_passages, token_files,
    toxicity, warc, whitening,
)
from paytrail.llm.store import new_folder, stored
from paytrail.sources.tables import read_table

#: Bytes of a training sequence for byte-level models.
SEQUENCE_BYTES = 16_384
#: The id that ends each document in token files.
END_ID = 2


def in_fold(folds: int, fold: int) -> Column:
    """Documents whose id falls into one of ``folds`` parts; a null id falls into none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and which document of each to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the shared words' number and place."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_hash")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a seventh of them is held out of training."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), in_fold(7, 2))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, reads these back and lists their records."""
    path = new_folder(spark, "archives")
    warc.write_pages(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"(\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to files, reads these back and lists each document's place and checksum.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = new_folder(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 16 KB, an end byte after each, near copies apart."""
    docs = read_table(spark, tables_dir, "documents")
    groups = near_duplicates.find_groups(docs).filter("grp is not null").select(F.xxhash64("doc_id", "text_hash").alias("key"), "grp")
    # Texts without words are in no group; equal ones are still kept apart.
    rows = docs.select(
        "doc_id", "source", (F.octet_length("text") + 1).alias("size"), F.xxhash64(F.lower("text")).alias("same"),
        F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    grouped = stored(rows.join(groups.dropDuplicates(["key"]), "key", "left").drop("key"), "to-pack")
    return packing.pack_documents(grouped, F.col("size"), F.coalesce("grp", "same"), SEQUENCE_BYTES)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing words in all documents: counts, and spans as text."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in personal_data.PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "terms"))).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of a quarter of them are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~in_fold(4, 2))
    scored = toxicity.toxicity(docs, labels)
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted", "evidence")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that documents of smaller id hold."""
    return repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors along the 16 strongest components, each with variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence and copyright statements in all documents: how many there are, where and which."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"), listed(F.concat("phrases.label", "found.label")).alias("labels"), "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
