"""Every stage of the corpus pipeline on tables whose further columns have awkward names."""

from __future__ import annotations

import pytest

import corpus_pipeline

AWKWARD = ["_spans", "_key", "_leak", "_doc", "_scored", "key", "doc", "spans", "row", "score", "predicted", "evidence", "grp", "text_hash", "size", "a`b", "c.d"]


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up texts: toxic ones, copies, a benchmark item, addresses, nulls and an empty one."""
    texts = [f"plain words about subject {i} and nothing else at all in here" for i in range(60)]
    texts += [f"awful nasty vile creature number {i} goes away from here now" for i in range(60)]
    texts += [texts[3], texts[3] + " again", None, "", "what is the capital of the old northern kingdom beside the long grey river now", "write to someone@example.org or +44 20 7946 0958"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    for name in AWKWARD:
        docs = docs.withColumn(name, docs.doc_id.cast("string"))
    docs.write.parquet(f"{scratch_dir}/documents")
    spark.createDataFrame([(i, 1, int(60 <= i < 120)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels")
    spark.createDataFrame([(1, texts[124])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark")
    return scratch_dir


def test_stages_keep_other_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents")
    gone = {"toxicity": 60, "near duplicates": 1, "benchmark decontamination": 1, "personal data": 0}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        rows = out.collect()
        assert len(rows) <= docs.count() - gone[name], name
        assert all(r[c] == str(r.doc_id) for r in rows for c in AWKWARD)
        if name == "personal data":
            assert not any("example.org" in (r.text or "") for r in rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() >= docs.count()


def test_empty_corpus(spark, tables, scratch_dir):
    empty = f"{scratch_dir}/empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}").limit(0).write.parquet(f"{empty}/{name}")
    assert corpus_pipeline.run(spark, empty).collect() == []
