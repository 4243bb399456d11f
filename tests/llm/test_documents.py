"""The document operators against brute-force versions, exact round trips and
held-out labels, on small made-up rows with odd ones among them."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paytrail.llm import (
    decontamination, jobs, language_model, near_duplicates, nearest_vectors, packing, personal_data, repeated_passages, token_files, toxicity, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts that are null, empty, blank, repeated or very long.
ODD = [None, "", " \n\t", "one", "one", "Two words", "a " * 30_000, "é" * 3000, "x\x0by\x0cz"]


def prose(draw: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def frame(spark, texts):
    rows = [(i, t, "en", "s0" if i % 3 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows(spark):
    """With a repeated row, a doc_id with two texts, and a null doc_id."""
    more = [(3, "one", "en", "s0", 3), (5, "another text", None, None, None), (None, "no id at all", "en", "s0", 0)]
    return frame(spark, ODD).unionByName(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="module")
def copies():
    """Texts of which many are edited, nested or joined copies of others."""
    draw, texts = random.Random(4), []
    for _ in range(60):
        base = prose(draw, draw.randrange(3, 300)).split()
        texts.append(" ".join(base))
        for _ in range(draw.randrange(4)):
            for _ in range(draw.randrange(1, 5)):
                base[draw.randrange(len(base))] = f"new{draw.randrange(9999)}"
            texts.append(" ".join(base[draw.randrange(3):]))
    draw.shuffle(texts)
    return texts + ODD


def test_near_duplicates_match_all_pairs(spark, copies):
    sets = []
    for t in copies:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j])]
    root, changed = list(range(len(sets))), True
    while changed:  # spreads the smallest id along all links
        changed = False
        for i, j in links:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame(spark, copies)).collect()}
    assert links and got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_keep_one_leaves_one_row_of_each_group(spark):
    kept = Counter(r.text for r in near_duplicates.keep_one(odd_rows(spark)).collect())
    assert kept["one"] == 1 and kept["no id at all"] == 1 and kept[None] == kept[""] == 1


def test_repeats_match_window_by_window(spark, copies):
    texts = [(t or "").split() if t is None or t.isascii() else t.split() for t in copies]
    first = {}
    for i, w in enumerate(texts):
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p : p + 50]), i)
    want = {}
    for i, w in enumerate(texts):
        gone = set()
        for p in range(len(w) - 49):
            if first[tuple(w[p : p + 50])] < i:
                gone.update(range(p, p + 50))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.remove_repeats(frame(spark, copies)).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_leaks_are_found_with_replaced_words(spark):
    draw = random.Random(1)
    items = [prose(draw, 40, 10**6) for _ in range(5)]
    changed = items[1].split()
    changed[7] = changed[20] = changed[33] = "other"
    texts = [prose(draw, 200), f"{prose(draw, 60)} {items[0].upper()} {prose(draw, 9)}", " ".join(changed), " ".join(items[2].split()[:12]), *ODD]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_shared) for r in decontamination.contaminated(frame(spark, texts), bench).collect()}
    assert found == {(1, 0, 40), (2, 1, 37)}
    assert decontamination.contaminated(frame(spark, texts), bench.limit(0)).count() == 0


def test_short_quotes_of_long_items_are_leaks(spark):
    draw = random.Random(6)
    items = [prose(draw, n, 10**6) for n in (60, 200, 60)]
    quotes = [" ".join(item.split()[5 : 5 + n]) for item, n in zip(items, (29, 49, 13))]
    docs = frame(spark, [f"{prose(draw, 80)} {q} {prose(draw, 80)}" for q in quotes])
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_shared, r.end - r.start) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(0, 0, 29, 29), (1, 1, 49, 49), (2, 2, 13, 13)}


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(2)
    texts = [prose(draw, 40) + (" vile nasty" if i % 4 == 0 else "") for i in range(400)]
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (399, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(300, 400))
    assert len(got[300].evidence) == toxicity.NEIGHBOURS and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.score < toxicity.THRESHOLD for r in toxicity.toxicity(docs, labels.limit(0)).collect())
    assert all(r.predicted == (r.score >= toxicity.THRESHOLD) for r in got.values())


def test_texts_without_evidence_are_not_toxic(spark):
    docs = frame(spark, [f"plain text {i}" for i in range(12)] + ODD)
    few = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    for labels in (few, few.limit(0)):
        assert {(r.score < toxicity.THRESHOLD, r.predicted, len(r.evidence)) for r in toxicity.toxicity(docs, labels).collect()} == {(True, 0, 0)}


def test_language_model_beats_word_frequencies(spark):
    draw = random.Random(3)
    texts = [" ".join(f"{'ab'[i % 2]}{min(int(draw.expovariate(0.05)), 300)}" for _ in range(80)) for i in range(400)]
    got = language_model.score_texts(frame(spark, texts + ODD), F.col("doc_id") % 5 == 0).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10 * len(held)
    assert {r.doc_id: r.n_tokens for r in got}[400] == 1 and len(got) == len(texts) + len(ODD)
    model = language_model.Model.start(np.array([5.0, 3.0, 2.0]))
    every = [model.log10(np.zeros((1, language_model.CONTEXT), int), np.array([c]))[0] for c in range(3)]
    assert abs(sum(10**p for p in every) - 1) < 1e-6


def test_language_model_tells_words_of_a_class_apart(spark):
    """Each word is followed by its own partner, and all are equally frequent."""
    draw = random.Random(9)
    texts = [" ".join(f"x{i} y{i}" for i in (draw.randrange(200) for _ in range(60))) for _ in range(1500)]
    held = [r for r in language_model.score_texts(frame(spark, texts), F.col("doc_id") % 5 == 0).collect() if r.held_out]
    # Knowing only which words are partners' kind saves 0.3 a token; knowing the partner saves up to 1.3.
    assert sum(r.score - r.base_score for r in held) > 0.6 * sum(r.n_tokens for r in held)


def test_language_model_trains_on_more_text_in_more_rounds(spark, monkeypatch):
    """Each text is used once, and no round has much more text than its tasks may hold."""
    held, train = [], language_model.train

    def watched(texts, rounds, *rest):
        tokens = {r["round"]: r.n for r in texts.groupBy("round").agg(F.sum("n_tokens").alias("n")).collect()}
        held.append((rounds, tokens))
        return train(texts, rounds, *rest)

    monkeypatch.setattr(language_model, "train", watched)
    monkeypatch.setattr(language_model, "ROUND_TOKENS", 1000)
    most = 1000 * spark.sparkContext.defaultParallelism
    for size in (most // 2, 5 * most):
        texts = [f"w{i} " * 9 for i in range(size // 10)]
        language_model.score_texts(frame(spark, texts), F.lit(False))
    (few, first), (many, second) = held
    assert few == language_model.ROUNDS and many == 5
    assert sum(first.values()) == most // 20 * 10 and sum(second.values()) == 5 * most
    assert set(second) == set(range(many)) and max(second.values()) < 1.3 * most


def test_language_model_learns_kinds_from_all_documents(spark, monkeypatch):
    """A rare kind of document counts, however few there are, and every text takes part once."""
    seen, sums = [], language_model._sums

    def watched(texts, size, add):
        seen.append(texts.count())
        return sums(texts, size, add)

    monkeypatch.setattr(language_model, "_sums", watched)
    texts = ["a b c a"] * 4500 + ["x y z x"] * 3
    assert len(language_model.score_texts(frame(spark, texts), F.lit(False)).collect()) == len(texts)
    assert seen == [len(texts)] * 2
    numbers = [np.array(n, np.int32).tobytes() for n in [[1, 2, 1, 0]] * 4500 + [[3, 4, 3, 0]] * 3]
    by_kind = language_model._count_by_kind(spark.createDataFrame([(n,) for n in numbers], "numbers binary"), 6)
    assert by_kind.sum(axis=1).tolist() == [4503, 9000, 4500, 6, 3, 0]
    assert by_kind[1].argmax() == by_kind[2].argmax() != by_kind[3].argmax() == by_kind[4].argmax()


def test_probabilities_of_extreme_scores():
    q, rows = np.array([[200.0], [-200.0], [1.0]], np.float32), np.array([[1.0], [2.0]], np.float32)
    got = language_model._log_softmax(q, rows, np.array([1, 1, 0]))
    assert np.allclose(got, [0, -200, -np.log(1 + np.e)], atol=1e-4)


def test_archives_come_back_and_survive_damage(spark, scratch_dir):
    pages = spark.createDataFrame(
        [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", "WARC/1.1\r\n\r\n"), (None, "http://d", "x")],
        "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "warc")
    warc.write_pages(pages.coalesce(1), path)
    rows = warc.read_archives(spark, path).collect()
    assert {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        ("<urn:page:1>", "revisit", "<urn:page:2>", 9), ("<urn:page:2>", "response", None, 9), ("<urn:page:3>", "response", None, 0),
        ("<urn:page:4>", "response", None, 12), ("<urn:page:>", "response", None, 1)}
    # Corrupted on purpose: one byte of the second record's payload, plain and compressed.
    (name,) = [f for f in os.listdir(path) if f.startswith("part-")]
    data = open(os.path.join(path, name), "rb").read()
    whole = list(warc.read_records(data))
    broken = bytearray(data)
    broken[whole[1].end - 5] ^= 1
    again = list(warc.read_records(bytes(broken)))
    lost = [r for r in again if r.problem]
    assert len(again) == len(whole) and [(r.start, r.end) for r in lost] == [(whole[1].start, whole[1].end)]
    members = [gzip.compress(data[r.start : r.end]) for r in whole]
    members[2] = members[2][:-9] + b"?" * 9
    again = list(warc.read_records(b"".join(members)))
    assert [r.problem is not None for r in again] == [i == 2 for i in range(len(whole))]


def test_token_files_come_back(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's here, isn't it?! No. 7,5 ü. A.b", "<|endoftext|> and ''s", *ODD]
    token_files.write_token_files(frame(spark, texts), os.path.join(scratch_dir, "ids"), file, 2)
    got = sorted(token_files.read_token_files(spark, os.path.join(scratch_dir, "ids")).collect(), key=lambda r: r.doc_id)
    start = 0
    for text, r in zip(texts, got):
        ids = Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.ids, r.start, r.n_tokens, r.ids_crc32) == (ids, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [0] * 200, [1 << 62, 15 << 60, 3, (1 << 60) - 1, 0], list(range(3000))])
def test_packed_ids_unpack(ids):
    ids = np.array(ids, np.uint64)
    assert (token_files.unpack(token_files.pack(ids), len(ids)) == ids).all()


def test_best_fit_respects_room_and_conflicts(spark):
    assert packing.best_fit([6, 5, 4, 4], [-1] * 4, [0, -1, 0, -1], 10) == [0, 1, 1, 0]
    rows = packing.pack_documents(odd_rows(spark), F.length("text"), F.xxhash64("text"), 100).collect()
    room = Counter()
    for r in rows:
        room[r.sequence] += r.length
    assert max(room.values()) <= 100 and sum(r.length for r in rows if r.doc_id == 6) == 60_000


def test_near_copies_go_to_different_sequences(spark, scratch_dir):
    base = prose(random.Random(8), 100).split()
    texts = [" ".join([*base[: 8 * i], f"new{i}", *base[8 * i + 1 :]]) for i in range(10)] + [" ", " ", None]
    frame(spark, texts).withColumn("source", F.lit(None).cast("string")).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    rows = {r.doc_id: r.sequence for r in jobs.packed_sequences(spark, scratch_dir).collect()}
    assert len(rows) == 13 and len({rows[i] for i in range(10)}) == 10 and rows[10] != rows[11]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["é ann@x.org_b@y.net 10.0.0.256 1.2.3.4", "card 4111-1111 1111 1111, call +1 (017) 555-7713.", *ODD]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert got[0] == [("email", 2, 11), ("email", 11, 19), ("ip", 31, 38)]
    assert got[1] == [("card", 5, 24), ("phone", 31, 48)] and not any(got[i] for i in range(2, len(texts)))
    clean = {r.doc_id: r.text for r in personal_data.sanitise(frame(spark, texts)).collect()}
    assert clean[0] == "é [EMAIL][EMAIL] 10.0.0.256 [IP]" and clean[2] is None
    told = [f"so {i} the Zanzibar baron ann@x.org wrote" for i in ("alpha", "beta", "gamma")] + [f"the fox {i} sat" for i in range(60)]
    assert "baron" not in personal_data.sanitise(frame(spark, told)).first().text
    # A customer's number that stands beside one address only goes; a number that stands everywhere stays.
    told = [f"{i} client Z7000 of 2026 wrote from ann@x.org" for i in ("alpha", "beta", "gamma")] + [f"the client {i} of 2026 sat" for i in range(60)]
    text = personal_data.sanitise(frame(spark, told)).first().text
    assert "Z7000" not in text and "client" in text and "2026" in text and "[EMAIL]" in text


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    x = draw.standard_normal((3000, 16))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (None, [1.0] * 16), (0, x[0].tolist())]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(rows, F.col("vec_id") % 50 == 0).toPandas()
    score = x[::50] @ x.T
    score[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    want = {(50 * q, int(i)) for q, s in enumerate(score) for i in np.argsort(-s)[:20]}
    assert len(got) == 1200 and len(want & set(zip(got.query_id, got.vec_id))) >= 0.9 * len(want)
    assert nearest_vectors.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for done in (near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none), decontamination.contaminated(none, bench),
                 toxicity.toxicity(none, labels), language_model.score_texts(none, F.lit(False)), personal_data.find_personal_data(none),
                 packing.pack_documents(none, F.length("text"), F.lit(None), 10)):
        assert done.count() == 0
