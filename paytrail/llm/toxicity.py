"""Toxicity scores from the most similar labelled examples.

Examples are labelled documents, at most ``MAX_EXAMPLES`` of them, picked by a
hash of their id. The words that toxic examples have more often than chance allows
span the vector space; texts are TF-IDF vectors in it. A text is
compared by exact cosine with the examples through an inverted index: postings
are cut into blocks of examples, each block keeps every word's greatest weight, and a
block is read only when these allow a similarity above the neighbours found so far.
The neighbours vote with their similarity, drawn towards the overall share of
toxic examples, so a score reads as a probability; they are returned as evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.llm.store import prepare, stored, whole_rows
from paytrail.llm.text import by_chunk, words

MAX_EXAMPLES = 20_000
NEIGHBOURS = 10
#: Standard deviations by which a word must be more frequent in toxic examples than chance.
LEAST_DEVIATION = 5.0
PRIOR_WEIGHT = 0.5
BLOCK = 256
THRESHOLD = 0.3


def _term_counts(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    """Each text's distinct words and how often it has them."""
    found = words(texts, plain=True)
    one = [np.unique(found.hash[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:])]
    columns = [rows.column(i) for i in range(rows.num_columns - 1)]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array([t.view(np.int64) for t, _ in one], pa.list_(pa.int64())), pa.array([n for _, n in one], pa.list_(pa.int64()))],
        [*rows.schema.names[:-1], "terms", "counts"])


class Index:
    """Examples as unit TF-IDF vectors, by word and block."""

    def __init__(self, terms: np.ndarray, ids: list, toxic: np.ndarray, example: np.ndarray, term: np.ndarray, count: np.ndarray):
        self.terms, n = np.sort(terms), len(toxic)
        self.prior = float((toxic.sum() + 1) / (n + 2))
        at = np.searchsorted(self.terms, term)
        self.idf = np.log((n + 1) / (np.bincount(at, minlength=len(terms)) + 1)) + 1
        weight = (1 + np.log(count)) * self.idf[at]
        norm = np.sqrt(np.bincount(example, weight**2, n))
        plain = norm == 0
        #: For texts without any of the words: the share of toxic ones among such examples,
        #: scaled to stay below the threshold, as nothing in the text speaks for it.
        self.plain = THRESHOLD * float((toxic[plain].sum() + self.prior) / (plain.sum() + 1))
        # Examples with the same leading word come together, so that blocks differ in their greatest weights.
        lead = np.full(n, len(terms))
        strongest = np.lexsort((weight, example))
        lead[example[strongest]] = at[strongest]
        order = np.argsort(lead, kind="stable")
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.ids, self.toxic = [ids[i] for i in order], toxic[order].astype(float)
        self.blocks = -(-n // BLOCK) or 1
        key = at * self.blocks * BLOCK + place[example]
        by_term = np.argsort(key, kind="stable")
        self.example, self.weight = place[example][by_term], (weight / np.maximum(norm[example], 1e-12))[by_term]
        self.first = np.searchsorted(key[by_term], np.arange(len(terms) * self.blocks + 1) * BLOCK)
        self.greatest = np.zeros(len(terms) * self.blocks)
        np.maximum.at(self.greatest, key[by_term] // BLOCK, self.weight)
        self.greatest = self.greatest.reshape(len(terms), self.blocks)

    def nearest(self, at: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples to a text with the words ``at``, and their cosines."""
        q = (1 + np.log(count)) * self.idf[at]
        q /= np.sqrt((q**2).sum())
        bound = q @ self.greatest[at]
        best, cosine = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= (cosine[-1] + 1e-12 if len(cosine) == NEIGHBOURS else 0):
                break
            score = np.zeros(BLOCK)
            for t, w in zip(at, q):
                i, j = self.first[t * self.blocks + b], self.first[t * self.blocks + b + 1]
                score[self.example[i:j] - b * BLOCK] += w * self.weight[i:j]
            hit = np.flatnonzero(score)
            best, cosine = np.append(best, hit + b * BLOCK), np.append(cosine, score[hit])
            keep = np.lexsort((best, -cosine))[:NEIGHBOURS]
            best, cosine = best[keep], cosine[keep]
        return best, np.minimum(cosine, 1.0)

    def score(self, at: np.ndarray, count: np.ndarray) -> tuple[float, list]:
        if not len(at):
            return self.plain, []
        best, cosine = self.nearest(at, count)
        share = (cosine @ self.toxic[best] + PRIOR_WEIGHT * self.prior) / (cosine.sum() + PRIOR_WEIGHT)
        return float(share), [{"doc_id": self.ids[i], "cosine": float(c), "toxic": int(self.toxic[i])} for i, c in zip(best, cosine)]


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Index:
    """Learns from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Null labels are left out; a doc_id labelled both ways counts as toxic, and
    equal texts count once.
    """
    prepare(docs.sparkSession)
    sample = (
        labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    # The sample has at most max_examples short rows, so each task can hold it.
    rows = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        by_chunk("text", _term_counts), "doc_id long, toxic int, terms array<long>, counts array<long>")
    examples = stored(rows.withColumn("same", F.xxhash64("terms", "counts")), "examples")
    # Equal texts count once, with the label of the smallest doc_id.
    distinct = stored(examples.groupBy("same").agg(F.min(F.struct("doc_id", "toxic", "terms", "counts")).alias("o")).select("same", "o.*")
                      .orderBy("same").limit(max_examples), "distinct-examples")
    one = distinct.select("same", "doc_id", "toxic").orderBy("same").toPandas()
    n, toxic = len(one), int(one.toxic.sum())
    share = toxic / max(n, 1)
    deviation = (F.col("pos") - F.col("df") * share) / F.sqrt(F.col("df") * (share * (1 - share)) + F.lit(1e-9))
    gap = F.col("pos") / max(toxic, 1) - (F.col("df") - F.col("pos")) / max(n - toxic, 1)
    picked = (
        distinct.select("toxic", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"), F.sum("toxic").alias("pos"))
        .filter((deviation >= LEAST_DEVIATION) & (gap > 0)).select("term")
    )
    # Words of at most max_examples texts, each in several of them.
    picked = stored(picked, "telling-words")
    terms = picked.toPandas().term.to_numpy(np.int64)
    telling = (
        distinct.select("same", F.explode(F.arrays_zip("terms", "counts")).alias("x"))
        .select("same", F.col("x.terms").alias("term"), F.col("x.counts").alias("count")).join(picked, "term")
    ).toPandas()
    place = {s: i for i, s in enumerate(one.same)}
    return Index(terms.view(np.uint64), one.doc_id.tolist(), one.toxic.to_numpy(), telling.same.map(place).to_numpy(np.int64),
                 telling.term.to_numpy(np.int64).view(np.uint64), telling["count"].to_numpy(float))


def score_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole in the column ``row``, then score, predicted and evidence as in ``toxicity``."""
    index = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def make(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        model, found = index.value, words(texts, plain=True)
        at = np.minimum(np.searchsorted(model.terms, found.hash), max(len(model.terms) - 1, 0))
        hit = np.flatnonzero(model.terms[at] == found.hash) if len(model.terms) else at[:0]
        cut = np.searchsorted(hit, found.first)
        out, known = [], {}
        for a, b in zip(cut[:-1], cut[1:]):
            own = at[hit[a:b]]
            key = np.sort(own).tobytes()
            if key not in known:
                known[key] = model.score(*np.unique(own, return_counts=True))
            out.append(known[key])
        score = np.array([s for s, _ in out])
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)),
             pa.array([e for _, e in out], pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))],
            ["row", "score", "predicted", "evidence"])

    # The text comes a second time for the scorer.
    passed = whole_rows(docs, scored=F.col("text"))
    scores = T.StructType.fromDDL("score double, predicted int, evidence array<struct<doc_id:long,cosine:double,toxic:int>>")
    return passed.mapInArrow(by_chunk("scored", make), T.StructType([passed.schema["row"], *scores.fields]))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``docs``, then score (0 to 1), predicted (1 from a score of 0.3) and
    evidence (the nearest examples: doc_id, cosine, toxic).

    A text without any of the telling words, also an empty or null one, scores below
    0.3, and so does every text where there are no labels.
    """
    return score_rows(docs, labels).select("row.*", "score", "predicted", "evidence")
