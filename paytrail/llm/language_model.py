"""Log-probabilities of texts under a log-bilinear language model.

The model predicts each word from the five before it in two steps: the word's
class from the context, and the word among those of its class, from the context too,

    P(word | context) = softmax(q . R(context) + b)[class] * softmax(u . R(context) + c)[word in class]

where R(context) adds up the vectors of the context's words, each weighted by its place.
Every word of the vocabulary has a vector as context and one as target. The most frequent
words are classes of their own. Others share classes by frequency and by the kind of
document they mostly occur in; the classes are cut so that both steps together
are short, and number less than the square root of the vocabulary, about. All rarer words, and one place for words never seen, form the last
class. Every probability is normalised: a context's classes and a class's words each sum to 1.

Counts, kinds and vectors are all learned from every training document. The kinds are told apart
by the directions along which documents differ most in their use of frequent words; these
come from sums over all documents. The vectors are trained in numpy by noise-contrastive
estimation in rounds: every core trains on its share of a round's texts, and then what it changed
in each vector is averaged over the tasks that met its word. A task's share is bounded, so a larger corpus
takes more rounds, not longer tasks. Scoring takes whole batches of contexts through one matrix product a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored
from paytrail.llm.text import by_chunk, chunks, words

#: The token that ends each text.
END = np.uint64(0x9B1D5C3E7F20A846)
VOCABULARY = 200_000
CONTEXT = 5
DIMS = 24
SINGLES = 64
#: Directions that tell kinds of documents apart, each with two sides, and the frequent words whose use they weigh.
DIRECTIONS = 3
KINDS = 1 << DIRECTIONS
KIND_WORDS = 256
#: Rounds of training at least, and the tokens that a task trains on in a round at most, about.
ROUNDS = 3
ROUND_TOKENS = 2_500_000
#: Tokens that a task trains on at least, about: averages of models that saw less are poor.
TASK_TOKENS = 100_000
BATCH = 4096
#: Consecutive tokens that a batch takes from one place.
RUN = 64
#: Tokens whose contexts a task holds at a time, about.
HELD_TOKENS = 1 << 18
NOISE = 32
#: Other words of its class that each word is told from in training.
CLASS_NOISE = 4
RATE = 0.1
#: Vectors that are averaged as one row.
BLOCK = 4096
#: Scores held at a time, about: few enough for a core's cache.
HELD_SCORES = 1 << 17


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the training texts, summed over some millions of words."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    for texts in (c.slice(i, j - i) for c in (b.column(0) for b in batches) for i, j in chunks(c)):
        held += [words(texts).hash, np.full(len(texts), END)]
        size += len(held[-2]) + len(texts)
        if size > 1_000_000:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


def _sums(texts: DataFrame, size: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """Whole numbers that ``add`` sums up over all texts (numbers). It gets the sums so far, and the
    numbers of some texts with the text that each belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in (c.slice(i, j - i) for c in (b.column(0) for b in batches) for i, j in chunks(c, 1 << 16)):
            texts = part.to_pylist()
            add(total, np.frombuffer(b"".join(texts), np.int32), np.repeat(np.arange(len(texts)), [len(t) // 4 for t in texts]))
        for i in range(0, size, 16 * BLOCK):
            if total[i : i + 16 * BLOCK].any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([total[i : i + 16 * BLOCK].tobytes()], pa.binary())], ["at", "sums"])

    def together(found: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in found.column("sums"))
        return pa.table({"at": found.column("at")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    out, schema = np.zeros(size, np.int64), "at long, sums binary"
    parts = texts.select("numbers").coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, schema)
    for r in parts.groupBy("at").applyInArrow(together, schema).collect():
        part = np.frombuffer(r["sums"], np.int64)
        out[r["at"] : r["at"] + len(part)] = part
    return out


def _shares(number: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How much each text uses each frequent word, in thousandths of a unit vector, and a last column of ones."""
    n, hit = int(text[-1]) + 1, (number > 0) & (number <= KIND_WORDS)
    x = np.sqrt(np.bincount(text[hit] * KIND_WORDS + number[hit] - 1, minlength=n * KIND_WORDS).reshape(n, KIND_WORDS))
    x = np.rint(1000 * x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9))
    return np.column_stack([x, np.ones(n)])


def _count_by_kind(texts: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` numbers occurs in each kind of document."""

    def multiply(total: np.ndarray, number: np.ndarray, text: np.ndarray) -> None:
        x = _shares(number, text)
        total += (x.T @ x).astype(np.int64).ravel()

    products = _sums(texts, (KIND_WORDS + 1) ** 2, multiply).reshape(KIND_WORDS + 1, -1) / 1.0
    mean = products[-1, :-1] / max(products[-1, -1], 1)
    _, vectors = np.linalg.eigh(products[:-1, :-1] / max(products[-1, -1], 1) - np.outer(mean, mean))
    sides = np.vstack([vectors[:, -DIRECTIONS:], -mean @ vectors[:, -DIRECTIONS:]])

    def count(total: np.ndarray, number: np.ndarray, text: np.ndarray) -> None:
        kind = (_shares(number, text) @ sides > 0) @ (1 << np.arange(DIRECTIONS))
        np.add.at(total, number.astype(np.int64) * KINDS + kind[text], 1)

    return _sums(texts, size * KINDS, count).reshape(size, KINDS)


class Vocabulary:
    """Numbers the frequent words from 1 by falling frequency. Number 0 is the end of texts, and the last one stands for all rare words."""

    def __init__(self, word: np.ndarray, n: np.ndarray, types: int, tokens: int):
        order = np.lexsort((word, -n, word != END))
        word, n = word[order], n[order]
        #: The rare words' counts, each plus one, and one place for unseen words.
        self.rare_total = float(tokens - n.sum() + types - len(n) + 1)
        # Number 0 is the end's even if no text was seen.
        lead = int(END not in word)
        self.rare = len(word) + lead
        self.frequency = np.concatenate([np.zeros(lead), n, [tokens - n.sum()]]) + 1.0
        by_hash = np.argsort(word)
        self.word, self.number = word[by_hash], (by_hash + lead).astype(np.int32)
        self.count = np.log10(n + 1.0)[by_hash]

    def classes(self, by_kind: np.ndarray) -> np.ndarray:
        """The class of each number, from how often it occurs in each kind of document."""
        group = np.arange(self.rare + 1)
        shared = group[1 + SINGLES : self.rare]
        kind = np.argmax(by_kind[shared], axis=1)
        # A word costs its class's size as often as it occurs: least in all if classes have equal sums of these roots.
        order = np.argsort(kind, kind="stable")
        mass = np.cumsum(np.sqrt(self.frequency[shared] / self.frequency.sum())[order])
        # With as many classes as the roots' sum, both steps are equally long.
        bands = int(mass[-1:].sum()) + 1
        group[shared[order]] = 1 + SINGLES + kind[order] * bands + mass.astype(np.int64)
        group[self.rare] = 1 + SINGLES + KINDS * bands
        return np.unique(group, return_inverse=True)[1]

    def read(self, rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        """Each text as a string of its words' numbers, with what they add to the base score."""
        found = words(texts)
        h = np.insert(found.hash, found.first[1:], END)
        first = found.first + np.arange(len(found.first))
        at = np.minimum(np.searchsorted(self.word, h), max(len(self.word) - 1, 0))
        known = self.word[at] == h if len(self.word) else np.zeros(len(h), bool)
        number = np.full(len(h), self.rare, np.int32)
        number[known] = self.number[at[known]]
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        counts = np.bincount(text[known], self.count[at[known]], len(texts)) if len(self.word) else np.zeros(len(texts))
        rare = np.flatnonzero(~known)
        return pa.RecordBatch.from_arrays(
            [*(rows.column(i) for i in range(rows.num_columns - 1)), pa.array(np.diff(first)), pa.array(counts),
             pa.array([number[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(h[rare].view(np.int64)))],
            [*rows.schema.names[:-1], "n_tokens", "counts", "numbers", "rare"])


class Model(NamedTuple):
    """``rows`` holds, one below the other, the words' vectors as context, as target
    within their class, the classes' vectors and the weights of the places; the last column is the bias."""

    rows: np.ndarray
    group: np.ndarray  # the class of each word, ascending

    @classmethod
    def start(cls, frequency: np.ndarray, group: np.ndarray | None = None) -> Model:
        """From the words' frequencies and classes; without classes each word is its own."""
        group = np.arange(len(frequency)) if group is None else group
        n, total = len(group), np.bincount(group, frequency)
        rows = np.random.default_rng(3).standard_normal((2 * n + len(total) + CONTEXT, DIMS + 1)).astype(np.float32) * np.float32(0.1)
        rows[n : 2 * n, :DIMS] = 0
        rows[n : 2 * n, DIMS] = np.log(frequency / total[group])
        rows[2 * n : -CONTEXT, DIMS] = np.log(total / total.sum())
        rows[-CONTEXT:] = 1
        return cls(rows, group)

    def log10(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Normalised log-probabilities of targets after their contexts."""
        n, group = len(self.group), self.group[target]
        q = self.predicted(before)
        classes = self.rows[2 * n : -CONTEXT]
        step = max(1, HELD_SCORES // len(classes))
        out = np.concatenate([_log_softmax(q[i : i + step], classes, group[i : i + step]) for i in range(0, len(target), step)])
        order = np.argsort(group, kind="stable")
        some, cut = np.unique(group[order], return_index=True)
        first, last = np.searchsorted(self.group, some), np.searchsorted(self.group, some, "right")
        for a, b, i, j in zip(first, last, cut, np.append(cut[1:], len(order))):
            step = max(1, HELD_SCORES // (b - a))
            for k in range(i, j, step) if b - a > 1 else ():
                at = order[k : min(k + step, j)]
                out[at] += _log_softmax(q.take(at, axis=0), self.rows[n + a : n + b], target[at] - a)
        return out / np.log(10)

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """The contexts' vectors, with a last column of ones for the bias."""
        out = np.zeros((len(before), DIMS + 1), np.float32)
        for i in range(0, len(before), BATCH):
            for k, place in enumerate(self.rows[-CONTEXT:]):
                out[i : i + BATCH] += self.rows.take(before[i : i + BATCH, k], axis=0) * place
        out[:, DIMS] = 1
        return out


def _log_softmax(q: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    score = q @ rows.T
    own = score[np.arange(len(at)), at]
    with np.errstate(over="ignore"):
        total = np.exp(score, out=score) @ np.ones(len(rows), np.float32)
    near = (total > 1e-30) & (total < 1e30)
    out, far = own - np.log(np.where(near, total, 1)), np.flatnonzero(~near)
    if len(far):  # scores too large or small for exp
        score = q[far] @ rows.T
        top = score.max(axis=1, keepdims=True)
        out[far] = own[far] - top[:, 0] - np.log(np.exp(score - top).sum(axis=1))
    return out


def joined(numbers: list[bytes], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the words of all texts by their place in the model, where the texts' own tokens are). Before a text stands its end."""
    flat = np.frombuffer(b"".join(b"\0" * 4 * CONTEXT + c for c in numbers), np.int32)
    own = np.ones(len(flat), bool)
    starts = np.cumsum([0, *(len(c) // 4 + CONTEXT for c in numbers[:-1])])
    own[(starts[:, None] + np.arange(CONTEXT)).ravel()] = False
    return place[flat], own


def contexts(numbers: list[bytes], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the words before, nearest first; the word itself) at every token."""
    flat, own = joined(numbers, place)
    at = np.flatnonzero(own)
    return np.stack([flat[at - k - 1] for k in range(CONTEXT)], axis=1), flat[at]


def _firsts(x: np.ndarray) -> np.ndarray:
    """Where equal values of a sorted array begin."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])[: len(x)])


def _train(shared: Broadcast):
    """Trains a copy of the model on a task's texts. Returns what it added to the vectors
    it used, in blocks, each with the number of times it was used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequency, place_of = shared.value
        n, group = len(model.group), model.group
        rows, sums, used = model.rows.copy(), np.ones_like(model.rows), np.zeros(len(model.rows), np.int64)
        draw, total = np.random.default_rng(5), np.bincount(group, frequency)
        share = total / total.sum()
        chance = np.log(NOISE * share).astype(np.float32)
        in_class = np.log(CLASS_NOISE * frequency / total[group]).astype(np.float32)
        alone = np.bincount(group)[group] == 1
        sigmoid = lambda x: 1 / (1 + np.exp(-x))
        dot = lambda a, b: np.einsum("ij,ij->i", a, b)

        def move(at: np.ndarray, change: np.ndarray, times: np.ndarray) -> None:
            squares = sums.take(at, axis=0) + change * change
            sums[at] = squares
            rows[at] = rows.take(at, axis=0) - np.float32(RATE) * change / np.sqrt(squares)
            used[at] += times

        def step(word: np.ndarray, own: np.ndarray) -> None:
            """Each row of ``word`` is a run of tokens after the context of its first; ``own`` tells which of them to predict."""
            before, place = rows.take(word, axis=0), rows[-CONTEXT:].copy()
            q = sum(before[:, CONTEXT - 1 - k : -1 - k] * place[k] for k in range(CONTEXT)).reshape(-1, DIMS + 1)
            t = word[:, CONTEXT:].ravel()
            m = np.flatnonzero(own)
            m = m[np.argsort(t[m])]
            # In the order of words, the tokens of a class follow each other.
            t, q = t[m], q.take(m, axis=0)
            q[:, DIMS] = 1
            g, noise = group[t], draw.choice(len(share), NOISE, p=share)
            first = _firsts(g)
            size = np.diff(np.append(first, len(g)))
            mine, other = rows.take(2 * n + g, axis=0), rows[2 * n + noise]
            right = sigmoid(dot(q, mine) - chance[g]) - 1
            wrong = sigmoid(q @ other.T - chance[noise])
            slope = right[:, None] * mine + wrong @ other
            classes, times = np.zeros((len(share), DIMS + 1), np.float32), np.bincount(noise, minlength=len(share))
            classes[g[first]] = np.add.reduceat(right[:, None] * q, first, axis=0)
            np.add.at(classes, noise, wrong.T @ q)
            times[g[first]] += size

            # The word itself is told from words of its class that occur elsewhere in the batch: these are as frequent as in all texts.
            several = np.repeat(size > 1, size) & ~alone[t]
            a = np.flatnonzero(several)
            t, q, g = t[a], q.take(a, axis=0), g[a]
            first = _firsts(g)
            size = np.diff(np.append(first, len(g)))
            vector, limit, start, length = rows.take(n + t, axis=0), in_class[t], np.repeat(first, size), np.repeat(size, size)
            miss = (sigmoid(dot(q, vector) - limit) - 1)[:, None]
            within, change = miss * vector, miss * q
            for _ in range(CLASS_NOISE if len(a) else 0):
                ahead = np.repeat(1 + (draw.random(len(size)) * (size - 1)).astype(np.int64), size)
                at = np.arange(len(a)) + ahead
                at -= np.where(at >= start + length, length, 0)
                drawn = vector.take(at, axis=0)
                miss = sigmoid(dot(q, drawn) - limit[at])[:, None]
                within += miss * drawn
                change[at] += miss * q  # each token is drawn once
            slope[a] += within
            slope[:, DIMS] = 0

            back = np.zeros((word.shape[0] * (word.shape[1] - CONTEXT), DIMS + 1), np.float32)
            back[m] = slope
            back = back.reshape(word.shape[0], -1, DIMS + 1)
            by_word, by_place = np.zeros_like(before), np.zeros_like(place)
            for k in range(CONTEXT):
                by_word[:, CONTEXT - 1 - k : -1 - k] += back * place[k]
                by_place[k] = np.einsum("ijk,ijk->k", back, before[:, CONTEXT - 1 - k : -1 - k])
            order = np.argsort(word.ravel())
            seen = word.ravel()[order]
            first = _firsts(seen)
            move(seen[first], np.add.reduceat(by_word.reshape(-1, DIMS + 1).take(order, axis=0), first, axis=0), np.diff(np.append(first, len(seen))))
            if len(a):
                first = _firsts(t)
                move(n + t[first], np.add.reduceat(change, first, axis=0), np.diff(np.append(first, len(t))))
            at = np.flatnonzero(times)
            move(2 * n + at, classes[at], times[at])
            move(len(rows) - CONTEXT + np.arange(CONTEXT), by_place, np.full(CONTEXT, len(m)))

        for part in (c.slice(i, j - i) for c in (b.column(0) for b in batches) for i, j in chunks(c, 4 * HELD_TOKENS)):
            flat, own = joined(part.to_pylist(), place_of)
            # Ends of texts fill the last run.
            runs = -(-(len(flat) - CONTEXT) // RUN)
            fill = runs * RUN + CONTEXT - len(flat)
            flat, own = np.append(flat, np.zeros(fill, flat.dtype)), np.append(own, np.zeros(fill, bool))
            starts = draw.permutation(runs) * RUN
            for i in range(0, runs, BATCH // RUN):
                at = starts[i : i + BATCH // RUN, None] + np.arange(RUN + CONTEXT)
                if own[at[:, CONTEXT:]].any():
                    step(flat[at], own[at[:, CONTEXT:]])
        for i in range(0, len(rows), BLOCK):
            at = np.flatnonzero(used[i : i + BLOCK])
            if len(at):
                # Changes are small numbers, so half precision loses less than a thousandth of each.
                sent = at.astype(np.uint16), used[i + at].astype(np.float32), (rows[i + at] - model.rows[i + at]).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i]), *(pa.array([x.tobytes()], pa.binary()) for x in sent)], ["block", "at", "used", "change"])

    return run


def _average(found: pa.Table) -> pa.Table:
    """The changes of a block's vectors, averaged over the tasks that used them."""
    total, weight = np.zeros((BLOCK, DIMS + 1)), np.zeros(BLOCK)
    for at, used, change in zip(*(found.column(c) for c in ("at", "used", "change"))):
        at, used = np.frombuffer(at.as_buffer(), np.uint16), np.frombuffer(used.as_buffer(), np.float32)
        total[at] += used[:, None] * np.frombuffer(change.as_buffer(), np.float16).reshape(-1, DIMS + 1)
        weight[at] += used
    at = np.flatnonzero(weight)
    mean = (total[at] / weight[at, None]).astype(np.float32)
    return pa.table({"block": found.column("block")[:1], "at": pa.array([at.astype(np.uint16).tobytes()], pa.binary()),
                     "change": pa.array([mean.tobytes()], pa.binary())})


def rounds_for(tokens: int, cores: int) -> int:
    """The rounds in which ``cores`` tasks at a time train on all tokens."""
    return max(ROUNDS, -(-tokens // (cores * ROUND_TOKENS)))


def train(texts: DataFrame, rounds: int, tasks: int, frequency: np.ndarray, group: np.ndarray, place: np.ndarray) -> Model:
    """texts: numbers (binary), each with its ``place`` in the model, and the round (from 0) in which a text is used.
    A round has ``tasks`` tasks at most."""
    model, context = Model.start(frequency, group), texts.sparkSession.sparkContext
    for i in range(rounds):
        part = texts.filter(F.col("round") == i).select("numbers").coalesce(tasks)
        shared = context.broadcast((model, frequency, place))
        done = part.mapInArrow(_train(shared), "block long, at binary, used binary, change binary")
        # One model comes back, however many tasks trained.
        for r in done.groupBy("block").applyInArrow(_average, "block long, at binary, change binary").collect():
            model.rows[r.block + np.frombuffer(r["at"], np.uint16).astype(np.int64)] += np.frombuffer(r["change"], np.float32).reshape(-1, DIMS + 1)
        shared.destroy()
    return model


def _frequent(counts: DataFrame) -> DataFrame:
    """The ``VOCABULARY`` most frequent words seen twice or more, about, and the end of texts.

    The least count comes from the number of words of each count, so no words
    are sorted; of those with just this count a share is taken by hash.
    """
    sizes = counts.filter("n > 1").groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    above = sizes.words.cumsum() - sizes.words
    partly = sizes[above + sizes.words > VOCABULARY][:1]
    least, share = (int(partly.n.iloc[0]), (VOCABULARY - above[partly.index[0]]) / partly.words.iloc[0]) if len(partly) else (1, 0.0)
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))
    return counts.filter((F.col("n") > least) | ((F.col("n") == least) & chosen) | (F.col("word") == int(END.view(np.int64))))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Trains on the rows of ``docs`` (doc_id, text) for which ``held_out`` is
    false, and scores all of them: doc_id, held_out, n_tokens (words and one
    end), n_known (those seen in training), train_tokens, base_score (log10 probability under
    word frequencies with one added to each) and score (under the model).

    A null text is empty; a null ``held_out`` counts as false.
    """
    spark = prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = rows.filter("not held_out")
    counts = stored(training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    frequent = _frequent(counts).toPandas()
    known = Vocabulary(frequent.word.to_numpy(np.int64).view(np.uint64), frequent.n.to_numpy(np.int64), total.types, total.tokens)
    vocabulary = spark.sparkContext.broadcast(known)

    cores = spark.sparkContext.defaultParallelism
    rounds = rounds_for(total.tokens, cores)
    tasks = min(cores, total.tokens // (rounds * TASK_TOKENS) + 1)
    # A folder for each round, so that each reads its own texts only.
    read = stored(
        rows.mapInArrow(by_chunk("text", lambda r, t: vocabulary.value.read(r, t)),
                        "doc_id long, held_out boolean, n_tokens long, counts double, numbers binary, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("round", F.pmod(F.xxhash64("row"), F.lit(rounds)).cast("int")), "numbers", "round")
    learned = read.filter("not held_out")
    group = known.classes(_count_by_kind(learned, known.rare + 1))
    # In the model, the words of a class follow each other.
    order = np.argsort(group, kind="stable")
    place = np.argsort(order).astype(np.int32)
    model = spark.sparkContext.broadcast((train(learned, rounds, tasks, known.frequency[order], group[order], place), place))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, j - i) for b in batches for i, j in chunks(b.column(b.num_columns - 1), 4 * HELD_TOKENS))
        for batch in parts:
            numbers = batch.column(batch.num_columns - 1).to_pylist()
            trained, place = model.value
            each = trained.log10(*contexts(numbers, place))
            sums = np.add.reduceat(each.astype(float), np.cumsum([0, *(len(c) // 4 for c in numbers[:-1])]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums)], [*batch.schema.names[:-1], "model_score"])

    # Rare words need their exact counts, too many for every task to hold.
    rare = read.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"), F.count(F.lit(1)).alias("rare_known"))
    # Stored, so that no text is scored again when the result is read again.
    scored = stored(read.select("row", "doc_id", "held_out", "n_tokens", "counts", F.size("rare").alias("n_rare"), "numbers").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, counts double, n_rare int, model_score double"), "scores")
    rare_counts, rare_known = F.coalesce("rare_counts", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    base = np.log10(float(total.tokens + total.types + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + rare_known).alias("n_known"),
        F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + rare_counts - F.col("n_tokens") * float(base)).alias("base_score"),
        (F.col("model_score") + rare_counts - F.col("n_rare") * float(np.log10(known.rare_total))).alias("score"))
