"""Token ids in files of Simple-8b blocks.

A file is a row of blocks, all in little-endian 64-bit words:

    magic, number of documents D, of frames F, of ids, of packed words W
    D doc_ids (the smallest 64-bit integer: null)
    D numbers of ids
    F + 1 word offsets of the frames
    W packed words
    one word of line feeds

A frame holds 65,536 ids (the last one the rest) and can be decoded alone. A packed word has a
selector in its upper four bits: selector s packs ``COUNTS[s]`` ids of
``60 // COUNTS[s]`` bits each, lowest bits first; selector 15 is an escape, and
the next word is one id as it is. Ids beyond the frame's end are padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.llm.store import prepare, stored
from paytrail.llm.text import by_chunk, words

MAGIC = int.from_bytes(b"ids-s8b1", "little")
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
FRAME = 1 << 16
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_500_000
#: Words that go to the tokenizer as one text, and the character put between them.
JOINED = 100
_BETWEEN = "\x1f"
_SEPARATOR = "\n" * 8
_NULL = np.iinfo(np.int64).min


def pack(ids: np.ndarray) -> np.ndarray:
    """One frame's packed words: each takes as many ids as fit."""
    n = len(ids)
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8) if ids.max(initial=0) < 1 << 53 else np.array(
        [int(v).bit_length() for v in ids], np.uint8)
    bits = np.concatenate([bits, np.zeros(64, np.uint8)])
    widest, step = {1: bits}, np.zeros(n, np.uint8)
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[: -size // 2], half[size // 2 :])
    for count in reversed(COUNTS):
        size = 1 << (count.bit_length() - 1)
        most = np.maximum(widest[size][:n], widest[size][count - size : count - size + n])
        step[most <= 60 // count] = count
    jump, places, i = np.maximum(step, 1).tobytes(), [], 0
    add = places.append
    while i < n:
        add(i)
        i += jump[i]
    at = np.array(places, np.int64)
    size = step[at]
    place = np.arange(len(at)) + np.cumsum(size == 0) - (size == 0)  # an escape takes two words
    out = np.zeros(len(at) + int((size == 0).sum()), np.uint64)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(64, np.uint64)])
    for s, count in enumerate(COUNTS):
        own = np.flatnonzero(size == count)
        word = np.full(len(own), s << 60, np.uint64)
        for k in range(count if len(own) else 0):
            word |= padded[at[own] + k] << np.uint64(k * (60 // count))
        out[place[own]] = word
    own = np.flatnonzero(size == 0)
    out[place[own]], out[place[own] + 1] = np.uint64(ESCAPE << 60), padded[at[own]]
    return out


def unpack(packed: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a frame."""
    selector = (packed >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(packed), bool)
    for i in np.flatnonzero(selector == ESCAPE).tolist():
        if not raw[i]:  # the id after an escape may look like one
            raw[i + 1] = True
    count = np.array([*COUNTS, 0, 0])[selector]
    count[raw] = 1
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint64)
    for s, size in enumerate(COUNTS):
        own = np.flatnonzero((selector == s) & ~raw)
        width = 60 // size
        for k in range(size if len(own) else 0):
            out[first[own] + k] = packed[own] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    out[first[raw]] = packed[raw]
    return out[:n]


def write_block(doc_ids: list, counts: np.ndarray, ids: np.ndarray) -> bytes:
    frames = [pack(ids[i : i + FRAME]) for i in range(0, len(ids), FRAME)]
    offsets = np.cumsum([0, *(len(f) for f in frames)])
    head = np.array([MAGIC, len(doc_ids), len(frames), len(ids), offsets[-1]], np.int64)
    owners = np.array([_NULL if d is None else d for d in doc_ids], np.int64)
    return b"".join(x.astype(x.dtype.newbyteorder("<")).tobytes() for x in (head, owners, counts.astype(np.int64), offsets.astype(np.int64), *frames))


def read_blocks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, numbers of ids, ids) of each block of a file."""
    whole, at = np.frombuffer(data, "<i8"), 0
    while at < len(whole):
        magic, docs, frames, n, size = whole[at : at + 5].tolist()
        if magic != MAGIC:
            raise ValueError(f"no block of token ids at byte {8 * at}")
        at += 5
        owners, counts, offsets = whole[at : at + docs], whole[at + docs : at + 2 * docs], whole[at + 2 * docs : at + 2 * docs + frames + 1]
        at += 2 * docs + frames + 1
        packed = whole[at : at + size].view(np.uint64)
        ids = [unpack(packed[offsets[f] : offsets[f + 1]], min(FRAME, n - f * FRAME)) for f in range(frames)]
        yield owners, counts, np.concatenate(ids) if ids else np.zeros(0, np.uint64)
        at += size + 1


class Encoder:
    """Tokenizes texts word by word and remembers the words' ids.

    For tokenizers that never join what white space separates, nor a letter or digit with
    the mark behind it, a text's ids are its words' ids in a row. Where the tokenizer
    folds letters to lower case, words that differ in case are remembered once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.fold = '"type":"Lowercase"' in self.tokenizer.to_str().partition('"pre_tokenizer"')[0]
        self.between = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def tokenize(self, words_: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids of single words, and all ids. Many words share a call, with
        a character between them that shows where each one's ids end."""
        joined = [words_[i : i + JOINED] for i in range(0, len(words_), JOINED)]
        counts, ids = [], []
        for group, found in zip(joined, self.tokenizer.encode_batch_fast([f" {_BETWEEN} ".join(g) for g in joined], add_special_tokens=False)):
            own = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(own == self.between[0]) if len(self.between) == 1 else own[:0]
            if len(ends) == len(group) - 1 and not any(_BETWEEN in w for w in group):
                counts.append(np.diff(ends, prepend=-1, append=len(own)) - 1)
                ids.append(np.delete(own, ends))
            else:
                alone = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                counts.append(np.array([len(x) for x in alone]))
                ids.append(np.array([i for x in alone for i in x], np.uint32))
        return np.concatenate(counts), np.concatenate(ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids of the texts, and all ids."""
        found = words(texts, fold=self.fold, marks=True)
        if len(self.place) > REMEMBERED:
            self.forget()
        inverse, distinct = pd.factorize(found.hash)
        at = np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1))  # where each occurs first
        keys = distinct.tolist()
        place = np.fromiter(map(self.place.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(place < 0)
        if len(new):
            data = found.data.tobytes()
            texts_ = [data[a:b].decode() for a, b in zip(found.start[at[new]].tolist(), found.end[at[new]].tolist())]
            counts, ids = self.tokenize(texts_)
            place[new] = np.arange(len(self.place), len(self.place) + len(new))
            self.place.update(zip(distinct[new].tolist(), place[new].tolist()))
            self.first = np.append(self.first, self.first[-1] + np.cumsum(counts))
            self.ids = np.append(self.ids, ids)
        place = place[inverse]
        size = self.first[place + 1] - self.first[place]
        ends = np.cumsum(size)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[place] - ends + size, size)
        ends = np.concatenate([[0], ends])
        return np.diff(ends[found.first]), self.ids[source]


_encoders: dict[str, Encoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of all documents (doc_id, text), each followed by
    ``end_id``, to files in ascending order of doc_id.

    A null text is empty, null doc_ids come first, and rows of equal doc_id are
    ordered by a hash of their texts.
    """

    def encode(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = Encoder(tokenizer)
        counts, ids = _encoders[tokenizer](texts)
        ids = np.insert(ids, np.cumsum(counts), end_id)
        return pa.RecordBatch.from_arrays([pa.array([write_block(rows.column(0).to_pylist(), counts + 1, ids)], pa.binary())], ["block"])

    prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("h"), "text")
    rows = rows.repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h").select("doc_id", "text")
    blocks = rows.mapInArrow(by_chunk("text", encode), "block binary")
    # The text writer puts bytes down as they are, and commits whole files on any store.
    blocks.select(F.col("block").cast("string")).write.option("lineSep", _SEPARATOR).text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers) and ids."""
    prepare(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                start = 0
                for owners, counts, ids in read_blocks(content.as_buffer()):
                    ids, ends = ids.astype("<u4"), np.cumsum(counts)
                    columns = [
                        pa.array([name.as_py()] * len(owners)), pa.array(owners, mask=owners == _NULL), pa.array(start + ends - counts),
                        pa.array(counts), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)], pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])
                    start += int(counts.sum())

    schema = "file string, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    rows = stored(files.mapInArrow(decode, schema), "documents-in-files")
    # Files are numbered in the order of their documents; one row per file goes through this window.
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy(number, "file")) - F.col("n")).alias("before"))
    return rows.join(before, "file").withColumn("start", F.col("start") + F.col("before")).drop("file", "before")
