"""Packing documents into training sequences of related text.

Windows that hold related documents teach a model to use its long context.
Each document that opens a window is put as a query to a BM25 index; the best
matches that are still unused fill the rest of the window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tokens

PIECES = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Characters of words whose ids a task remembers; the index beside them needs memory too.
KEPT_CHARS = 4_000_000


class Bm25:
    """Inverted index over the token ids of one shard of documents."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        self.n = len(documents)
        lengths = np.fromiter(map(len, documents), np.int64, self.n)
        # Large arrays are narrow and go as soon as they have served: a task's memory is mostly theirs.
        keys = np.repeat(np.arange(self.n) << 32, lengths)
        keys |= np.concatenate(documents).astype(np.uint32)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        tf = np.diff(first, append=len(keys)).astype(np.int32)
        keys = keys[first]
        del first
        doc, term = (keys >> 32).astype(np.int32), keys.astype(np.uint32)
        del keys
        df = np.bincount(term)
        idf = np.log((self.n - df + 0.5) / (df + 0.5))
        telling = idf[term] > 0  # a term in half of the documents or more tells nothing
        doc, term, tf = doc[telling], term[telling], tf[telling]
        norm = k1 * (1 - b + b * lengths / lengths.mean())
        weight = idf[term]
        weight *= tf * (k1 + 1) / (tf + norm[doc])
        self._terms, self._first = term, np.searchsorted(doc, np.arange(self.n + 1, dtype=np.int32))
        by_term = np.argsort(term, kind="stable")
        self._doc, self._weight = doc[by_term], weight[by_term]
        self._begin = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(df)))])

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for all terms of document ``seed``."""
        terms = self._terms[self._first[seed] : self._first[seed + 1]]
        begin, size = self._begin[terms], self._begin[terms + 1] - self._begin[terms]
        ends = np.cumsum(size)
        at = np.repeat(begin - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0)
        return np.bincount(self._doc[at], self._weight[at], self.n)


class Packer:
    """Fills windows from the documents of one task, one bounded index shard at a time."""

    def __init__(self, window: int):
        self.window, self.sequences = window, 0
        self.docs: list[tuple] = []  # (id, all ids, first id that is still unplaced)
        self.held = 0
        self.pieces: list[tuple] = []  # (id, all ids, start, length, sequence, offset)

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        """Whole windows of a long document are sequences of their own; the rest waits for company."""
        full = len(ids) // self.window
        for k in range(full):
            self.pieces.append((doc_id, ids, k * self.window, self.window, self.sequences, 0))
            self.sequences += 1
        if len(ids) > full * self.window:
            self.docs.append((doc_id, ids, full * self.window))
            self.held += len(ids) - full * self.window

    def _close(self, taken: list[tuple[int, int, int]]) -> None:
        """taken: (document, start, length), one after another in a new sequence."""
        offset = 0
        for d, start, length in taken:
            self.pieces.append((self.docs[d][0], self.docs[d][1], start, length, self.sequences, offset))
            offset += length
        self.sequences += 1

    def pack(self, last: bool) -> None:
        """Fill windows while there is text for a whole one; ``last`` also places what is left."""
        if not self.docs:
            return
        index = Bm25([ids[start:] for _, ids, start in self.docs])
        begin = np.fromiter((start for *_, start in self.docs), np.int64, index.n)
        left = np.fromiter((len(ids) for _, ids, _ in self.docs), np.int64, index.n) - begin
        following, seed = 0, -1
        while self.held >= self.window:
            if seed < 0:
                while not left[following]:
                    following += 1
                seed = following
            order = np.array([seed])
            if left[seed] < self.window:
                scores = index.scores(seed)
                unused = np.flatnonzero(left)
                unused = unused[unused != seed]
                order = np.concatenate([order, unused[np.argsort(-scores[unused], kind="stable")]])
            room = self.window - np.concatenate([[0], np.cumsum(left[order])])
            order = order[room[:-1] > 0]
            taken = np.minimum(left[order], room[: len(order)])
            self._close([(int(d), int(begin[d]), int(n)) for d, n in zip(order, taken, strict=True)])
            begin[order] += taken
            left[order] -= taken
            self.held -= self.window
            seed = int(order[-1]) if left[order[-1]] else -1
        if last:
            self._finish(np.flatnonzero(left), begin, left)
        self.docs = [] if last else [(*self.docs[d][:2], int(begin[d])) for d in np.flatnonzero(left)]

    def _finish(self, rest: np.ndarray, begin: np.ndarray, left: np.ndarray) -> None:
        """What is left fills less than a window: sequences of falling powers of two need no padding."""
        total = int(left.sum())
        room, taken = 0, []
        for d in rest:
            while left[d]:
                room = room or 1 << (total.bit_length() - 1)
                n = min(room, int(left[d]))
                taken.append((int(d), int(begin[d]), n))
                begin[d], left[d], room, total = begin[d] + n, left[d] - n, room - n, total - n
                if not room:
                    self._close(taken)
                    taken = []
        self.held = 0


def pack_documents(
    docs: DataFrame, tokenizer: str, *, window: int = 4096, end_id: int = 2, shard_tokens: int = 2_000_000
) -> DataFrame:
    """Pieces of documents, placed in sequences of ``window`` tokens without gaps.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text still has its end token.  Repeated rows are documents of
    their own, and rows without an id keep a null one.  An empty table gives
    no pieces.  Every id of a document lies in exactly one piece; ``ids`` holds
    those of the piece as little-endian unsigned 32-bit integers.

    Documents are ordered by the first of their words in byte order, so that
    documents with rare words in common tend to meet in one task, and ties by
    id, so that a large group of copies spreads over tasks.  A task indexes ``shard_tokens`` tokens at a
    time, which bounds its memory at any size of the input.
    """
    first_word = F.array_min(F.split(F.coalesce("text", F.lit("")), " "))
    near = docs.select("doc_id", "text", first_word.alias("first_word")).repartitionByRange("first_word", "doc_id")
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokens.encoder(tokenizer, KEPT_CHARS).encode, Packer(window)
        first = TaskContext.get().partitionId() << 40
        id_type = pa.int64()

        def placed() -> Iterator[pa.RecordBatch]:
            while packer.pieces:
                some, packer.pieces = packer.pieces[:2000], packer.pieces[2000:]
                ids = np.concatenate([p[1][p[2] : p[2] + p[3]] for p in some])
                lengths = np.fromiter((p[3] for p in some), np.int64, len(some))
                columns = [
                    pa.array([p[0] for p in some], id_type),
                    pa.array([p[2] for p in some], pa.int64()),
                    pa.array(lengths),
                    pa.array([len(p[1]) for p in some], pa.int64()),
                    pa.array([first + p[4] for p in some], pa.int64()),
                    pa.array([p[5] for p in some], pa.int64()),
                    tokens.id_bytes(ids, lengths),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                )

        for batch in batches:
            doc_ids = batch.column("doc_id")
            id_type = doc_ids.type
            for begin, texts in tokens.slices(batch.column("text")):
                ids, counts = tokens.with_end(*encode(texts), end_id)
                for k, part in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                    packer.add(doc_ids[begin + k].as_py(), part)
                if packer.held >= shard_tokens:
                    packer.pack(last=False)
                yield from placed()
            pa.default_memory_pool().release_unused()
        packer.pack(last=True)
        yield from placed()
        pa.default_memory_pool().release_unused()

    return near.select("doc_id", "text").mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
