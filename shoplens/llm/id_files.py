"""Compact binary files of token ids in patched frame-of-reference blocks.

A file holds the ids of consecutive documents.  Ids are cut into blocks of
``BLOCK``.  Each block stores its minimum once, the differences from it packed
at one width that fits a given share of them, and the few that need more bits
as exceptions.  An index of block starts at the end of the file gives access
to any block.

Layout: the blocks, then the index (minimum, width, number of exceptions and
start of each block), the documents (id and number of ids), and a trailer of
four 64-bit integers: blocks, documents, ids and the offset of the index.  A
block is its packed words, the exceptions' positions (one byte each) and the
exceptions' differences (four bytes each).
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import shared_files, tokens
from shoplens.session import scratch_path

BLOCK = 128
INDEX = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("start", "<u8")])
DOCUMENTS = np.dtype([("doc_id", "<i8"), ("n_ids", "<u8")])
TRAILER = struct.Struct("<4Q")
_BATCH_BLOCKS = 4096


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as rows of 64-bit words."""
    lanes = np.ascontiguousarray(values.T, np.uint64)
    words = np.zeros((BLOCK * width // 64, values.shape[0]), np.uint64)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.zeros((BLOCK, words.shape[0]), np.uint64)
    columns, mask = np.ascontiguousarray(words.T), np.uint64((1 << width) - 1)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        lanes[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= columns[word + 1] << np.uint64(64 - shift)
        lanes[i] &= mask
    return lanes.T.astype(np.uint32)


def encode_blocks(ids: np.ndarray, share: float, start: int = 0) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids``, whose number is a multiple of BLOCK, and their index.

    ``share`` of each block's differences fit its width; the others are exceptions.
    """
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    index = np.zeros(len(blocks), INDEX)
    index["minimum"] = blocks.min(1)
    above = blocks - index["minimum"][:, None]
    rank = min(BLOCK - 1, int(share * BLOCK))
    index["width"] = np.frexp(np.partition(above, rank, axis=1)[:, rank].astype(float))[1]
    odd = above >> index["width"][:, None].astype(np.uint64) > 0
    index["exceptions"] = odd.sum(1)
    packed = index["width"].astype(np.int64) * (BLOCK // 8)
    ends = np.cumsum(packed + 5 * index["exceptions"].astype(np.int64))
    starts = np.concatenate([[0], ends[:-1]])
    index["start"] = starts + start
    out = np.zeros(int(ends[-1]), np.uint8)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        fitting = above[rows] & np.uint32((1 << int(width)) - 1)
        words = _pack(fitting, int(width)).view(np.uint8).reshape(len(rows), -1)
        out[starts[rows][:, None] + np.arange(words.shape[1])] = words
    row, position = np.nonzero(odd)
    first = np.concatenate([[0], np.cumsum(index["exceptions"].astype(np.int64))])
    nth = np.arange(len(row)) - first[row]
    at = starts[row] + packed[row]
    out[at + nth] = position
    at += index["exceptions"][row] + 4 * nth
    out[at[:, None] + np.arange(4)] = above[row, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), index


def decode_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks; ``data`` begins with the first of them."""
    raw, starts = np.frombuffer(data, np.uint8), (index["start"] - index["start"][0]).astype(np.int64)
    above = np.zeros((len(index), BLOCK), np.uint32)
    packed = index["width"].astype(np.int64) * (BLOCK // 8)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        words = raw[starts[rows][:, None] + np.arange(int(width) * (BLOCK // 8))]
        above[rows] = _unpack(words.view(np.uint64).reshape(len(rows), -1), int(width))
    count = index["exceptions"].astype(np.int64)
    row = np.repeat(np.arange(len(index)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[row] + packed[row]
    position = raw[at + nth]
    at += count[row] + 4 * nth
    above[row, position] = raw[at[:, None] + np.arange(4)].reshape(-1).view("<u4")
    return (above + index["minimum"][:, None]).reshape(-1)


class IdWriter:
    """Writes one file, holding a bounded number of ids at a time."""

    def __init__(self, out, share: float):
        self.out, self.share = out, share
        self.waiting, self.held, self.written, self.n_ids = [], 0, 0, 0
        self.index, self.documents = [], []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        documents = np.zeros(len(counts), DOCUMENTS)
        documents["doc_id"], documents["n_ids"] = doc_ids, counts
        self.documents.append(documents)
        self.waiting.append(ids)
        self.held += len(ids)
        self.n_ids += len(ids)
        if self.held >= _BATCH_BLOCKS * BLOCK:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        data, index = encode_blocks(ids[:n], self.share, self.written)
        self.out.write(data)
        self.written += len(data)
        self.index.append(index)
        self.waiting, self.held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.held:  # the last block is filled up with copies of the last id
            filler = -self.held % BLOCK
            self.waiting.append(np.repeat(np.concatenate(self.waiting)[-1:], filler))
            self.held += filler
            self._write(self.held)
        index = np.concatenate([np.zeros(0, INDEX), *self.index])
        documents = np.concatenate([np.zeros(0, DOCUMENTS), *self.documents])
        self.out.write(index.tobytes())
        self.out.write(documents.tobytes())
        self.out.write(TRAILER.pack(len(index), len(documents), self.n_ids, self.written))


def read_documents(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, ids, number of ids of each document) of one file, in order, a few blocks at a time."""
    size = file.size()
    file.seek(size - TRAILER.size)
    n_blocks, n_docs, n_ids, index_at = TRAILER.unpack(file.read(TRAILER.size))
    file.seek(index_at)
    index = np.frombuffer(file.read(n_blocks * INDEX.itemsize), INDEX)
    documents = np.frombuffer(file.read(n_docs * DOCUMENTS.itemsize), DOCUMENTS)
    ends = np.cumsum(documents["n_ids"].astype(np.int64))
    rest, done, read = [], 0, 0
    for k in range(0, n_blocks, _BATCH_BLOCKS):
        some = index[k : k + _BATCH_BLOCKS]
        stop = int(index["start"][k + len(some)]) if k + len(some) < n_blocks else index_at
        file.seek(int(some["start"][0]))
        ids = decode_blocks(file.read(stop - int(some["start"][0])), some)
        rest.append(ids[: n_ids - read])
        read += len(rest[-1])
        whole = int(np.searchsorted(ends, read, side="right"))
        if whole > done:
            ids, begin = np.concatenate(rest), int(ends[done - 1]) if done else 0
            cut = int(ends[whole - 1]) - begin
            yield documents["doc_id"][done:whole], ids[:cut], documents["n_ids"][done:whole].astype(np.int64)
            rest, done = [ids[cut:]], whole


def write_ids(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int = 2, share: float = 0.98) -> DataFrame:
    """Write the ids of all texts to files under ``folder``, in ascending order of ``doc_id``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored.  A null or empty text has only its end id.  Repeated rows are
    written each; rows with a null id cannot be found again in a file and are
    refused.  An empty table gives no files.  Returns one row per file: path,
    documents, ids, and ``start``, the number of ids in earlier files.
    """
    spark = docs.sparkSession
    shared_files.make_folder(folder)
    schema = "part int, path string, n_docs long, n_ids long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, n_docs = tokens.encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        path, first = f"{folder}/part-{part:06d}.ids", next(batches, None)
        if first is None:
            return
        with shared_files.new_file(path) as out:
            writer = IdWriter(out, share)
            while first is not None:
                if first.column("doc_id").null_count:
                    raise ValueError("documents without an id cannot be written")
                doc_ids = first.column("doc_id").to_numpy()
                for begin, texts in tokens.slices(first.column("text")):
                    ids, counts = tokens.with_end(*encode(texts), end_id)
                    writer.add(doc_ids[begin : begin + len(texts)], ids, counts)
                    n_docs += len(texts)
                first = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs], "n_ids": [writer.n_ids]}
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = sorted(ordered.sortWithinPartitions("doc_id").mapInArrow(write, schema).collect())  # one row per task
    rows, start = [], 0
    for file in files:
        rows.append((file.path, file.n_docs, file.n_ids, start))
        start += file.n_ids
    return spark.createDataFrame(rows, "path string, n_docs long, n_ids long, start long")


def read_ids(files: DataFrame) -> DataFrame:
    """Documents of the files that ``write_ids`` returned: id, ``start`` (ids before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Each file is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with shared_files.open_file(row["path"]) as file:
                    for doc_ids, ids, counts in read_documents(file):
                        starts = start + np.cumsum(counts) - counts
                        start += len(ids)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids), pa.array(starts), pa.array(counts), tokens.id_bytes(ids, counts)],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to block files, read them back, and return where each document lies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_ids(docs, tokenizer, scratch_path(spark, "token-ids"))
    return read_ids(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
