"""Token ids of whole texts, computed inside Spark tasks.

Tokenizers spend most of their time on words they have met before.  The
encoder here cuts texts where no token can reach across, namely before each
run of white space, and keeps the ids of every distinct piece, so that only
new pieces go through the tokenizer.  A probe at start compares this with
encoding whole texts; tokenizers that fail it encode whole texts instead.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa

_PIECES = re.compile(r"\s*\S+|\s+")
# White space to Python's patterns but not to Unicode's White_Space property.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_PROBE = "Don't  stop,\n\n it's 1,234.5 times\tthe  <b>É́té</b>-ID's!?  \r\n ok   end \n"
_SLICE_CHARS = 2_000_000
# A control character that stands between words which are encoded together.
_MARK, _TOGETHER = "\x02", 64


class _Numbered(dict):
    """Numbers pieces in the order in which they first appear."""

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self)
        return n


class Encoder:
    """Ids of texts under a tokenizer file, as the tokenizers library gives them without special tokens around.

    A text that itself holds the string of an added token has that token's id.
    ``keep_chars`` bounds the memory of the remembered pieces.
    """

    def __init__(self, path: str, keep_chars: int = 8_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Texts with any of these are encoded whole.
        self._apart = [*_SEPARATORS, *(token.content for token in self._tokenizer.get_added_tokens_decoder().values())]
        self._keep_chars = keep_chars
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._numbers = _Numbered()
        self._flat = np.empty(0, self.dtype)
        self._starts = np.zeros(1, np.int64)
        self._chars = 0
        # Where white space leaves no trace in the ids, pieces need not carry it.
        spaceless = np.array_equal(self._whole([" a"])[0], self._whole(["a"])[0])
        self._cut = str.split if spaceless else _PIECES.findall
        mark = self._whole([_MARK])[0]
        self._mark = int(mark[0]) if spaceless and len(mark) == 1 else None
        whole = self._whole([_PROBE])[0]
        self._by_piece = np.array_equal(whole, self._from_pieces([_PROBE])[0])

    def _forget(self) -> None:
        """Keep the earliest quarter of the pieces: frequent ones appear early."""
        kept = len(self._numbers) // 4
        early = _Numbered(zip(islice(self._numbers, kept), range(kept), strict=False))
        self._numbers = early
        self._starts = self._starts[: kept + 1].copy()
        self._flat = self._flat[: self._starts[-1]].copy()
        self._chars = sum(map(len, early))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), self.dtype, int(counts.sum()))
        return flat, counts

    def _new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``_whole`` for many short pieces: a call for several at a time, with a mark after each, costs less."""
        if self._mark is None:
            return self._whole(pieces)
        groups = [pieces[i : i + _TOGETHER] for i in range(0, len(pieces), _TOGETHER)]
        flat, _ = self._whole([f" {_MARK} ".join([*group, ""]) for group in groups])
        marks = np.flatnonzero(flat == self._mark)
        if len(marks) != len(pieces):  # a piece holds the mark itself
            return self._whole(pieces)
        return np.delete(flat, marks), np.diff(marks, prepend=-1) - 1

    def _from_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._chars > self._keep_chars:
            self._forget()
        known = len(self._numbers)
        per_text = [self._cut(t) for t in texts]
        sizes = np.fromiter(map(len, per_text), np.int64, len(texts))
        pieces = chain.from_iterable(per_text)
        numbers = np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, int(sizes.sum()))
        if len(self._numbers) > known:
            new = list(islice(self._numbers, known, None))
            flat, counts = self._new(new)
            self._chars += sum(map(len, new))
            self._flat = np.concatenate([self._flat, flat])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(counts)])
        starts, lengths = self._starts[numbers], self._starts[numbers + 1] - self._starts[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
        before = np.concatenate([[0], ends])
        edges = before[np.concatenate([[0], np.cumsum(sizes)])]
        return ids, np.diff(edges)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        if not self._by_piece or any(c in t for t in texts for c in self._apart):
            return self._whole(texts)
        return self._from_pieces(texts)


@functools.lru_cache(maxsize=2)
def encoder(path: str, keep_chars: int = 8_000_000) -> Encoder:
    """The task's encoder; Python workers keep it between tasks."""
    return Encoder(path, keep_chars)


def slices(texts: pa.Array, chars: int = _SLICE_CHARS):
    """(first row, texts) in order, a bounded number of characters at a time; null texts are empty."""
    begin, size, held = 0, 0, []
    for row, text in enumerate(texts):
        value = text.as_py() or ""
        held.append(value)
        size += len(value)
        if size >= chars:
            yield begin, held
            begin, size, held = row + 1, 0, []
    if held:
        yield begin, held


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of each text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def id_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per document: its ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
    data = np.ascontiguousarray(ids, "<u4")
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
