"""Periodic runs of words: stretches that repeat the same words over and over.

Texts are searched for blocks of words that occur again close by.  Blocks have
lengths of powers of two and start at every half length, so that every run
holds one whose next period is in the run too.  The suffixes that begin with a
block lie together in the suffix array, and a wavelet tree over the array finds
the next one from any position on.  Occurrences within a block's length are
evenly spaced, so the first two and the last give all.  The distance from a
block to an occurrence is a candidate period, which is then extended both ways
as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHORTEST = 12
RUNS = "array<struct<start:long,length:long,period:long>>"
_LEAST_BLOCK = 4
_BYTES_AT_ONCE = 1 << 21
_OCCURRENCES_AT_ONCE = 1 << 20


class Suffixes:
    """Suffix array of numbered words, sorted by their first word, then two, four and so on.

    ``ranks[k][i]`` is the place in the array of the first suffix that shares
    its 2**k first words with suffix i.  ``repeated[k]`` has, for blocks of
    2**k words that occur again, their position and the places from and to
    which the suffixes lie that begin so.
    """

    def __init__(self, words: np.ndarray):
        size = len(words)
        self.order, self.ranks, self.repeated = np.argsort(words, kind="stable"), [], []
        ranks, ends = np.empty(size, np.int32), np.empty(size, np.int32)
        places, keys = np.arange(size), words[self.order]
        while len(places):
            # A group of equal keys keeps its places; only groups of two and more are sorted further.
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(first, len(keys)))
            sizes_by_place = np.repeat(sizes, sizes)
            start = np.repeat(places[first], sizes)
            ranks[self.order[places]], ends[self.order[places]] = start, start + sizes_by_place
            length = 1 << len(self.ranks)
            blocks = np.arange(0, size, max(1, length // 2))
            blocks = blocks[ends[blocks] - ranks[blocks] > 1]
            self.repeated.append((blocks, ranks[blocks], ends[blocks]))
            self.ranks.append(ranks.copy())
            places = places[sizes_by_place > 1]
            suffixes = self.order[places]
            after = np.append(ranks, -1)[np.minimum(suffixes + length, size)]
            keys = ranks[suffixes] * np.int64(size + 1) + after + 1
            sort = np.argsort(keys, kind="stable")
            keys, self.order[places] = keys[sort], suffixes[sort]

    def shared(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words just before positions ``a`` and the later ``b`` are equal, and how many from there on."""
        left, right, apart = a.copy(), a.copy(), b - a
        for k in range(len(self.ranks) - 1, -1, -1):
            # Beyond the end there is nothing equal.
            ranks, step = np.append(self.ranks[k], -1), 1 << k
            right += step * (ranks[right] == ranks[np.minimum(right + apart, len(ranks) - 1)])
            before = np.maximum(left - step, 0)
            left -= step * ((left >= step) & (ranks[before] == ranks[before + apart]))
        return a - left, right - a


class WaveletTree:
    """Numbers in a fixed order, bit by bit from the highest, to find the next larger one within any range of places."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in range(max(1, largest.bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at places from ``low`` to before ``high`` are smaller than ``value``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b, one = zeros[low], zeros[high], (value >> bit & 1).astype(bool)
            count += one * (b - a)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, smaller: np.ndarray) -> np.ndarray:
        """The number that has ``smaller`` smaller ones at these places; there must be one."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = smaller >= b - a
            found += one * (1 << bit)
            smaller = smaller - one * (b - a)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def _occurrences(suffixes: Suffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of blocks and of their occurrences at such distances that a run with this period holds both."""
    size, least = len(suffixes.order), _LEAST_BLOCK.bit_length() - 1
    if len(suffixes.ranks) <= least:
        return
    # Most suffixes share their first words with no other; the tree holds the rest.
    groups = suffixes.ranks[least][suffixes.order]
    alike = np.concatenate([[False], groups[1:] == groups[:-1]])
    alike[:-1] |= alike[1:]
    place = np.concatenate([[0], np.cumsum(alike)])
    tree = WaveletTree(suffixes.order[alike], size)
    for k in range(least, len(suffixes.ranks)):
        length, at_once = 1 << k, max(1, _OCCURRENCES_AT_ONCE >> k)
        nearest, farthest = 1 if k == least else 3 * length // 2 - 1, 3 * length - 2
        for part in range(0, len(suffixes.repeated[k][0]), at_once):
            block, low, high = (x[part : part + at_once] for x in suffixes.repeated[k])
            low, high = place[low], place[high]
            before = tree.smaller(low, high, np.minimum(block + nearest, size))
            for begin in range(nearest, farthest + 1, length):
                end = min(begin + length, farthest + 1)
                until = tree.smaller(low, high, np.minimum(block + end, size))
                some = until > before
                a, b, skipped, count = low[some], high[some], before[some], (until - before)[some]
                first = tree.successor(a, b, skipped)
                step, more = np.zeros_like(first), count > 1
                step[more] = tree.successor(a[more], b[more], skipped[more] + 1) - first[more]
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                blocks, found = np.repeat(block[some], count), np.repeat(first, count) + turn * np.repeat(step, count)
                # If the block before this one occurs at the same distance, it leads to the same run.
                earlier = blocks - length // 2
                ranks = suffixes.ranks[k]
                new = (earlier < 0) | (ranks[earlier] != ranks[found - (blocks - earlier)])
                yield blocks[new], found[new]
                before = until


def _distinct(runs: np.ndarray) -> np.ndarray:
    """The different columns of (start, length, period), in this order."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.concatenate([[True], (runs[:, 1:] != runs[:, :-1]).any(0)])] if runs.size else runs


def word_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in numbered words, by start and then period.

    A run has at least SHORTEST words and two periods, its period is the
    smallest, and no neighbouring word continues it.
    """
    suffixes, found = Suffixes(words), [np.empty((3, 0), np.int64)]
    for block, occurrence in _occurrences(suffixes):
        before, after = suffixes.shared(block, occurrence)
        period = occurrence - block
        length = before + after + period
        long = length >= np.maximum(SHORTEST, 2 * period)
        found.append(_distinct(np.stack([block - before, length, period])[:, long]))
    runs = _distinct(np.concatenate(found, axis=1))
    # The same stretch was also found with multiples of its period, which come after it.
    smallest = np.concatenate([[True], (runs[:2, 1:] != runs[:2, :-1]).any(0)])[: runs.shape[1]]
    start, length, period = runs[:, smallest]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _searched(texts: pa.Array) -> list[pa.Array]:
    """Runs and collapsed text for each of some texts, searched together."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, filled = lists.flatten(), pc.greater(pc.binary_length(lists.flatten()), 0)
    until = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    edges = until[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])]
    words = words.filter(filled)
    codes = words.dictionary_encode()
    # Texts share no numbers, so nothing repeats across their borders.
    text = np.repeat(np.arange(len(texts)), np.diff(edges))
    numbers = codes.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    start, length, period = word_runs(text * max(1, len(codes.dictionary)) + numbers)
    owner = text[start]
    fields = [pa.array(x.astype(np.int64)) for x in (start - edges[owner], length, period)]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = np.cumsum(depth)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[edges].astype(np.int32)
    collapsed = pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)))
    return [runs, pc.binary_join(collapsed, " ")]


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with columns ``runs`` and ``collapsed``, which replace any of these names.

    ``runs`` has the start, length and period of every run, counted in words
    that white space of ASCII separates.  ``collapsed`` is the text with each
    run cut to its first period and single spaces between words.  A null text
    is like an empty one: no runs, and an empty collapsed text.  Each text is
    searched whole and by itself, so repeated rows have equal results.
    """
    kept = docs.drop("runs", "collapsed")
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string(f"runs {RUNS}, collapsed string").fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // _BYTES_AT_ONCE)) + 1 if len(size) else []
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *_searched(part.column(part.num_columns - 1))], schema.names)

    return kept.withColumn("searched text", F.col(text)).mapInArrow(search, schema)
