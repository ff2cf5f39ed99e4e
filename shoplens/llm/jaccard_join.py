"""Near-duplicate texts by a chosen-path join on their word shingles.

Texts become sets of shingles, and a set becomes a sketch of min-hashes, which
agree in a share of places equal to the sets' Jaccard similarity.  A run splits
all sketches on sampled places: those with the same value go on together, on
one over the wanted similarity places on average, so that similar sketches are
expected to stay together at every depth while others part.  Small buckets, and
sketches that resemble their whole bucket, are compared directly.  Runs are
repeated until a similar pair has met with the wanted probability, which takes
more of them for texts whose buckets were split more often.

Comparing a bucket gives a spanning forest of the pairs whose sketches may
belong to similar sets, so that a group of thousands of near copies takes as
many links as it has members.  Links are then counted on the full shingle sets
of each group that the forest connects.  In a large group, every set is first
compared with the one that has most links.  Jaccard distances obey the triangle
inequality, so all sets within half the allowed distance of it are similar to
each other without a comparison.  Only the others are compared with the whole
group, in blocks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.session import scratch_path

PLACES = 128
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SMALL = 32
# Texts of a group that are compared with each other, or with as many others, at a time.
BLOCK = 512
# Document ids that may be broadcast: 8 bytes each, some 50 MB with their hash table.
MOST_SENT = 2_000_000
# Sketches of pairs at the bound differ from it by three standard deviations at most.
_SLACK = 3 / math.sqrt(PLACES) / 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_ODD[1])
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run."""
    if len(_HASHES) > 500_000:
        _HASHES.clear()
    found = _WORD.findall(text)
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed((runs ^ hashes[k : k + len(runs)]) * np.uint64(_ODD[k % len(_ODD)]))
    return np.unique(runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """One min-hash of the set for each place."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 4096):
        least = np.minimum(least, (runs[at : at + 4096, None] * _FACTORS).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def sampled_places(path: int, similarity: float) -> np.ndarray:
    """The places that the bucket ``path`` is split on: each with probability 1 / (similarity * PLACES)."""
    drawn = _mixed(np.uint64(path) + np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(_ODD[0]))
    return np.flatnonzero(drawn < np.uint64(int((1 << 64) / (similarity * PLACES))))


def runs_needed(splits: int, similarity: float, recall: float) -> int:
    """Runs until a pair at the similarity bound has met with probability ``recall`` in buckets split so often."""
    together, agreeing = 1.0, similarity * PLACES
    for _ in range(splits):
        together = 1 - (1 - together / agreeing) ** agreeing
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def next_paths(path: int, place: int, values: np.ndarray) -> np.ndarray:
    step = np.uint64((path * _ODD[2] + place + 1) % (1 << 64))
    return _mixed(_mixed(np.atleast_1d(step)) + values.astype(np.uint64) * np.uint64(_ODD[3]))


def _linked(sketches: np.ndarray, inner: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Spanning links of a bucket, compared completely on the side of its ``inner`` members.

    Grows a tree by the strongest link each time (Prim), so that whatever is
    connected by links over the bound is connected by the returned ones.
    """
    n = len(sketches)
    waiting = np.zeros(n, bool)
    waiting[inner] = True
    best, partner = np.full(n, -1.0), np.zeros(n, np.int64)
    at = int(inner[0])
    while True:
        waiting[at] = False
        alike = (sketches == sketches[at]).mean(1)
        alike[at] = -1.0
        closer = alike > best
        best[closer], partner[closer] = alike[closer], at
        if not waiting.any():
            break
        at = int(np.argmax(np.where(waiting, best, -2.0)))
        if best[at] >= least:
            yield at, int(partner[at])
    outer = np.ones(n, bool)
    outer[inner] = False
    for other in np.flatnonzero(outer & (best >= least)):
        yield int(other), int(partner[other])


def join_bucket(path: int, sketches: np.ndarray, similarity: float) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between the sketches of one bucket, as positions, and how often each sketch was split off further."""
    least, splits = similarity - _SLACK, np.zeros(len(sketches), np.int64)
    if len(sketches) == 2:
        return [(0, 1)] if (sketches[0] == sketches[1]).mean() >= least else [], splits
    if len(sketches) <= SMALL:
        return list(_linked(sketches, np.arange(len(sketches)), least)), splits
    # Mean similarity to the bucket, from how often each value occurs in its place.
    mean = np.zeros(len(sketches))
    for place in range(PLACES):
        _, value, count = np.unique(sketches[:, place], return_inverse=True, return_counts=True)
        mean += count[value] / (PLACES * len(sketches))
    central = mean > 0.9 * similarity * 0.8
    links = list(_linked(sketches, np.flatnonzero(central), least)) if central.any() else []
    rest = np.flatnonzero(~central)
    if len(rest) < 2:
        return links, splits
    splits[rest] = 1
    for place in sampled_places(path, similarity):
        paths = next_paths(path, int(place), sketches[rest, place])
        order = np.argsort(paths, kind="stable")
        edges = np.flatnonzero(np.diff(paths[order], prepend=paths[order[0]] + np.uint64(1), append=paths[order[-1]] + np.uint64(1)))
        for begin, end in pairwise(edges):
            if end - begin > 1:
                members = rest[order[begin:end]]
                found, further = join_bucket(int(paths[order[begin]]), sketches[members], similarity)
                links += [(int(members[a]), int(members[b])) for a, b in found]
                splits[members] = np.maximum(splits[members], 1 + further)
    return links, splits


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, ``content`` (a digest of the shingle set) and ``sketch``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            digests, sketches = [], []
            for value in batch.column("text"):
                runs = shingles(value.as_py() or "", words)
                digests.append(xxhash.xxh3_128_digest(runs.tobytes()))
                sketches.append(sketch(runs).tobytes())
            columns = [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "sketch"])
        # Workers go on to other stages, which need the memory.
        _HASHES.clear()
        pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(add, f"doc_id {kind}, content binary, sketch binary")


def _no_words() -> bytearray:
    """The digest of texts without a shingle, which are like each other and nothing else."""
    import xxhash

    return bytearray(xxhash.xxh3_128_digest(b""))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, PLACES)


def _signed(paths: np.ndarray) -> pa.Array:
    return pa.array(paths.view(np.int64))


def _first_paths(texts: DataFrame, runs: range, similarity: float) -> DataFrame:
    """(path, id) of every text in each run's first split."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _matrix(batch.column("sketch"))
            for path in runs:
                for place in sampled_places(path, similarity):
                    paths = next_paths(path, int(place), sketches[:, place])
                    yield pa.RecordBatch.from_arrays([_signed(paths), batch.column("id")], ["path", "id"])

    return texts.mapInArrow(split, "path long, id long")


def _with_size(members: DataFrame) -> DataFrame:
    """Members of buckets with company, and the bucket's ``size``."""
    return members.join(members.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "path")


def _split_large(large: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """One more split of buckets too large for a task: rows (path, id), or links (id, other) without a path.

    Each bucket has a random leader.  Texts almost like it are linked to it and
    leave, so that a bucket of near copies shrinks as well.  Differences add up
    at most, so a text that is similar to one that leaves cannot be far from the
    leader; all texts that near are linked to it and so come into its group.
    """
    leaving = (1 + similarity) / 2
    nearby = similarity - _SLACK - (1 - leaving)
    members = large.join(texts, "id").select("path", "id", "sketch")
    drawn = F.struct(F.xxhash64("id", "path").alias("order"), "id", "sketch")
    leaders = members.groupBy("path").agg(F.min(drawn).alias("leader")).select("path", "leader.id", "leader.sketch")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, leading = _matrix(batch.column("sketch")), _matrix(batch.column("leader_sketch"))
            ids, leader = batch.column("id").to_numpy(), batch.column("leader").to_numpy()
            path = batch.column("path").to_numpy().view(np.uint64)
            alike = (sketches == leading).mean(1)
            linked = (alike >= nearby) & (ids != leader)
            leaves = (alike >= leaving) & (ids != leader)
            out = [(np.zeros(linked.sum(), np.int64), ids[linked], leader[linked])]
            for one in np.unique(path[~leaves]):
                rows = np.flatnonzero((path == one) & ~leaves)
                for place in sampled_places(int(one), similarity):
                    paths = next_paths(int(one), int(place), sketches[rows, place])
                    out.append((paths.view(np.int64), ids[rows], np.full(len(rows), -1)))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)]
            other = pa.array(columns[2], pa.int64(), mask=columns[2] == -1)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), other], ["path", "id", "other"])

    both = members.join(leaders.toDF("path", "leader", "leader_sketch"), "path")
    return both.mapInArrow(split, "path long, id long, other long")


def _join_buckets(members: DataFrame, texts: DataFrame, similarity: float, depth: int) -> DataFrame:
    """Links (a, b) between texts that share a bucket; a task takes its buckets one after another.

    Buckets have been split ``depth`` times.  A text whose bucket is split
    further also has a row without ``b`` that holds its number of ``splits``.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, ids, sketches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, PLACES), np.uint32)

        def links(end: int) -> pa.RecordBatch:
            found, deeper = [], []
            for begin, stop in pairwise(np.flatnonzero(np.diff(paths[:end], prepend=~paths[0], append=~paths[end - 1]))):
                near, splits = join_bucket(int(paths[begin].view(np.uint64)), sketches[begin:stop], similarity)
                found += [(ids[begin + a], ids[begin + b]) for a, b in near]
                if splits.any():
                    deeper.append(np.stack([ids[begin:stop], depth + splits], 1)[splits > 0])
            pairs = np.unique(np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1), axis=0)
            deeper = np.concatenate([np.empty((0, 2), np.int64), *deeper])
            b = pa.array(pairs[:, 1].tolist() + [None] * len(deeper), pa.int64())
            splits = pa.array(np.concatenate([np.zeros(len(pairs), np.int64), deeper[:, 1]]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([pairs[:, 0], deeper[:, 0]])), b, splits], ["a", "b", "splits"])

        for batch in batches:
            paths = np.concatenate([paths, batch.column("path").to_numpy()])
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            sketches = np.concatenate([sketches, _matrix(batch.column("sketch"))])
            end = int(np.searchsorted(paths, paths[-1]))  # the last bucket may go on
            if end:
                yield links(end)
                paths, ids, sketches = paths[end:], ids[end:], sketches[end:]
        if len(paths):
            yield links(len(paths))

    rows = members.join(texts, "id").select("path", "id", "sketch")
    return rows.repartition("path").sortWithinPartitions("path", "id").mapInArrow(join, "a long, b long, splits long")


def _stored(table: DataFrame, name: str) -> DataFrame:
    table.write.parquet(path := scratch_path(table.sparkSession, name))
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _met(texts: DataFrame, runs: range, similarity: float, bucket: int) -> DataFrame:
    """Links (a, b) of some runs, and the most ``splits`` of each text ``a`` whose buckets were split again."""
    members = _stored(_with_size(_first_paths(texts, runs, similarity)), "buckets")
    met, depth = [], 1
    while True:
        met.append(_join_buckets(members.where(F.col("size") <= bucket), texts, similarity, depth))
        large = members.where(F.col("size") > bucket)
        if large.isEmpty():
            break
        depth += 1
        met.append(large.select("id", F.lit(None).cast("long"), F.lit(depth).cast("long")))
        parted = _stored(_split_large(large, texts, similarity), "parted")
        found = parted.where("other is not null")
        met.append(found.select(F.least("id", "other"), F.greatest("id", "other"), F.lit(0).cast("long")))
        members = _stored(_with_size(parted.where("other is null").select("path", "id")), "buckets")
    return _stored(reduce(DataFrame.union, met).groupBy("a", "b").agg(F.max("splits").alias("splits")), "met")


def _looked_up(ids: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """Rows of ids, sent to every executor if they are counted to be few, so that texts stay where they are."""
    return F.broadcast(ids) if ids.count() <= most else ids


def similar_sets(values: np.ndarray, sizes: np.ndarray, second: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the number of similar ones and the position of one that connects it to them, or -1.

    ``values`` holds the sets one after another.  Members of the ``second``
    block are compared with the others only; without any, all are compared.
    """
    n = len(sizes)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    across = second.any()
    left, right = (np.flatnonzero(~second), np.flatnonzero(second)) if across else (np.arange(n), np.arange(n))
    common = np.zeros((len(left), len(right)))
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        some = slice(*np.searchsorted(column, [begin, begin + 8192]))
        held = np.zeros((n, min(8192, int(column[-1]) + 1 - begin)), np.float32)
        held[row[some], column[some] - begin] = 1
        common += held[left] @ held[right].T if across else held @ held.T
    alike = np.zeros((n, n), bool)
    alike[np.ix_(left, right)] = common >= similarity * (sizes[left, None] + sizes[right] - common)
    alike |= alike.T
    np.fill_diagonal(alike, False)
    via, new = np.full(n, -1), np.ones(n, bool)
    for start in range(n):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            more = np.flatnonzero(alike[at] & new)
            via[more], new[more] = at, False
            reached.extend(more.tolist())
    return alike.sum(1), via


def _with_blocks(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``members`` (id, component, leader, size) with ``near``, and the group's numbers of ``near_blocks`` and ``far_blocks``.

    Near are members of large groups within half the allowed distance of the
    leader.  Every two of them are similar, so their blocks need not meet.
    """
    large = members.where(F.col("size") > BLOCK)
    leaders = sets.join(_looked_up(large.select(F.col("leader").alias("id")).distinct()), "id", "left_semi")
    leaders = leaders.groupBy("component").agg(F.min_by("runs", "id").alias("leading"))
    common = F.size(F.array_intersect("runs", "leading"))
    close = common >= (1 + similarity) / 2 * (F.size("runs") + F.size("leading") - common)
    near = sets.join(leaders, "component").where(close).select("id").distinct().withColumn("near", F.lit(True))
    members = members.join(near, "id", "left").withColumn("near", F.coalesce("near", F.lit(False)))
    blocks = [F.ceil(F.count_if(c) / BLOCK).cast("int") for c in (F.col("near"), ~F.col("near"))]
    counts = members.groupBy("component").agg(
        F.count_if("near").alias("all_near"), blocks[0].alias("near_blocks"), blocks[1].alias("far_blocks")
    )
    return members.join(counts, "component")


def _compared(groups: DataFrame, met: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """(id, other, links): parts of each text's number of links, and links that connect all linked texts.

    ``groups`` has the ``component`` of each ``node``, and ``met`` the links
    (a, b) that connect it.  Members are dealt to blocks, and each pair of blocks
    that has to be compared is a piece of work of its own.
    """
    ends = met.select(F.col("a").alias("node")).union(met.select("b")).groupBy("node").count()
    sizes = groups.join(ends, "node").groupBy("component")
    sizes = sizes.agg(F.max_by("node", F.struct("count", "node")).alias("leader"), F.count("*").alias("size"))
    members = _stored(groups.join(sizes, "component").withColumnRenamed("node", "id"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                runs = [np.unique((shingles(v.as_py() or "", words) >> np.uint64(32)).astype(np.uint32)) for v in some.column("text")]
                ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                values = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(runs).view(np.int32)))
                columns = [some.column("doc_id"), some.column("component"), values]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "runs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, values = np.empty((0, 5), np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

        def links(end: int) -> pa.RecordBatch:
            out, places = [], np.concatenate([[0], np.cumsum(sizes)])
            edges = np.flatnonzero((keys[1:end, :3] != keys[: end - 1, :3]).any(1)) + 1
            for begin, stop in pairwise([0, *edges.tolist(), end]):
                # Repeated rows of a document are one text.
                ids, first = np.unique(keys[begin:stop, 4], return_index=True)
                rows = first + begin
                second = (keys[rows, 1] != keys[rows, 2]) & (keys[rows, 3] == keys[rows, 2])
                if len(ids) < 2 or (keys[begin, 1] != keys[begin, 2] and second.all()):
                    continue
                parts = np.concatenate([values[places[r] : places[r + 1]] for r in rows])
                count, via = similar_sets(parts, sizes[rows], second, similarity)
                linked = count > 0
                out.append(np.stack([ids, np.where(via < 0, ids, ids[via]), count], 1)[linked])
            found = np.concatenate([np.empty((0, 3), np.int64), *out])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], ["id", "other", "links"])

        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("component", "low", "high", "block", "id")]
            keys = np.concatenate([keys, np.stack(new, 1).astype(np.int64)])
            sizes = np.concatenate([sizes, np.diff(batch.column("runs").offsets.to_numpy())])
            values = np.concatenate([values, batch.column("runs").flatten().to_numpy()])
            differs = np.flatnonzero((keys[:, :3] != keys[-1, :3]).any(1))
            if len(differs):  # the last piece may go on
                end = int(differs[-1]) + 1
                yield links(end)
                keys, values, sizes = keys[end:], values[sizes[:end].sum() :], sizes[end:]
        if len(keys):
            yield links(len(keys))

    wanted = members.select(F.col("id").alias("doc_id"), "component")
    found = docs.join(_looked_up(wanted, MOST_SENT // 2), "doc_id").select("doc_id", "component", "text")
    found = _stored(found.mapInArrow(sets, "id long, component long, runs array<int>"), "sets")
    members = _stored(_with_blocks(members, found, similarity), "blocks")
    known = members.where("near and all_near > 1").select("id", F.col("leader").alias("other"), (F.col("all_near") - 1).alias("links"))

    # Far blocks come first.  They meet all blocks, and near ones only these.
    dealt = F.xxhash64("id")
    block = F.when(F.col("near"), F.col("far_blocks") + F.pmod(dealt, "near_blocks")).otherwise(F.pmod(dealt, "far_blocks"))
    met_blocks = F.col("far_blocks") + F.when(F.col("near"), 0).otherwise(F.col("near_blocks"))
    places = members.where(met_blocks > 0).select("id", block.cast("int").alias("block"), met_blocks.alias("met_blocks"))
    found = found.join(_looked_up(places, MOST_SENT // 2), "id")
    found = found.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("met_blocks") - 1)))
    found = found.select(
        "component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "runs"
    )
    pieces = found.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return pieces.mapInArrow(compare, "id long, other long, links long").union(known)


def near_duplicates(
    docs: DataFrame, *, similarity: float = 0.8, words: int = 5, recall: float = 0.99, bucket: int = 16384
) -> DataFrame:
    """Classes of near-duplicate documents: doc_id, ``class_id`` and ``n_links``, one row per row of ``docs``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored.  Two texts are linked if the sets of their runs of ``words`` words
    have a Jaccard similarity of ``similarity`` or more, and a class is
    everything that links connect; ``class_id`` is its smallest doc_id.
    ``n_links`` counts the links of the document's text to different texts;
    copies of a text share them.  Texts with the same set are copies, as are all
    texts without words and null texts.  Texts under ``words`` words are one
    run.  Rows without an id belong to the class of their text but do not name
    it.  Repeated rows are returned each, and an empty table gives no rows.

    A similar pair meets with probability ``recall`` or more; classes lose less,
    as they need one chain of links.  Buckets over ``bucket`` texts are split
    across the cluster before a task compares them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = _stored(_sketched(docs, words), "sketches")
    texts = sketched.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    texts = _stored(texts.where("id is not null"), "texts")
    compared = texts.where(F.col("content") != F.lit(_no_words())).select("id", "sketch")
    met, done, runs = None, 0, runs_needed(1, similarity, recall)
    while runs > done:
        new = _met(compared, range(done + 1, runs + 1), similarity, bucket)
        met, done = new if met is None else met.union(new), runs
        # Texts in buckets that were split more often than these runs allow for go on.
        enough = max(d for d in range(1, 100) if runs_needed(d, similarity, recall) <= done)
        deeper = new.where(F.col("b").isNull() & (F.col("splits") > enough))
        deepest = deeper.agg(F.max("splits")).first()[0]
        if deepest:
            # One split more, as further runs may find slightly deeper buckets.
            runs = runs_needed(deepest + 1, similarity, recall)
            compared = _stored(compared.join(deeper.select(F.col("a").alias("id")), "id", "left_semi"), "deeper")
    met = met.where("b is not null").select("a", "b").distinct()
    groups = _stored(connected_components(met), "groups")
    links = _stored(_compared(groups, met, docs, words, similarity), "links")
    degree = links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("n"))
    linked = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).join(degree, "node")
    classes = texts.select("content", "id").join(linked, F.col("id") == F.col("node"), "left")
    classes = classes.select(
        "content", F.coalesce("component", "id").alias("class_id"), F.coalesce("n", F.lit(0)).alias("n_links")
    )
    return sketched.select("doc_id", "content").join(classes, "content", "left").drop("content")


def without_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.  Rows without an id stay.

    Of rows that repeat both id and text one stays.  If an id stands for several
    texts, all of them stay as long as one is the first of its class.
    """
    rows = near_duplicates(docs, **options).where("doc_id is not null").groupBy("doc_id")
    ids = rows.agg(F.bool_and(F.col("doc_id") != F.col("class_id")).alias("spare"), (F.count("*") > 1).alias("repeated"))
    ids = _stored(ids.where("spare or repeated"), "spare")
    left = docs.join(_looked_up(ids.where("spare").select("doc_id")), "doc_id", "left_anti")
    repeated = ids.where("repeated and not spare").select("doc_id")
    if not repeated.isEmpty():
        repeated = _looked_up(repeated)
        once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        left = left.join(repeated, "doc_id", "left_anti").unionByName(once)
    return left.select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
