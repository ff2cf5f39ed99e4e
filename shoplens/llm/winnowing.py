"""Document fingerprints by winnowing.

Every run of K characters is hashed, and of each WINDOW consecutive hashes the
smallest is kept.  Any text of ``K + WINDOW - 1`` characters or more that two
documents share therefore leaves a common hash in both fingerprints, and the
positions say where.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

K, WINDOW = 16, 24
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _run_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """Polynomial hash of each run of ``k`` values, built from runs of half the length."""
    if k == 1:
        return codes
    half = _run_hashes(codes, k // 2)
    n, power = len(codes) - 2 * (k // 2) + 1, np.uint64(pow(_BASE, k // 2, 1 << 64))
    both = half[:n] * power + half[k // 2 : k // 2 + n]
    return both[: len(codes) - k + 1] * np.uint64(_BASE) + codes[k - 1 :] if k % 2 else both


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the kept runs in text order; of equal hashes in a window the last is kept.

    A shorter text than one run is a run of its own, an empty one has no fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    hashes = _run_hashes(codes, min(k, len(codes)))
    hashes = ((hashes ^ (hashes >> np.uint64(29))) * _MIX) >> np.uint64(32)
    # Hash and distance from the end in one number: the smallest is the last of the least.
    keys = (hashes << np.uint64(32)) | np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    size, window = 1, min(window, len(hashes))
    least = keys
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < window:
        least = np.minimum(least[: len(keys) - window + 1], least[window - size :])
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    positions = len(hashes) - 1 - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (kept >> np.uint64(32)).astype(np.uint32), positions.astype(np.int32)


def fingerprinted(docs: DataFrame, texts: Sequence[str] = ("text",), *, k: int = K, window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``<name>_prints`` of (hashes, positions) for each text column.

    Existing columns of that name are replaced.  A null text is like an empty
    one and has empty lists.  Texts are read whole, each row on its own: equal
    texts have equal fingerprints, and an empty table stays empty.
    """
    kept = docs.drop(*[f"{t}_prints" for t in texts])
    prints = T.StructType().add("hashes", T.ArrayType(T.LongType())).add("positions", T.ArrayType(T.IntegerType()))
    schema = T.StructType(list(kept.schema.fields))
    for name in texts:
        schema = schema.add(f"{name}_prints", prints)

    def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts), kind))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch, columns = whole.slice(begin, 1000), []
                for name in texts:
                    found = [winnow(value.as_py() or "", k, window) for value in batch.column(name)]
                    hashes = lists([h.astype(np.int64) for h, _ in found], pa.int64())
                    places = lists([p for _, p in found], pa.int32())
                    columns.append(pa.StructArray.from_arrays([hashes, places], ["hashes", "positions"]))
                names = [*batch.schema.names, *[f"{t}_prints" for t in texts]]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    return kept.mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    first, second = F.col(f"{a}_prints.hashes"), F.col(f"{b}_prints.hashes")
    common = F.size(F.array_intersect(first, second))
    return F.coalesce(F.try_divide(common, F.size(F.array_union(first, second))), F.lit(1.0))


def written(name: str) -> Column:
    """A fingerprint as text: ``hash:position`` in text order."""
    both = F.arrays_zip(f"{name}_prints.hashes", f"{name}_prints.positions")
    return F.array_join(F.transform(both, lambda p: F.concat_ws(":", F.lower(F.hex(p.hashes)), p.positions)), " ")


def compare_versions(docs: DataFrame, edited: str, other: str) -> DataFrame:
    """Fingerprints of ``text`` and its ``edited`` form, and their likeness to each other and to an ``other`` text."""
    found = fingerprinted(docs, ["text", edited, other])
    return found.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        written("text").alias("fingerprint"),
        written(edited).alias("edited_fingerprint"),
        likeness("text", edited).alias("near_edited"),
        likeness("text", other).alias("near_next"),
    )
