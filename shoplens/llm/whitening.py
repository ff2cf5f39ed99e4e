"""Whitening of embedding vectors: uncorrelated components of unit variance, strongest first.

Every task reduces its centred rows to one triangular factor by QR, block by
block, and the factors are stacked and reduced again until one is left.  Its
size depends on the vectors' length alone.  That factor is brought to
bidiagonal form by Householder reflections, its singular values come from the
dqds algorithm, and twisted factorisations give the directions.  The rows'
products with each other are never formed, so small variances keep their
digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = np.finfo(float).eps
_BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns from ``count`` vectors.

    ``sums`` are their sums by dimension, exact for whole numbers.  ``scales``
    turn centred vectors into whitened ones; a component without variance has
    NaN there.  ``explained`` are the components' shares of the whole variance.
    """

    count: int
    sums: list
    scales: np.ndarray
    explained: list[float]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.count, self.sums)


def is_usable(column: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(column) > 0), F.lit(False))


# ---------------------------------------------------------------- one small matrix


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with ``a = U B V'`` for a square ``a``, by Householder reflections."""
    a, n = a.astype(float), len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by dqds."""
    todo, found = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)], []
    while todo:
        q, e, shifted = todo.pop()
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (shifted + min(q[i], q[i + 1]))), None)
        if len(q) == 1:
            found.append(q[0] + shifted)
        elif cut is not None:
            todo += [(q[: cut + 1], e[:cut], shifted), (q[cut + 1 :], e[cut + 1 :], shifted)]
        else:
            q, e, rests = _qd_step(q, e, 0.0)
            # The inverses of the rests add up to those of all squares, so this is below the smallest square.
            least = 0.0 if min(rests) <= 0 else (1 - 1e-12) / sum(1 / r for r in rests)
            moved = _qd_step(q, e, least)
            if least and min(moved[2]) >= 0:
                q, e, shifted = moved[0], moved[1], shifted + least
            todo.append((q, e, shifted))
    return np.sort(found)[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One transform that lowers all squares by ``shift``; negative rests say that the shift was too large."""
    rests, new_q, new_e = [q[0] - shift], [], []
    for i, off in enumerate(e):
        new_q.append(rests[-1] + off)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        rests.append(rests[-1] * ratio - shift)
    return [*new_q, rests[-1]], new_e, rests


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (columns) of an upper bidiagonal matrix for some of its squared singular values.

    A factorisation that is twisted at place r gives a vector from the
    neighbourhood of its square.  The place with the smallest remainder is
    best; squares close to each other take further places until their vectors
    are independent.
    """
    n, found = len(diagonal), np.zeros((len(diagonal), 0))
    size = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0)) or 1.0
    least = EPS**2  # stands for zero in divisions
    a = np.where(np.abs(diagonal) < size * least, least, diagonal / size)
    pivots, factors = a**2, above / size / a[:-1]
    for square in np.asarray(squares) / size**2:
        down, up = np.zeros(n - 1), np.zeros(n - 1)
        s, p = np.full(n, -square), np.full(n, pivots[-1] - square)
        for i in range(n - 1):
            down[i] = factors[i] * pivots[i] / ((s[i] + pivots[i]) or least)
            s[i + 1] = down[i] * factors[i] * s[i] - square
        for i in range(n - 2, -1, -1):
            ratio = pivots[i] / ((factors[i] ** 2 * pivots[i] + p[i + 1]) or least)
            up[i] = factors[i] * ratio
            p[i] = p[i + 1] * ratio - square
        best, best_size = None, 0.0
        for r in np.argsort(np.abs(s + p + square), kind="stable"):
            z = np.zeros(n)
            z[r] = 1.0
            for i in range(r - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(r, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found @ (found.T @ z)
            own = np.linalg.norm(z)
            if own > best_size:
                best, best_size = z / own, own
            if best_size > 0.5:
                break
        found = np.column_stack([found, best - found @ (found.T @ best)])
    return found


# ---------------------------------------------------------------- all rows


def _blocks(column: pa.Array, width: int | None = None) -> Iterator[np.ndarray]:
    """The vectors of a column as matrices, one for each length (or for ``width`` alone)."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes) if width is None else [width]:
        same = column.filter(pa.array(sizes == size))
        yield same.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(rows: np.ndarray, count: int, sums: list) -> np.ndarray:
    # Whole numbers near the means go first: large vectors with small differences lose nothing.
    near = [round(s / count) for s in sums]
    return (rows - np.array(near, rows.dtype)) - np.array([(s - count * m) / count for s, m in zip(sums, near, strict=True)])


def _totals(vectors: DataFrame, column: str) -> tuple[int, list]:
    """Number and sums by dimension of the vectors of the most common length (of equally common ones the longest)."""
    whole = isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)
    number = "long" if whole else "double"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for rows in _blocks(batch.column(0)):
                seen, so_far = sums.get(rows.shape[1], (0, 0))
                sums[rows.shape[1]] = seen + len(rows), so_far + rows.sum(0, np.int64 if whole else float)
        found = [{"size": k, "rows": n, "sums": s.tolist()} for k, (n, s) in sums.items()]
        kinds = [("size", pa.int32()), ("rows", pa.int64()), ("sums", pa.list_(pa.int64() if whole else pa.float64()))]
        yield pa.RecordBatch.from_pylist(found, pa.schema(kinds))

    parts = vectors.select(column).mapInArrow(add_up, f"size int, rows long, sums array<{number}>")
    by_place = parts.select("size", "rows", F.posexplode("sums")).groupBy("size", "pos").agg(F.sum("rows").alias("rows"), F.sum("col").alias("total"))
    totals = F.transform(F.array_sort(F.collect_list(F.struct("pos", "total"))), lambda p: p["total"])
    row = by_place.groupBy("size").agg(F.max("rows").alias("rows"), totals.alias("sums")).orderBy(F.desc("rows"), F.desc("size")).first()
    return (row["rows"], row["sums"]) if row else (0, [])


def _triangle(vectors: DataFrame, column: str, count: int, sums: list) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    width = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        left = np.zeros((0, width))
        for rows in blocks:
            for at in range(0, len(rows), _BLOCK):
                left = np.linalg.qr(np.vstack([left, rows[at : at + _BLOCK]]), "r")
        if len(left):
            yield pa.RecordBatch.from_arrays([pa.array([left.tobytes()])], ["factor"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(_centred(rows, count, sums) for b in batches for rows in _blocks(b.column(0), width))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(f.as_py()).reshape(-1, width) for b in batches for f in b.column(0))

    factors = vectors.select(column).mapInArrow(first, "factor binary")
    some = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    last = factors.repartition(some).mapInArrow(again, "factor binary").repartition(1).mapInArrow(again, "factor binary").first()
    found = np.frombuffer(last["factor"]).reshape(-1, width)
    return np.vstack([found, np.zeros((width - len(found), width))])


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors of the most common length; None if there are none.

    Repeated rows count each time.  Fewer dimensions than ``components`` give
    fewer components.
    """
    vectors = vectors.where(is_usable(column))
    count, sums = _totals(vectors, column)
    if not count:
        return None
    diagonal, above, turned = bidiagonal(_triangle(vectors, column, count, sums))
    squares = squared_singular_values(diagonal, above)
    top = squares[:components]
    directions = turned @ right_vectors(diagonal, above, top)
    there = top > (len(sums) * EPS) ** 2 * max(top[0], np.finfo(float).tiny)
    scales = directions * np.sqrt(count / np.where(there, top, np.nan))
    return Whitening(count, sums, scales, (top / (squares.sum() or np.nan)).tolist())


def whiten(vectors: DataFrame, learnt: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with a column ``whitened``, which replaces one of that name.

    It is null for vectors that cannot be used or have another length, and
    holds null for components without variance.
    """
    width = len(learnt.sums)
    kept = vectors.drop("whitened")
    usable = F.when(is_usable(column) & (F.size(column) == width), F.col(column))
    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(batch.num_columns - 1)
            there = given.is_valid().to_numpy(zero_copy_only=False)
            rows = learnt.centred(next(_blocks(given.drop_null(), width))) @ learnt.scales
            values = pa.array(rows.ravel(), mask=np.isnan(rows.ravel()))
            ends = np.concatenate([[0], np.cumsum(there * rows.shape[1])]).astype(np.int32)
            offsets = pa.array(ends, mask=np.append(~there, False))
            found = pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], schema.names)

    return kept.withColumn("usable vector", usable).mapInArrow(project, schema)


def identity_error(components: int) -> Column:
    """Aggregate: how far the covariance of column ``whitened`` is from the identity, at its worst entry."""
    parts = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = [F.abs(F.covar_pop(parts[i], parts[j]) - F.lit(float(i == j))) for i in range(components) for j in range(i + 1)]
    return F.array_max(F.array(*errors))
