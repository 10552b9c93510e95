"""Whitening of embeddings: rotate and scale them so that their covariance is the identity.

Blocks of rows are reduced to triangular factors where they lie, and factors are
merged pairwise until one small matrix R with the covariance's eigenvectors is
left.  Householder reflections make R bidiagonal, the dqds iteration finds its
singular values to high relative accuracy, and twisted factorisations give one
vector for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tidemark.session import cut_lineage

SCALE = 64
OFFSET = 1_000_000
LARGEST = float(1 << 32)  # entries beyond this size are cut to it, so that sums stay whole numbers
BLOCK_VALUES = 1 << 21  # values in one block of rows
MERGE = 32  # triangular factors merged by one task
_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V with ``matrix @ V = U @ bidiagonal`` (Householder reflections)."""
    a = matrix.astype(float).copy()
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One step of the differential qd transform; nothing where the shift passes the least eigenvalue."""
    d = q[0] - shift
    new_q, new_e, track = [], [], [d]
    for k in range(len(e)):
        if d < 0:
            return None
        top = d + e[k]
        ratio = q[k + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if top else q[k + 1] - shift
        track.append(d)
    return (new_q + [d], new_e, track) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, by dqds with shifts from both sides.

    The least eigenvalue of the rest lies between the harmonic sum and the
    minimum of the values that a step without a shift passes.
    """
    found = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, total = parts.pop()
        while len(q) > 1:
            tiny = _EPS**2 * (total + max(q))
            cut = next((k for k in range(len(e) - 1, -1, -1)
                        if e[k] <= tiny or e[k] <= _EPS**2 * min(q[k] + total, q[k + 1] + total)), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], total))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, track = _dqds(q, e, 0.0)
            high = min(track)
            if high <= 0:
                continue
            low = 1 / sum(1 / d for d in track)
            for shift in (high * (1 - 1e-3), (low * high) ** 0.5, low * (1 - 4 * len(q) * _EPS)):
                step = _dqds(q, e, shift)
                if step:
                    q, e, total = step[0], step[1], total + shift
                    break
        found.append(q[0] + total)
    return np.sort(np.array(found))[::-1]


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue, B being bidiagonal, from the best twisted factorisation."""
    n = len(diagonal)
    d = diagonal**2
    ell = np.divide(above, diagonal[:-1])
    floor = _EPS * np.finfo(float).tiny**0.5 + _EPS * _EPS * max(d.max(), value)
    keep = lambda x: x if abs(x) > floor else floor
    down, up, s, p = np.zeros(n), np.zeros(n), np.empty(n), np.empty(n)
    s[0] = -value
    for k in range(n - 1):
        pivot = keep(s[k] + d[k])
        down[k] = d[k] * ell[k] / pivot
        s[k + 1] = down[k] * ell[k] * s[k] - value
    p[n - 1] = d[n - 1] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / keep(d[k] * ell[k] ** 2 + p[k + 1])
        up[k] = ell[k] * ratio
        p[k] = p[k + 1] * ratio - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def principal_axes(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of R'R and their unit eigenvectors as columns; directions without spread are left out."""
    size = np.abs(triangle).max(initial=0.0)
    if not size:
        return np.empty(0), np.empty((len(triangle), 0))
    diagonal, above, right = bidiagonalise(triangle / size)
    # A zero on the diagonal would divide by zero; this moves no singular value by more than rounding does.
    diagonal[np.abs(diagonal) < _EPS**2] = _EPS**2
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(triangle) * _EPS) ** 2 * values[0]]
    vectors = np.empty((len(triangle), len(values)))
    dense = None
    first = 0
    for k, value in enumerate(values):
        z = _twisted_vector(diagonal, above, value)
        if k and values[k - 1] - value > 1e-6 * values[k - 1]:
            first = k
        if first < k:
            # Vectors of close values may lean on each other: turn them upright and solve once more.
            if dense is None:
                b = np.diag(diagonal) + np.diag(above, 1)
                dense = b.T @ b
            near = vectors[:, first:k]
            start = np.random.default_rng(k).standard_normal(len(z))
            for z in (z, z + start):
                z = z - near @ (near.T @ z)
                if np.linalg.norm(z) > 0.1:
                    break
            for _ in range(3):
                z = np.linalg.solve(dense - value * (1 + 4 * _EPS) * np.eye(len(z)), z / np.linalg.norm(z))
                z /= np.linalg.norm(z)
                for _ in range(2):
                    z -= near @ (near.T @ z)
        vectors[:, k] = z / np.linalg.norm(z)
    return values * size**2, right @ vectors


def _whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors of a batch, one pair for each length; unusable rows are left out."""
    column = batch.column(1)
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = column.flatten()
    entries = np.asarray(values.cast(pa.float64()).fill_null(np.nan))
    ends = np.cumsum(lengths)
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        block = entries[(ends[rows] - width)[:, None] + np.arange(width)]
        good = np.isfinite(block).all(1)
        yield rows[good], np.floor(np.clip(block[good] * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def _merge_factors(parts: list[dict]) -> dict:
    """One factor for several blocks: their triangles, and a row for each difference between their means."""
    n, sums, triangle = 0, None, None
    for part in parts:
        more, mean = part["n"], np.asarray(part["sums"], float) / part["n"]
        factor = np.frombuffer(part["triangle"]).reshape(-1, len(mean))
        if n:
            gap = (mean - np.asarray(sums, float) / n) * np.sqrt(n * more / (n + more))
            triangle = np.linalg.qr(np.vstack([triangle, factor, gap]), mode="r")
            sums = [a + b for a, b in zip(sums, part["sums"])]
        else:
            triangle, sums = factor, list(part["sums"])
        n += more
    return {"width": len(sums), "n": n, "sums": sums, "triangle": np.ascontiguousarray(triangle).tobytes()}


_FACTOR = pa.schema([("width", pa.int64()), ("part", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                     ("triangle", pa.binary())])
_FACTOR_DDL = "width bigint, part bigint, n bigint, sums array<bigint>, triangle binary"


@dataclass
class Whitening:
    """Directions of whitening, fitted to ``n`` vectors of one length with the given sums."""

    n: int
    sums: list[int]
    values: np.ndarray  # eigenvalues of the covariance, falling
    axes: np.ndarray  # one unit eigenvector per column
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly where it fits 64 bits."""
        fits = self.n * (int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0) // self.n + 1) < 1 << 62
        return x * self.n - np.array(self.sums) if fits else x.astype(object) * self.n - np.array(self.sums, object)

    def project(self, centred: np.ndarray, components: int) -> np.ndarray:
        return (centred.astype(float) / self.n) @ (self.axes[:, :components] / np.sqrt(self.values[:components]))


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit to all usable vectors of the commonest length (ties: the longer); nothing if there are none.

    ``vectors`` has an id and an array column.  Only triangular factors leave
    the tasks: they have as many rows and columns as a vector has entries.
    """
    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict] = {}
        for batch in batches:
            for rows, x in _whole_vectors(batch):
                width = x.shape[1]
                step = max(1, BLOCK_VALUES // width)
                for at in range(0, len(x), step):
                    block = x[at : at + step]
                    sums = block.sum(0)
                    part = {"n": len(block), "sums": sums.tolist(), "triangle": np.linalg.qr(
                        (block * len(block) - sums).astype(float) / len(block), mode="r").tobytes()}
                    held[width] = _merge_factors([held[width], part]) if width in held else part
        rows = [{"width": width, "part": TaskContext.get().partitionId(), **part} for width, part in held.items()]
        yield pa.RecordBatch.from_pylist(rows, _FACTOR)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.Table.from_pylist([{**_merge_factors(rows), "part": rows[0]["part"] // MERGE}], _FACTOR)

    factors = cut_lineage(vectors.mapInArrow(reduce_rows, _FACTOR_DDL), "factors")
    best = factors.groupBy("width").agg(F.sum("n").alias("n"), F.max("part").alias("last")).orderBy(F.desc("n"), F.desc("width")).first()
    if best is None:
        return None
    factors, last = factors.filter(F.col("width") == best["width"]), best["last"]
    while last >= MERGE:
        factors = cut_lineage(factors.groupBy((F.col("part") / MERGE).cast("bigint").alias("group")).applyInArrow(merge, _FACTOR_DDL), "factors")
        last //= MERGE
    whole = _merge_factors([r.asDict() for r in factors.orderBy("part").collect()])
    triangle = np.frombuffer(whole["triangle"]).reshape(-1, best["width"])
    square = np.zeros((best["width"], best["width"]))
    square[: len(triangle)] = triangle
    values, axes = principal_axes(square)
    return Whitening(whole["n"], whole["sums"], values / whole["n"], axes, float((triangle**2).sum()) / whole["n"])


def _identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, in any entry."""
    width = len(model.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros((components, components)), np.zeros(components)
        for batch in batches:
            for _, x in _whole_vectors(batch):
                if x.shape[1] == width:
                    w = model.project(model.centred(x), components)
                    total += w.T @ w
                    sums += w.sum(0)
        row, column = np.indices((components + 1, components)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(np.vstack([total, sums]).ravel())],
                                         ["row", "column", "value"])

    cells = (vectors.mapInArrow(products, "row bigint, column bigint, value double")
             .groupBy("row", "column").agg(F.sum("value").alias("value")).collect())
    found = np.zeros((components + 1, components))
    for row, column, value in cells:
        found[row, column] = value / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(components)).max())


def whiten(rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id", components: int = 32) -> DataFrame:
    """One row per vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    An entry c counts as the whole number ``floor(64 * c) + 1000000``.  Rows
    are left out when their vector is null, empty, holds a null or an entry
    that isn't finite, or is of another length than most vectors.  Repeated
    rows all count.  Components run from 1 by falling variance, up to
    ``components``; directions in which the vectors don't differ have none, so
    a table of equal vectors gives no rows.  ``deviation`` is the exact sum of
    ``(n * x - sums)^2``, or null where that passes 64 bits.
    """
    given = rows.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    schema = f"{row_id} bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit_whitening(given)
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema)
    # Offsetting all entries moves their sums but no difference, so the model works without the offset.
    kept = min(components, len(model.values))
    error = _identity_error(given, model, kept)
    width = len(model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _whole_vectors(batch):
                if x.shape[1] != width or not len(x):
                    continue
                centred = model.centred(x)
                if centred.dtype == object or width * int(np.abs(centred).max()) ** 2 >= 1 << 63:
                    exact = [sum(int(v) ** 2 for v in row) for row in centred]
                    deviation = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
                else:
                    deviation = pa.array((centred**2).sum(1))
                each = np.repeat(np.arange(len(x)), kept)
                whitened = model.project(centred, kept).ravel()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at[each])), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)), deviation.take(pa.array(each)), pa.array(whitened),
                    pa.array(np.tile(model.values[:kept] / model.trace, len(x))), pa.array(np.full(len(each), error))],
                    [row_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(apply, schema)
