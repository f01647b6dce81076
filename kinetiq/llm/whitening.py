"""Whitening of embeddings by the leading eigenvectors of their covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

COMPONENTS = 16
#: Covariance products between two Rayleigh-Ritz steps.
DEGREE = 12
MAX_ROUNDS = 60
_BLOCKS = "n long, x binary"
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found: ``vectors`` has a unit eigenvector in each column."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def whole_entries(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, with each entry c of ``embedding`` as floor(``scale`` * c) + ``offset``.

    Rows are left out if the vector is null or holds a null, or an entry that is not finite.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: (F.floor(c.cast("double") * scale) + offset).cast("long"))
    return embeddings.where(F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, *, seed: int = 0) -> Whitening:
    """The leading eigenvectors of the covariance of the distinct vectors in ``x``.

    Chebyshev-filtered subspace iteration: a block of twice as many directions as are wanted is
    multiplied with the covariance again and again, in a polynomial that stays small on the rest
    of the spectrum. QR and a Rayleigh-Ritz step then part the directions, until the residual of
    each wanted one is down to rounding errors. The covariance itself is never built: every
    product is a pass over the centred rows, of which each task returns one small matrix.

    Vectors shorter than the longest are filled up with zeros. There are fewer components if the
    vectors vary in fewer directions, and none if all are equal or there are no rows.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.tobytes()], pa.binary())], ["n", "x"])

    fit = stored(vectors.select("x").distinct().mapInArrow(pack, _BLOCKS), "distinct-vectors")
    n = fit.agg(F.sum("n")).first()[0] or 0
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), np.empty(0), np.empty((width, 0)), 0.0, 0.0)
    tasks = fit.rdd.getNumPartitions()
    sums = _total(fit, tasks, width, np.int64, lambda x: x.sum(0))
    base, rest = np.divmod(sums, n)  # x - base is small, so that centring loses no digits

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base).astype(float) - rest / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        return _total(fit, tasks, width, float, lambda x: (c := centred(x)).T @ (c @ q)).reshape(q.shape) / n

    trace = float(_total(fit, tasks, width, float, lambda x: (centred(x) ** 2).sum(0)).sum()) / n
    size = min(width, 2 * components)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, size)))[0]
    lowest, last = None, np.inf
    for _ in range(MAX_ROUNDS):
        vq = covariance_times(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residuals = np.sqrt(((vq - q * values) ** 2).sum(0))
        worst = residuals[:components].max()
        if size == width or worst <= 1e-14 * values[0] or (worst <= 1e-10 * values[0] and worst > last / 2):
            break
        last = worst
        lowest = max(0.0, (values - residuals).min()) if lowest is None else lowest
        q = np.linalg.qr(_filtered(covariance_times, q, vq, lowest, values[-1]))[0]
    else:
        raise ArithmeticError(f"no convergence: the largest residual is {worst}")

    kept = int((values[:components] > 1e-12 * max(trace, 1e-300)).sum())
    values, q, vq = values[:kept], q[:, :kept], vq[:, :kept]
    error = np.abs(q.T @ vq / np.sqrt(np.outer(values, values)) - np.eye(kept)).max(initial=0.0)
    return Whitening(n, sums, values, q, trace, float(error))


def _filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, low: float, high: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to ``q``, that is small between ``low`` and ``high``."""
    centre, half = (low + high) / 2, max((high - low) / 2, 1e-9 * abs(high), 1e-300)
    before, now = q, (vq - centre * q) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (times(now) - centre * now) / half - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now


def _total(blocks: DataFrame, tasks: int, width: int, kind: type, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks, added up in each of ``tasks`` tasks and then in fewer."""

    def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added(part(np.frombuffer(x.as_py(), np.int64).reshape(-1, width)) for batch in batches for x in batch.column(1))

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added(np.frombuffer(x.as_py(), kind) for batch in batches for x in batch.column(0))

    def added(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in found:
            total = x.ravel() if total is None else total + x.ravel()
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    parts = blocks.mapInArrow(of_blocks, "total binary")
    if tasks > 256:
        parts = parts.repartition(int(tasks**0.5)).mapInArrow(of_parts, "total binary")
    return sum(np.frombuffer(row[0], kind) for row in parts.collect())


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Every vector's coordinates along the components of ``fit``, each with variance 1.

    Returns a row per vector and ``component``, numbered from 1 by falling variance: ``whitened``,
    the share ``explained`` of the whole variance, and what does not depend on the component: ``n``,
    the distinct vectors of the fit; ``deviation``, the sum over all entries of (n*x - sum)**2, null
    beyond 64 bits; and ``identity_error``, how far the whitened covariance is from the identity.
    """
    count = len(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, rest = np.divmod(fit.sums, max(fit.n, 1))
        axes = fit.vectors / np.sqrt(fit.values)
        for batch in batches:
            x = _matrix(batch.column(1), len(fit.sums))
            found = ((x - base).astype(float) - rest / fit.n) @ axes
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(found.size, fit.n)),
                    pa.array(_deviations(x, fit)).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(found.ravel()),
                    pa.array(np.tile(fit.values / fit.trace, len(x))),
                    pa.array(np.full(found.size, fit.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    if not count:
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    return vectors.select("vec_id", "x").mapInArrow(project, _WHITENED)


def _deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    apart = fit.n * (x - fit.sums // fit.n) - fit.sums % fit.n
    if len(x) and np.abs(apart).max(initial=0) ** 2.0 * x.shape[1] < 2.0**62:
        return (apart**2).sum(1).tolist()
    return [total if (total := sum(v * v for v in row)) < 2**63 else None for row in apart.tolist()]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrays of whole numbers as rows, filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows
