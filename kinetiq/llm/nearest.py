"""Exact k best matches by inner product, on data grouped around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

PIVOTS = 256
BLOCK_ROWS = 16_384
_GROUPED = "vec_id long, vector array<double>, cell int, distance double"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, with each component x as floor(``scale`` * x).

    Rows are left out if the id or the vector is null or empty, or if a component is null or
    not finite.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select("vec_id", scaled.alias("vector"))


def best_matches(vectors: DataFrame, is_query: str, k: int = 10, *, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each vector that meets ``is_query``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as doubles; ``is_query``
    is an SQL condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; of equal scores the smaller ``vec_id`` comes first. Queries get fewer rows if there
    are fewer candidates. Vectors of different lengths are compared as if the shorter ended in
    zeros. Rows that repeat an id are candidates each.

    Every vector joins the cell of its nearest pivot. A cell's radius bounds its inner products
    with a query from above, and the k-th best pivot bounds the result from below, so a query
    is sent only to cells that can hold a result. Cells and their queries are solved in blocks
    of ``block_rows``, however many equal vectors there are. Sums are exact below 2**53.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    width = max((len(r["vector"]) for r in sample), default=1)
    known = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in sample], np.int64), _matrix([r["vector"] for r in sample], width)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = known.value[1]
        for batch in batches:
            x = _matrix(batch.column(1).to_pylist(), points.shape[1])
            cut = x[:, : points.shape[1]]
            apart = (cut**2).sum(1)[:, None] - 2 * cut @ points.T + (points**2).sum(1)
            cell = apart.argmin(1)
            rest = x.copy()
            rest[:, : points.shape[1]] -= points[cell]
            distance = np.sqrt((rest**2).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cell, pa.int32()), pa.array(distance)], ["vec_id", "vector", "cell", "distance"])

    grouped = stored(vectors.mapInArrow(assign, _GROUPED), "cells")
    cells = {r["cell"]: (r["radius"], r["n"]) for r in grouped.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    bounds = spark.sparkContext.broadcast(cells)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = known.value
        cell = np.array(sorted(bounds.value), np.int64)
        radius = np.array([bounds.value[c][0] for c in cell.tolist()])
        for batch in batches:
            x = _matrix(batch.column(1).to_pylist(), points.shape[1])
            near = x[:, : points.shape[1]] @ points.T
            norm = np.sqrt((x**2).sum(1))
            others = np.where(ids[None, :] == batch.column(0).to_numpy()[:, None], -np.inf, near)
            least = np.partition(others, -k, axis=1)[:, -k] if others.shape[1] >= k else np.full(len(x), -np.inf)
            reach = near[:, cell] + norm[:, None] * radius[None, :]
            row, at = np.nonzero(reach * (1 + np.sign(reach) * 1e-9) + 1e-6 >= least[:, None])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(cell[at], pa.int32())], ["vec_id", "vector", "cell"])

    visits = stored(grouped.where(is_query).select("vec_id", "vector").mapInArrow(visit, "vec_id long, vector array<double>, cell int"), "visits")
    asked = dict(visits.groupBy("cell").count().collect())
    blocks = spark.createDataFrame(
        [(c, -(-n // block_rows), -(-asked[c] // block_rows)) for c, (_, n) in cells.items() if c in asked], "cell int, parts int, turns int"
    )
    salt = F.xxhash64("vec_id", F.lit(3))
    data = grouped.drop("distance").join(F.broadcast(blocks), "cell")  # a row per pivot
    data = data.select("vec_id", "vector", "cell", F.pmod(salt, "parts").alias("part"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    queries = visits.join(F.broadcast(blocks), "cell")
    queries = queries.select("vec_id", "vector", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.pmod(salt, "turns").cast("int").alias("turn"))

    def solve(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("vec_id")
        size = max((len(v) for side in (asking, held) for v in side["vector"]), default=1)
        a, b = _matrix(list(asking["vector"]), size), _matrix(list(held["vector"]), size)
        ids, found = held["vec_id"].to_numpy(), []
        for i in range(0, len(a), 512):
            scores = a[i : i + 512] @ b.T
            own = asking["vec_id"].to_numpy()[i : i + 512]
            scores[own[:, None] == ids[None, :]] = -np.inf
            for query, row in zip(own, scores, strict=True):
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                at = np.flatnonzero((row >= least) & (row > -np.inf))
                at = at[np.argsort(-row[at], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["cell", "part", "turn"]
    local = queries.groupBy(keys).cogroup(data.groupBy(keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest, and to ``width`` at least."""
    size = max([width, *map(len, vectors)])
    if all(len(v) == size for v in vectors):
        return np.array([np.asarray(v, float) for v in vectors]).reshape(len(vectors), size)
    rows = np.zeros((len(vectors), size))
    for row, v in zip(rows, vectors, strict=True):
        row[: len(v)] = v
    return rows
