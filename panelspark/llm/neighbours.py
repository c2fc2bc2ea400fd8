"""Nearest neighbours by largest inner product, with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 8_192  # most vectors, and most queries, that meet in one task at a time


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(-1, n // (2 * step), 2, step)
        x = np.concatenate((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(-1, n)
        step *= 2
    return x / np.sqrt(n)


def rotated(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Coordinates along all signed axes after a pseudo-rotation: three rounds
    of random signs and a Hadamard transform."""
    width = 1 << max(x.shape[1] - 1, 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng((seed, table)).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    return np.concatenate((x, -x), axis=1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that has a direction: null, empty and zero
    vectors and those with null, NaN or infinite parts are left out."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        finite & F.exists("v", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 20,
            tables: int = 4, probe_scale: float = 0.5, probe_power: float = 0.9, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    Each vector lies in one bucket of every table: its power-of-two band of
    lengths and the signed axis nearest to its rotated direction. A query visits
    buckets in order of the inner product that their axis and band promise,
    until they hold ``probe_scale * n ** probe_power`` entries for each table,
    where ``n`` vectors are searched, and 2 ``k`` at least, as ``k`` are wanted. So
    the comparisons of a query grow more slowly than the table, whose neighbours
    lie closer the more vectors there are. Candidates are
    compared exactly, in double precision. Dealing buckets into groups of
    bounded size keeps a large bucket, such as many copies of one vector, from
    landing in one task; no candidate is dropped.

    Queries are the usable rows (see :func:`usable`) where ``is_query`` holds;
    a query's own id isn't among its results. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and repeated
    rows of one id count once. All vectors must have the same length.
    """
    points = usable(vectors, id_col, vector_col)
    asked = usable(vectors.where(is_query), id_col, vector_col)

    def unit(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        x = np.stack(frame["v"]).astype(float)
        length = np.linalg.norm(x, axis=1)
        return x / length[:, None], np.floor(np.log2(length)).astype(int)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x, band = unit(frame)
                for t in range(tables):
                    yield frame.assign(tab=t, band=band, axis=rotated(x, t, seed).argmax(axis=1))

    placed = points.mapInPandas(place, "id long, v array<double>, tab int, band int, axis int")
    # At most tables x bands x axes rows, whatever the number of vectors.
    buckets = placed.groupBy("tab", "band", "axis").agg(F.count("*").alias("n")).orderBy("tab", "band", "axis").toPandas()
    where, sizes = buckets[["tab", "band", "axis"]].to_numpy(), buckets["n"].to_numpy()
    total = int(sizes.sum())
    target = tables * max(probe_scale * (total / tables) ** probe_power, 2 * k)
    chunks = {tuple(w): -(-int(n) // GROUP_ROWS) for w, n in zip(where.tolist(), sizes)}
    query_chunks = -(-asked.count() // GROUP_ROWS)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for lo in range(0, len(whole) if total else 0, 256):
                frame = whole.iloc[lo : lo + 256]
                x, _ = unit(frame)
                axes = np.stack([rotated(x, t, seed) for t in range(tables)], axis=1)
                promise = axes[:, where[:, 0], where[:, 2]] * np.exp2(where[:, 1].astype(float))
                order = np.argsort(-promise, axis=1, kind="stable")
                gathered = np.cumsum(sizes[order], axis=1)
                probes = (gathered - sizes[order] < target)
                row, at = np.nonzero(probes)
                hit = where[order[row, at]]
                yield pd.DataFrame({"id": frame["id"].to_numpy()[row], "v": frame["v"].to_numpy()[row], "tab": hit[:, 0], "band": hit[:, 1], "axis": hit[:, 2]})

    def dealt(frame: DataFrame, own: str, other: str, own_chunks, other_chunks) -> DataFrame:
        """Each row in one chunk of its side, meeting all chunks of the other."""
        mine = F.pmod(F.xxhash64("id"), own_chunks).cast("int")
        return frame.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), (other_chunks - 1).cast("int"))))

    split = {k: n for k, n in chunks.items() if n > 1}
    of_bucket = F.coalesce(F.create_map(*[x for key, n in split.items() for x in (F.lit("/".join(map(str, key))), F.lit(n))])[
        F.concat_ws("/", "tab", "band", "axis")], F.lit(1)) if split else F.lit(1)
    of_queries = F.lit(max(query_chunks, 1))
    by = ["tab", "band", "axis", "chunk", "query_chunk"]
    left = dealt(asked.mapInPandas(visit, placed.schema), "query_chunk", "chunk", of_queries, of_bucket)
    right = dealt(placed, "chunk", "query_chunk", of_bucket, of_queries)

    def compare(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(near):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        near = near.drop_duplicates("id")
        ids, x, out = near["id"].to_numpy(), np.stack(near["v"]), []
        for q, v in zip(queries["id"], queries["v"]):
            rough = x @ v
            rough[ids == q] = -np.inf
            floor = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            best = np.flatnonzero((rough >= floor - 1e-9 * (1 + abs(floor))) & (ids != q) if np.isfinite(floor) else ids != q)
            exact = (x[best] * v).sum(axis=1)
            top = np.lexsort((ids[best], -exact))[:k]
            out.append(pd.DataFrame({"query_id": q, "vec_id": ids[best][top], "score": exact[top]}))
        return pd.concat(out)

    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
