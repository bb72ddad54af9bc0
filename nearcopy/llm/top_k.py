"""Exact top-k inner-product search by columnar branch and bound.

Vectors are stored dimension by dimension. For a query, inner products are
accumulated a block of dimensions at a time over all candidates. What the
remaining dimensions can still add is bounded by the product of the remaining
norms (Cauchy-Schwarz), so after each block every candidate whose best case is
below the k-th best worst case is dropped and the survivors are compacted. The
result is exact. (After de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN
Search on Vertically Decomposed Data", 2002.)

Queries and candidates are hashed into blocks of bounded size, and each pair of
blocks is one group of one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors per block; one task holds one block of each kind.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
# Dimensions accumulated between two rounds of pruning.
DIMENSIONS = 16
FOUND = "query_id long, id long, score long"


def to_matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of integers as rows; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, v in enumerate(vectors):
        out[row, : len(v)] = v
    return out


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> Iterator[tuple]:
    """Per query the ids and scores of its ``k`` best candidates, ties to smaller ids."""
    width = max(queries.shape[1], candidates.shape[1], 1)
    queries, columns = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, candidates))
    columns = np.ascontiguousarray(columns.T)
    exact = np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0) * width < 2**53
    cuts = list(range(0, width, DIMENSIONS)) + [width]
    # Norms of what is left after each block of dimensions, a little enlarged for rounding.
    left_q = [np.sqrt((queries[:, c:] ** 2).sum(axis=1)) * (1 + 1e-9) for c in cuts[1:]]
    left_c = [np.sqrt((columns[c:] ** 2).sum(axis=0)) * (1 + 1e-9) for c in cuts[1:]]
    for i, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[i])
        score = np.zeros(len(alive))
        for block, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            score = score + query[a:b] @ (columns[a:b] if len(alive) == columns.shape[1] else columns[a:b, alive])
            if len(alive) > k:
                reach = left_q[block][i] * left_c[block][alive]
                floor = np.partition(score - reach, -k)[-k]
                keep = score + reach >= floor - 1e-9 * abs(floor)
                alive, score = alive[keep], score[keep]
        if exact:
            score = score.astype(np.int64)
        else:  # products beyond 2**53 need whole numbers throughout
            score = np.array([sum(int(x) * int(y) for x, y in zip(query, columns[:, c], strict=True)) for c in alive], object)
        best = sorted(zip((-score).tolist(), ids[alive].tolist(), strict=True))[:k]
        yield from ((query_ids[i], key, -s) for s, key in best)


def top_k(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    Components become ``floor(scale * x)``, so scores are whole numbers and the
    same on every machine. ``is_query`` is a condition on ``vectors`` that picks
    the queries; candidates are all rows but the query's own. Ties go to the
    smaller id, and a query with fewer candidates gets them all. Vectors that
    are NULL or hold NULL, NaN or infinite components take no part.
    """
    vector = F.col(f"`{vector_col}`")
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    clean = vectors.where(usable).select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
    )
    n, asked = clean.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    rows, columns = max(1, math.ceil(asked / QUERY_BLOCK)), max(1, math.ceil(n / CANDIDATE_BLOCK))

    def cells(df: DataFrame, asks: bool, own: int, other: int) -> DataFrame:
        """Each vector in its own block, once for every block of the other kind."""
        block = F.pmod(F.xxhash64("id"), F.lit(own)).alias("own")
        spread = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias("other")
        keys = ("own", "other") if asks else ("other", "own")
        return df.select("id", "v", block, spread).select(
            F.col(keys[0]).alias("row"), F.col(keys[1]).alias("column"), "id", "v"
        )

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = search(queries["id"].to_numpy(), to_matrix(queries["v"]), candidates["id"].to_numpy(), to_matrix(candidates["v"]), k)
        return pd.DataFrame(list(found) if len(queries) and len(candidates) else [], columns=["query_id", "id", "score"])

    partial = (
        cells(clean.where("asks"), True, rows, columns)
        .groupBy("row", "column")
        .cogroup(cells(clean, False, columns, rows).groupBy("row", "column"))
        .applyInPandas(best, FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
