"""Exact search for the largest inner products by columnar branch and bound.

Vectors are packed into blocks stored by dimension.  A block of queries meets every
block of candidates.  Products are added up a few dimensions at a time; after each
step the length of what is left of both vectors bounds the rest of the product, and
candidates that can no longer reach a query's best k are dropped from its columns.

Whole numbers keep every score exact.  Each pair of blocks returns k rows a query at
most, so what is shuffled grows with queries times blocks, not with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block int, ids binary, columns binary"


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and floor(scale * component) of every usable vector.

    Vectors that are null or hold a null, infinite or undefined component drop out,
    and so do those without an id, since nothing could name them.
    """
    def whole(x):
        return F.floor(scale * x.cast("double"))

    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))

    ready = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null")
    return ready.where(F.forall("embedding", usable)).select("vec_id", F.transform("embedding", whole).alias("x"))


def _blocks(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """Vectors packed by dimension into blocks of at most ``size``, dealt by hash into ``count`` groups."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch.x.map(len)):
                for k in range(0, len(rows), size):
                    some = rows.iloc[k : k + size]
                    table = np.array(some.x.tolist(), np.int64).reshape(len(some), length)
                    yield pd.DataFrame({
                        "block": [int(some.vec_id.iloc[0]) * 2654435761 % 2**32 % count],
                        "ids": [some.vec_id.to_numpy(np.int64).tobytes()],
                        "columns": [np.ascontiguousarray(table.T).tobytes()],
                    })

    return vectors.mapInPandas(pack, BLOCK)


def _rest_lengths(columns: np.ndarray, borders: list[int]) -> np.ndarray:
    """Length of each vector beyond each step's last dimension."""
    rest = [np.sqrt((columns[b:].astype(float) ** 2).sum(0)) for b in borders[1:]]
    return np.array([*rest, np.zeros(columns.shape[1])])


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int, step: int = 16
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates of one block: query ids, candidate ids and scores.

    ``queries`` and ``columns`` hold one row a dimension.  Equal scores go to the
    smaller id.  A candidate with the query's own id is left out.
    """
    dims, found = len(columns), ([], [], [])
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(columns).max(initial=0)) * max(1, dims) < 2**52
    kind = np.float64 if exact else object  # float products of small whole numbers are exact
    q, c = queries.astype(kind), columns.astype(kind)
    borders = list(range(0, dims, step)) or [0]
    q_rest, c_rest = _rest_lengths(queries, borders), _rest_lengths(columns, borders)
    first = q[:step].T @ c[:step]
    for i, query_id in enumerate(query_ids):
        left = np.flatnonzero(ids != query_id)
        sums = first[i][left]
        for n, border in enumerate(borders):
            if n:
                sums = sums + q[border : border + step, i] @ c[border : border + step][:, left]
            if len(left) > k:
                slack = q_rest[n, i] * c_rest[n, left] * (1 + 1e-9)
                near = sums.astype(float)
                least = np.partition(near - slack, len(left) - k)[len(left) - k]
                stays = near + slack >= least
                left, sums = left[stays], sums[stays]
        order = np.lexsort((ids[left], -sums.astype(float) if exact else np.array([-int(s) for s in sums], object)))[:k]
        found[0].append(np.full(len(order), query_id))
        found[1].append(ids[left][order])
        found[2].append(sums[order].astype(np.int64))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in found)


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 1024, candidate_block: int = 8192, groups: int | None = None
) -> DataFrame:
    """Each query's k largest inner products among all vectors but itself: query_id, rank, vec_id, score.

    Both inputs have vec_id and x (whole numbers).  Vectors of different lengths are
    never compared.  Rows that repeat an id count as one vector.  Queries with fewer
    than k partners get as many as there are.
    """
    spark = vectors.sparkSession
    groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = _blocks(queries, query_block, groups).select(F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                q = np.frombuffer(row.query_columns, np.int64).reshape(-1, len(query_ids))
                c = np.frombuffer(row.columns, np.int64).reshape(-1, len(ids))
                if len(q) == len(c):
                    _, once = np.unique(ids, return_index=True)
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best_in_block(query_ids, q, ids[once], c[:, once], k))))

    pairs = _blocks(vectors, candidate_block, groups).join(asked, "block")
    near = pairs.mapInPandas(compare, "query_id long, vec_id long, score long")
    once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
