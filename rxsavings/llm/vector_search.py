"""Exact nearest vectors by inner product, read from sorted lists without random access.

For every dimension a block of vectors has a list sorted by that component.  The lists are
read in step from the end that favours the query.  What was read bounds every vector's score
from below and above; reading stops once few enough vectors can still be among the best, and
only their scores are worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsavings.llm.tables import read, written

BLOCK = 2048
PACKED = "block long, ids binary, vectors binary"


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best vectors in a block of integer vectors."""
    n = len(ids)
    x = vectors.astype(np.float64)
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    rising = np.sort(x, axis=0)
    place = np.empty((n, x.shape[1]), np.int64)  # in the list that rises
    np.put_along_axis(place, np.argsort(x, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    own = ids[:, None] == query_ids
    wanted = min(k, n)
    depth = max(1, n // 8)
    while True:
        top, bottom = place >= n - depth, place < depth
        seen = np.hstack([x * top, ~top, x * bottom, ~bottom])
        upper = seen @ np.hstack([up, up * rising[-depth], down, down * rising[depth - 1]]).T
        lower = seen @ np.hstack([up, up * rising[0], down, down * rising[-1]]).T
        lower[own] = -np.inf
        qualified = np.partition(lower, n - wanted, axis=0)[n - wanted]
        open_ = (upper >= qualified) & ~own
        if depth == n or open_.sum(0).max(initial=0) <= 8 * k:
            break
        depth = min(n, 2 * depth)
    out = []
    for q in range(len(query_ids)):
        rows = np.flatnonzero(open_[:, q])
        scores = vectors[rows] @ queries[q]
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(best), query_ids[q]), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*out)) if out else (ids[:0],) * 3


def _packed(vectors: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Deal vectors (id, v) into blocks of about BLOCK, one row each, and count the blocks."""
    blocks = max(1, -(-vectors.count() // BLOCK))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        out = np.zeros((len(part), width), np.int64)
        for row, v in zip(out, part.v):
            row[:len(v)] = v
        return pd.DataFrame({"block": part.block[:1], "ids": [part.id.to_numpy(np.int64).tobytes()], "vectors": [out.tobytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return written(dealt.groupBy("block").applyInPandas(pack, PACKED), "vector-blocks"), blocks


def nearest_vectors(embeddings: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for every query row.

    `queries` marks the query rows of `embeddings` (vec_id, embedding); the candidates are all
    rows with another vec_id.  Components become floor(256 * x), scores are integer inner
    products (exact below 2^53), and equal scores go to the smaller vec_id.  Vectors that are
    null, or hold a null or non-finite component, take no part; shorter ones count as filled
    up with zeros.  Queries that share a vec_id are answered once.

    Queries and candidates meet block by block, so neither side is ever held whole.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & finite)
    vectors = written(usable.select(
        F.col("vec_id").alias("id"), queries.alias("query"),
        F.transform("embedding", lambda e: F.floor(e.cast("double") * 256)).alias("v")), "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    candidates, n_candidates = _packed(vectors.select("id", "v"), width)
    asked, n_asked = _packed(vectors.where("query").select("id", "v").dropDuplicates(["id"]), width)
    pairs = (candidates.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
             .join(asked.select(F.col("block").alias("asked"), F.col("ids").alias("query_ids"),
                                F.col("vectors").alias("queries")), "asked")
             .repartition(n_candidates * n_asked))  # one pair of blocks per task

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for row in part.itertuples():
                ids, query_ids = (np.frombuffer(b, np.int64) for b in (row.ids, row.query_ids))
                found = best_in_block(
                    query_ids, np.frombuffer(row.queries, np.int64).reshape(len(query_ids), width),
                    ids, np.frombuffer(row.vectors, np.int64).reshape(len(ids), width), k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = pairs.select("ids", "vectors", "query_ids", "queries").mapInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of the folder."""
    return nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
