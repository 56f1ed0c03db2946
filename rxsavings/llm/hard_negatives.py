"""Hard negatives for contrastive training: close rows that carry another label.

Scores are exact integer inner products, found by table lookup instead of multiplication.
The components of an anchor are taken in groups of eight, and a table holds the sum of every
subset of a group.  A candidate's components are stored as bit planes: one byte holds the same
bit of eight neighbouring components and so names a subset.  Looking up all bytes of a plane
gives that plane's share of the score; planes are added from the highest bit down, doubling
the sum in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsavings.llm.tables import written

ANCHORS, CANDIDATES = 2048, 8192  # vectors per block
TOGETHER = 64  # anchors whose tables are in use at once
NOTHING = np.iinfo(np.int64).min


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (plane, vector, group of eight components) of integer vectors; low planes first.

    Numbers are in two's complement, so the highest of the `bits` planes holds the signs.
    """
    planes = [np.packbits((vectors >> bit) & 1 != 0, axis=1, bitorder="little") for bit in range(bits)]
    return np.stack(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group, byte, anchor): the sum of the anchor's components whose bit is set."""
    width = -(-anchors.shape[1] // 8) * 8
    filled = np.zeros((len(anchors), width), np.int64)
    filled[:, :anchors.shape[1]] = anchors
    groups = filled.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        size = 1 << bit
        sums[:, size:2 * size] = sums[:, :size] + groups[:, bit:bit + 1]
    return sums


def lookup_scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products (candidate, anchor) of packed candidates and the anchors of the tables."""
    score = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    for plane in range(len(planes) - 1, -1, -1):
        score <<= 1
        for group, table in enumerate(tables):
            part = table.take(planes[plane, :, group], axis=0)
            if plane == len(planes) - 1:  # the signs weigh negative
                score -= part
            else:
                score += part
    return score


def best_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, candidate) places of each anchor's k highest allowed scores in (anchor, candidate)
    arrays.  Equal scores go to the earlier candidate."""
    n = scores.shape[1]
    order = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), NOTHING)
    k = min(k, n)
    at = np.argpartition(order, n - k, axis=1)[:, n - k:]
    anchor, place = np.nonzero(np.take_along_axis(order, at, 1) != NOTHING)
    return anchor, at[anchor, place]


def _blocks(rows: DataFrame, size: int, width: int, bits: int | None, purpose: str) -> tuple[DataFrame, int]:
    """Deal rows (id, label, v, limits) into blocks of about `size`, each packed into one row."""
    count = max(1, -(-rows.count() // size))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        v = np.zeros((len(part), width), np.int64)
        for row, values in zip(v, part.v):
            row[:len(values)] = values
        packed = v if bits is None else bit_planes(v, bits)
        return pd.DataFrame({"block": part.block[:1].to_numpy(), "ids": [part.id.to_numpy(np.int64).tobytes()],
                             "labels": [part.label.to_numpy(np.int64).tobytes()], "vectors": [packed.tobytes()],
                             "limits": ["\n".join(part.limits)]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    packed = dealt.groupBy("block").applyInPandas(
        pack, "block long, ids binary, labels binary, vectors binary, limits string")
    return written(packed, purpose), count


def _search(candidates: tuple[DataFrame, int], anchors: tuple[DataFrame, int], width: int, bits: int, small: bool,
            choose: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Meet every block of candidates with every block of anchors and `choose` from their scores.

    Either side is given as its packed blocks and their number.
    """
    (rows, n_candidates), (asked, n_anchors) = candidates, anchors
    pairs = (rows.drop("limits").withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1))))
             .join(asked.select(F.col("block").alias("asked"), F.col("ids").alias("anchor_ids"), "limits",
                                F.col("labels").alias("anchor_labels"), F.col("vectors").alias("anchors")), "asked"))
    # A few pairs of blocks per task, however many there are of either.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.repartition(min(n_candidates * n_anchors, max(8 * cores, n_candidates * n_anchors // 16)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for row in part.itertuples():
                ids, labels, anchor_ids, anchor_labels = (
                    np.frombuffer(b, np.int64) for b in (row.ids, row.labels, row.anchor_ids, row.anchor_labels))
                planes = np.frombuffer(row.vectors, np.uint8).reshape(bits, len(ids), -1)
                vectors = np.frombuffer(row.anchors, np.int64).reshape(len(anchor_ids), width)
                limits = row.limits.split("\n")
                for start in range(0, len(anchor_ids), TOGETHER):
                    some = slice(start, start + TOGETHER)
                    tables = subset_sums(vectors[some]).astype(np.int32 if small else np.int64)
                    scores = np.ascontiguousarray(lookup_scores(planes, tables).T).astype(np.int64)
                    same = anchor_labels[some, None] == labels
                    yield choose(scores, same, anchor_ids[some], ids, limits[some])

    return pairs.select("ids", "labels", "vectors", "anchor_ids", "anchor_labels", "anchors", "limits") \
        .mapInPandas(search, schema)


def _first(found: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """The closest rows of other labels for every anchor and each of its closest rows of its own.

    `anchors` marks the anchor rows of `embeddings` (vec_id, embedding, label).  Components
    become floor(256 * x), and a score is the integer inner product with the anchor (below
    2^49).  An anchor's positives are its `positives` best rows of the same label.  For each,
    the `negatives` best rows of other labels are returned whose score is `least_percent` to
    `most_percent` of the positive's, so that unlabelled copies of the anchor and easy rows
    stay out.  Equal scores go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part; shorter vectors count as filled up with zeros.  Rows that share
    the anchor's vec_id are the anchor itself.  Other columns are ignored.

    Anchors and candidates meet block by block, so neither side is ever held whole.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = written(usable.select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.lit("").alias("limits"),
        F.transform("embedding", lambda e: F.floor(e.cast("double") * 256)).alias("v")), "labelled-vectors")
    width, low, high = rows.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    width, low, high = max(width or 0, 1), low or 0, high or 0
    bits = max(low, -low - 1, high).bit_length() + 1
    # Partial sums stay below twice the largest possible score.
    small = 2 * width * max(-low, high, 1) ** 2 < 2 ** 31
    candidates = _blocks(rows, CANDIDATES, width, bits, "candidate-blocks")
    asked = rows.where("anchor").dropDuplicates(["id"])

    def closest(scores, same, anchor_ids, ids, _) -> pd.DataFrame:
        anchor, row = best_rows(scores, same & (anchor_ids[:, None] != ids), positives)
        return pd.DataFrame({"id": anchor_ids[anchor], "positive_id": ids[row], "positive_score": scores[anchor, row]})

    found = _search(candidates, _blocks(asked, ANCHORS, width, None, "anchor-blocks"), width, bits, small, closest,
                    "id long, positive_id long, positive_score long")
    best = written(_first(found, ["id"], "positive_score", "positive_id", positives), "positives")
    listed = best.groupBy("id").agg(F.array_join(F.collect_list(
        F.concat_ws(":", "positive_id", "positive_score")), " ").alias("limits"))

    def between(scores, same, anchor_ids, ids, limits) -> pd.DataFrame:
        wanted = [[tuple(map(int, pair.split(":"))) for pair in line.split()] for line in limits]
        parts = []
        for place in range(max(map(len, wanted), default=0)):
            has = np.array([len(w) > place for w in wanted])
            positive, limit = np.array([w[place] if len(w) > place else (0, 0) for w in wanted]).T
            allowed = (~same & has[:, None] & (100 * scores >= least_percent * limit[:, None])
                       & (100 * scores <= most_percent * limit[:, None]))
            anchor, row = best_rows(scores, allowed, negatives)
            parts.append(pd.DataFrame({
                "anchor_id": anchor_ids[anchor], "positive_id": positive[anchor], "negative_id": ids[row],
                "positive_score": limit[anchor], "negative_score": scores[anchor, row]}))
        return pd.concat(parts)

    asked = _blocks(asked.drop("limits").join(listed, "id"), ANCHORS, width, None, "anchor-limits")
    found = _search(candidates, asked, width, bits, small, between,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
