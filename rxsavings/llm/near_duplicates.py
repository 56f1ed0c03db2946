"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

A sketch register keeps, for one hash function, the smallest hash of the document's
shingles as its leading-zero count and ten mantissa bits.  Bands of registers find
candidates, the sketches estimate their similarity, and the shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.llm.components import components
from rxsavings.llm.hashing import PLACES, mix, shingle_set
from rxsavings.llm.tables import read, written

# A pair of similarity 0.75 shares seven given registers with probability 0.13, and misses
# all 64 bands with probability 1e-4; groups are also linked through their other members.
BANDS, ROWS = 64, 7
MANTISSA_BITS = 10
KEPT_REGISTERS = 192
# Two different minima give the same register about once in 2^(bits + 1).
COLLISION = 2.0 ** -(MANTISSA_BITS + 1)
# Six standard deviations below 0.75 for 192 registers.
LEAST_ESTIMATE = 0.56
# Shingles of the documents that one task compares with each other at a time.
BLOCK_SHINGLES = 200_000
_FACTORS = np.random.default_rng(77).integers(0, 2 ** 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "doc_id long, n_shingles long, digest long, sketch binary, bands array<long>"


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed minima of the shingle hashes under every hash function."""
    low = np.full(BANDS * ROWS, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[at:at + 1024, None] * _FACTORS).min(axis=0), out=low)
    fraction, exponent = np.frexp(low.astype(np.float64))
    mantissa = np.minimum((2 * fraction - 1) * 2 ** MANTISSA_BITS, 2 ** MANTISSA_BITS - 1)
    return ((64 - np.minimum(exponent, 64)) << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.uint16)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = []
        for doc_id, text in zip(docs.doc_id, docs.text):
            found = shingle_set(text)
            if len(found):
                held = registers(found)
                bands = held.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
                bands = mix((bands * PLACES[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * PLACES[ROWS])
                digest = int(mix(found).sum(dtype=np.uint64).view(np.int64))
                rows.append((doc_id, len(found), digest, held[:KEPT_REGISTERS].tobytes(), bands.view(np.int64)))
            else:
                rows.append((doc_id, 0, 0, b"", []))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "sketch", "bands"])


def estimated_similarity(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of registers equal to those of `other`, corrected for those equal by chance."""
    return ((sketches == other).mean(axis=1) - COLLISION) / (1 - COLLISION)


def _shared_shingles(sets: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sets as small numbers, and an empty mark for every number."""
    ends = np.cumsum([len(one) for one in sets])
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    return np.split(numbers, ends[:-1]), np.zeros(len(names), bool)


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the similar documents of one block.

    Each document that `asks` is compared with those outside its component: the sketches
    choose, the shingle sets decide.  Components merge on the way, so a block gives fewer
    links than it has documents.
    """
    block = block.sort_values(["asks", "doc_id"], ascending=[False, True])
    sets = [shingle_set(text) for text in block.text]
    filled = np.array([len(one) > 0 for one in sets], bool)
    block, sets = block[filled], [one for one in sets if len(one)]
    links = []
    if len(sets) > 1:
        ids = block.doc_id.to_numpy()
        sketches = np.frombuffer(b"".join(block.sketch), np.uint16).reshape(len(ids), -1)
        component = block.component.to_numpy().copy()
        sizes = np.array([len(one) for one in sets])
        sets, mark = _shared_shingles(sets)
        for a in range(int(block.asks.sum())):
            later = a + 1 + np.flatnonzero(component[a + 1:] != component[a])
            # Sets whose sizes differ too much cannot be that similar.
            later = later[100 * np.minimum(sizes[later], sizes[a]) >= 75 * np.maximum(sizes[later], sizes[a])]
            later = later[estimated_similarity(sketches[later], sketches[a]) >= LEAST_ESTIMATE]
            mark[sets[a]] = True
            common = np.array([np.count_nonzero(mark[sets[b]]) for b in later], np.int64)
            mark[sets[a]] = False
            for b in later[100 * common >= 75 * (sizes[later] + sizes[a] - common)]:
                if component[b] != component[a]:
                    links.append((ids[a], ids[b]))
                    component[component == component[b]] = component[a]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(blocks: DataFrame) -> DataFrame:
    """Links within each block of (leader, row, column, doc_id, component, asks, sketch, text)."""
    return blocks.groupBy("leader", "row", "column").applyInPandas(_block_links, "a long, b long")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts))


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def near_duplicate_groups(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs`.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of
    at least 0.75; component_id is the smallest doc_id that links reach, and kept marks it.
    Texts without words (or null) are linked with nothing.  Rows without a doc_id get a null
    component_id and are not linked.  Other columns are ignored.

    Equal sets are joined first and go on as one document.  The others meet under the
    smallest doc_id of each band they are in, their leader.  A leader's documents are dealt
    into blocks of about `block_shingles` shingles, each with the leader in it, and compared
    within their block.  Documents that this leaves outside the leader's component then meet
    the other blocks, so no two documents that share a band go unseen.
    """
    sketches = written(docs.select("doc_id", "text").mapInPandas(_sketch, SKETCH), "sketches")
    facts = sketches.where("doc_id is not null and n_shingles > 0")
    firsts = written(facts.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first")), "firsts")
    copies = (facts.select(F.col("doc_id").alias("a"), "digest", "n_shingles").join(firsts, ["digest", "n_shingles"])
              .select("a", F.col("first").alias("b")).where("a != b"))
    single = firsts.select(F.col("first").alias("doc_id"), "digest")
    distinct = facts.join(single, ["doc_id", "digest"], "left_semi")

    members = distinct.select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
    leaders = (members.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .where("leader != last").select("band", "leader"))
    shared = written(members.join(leaders, "band").select("leader", "doc_id", "n_shingles").distinct(), "shared")
    # A sketch takes about as much room as a hundred shingles.
    parts = F.ceil(F.sum(F.col("n_shingles") + 100) / block_shingles)
    dealt = written(shared.join(shared.groupBy("leader").agg(parts.alias("parts")), "leader"), "dealt")
    blocks = (dealt.where("doc_id != leader").withColumn("row", _part("parts"))
              .union(dealt.where("doc_id = leader").withColumn("row", _every("parts"))))
    content = distinct.select("doc_id", "sketch").join(docs.select("doc_id", "text"), "doc_id")
    blocks = written(blocks.select("leader", "parts", "row", F.lit(0).alias("column"), "doc_id",
                                   F.col("doc_id").alias("component"), F.lit(True).alias("asks"))
                     .join(content, "doc_id"), "blocks")
    links = written(copies.union(_links(blocks)), "links")
    found = written(components(links), "components")

    placed = (dealt.where("parts > 1").join(found, F.col("doc_id") == F.col("id"), "left")
              .select("leader", "doc_id", "n_shingles", "parts", F.coalesce("component", "doc_id").alias("component")))
    main = placed.where("doc_id = leader").select("leader", F.col("component").alias("main")).distinct()
    placed = written(placed.join(main, "leader"), "placed")
    apart = placed.where("component != main")
    rows = apart.groupBy("leader").agg(parts.alias("rows"))
    apart = apart.join(rows, "leader").withColumn("row", _part("rows")).withColumn("column", _every("parts"))
    others = placed.join(rows, "leader").withColumn("column", _part("parts")).withColumn("row", _every("rows"))
    crossed = written(apart.withColumn("asks", F.lit(True)).unionByName(others.withColumn("asks", F.lit(False)))
                      .select("leader", "row", "column", "doc_id", "component", "asks"), "crossed")
    if not crossed.isEmpty():
        # Only documents of leaders with several blocks are needed again.
        content = blocks.where("parts > 1").select("doc_id", "sketch", "text").distinct()
        found = components(links.union(_links(crossed.join(content, "doc_id"))))
    component = F.coalesce("component", "doc_id")
    return sketches.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those whose group has a smaller doc_id."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicate documents of the folder and mark one of each group to keep."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
