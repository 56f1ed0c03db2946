"""Removal of every byte that lies in a repeated string of 200 bytes or more.

The start of each 200-byte window is labelled by the window's anchor: its 32-byte string with
the smallest hash.  Equal windows have equal anchors, so only stretches of text around
anchors that occur more than once can repeat.  Stretches that occur twice as a whole repeat
in full.  The others are dealt into shards by anchor; each shard's suffix array, built by
Larsson-Sadakane refinement, puts equal windows side by side, and the prefixes that
neighbours share tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.llm.hashing import _BYTE, mix, powers
from rxsavings.llm.tables import read, written

LENGTH = 200   # of a repeated string
GRAM = 32      # of an anchor
SPAN = LENGTH - GRAM + 1
SHARD_BYTES = 2_000_000
# Anchors with more different stretches than this are shared out window by window instead.
SHARD_STRETCHES = 20_000


def rolling(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any substring follows (see `substring_hash`)."""
    letters = np.frombuffer(data, np.uint8)
    power, inverse = powers(len(letters) + 1)
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTE[letters] * power[:len(letters)], out=total[1:])
    return total, inverse


def substring_hash(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total, inverse = hashes
    return mix((total[end] - total[start]) * inverse[start])


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, windows, anchor, content) for each run of window starts with the same anchor."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = rolling(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = substring_hash(hashes, at, at + GRAM)
    # Smallest hash, then leftmost place, of every SPAN neighbours, from minima of whole blocks.
    keys = np.full(-(-(len(grams) + SPAN) // SPAN) * SPAN, 2 ** 64 - 1, np.uint64)
    keys[:len(grams)] = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    blocks = keys.reshape(-1, SPAN)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backward[:count], forward[SPAN - 1:SPAN - 1 + count]) & np.uint64(2 ** 32 - 1)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    windows = np.diff(start, append=count)
    content = substring_hash(hashes, start, start + windows + LENGTH - 1)
    return start, windows, grams[anchor[start]].view(np.int64), content.view(np.int64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of `data` ordered by the 256 bytes that follow.

    Larsson-Sadakane: places are first ordered by eight bytes; each turn doubles that length
    by using the rank of what follows, and only looks at places that are not yet told apart.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.zeros(n + 256, np.int64)  # 0 beyond the end
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    length = 8
    while length < 256:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        places = order[tied]
        group, following = rank[places], rank[places + length]
        sorted_ = np.lexsort((following, group))
        order[tied] = places[sorted_]
        group, following = group[sorted_], following[sorted_]
        new[tied[1:]] |= (np.diff(group) != 0) | (np.diff(following) != 0)
        rank[order[tied]] = (np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1)[tied]
        length *= 2
    return order


def repeated_windows(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which places start a LENGTH-byte window equal to that of another `valid` place."""
    order = suffix_array(data)
    order = order[valid[order]]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1))
    pair = np.arange(max(0, len(order) - 1))  # neighbours whose common prefix still grows
    for at in range(0, LENGTH, 8):
        pair = pair[(words[order[pair] + at] == words[order[pair + 1] + at]).all(1)]
    found = np.zeros(len(data), bool)
    found[order[pair]] = found[order[pair + 1]] = True
    return found


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        found = [stretches((text or "").encode("utf-8", "replace")) for text in part.text]
        out = {"key": np.repeat(part.key.to_numpy(), [len(f[0]) for f in found])}
        for name, columns in zip(("start", "windows", "anchor", "content"), zip(*found)):
            out[name] = np.concatenate(columns)
        yield pd.DataFrame(out)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        rows = []
        for text, wanted in zip(part.text, part.wanted):
            data = text.encode("utf-8", "replace")
            rows += [(w["anchor"], w["content"], w["many"], data[w["start"]:w["start"] + w["windows"] + LENGTH - 1])
                     for w in wanted]
        yield pd.DataFrame(rows, columns=["anchor", "content", "many", "data"])


def _shard(part: pd.DataFrame) -> pd.DataFrame:
    data = np.frombuffer(b"".join(part.data), np.uint8)
    sizes = part.data.map(len).to_numpy()
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))  # bytes up to the stretch's end
    found = repeated_windows(data, left >= LENGTH)
    rows = [(anchor, content, a, b) for anchor, content, end, size in zip(part.anchor, part.content, ends, sizes)
            for a, b in _runs(found[end - size:end])]
    return pd.DataFrame(rows, columns=["anchor", "content", "first", "last"])


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        for row in part.itertuples():
            at = np.arange(len(row.data) - LENGTH + 1)
            hashes = substring_hash(rolling(row.data), at, at + LENGTH)
            yield pd.DataFrame({"anchor": row.anchor, "content": row.content, "first": at, "window": hashes.view(np.int64)})


def repeated_spans(docs: DataFrame, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """(key, spans): the window starts [first, last) that repeat, for texts `docs` (key, text)."""
    cut = written(docs.mapInPandas(_cut, "key long, start long, windows long, anchor long, content long"), "stretches")
    kinds = written(cut.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("one")), "stretch-kinds")
    anchors = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
               .select("anchor", (F.col("kinds") > shard_stretches).alias("many")))
    wanted = (kinds.join(anchors, "anchor")
              .groupBy("one.key").agg(F.collect_list(F.struct("anchor", "content", "many", "one.start", "one.windows")).alias("wanted")))
    contexts = written(docs.dropDuplicates(["key"]).join(wanted, "key").select("text", "wanted").mapInPandas(
        _contexts, "anchor long, content long, many boolean, data binary"), "contexts")
    size = contexts.where("not many").agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1))
    intervals = "anchor long, content long, first long, last long"
    in_shards = contexts.where("not many").groupBy(shard.alias("shard")).applyInPandas(_shard, intervals)
    windows = contexts.where("many").select("anchor", "content", "data").mapInPandas(
        _single_windows, "anchor long, content long, first long, window long")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    singly = windows.join(twice, "window").select("anchor", "content", "first", (F.col("first") + 1).alias("last"))
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("first"),
                                        F.col("one.windows").alias("last"))
    found = cut.join(whole.union(in_shards).union(singly), ["anchor", "content"])
    return found.groupBy("key").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("spans"))


def remove_repeated_passages(docs: DataFrame, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes) and kept (the other bytes) for every row.

    A byte goes if a 200-byte string over it also starts anywhere else, in the same text or
    another; all copies go, and all strings are judged on the texts as given.  Null texts
    count as empty.  A repeated row is a copy like any other.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(texts.where(F.octet_length("text") >= LENGTH).select("key", "text"), shard_stretches)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = []
            for doc_id, text, found in zip(part.doc_id, part.text, part.spans):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for span in found if found is not None else ():
                    change[span["first"]] += 1
                    change[span["last"] + LENGTH - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in _runs(gone)], data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the folder how much repeats, and a fingerprint of the rest."""
    found = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
