"""Scoring of texts by a hierarchical Pitman-Yor model, seated by Gibbs sampling.

Every word is a context with a Chinese restaurant of its own, whose customers are the words
that follow it.  All contexts share one parent, the restaurant of single words, which has a
customer for each table that the contexts opened.  A new table there is a word never seen in
training; all such words are one outcome.  A document being scored repeats its own words, and
so has a restaurant below those of its contexts.

Documents are read in blocks of bounded size, and words dealt into shards by their hash.  Each block
sends the counts of its distinct word pairs to the shards of their contexts.  There every context
is seated with all its customers in the corpus, and each block is answered in the order in which
it asked.  The parent's tables are totalled in the same way, in the shards of the words served, so
neither the word pairs nor the vocabulary are ever held in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.llm.tables import read, written

BLOCK_BYTES = 12_000_000
SWEEPS, KEPT_SWEEPS = 5, 3
# Pitman-Yor discount and strength of a context's restaurant.
DISCOUNT, STRENGTH = 0.8, 1.0
# The same for the words that a document repeats.
OWN_DISCOUNT, OWN_STRENGTH = 0.5, 20.0


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token, which is empty."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def seat(customers: np.ndarray, chance: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take when they come in one by one.

    `chance` is the weight of a new table serving the dish.  The first eight customers are
    seated singly, later ones in groups that double in size.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    come = 1
    while (waiting := customers > come).any():
        group = 1 if come < 8 else come
        size = np.minimum(customers[waiting] - come, group)
        new = chance[waiting] / (chance[waiting] + come - discount * np.minimum(tables[waiting], come))
        tables[waiting] += rng.binomial(size, np.clip(new, 0, 1))
        come += group
    return tables


def numbered(batches: Iterable[pd.DataFrame], block_bytes: int) -> Iterator[pd.DataFrame]:
    """The documents in blocks of about `block_bytes` of text, one row each, with numbers in place of words.

    Words are numbered as they come, so frequent ones have small numbers.  `hashes` has their 64-bit hashes
    in order, and `place` where in that order each number's hash is.
    """
    rows, size = [], 0
    for part in batches:
        for row in part.itertuples(index=False):
            rows.append(row)
            size += len(row.text or "")
            if size >= block_bytes:
                yield block_row(rows)
                rows, size = [], 0
    if rows:
        yield block_row(rows)


def block_row(rows: list) -> pd.DataFrame:
    number: dict[bytes, int] = {b"": 0}
    found = [np.array([number.setdefault(word, len(number)) for word in tokens(row.text)]) for row in rows]
    hashes, place = np.unique(pd.util.hash_array(np.array(list(number), object), categorize=False), return_inverse=True)
    return pd.DataFrame({
        "doc_id": [[row.doc_id for row in rows]], "held_out": [packed(np.array([row.held_out for row in rows]))],
        "sizes": [packed(np.array(list(map(len, found))))], "hashes": [packed_sorted(hashes)], "place": [packed(place)],
        "words": [packed(np.concatenate(found))]})


def word_pairs(block: NamedTuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(text, preceding word, word) of all tokens of a block, and how many different words it has.

    The end token also stands before the first.  Words are told by the places of their hashes, so the
    same texts give the same numbers in whatever order they come.
    """
    sizes, place, words = unpacked([block.sizes, block.place, block.words])
    word = place[words]
    # Every text ends with the end token, so the one before the first word is always that.
    return np.repeat(np.arange(len(sizes)), sizes), np.concatenate([place[:1], word[:-1]]), word, int(place.max()) + 1


def shard_bounds(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted hashes begins, and the end of the last."""
    starts = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    return np.append(np.searchsorted(hashes, starts), len(hashes))


def kept_tables(context: np.ndarray, word: np.ndarray, count: np.ndarray, parent: np.ndarray,
                rng: np.random.Generator) -> np.ndarray:
    """Tables of each (context, word) pair, added up over the kept Gibbs sweeps.

    A sweep reseats every pair given all the others and the words' `parent` probabilities.
    """
    tables, kept = np.minimum(count, 1), 0
    for sweep in range(SWEEPS):
        tables = seat(count, (STRENGTH + DISCOUNT * np.bincount(context, tables)[context]) * parent[word], DISCOUNT, rng)
        kept += tables * (sweep >= SWEEPS - KEPT_SWEEPS)
    return kept


def chances(count: np.ndarray, tables: np.ndarray, seated: np.ndarray, opened: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probability of words after their contexts, which have `seated` customers at `opened` tables in all.

    It is linear in the tables, so their means over several sweeps give the mean probability.
    """
    return (count - DISCOUNT * tables + (STRENGTH + DISCOUNT * opened) * parent) / (STRENGTH + seated)


def predictive(context: np.ndarray, word: np.ndarray, count: np.ndarray, parent: np.ndarray,
               rng: np.random.Generator) -> np.ndarray:
    """Probability of the word after the context for each pair, averaged over the kept sweeps."""
    tables = kept_tables(context, word, count, parent, rng) / KEPT_SWEEPS
    return chances(count, tables, np.bincount(context, count)[context], np.bincount(context, tables)[context], parent[word])


def log_probability(outcome: np.ndarray, parent: np.ndarray) -> float:
    """log10 probability of a document's tokens in order, each given those before it.

    `outcome` numbers the tokens' outcomes, `parent` holds their probability after the word before
    them.  The document is a restaurant of its own below that, so words it used before become
    likelier in it; every dish of it counts with one table.
    """
    order = np.argsort(outcome, kind="stable")
    place = np.arange(len(order))
    first = np.diff(outcome[order], prepend=-2) != 0
    before = np.empty(len(order), np.int64)  # earlier tokens with the same outcome
    before[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    new = before == 0
    tables = np.cumsum(new) - new
    p = np.where(new, 0, before - OWN_DISCOUNT) + (OWN_STRENGTH + OWN_DISCOUNT * tables) * parent
    return float(np.log10(p / (OWN_STRENGTH + place)).sum())


def packed(numbers: np.ndarray) -> bytes:
    """Numbers by place value of their bytes, as most are small and the high bytes zero."""
    return zlib.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(arrays: Iterable[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(own), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for own in arrays]


def joined(arrays: Iterable[bytes]) -> np.ndarray:
    """The packed numbers of several rows, one after another."""
    return np.concatenate([np.empty(0, np.int64), *unpacked(arrays)])


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Ascending numbers or hashes, by their differences, which have fewer bytes."""
    return packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpacked_sorted(arrays: Iterable[bytes]) -> list[np.ndarray]:
    return [np.cumsum(own.view(np.uint64), dtype=np.uint64) for own in unpacked(arrays)]


def ask(block: NamedTuple, shards: int) -> pd.DataFrame:
    """The distinct word pairs of a block with their training counts, one row per shard of contexts."""
    text, context, word, _ = word_pairs(block)
    hashes = unpacked_sorted([block.hashes])[0]
    pair, at = np.unique(context * len(hashes) + word, return_inverse=True)
    count = np.bincount(at, joined([block.held_out])[text] == 0, len(pair))
    before, after = np.divmod(pair, len(hashes))
    followers = np.bincount(before, minlength=len(hashes))
    bounds, rows = shard_bounds(hashes, shards), []
    ends = np.searchsorted(before, bounds)
    for shard in np.flatnonzero(np.diff(bounds)):
        own, pairs = slice(*bounds[shard:shard + 2]), slice(*ends[shard:shard + 2])
        served, dish = np.unique(after[pairs], return_inverse=True)
        rows.append((block.block, shard, packed_sorted(hashes[own]), packed(followers[own]), packed_sorted(hashes[served]),
                     packed(dish), packed(count[pairs])))
    return pd.DataFrame(rows, columns=["block", "shard", "words", "followers", "served", "dish", "count"])


NUMBERED = "doc_id array<string>, held_out binary, sizes binary, hashes binary, place binary, words binary"
ASKED = "block long, shard long, words binary, followers binary, served binary, dish binary, count binary"
OPENED = "asker long, shard long, words binary, tables binary"
SEATED = "block long, shard long, words binary, n binary, opened binary, count binary, tables binary, total long, distinct long"


class Contexts(NamedTuple):
    """The contexts of a shard with their customers from all blocks."""

    words: np.ndarray  # hashes of the contexts
    served: np.ndarray  # hashes of the words that follow them
    before: np.ndarray  # place in `words` of each distinct pair
    after: np.ndarray  # place in `served`
    count: np.ndarray
    asked_words: list[np.ndarray]  # places in `words` for each block, in the order in which it asked
    asked_pairs: list[np.ndarray]  # the same for its pairs


def split(numbers: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    return np.split(numbers, np.cumsum(sizes)[:-1])


def gather(asked: pd.DataFrame) -> Contexts:
    asked_words, asked_served, dishes = unpacked_sorted(asked.words), unpacked_sorted(asked.served), unpacked(asked.dish)
    words, context = np.unique(np.concatenate(asked_words), return_inverse=True)
    served, place = np.unique(np.concatenate(asked_served), return_inverse=True)
    dish = np.concatenate([own[at] for own, at in zip(split(place, list(map(len, asked_served))), dishes)])
    pair, at = np.unique(np.repeat(context, joined(asked.followers)) * len(served) + dish, return_inverse=True)
    count = np.bincount(at, joined(asked["count"]), len(pair)).astype(np.int64)
    return Contexts(words, served, *np.divmod(pair, len(served)), count,
                    split(context, list(map(len, asked_words))), split(at, list(map(len, dishes))))


def opened_tables(contexts: Contexts, tables: np.ndarray, shards: int, asker: int | None) -> pd.DataFrame:
    """Tables that the contexts opened for each word, for the shards of these words; last, in a shard of its own, their sum."""
    guests = np.bincount(contexts.after, tables, len(contexts.served)).astype(np.int64)
    bounds = shard_bounds(contexts.served, shards)
    rows = [(asker, shard, packed_sorted(contexts.served[a:b]), packed(guests[a:b]))
            for shard, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
    rows.append((asker, shards, packed(np.zeros(1)), packed(guests.sum(keepdims=True))))
    return pd.DataFrame(rows, columns=["asker", "shard", "words", "tables"]).astype({"asker": "Int64"})


def total_parent(opened: pd.DataFrame) -> pd.DataFrame:
    """Tables that all contexts opened for the words of a shard, for each asker in the order of its words.

    Rows without tables only ask, for words told by their places among all of the shard.
    """
    telling = opened[opened.tables.notna()]
    told = unpacked_sorted(telling.words)
    words, at = np.unique(np.concatenate(told), return_inverse=True)
    guests = np.bincount(at, np.concatenate(unpacked(telling.tables)), len(words)).astype(np.int64)
    asking = opened[opened.tables.isna()]
    places = [*split(at, list(map(len, told))), *unpacked_sorted(asking.words)]
    askers = pd.concat([telling.asker, asking.asker])
    rows = [(asker, opened.shard.iloc[0], packed(guests[own]), 0, 0, 0) for asker, own in zip(askers, places) if pd.notna(asker)]
    mean = guests / KEPT_SWEEPS
    rows.append((None, opened.shard.iloc[0], None, guests.sum(), np.count_nonzero((mean > 0) & (mean < 1.5)),
                 np.count_nonzero((mean >= 1.5) & (mean <= 2.5))))
    return pd.DataFrame(rows, columns=["asker", "shard", "guests", "all_guests", "once", "twice"]).astype({"asker": "Int64"})


PARENT = "asker long, shard long, guests binary, all_guests long, once long, twice long"


def seat_contexts(asked: pd.DataFrame, parent: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Seat the contexts of a shard; answer each block, and tell the words' shards of the tables opened."""
    contexts = gather(asked)
    guests = joined(parent.sort_values("shard").guests)  # last, the sum of all
    tables = kept_tables(contexts.before, contexts.after, contexts.count, guests[:-1] / max(1, guests[-1]),
                         np.random.default_rng(len(contexts.count)))
    n = np.bincount(contexts.before, contexts.count, len(contexts.words)).astype(np.int64)
    opened = np.bincount(contexts.before, tables, len(contexts.words)).astype(np.int64)
    answers = pd.DataFrame([
        (block, shard, packed_sorted(w), packed(n[w]), packed(opened[w]), packed(contexts.count[p]), packed(tables[p]), 0, 0)
        for block, shard, w, p in zip(asked.block, asked.shard, contexts.asked_words, contexts.asked_pairs)],
        columns=[column.split()[0] for column in SEATED.split(", ")]).astype({"block": "Int64"})
    answers.loc[0, ["total", "distinct"]] = n.sum(), np.count_nonzero(n)
    told = opened_tables(contexts, tables, shards, None).iloc[:-1].rename(columns={"asker": "block"})
    # All words of the shard, in the order to which the places in the answers refer.
    told.loc[len(told)] = [None, asked.shard.iloc[0], packed_sorted(contexts.words), packed(np.zeros(len(contexts.words)))]
    told = told.astype({"block": "Int64"})
    return pd.concat([answers, told.assign(n=None, opened=None, count=None, total=0, distinct=0)])[answers.columns]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of `docs`, learning from the rows that are not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in the training texts),
    train_tokens, base_score (log10 probability under smoothed word frequencies) and score
    (log10 probability under the model; perplexity is 10 ** (-score / n_tokens)).  Null texts
    count as empty: one end token.  Other columns are ignored.
    """
    block_bytes = BLOCK_BYTES
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # As many shards as blocks, so that tasks stay small however much there is to read.
    shards = size // block_bytes + 1
    # The texts themselves are read once and never sent; their numbers take less than half the room.
    blocks = written(docs.mapInPandas(lambda batches: numbered(batches, block_bytes), NUMBERED)
                     .withColumn("block", F.monotonically_increasing_id()), "numbered-words")
    asked = (blocks.drop("doc_id").mapInPandas(
        lambda batches: (ask(block, shards) for part in batches for block in part.itertuples()), ASKED)
             .repartition(shards, "shard"))

    def first_tables(part: pd.DataFrame) -> pd.DataFrame:
        contexts = gather(part)
        return opened_tables(contexts, np.minimum(contexts.count, 1), shards, part.shard.iloc[0])

    # At first every pair has one table.
    first = asked.groupBy("shard").applyInPandas(first_tables, OPENED).groupBy("shard").applyInPandas(total_parent, PARENT)
    seated = written(asked.groupBy("shard").cogroup(first.where("asker is not null").groupBy("asker")).applyInPandas(
        lambda part, parent: seat_contexts(part, parent, shards), SEATED), "seated-contexts")
    answers = seated.where("block is not null")
    opened = seated.select("block", "shard", "words", F.when(F.col("block").isNull(), F.col("tables")).alias("tables"))
    parents = written(opened.withColumnRenamed("block", "asker").groupBy("shard").applyInPandas(total_parent, PARENT),
                      "parent-tables")
    total, distinct = (x or 0 for x in seated.agg(F.sum("total"), F.sum("distinct")).first())
    guests, once, twice = (x or 0 for x in parents.agg(F.sum("all_guests") / KEPT_SWEEPS, F.sum("once"), F.sum("twice")).first())
    # In the corpus every word has one table; the discount follows from the rare words.
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    unseen = (1 + discount * distinct) / (1 + guests)
    values = answers.select("block", "shard", "n", "opened", "count", "tables").unionByName(
        parents.where("asker is not null").select(F.col("asker").alias("block"), "shard", "guests"), allowMissingColumns=True)

    def score(part: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        block = next(part.itertuples())
        text, context, word, distinct_words = word_pairs(block)
        values = values.sort_values("shard")
        guests_of = joined(values.guests.dropna()) / KEPT_SWEEPS
        n, opened = joined(values.n.dropna()), joined(values.opened.dropna()) / KEPT_SWEEPS
        count, tables = joined(values["count"].dropna()), joined(values.tables.dropna()) / KEPT_SWEEPS
        known = n > 0
        parent = np.where(known, (guests_of - discount) / (1 + guests), unseen)
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        pair, at = np.unique(context * distinct_words + word, return_inverse=True)
        before, after = np.divmod(pair, distinct_words)
        p = chances(count, tables, n[before], opened[before], parent[after])[at]
        # Unknown words are one outcome, numbered after the others.
        outcome = np.where(known, np.arange(len(n)), len(n))[word]
        size, ends = len(block.doc_id), np.flatnonzero(np.diff(text)) + 1
        own = [log_probability(*document) for document in zip(np.split(outcome, ends), np.split(p, ends))]
        return pd.DataFrame({
            "doc_id": block.doc_id, "held_out": joined([block.held_out]) != 0, "n_tokens": np.bincount(text, minlength=size),
            "n_known": np.bincount(text, known[word], size).astype(np.int64), "train_tokens": total,
            "base_score": np.bincount(text, base[word], size), "score": own})

    return (blocks.drop("hashes").repartition(shards, "block").groupBy("block").cogroup(values.groupBy("block")).applyInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double").withColumn("doc_id", F.col("doc_id").cast("long")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the folder's documents; a fifth of them, chosen by id, is kept out of learning."""
    return score_texts(read(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
