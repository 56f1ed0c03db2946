"""Byte-level BPE encoding by replaying merges over the vocabulary of many texts at once.

The distinct words of a stretch of texts are laid out as one sequence of tokens.  An index
from merge rank to the places where that merge applies is worked off in rank order; each
merge touches only its two neighbours.  Every word is thus encoded once, however often it
occurs.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from rxsavings.llm.tables import read

# How the vocabulary files split a text before merging, as published with them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN).findall
# The same for texts without the characters below; the standard module is several times faster.
_SPLIT_PLAIN = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
# Numbers that are not decimal digits, and separators that only one module takes for white space.
_UNLIKE = frozenset(c for c in map(chr, range(sys.maxunicode + 1))
                    if unicodedata.category(c) in ("No", "Nl") or "\x1c" <= c <= "\x1f")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Texts are handled in stretches of about this many characters, and words are remembered
# between stretches up to this many, which bounds a task's memory.
STRETCH_CHARS = 8_000_000
REMEMBERED_WORDS = 400_000
# Ranks are indexed band by band; the bands widen with the rank, as later merges are rarer.
BANDS = 12
NO_MERGE = 2 ** 31 - 1
WORD_END = -1


def split_words(text: str) -> list[str]:
    return (_SPLIT_PLAIN if _UNLIKE.isdisjoint(text) else _SPLIT)(text)


class BytePairs:
    """Encoder and decoder for a table from token bytes to rank, the rank being the id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merged[left << 32 | right] = rank
        self.pairs = np.array(sorted(merged) + [2 ** 63 - 1], np.int64)
        self.pair_ranks = np.array([merged[pair] for pair in self.pairs[:-1].tolist()] + [NO_MERGE], np.int64)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form, NO_MERGE if none."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_MERGE)

    def replay_merges(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each word: the lowest merge always goes first, of equals the leftmost."""
        lengths = np.array([len(word) for word in words], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        token = self.single[data]
        token[starts + lengths] = WORD_END
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token) - 1)
        rank = np.full(len(token), NO_MERGE, np.int32)  # of the merge of a token with the next one
        rank[:-1] = self.merge_ranks(token[:-1], token[1:])
        used = np.zeros(len(token), bool)  # tokens that became part of the one before
        early = []
        high, last = 0, self.pair_ranks[:-1].max(initial=-1)
        while high <= last:
            low, high = high, high + 16 + high // BANDS
            # The index of this band of ranks: each rank with the places where it applies.
            places: dict[int, list[np.ndarray]] = {}
            queue: list[int] = []

            def index(at: np.ndarray) -> list[int]:
                """File places under the rank of their merge; returns the ranks."""
                at = at[np.argsort(rank[at], kind="stable")]
                firsts = np.flatnonzero(np.diff(rank[at], prepend=-1))
                ranks = rank[at[firsts]].tolist()
                for r, start, end in zip(ranks, firsts.tolist(), [*firsts[1:].tolist(), len(at)]):
                    if r not in places:
                        heappush(queue, r)
                        places[r] = []
                    places[r].append(at[start:end])
                return ranks

            index(np.flatnonzero((rank >= low) & (rank < high)))
            while queue:
                now = heappop(queue)
                at = np.sort(np.concatenate(places.pop(now)))
                at = at[(rank[at] == now) & (np.diff(at, prepend=-1) > 0)]
                if not len(at):
                    continue
                # In a row of overlapping places every second one is used up by its neighbour.
                follows = np.flatnonzero(after[at[:-1]] == at[1:]) + 1
                if len(follows):
                    order = np.arange(len(at))
                    head = order.copy()
                    head[follows] = 0
                    at = at[(order - np.maximum.accumulate(head)) % 2 == 0]
                gone = after[at]
                following = after[gone]
                token[at], rank[gone], used[gone] = now, NO_MERGE, True
                after[at], before[following] = following, at
                touched = np.concatenate([before[at], at])
                touched = touched[touched >= 0]
                new = self.merge_ranks(token[touched], token[after[touched]])
                rank[touched] = new
                soon = touched[new < high]
                if len(soon) and index(soon)[0] < now:
                    early += soon[rank[soon] < now].tolist()
        ids = token[~used]
        ends = np.flatnonzero(ids == WORD_END)
        ids = ids.tolist()
        out = [tuple(ids[a:b]) for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]
        # A merge made possible a lower one: such a word is merged step by step instead.
        for i in set((np.searchsorted(starts, early, side="right") - 1).tolist()):
            out[i] = self.merge_word(words[i])
        return out

    def merge_word(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word, one merge at a time."""
        token = self.single[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))

        def merge(at: int) -> int:
            pair = token[at] << 32 | token[after[at]]
            found = bisect_left(self.pairs, pair)
            return int(self.pair_ranks[found]) if self.pairs[found] == pair else NO_MERGE

        queue = [(merge(at), at) for at in range(len(token) - 1)]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            if rank == NO_MERGE:
                break
            if token[at] < 0 or after[at] == len(token) or merge(at) != rank:
                continue  # one of the two was merged elsewhere meanwhile
            gone = after[at]
            token[at], token[gone], after[at] = rank, WORD_END, after[gone]
            if after[at] < len(token):
                before[after[at]] = at
                heappush(queue, (merge(at), at))
            if before[at] >= 0:
                heappush(queue, (merge(before[at]), before[at]))
        return tuple(t for t in token if t >= 0)

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each text; special tokens in a text are ordinary characters."""
        split = [split_words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        data = [word.encode("utf-8", "replace") for word in new]
        merging = [i for i, word in enumerate(data) if word not in self.ranks]
        self.known.update((word, (self.ranks[raw],)) for word, raw in zip(new, data) if raw in self.ranks)
        self.known.update(zip((new[i] for i in merging), self.replay_merges([data[i] for i in merging])))
        known = self.known.__getitem__
        for words in split:
            yield list(chain.from_iterable(map(known, words)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """The token table in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def stretches(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about STRETCH_CHARS together, with the place of the first."""
    start, held, size = 0, [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= STRETCH_CHARS:
            yield start, held
            start, held, size = start + len(held), [], 0
    if held:
        yield start, held


def _in_tasks(docs: DataFrame, ranks: dict[bytes, int], row, schema: str) -> DataFrame:
    """Apply `row` (encoder, ids) to every text; the vocabulary is sent to each worker once."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(shared.value)
        for part in batches:
            for start, texts in stretches(part.text):
                rows = [row(pairs, ids) for ids in pairs.encode(texts)]
                out = pd.DataFrame(rows, columns=columns[1:])
                out.insert(0, "doc_id", part.doc_id.to_numpy()[start:start + len(texts)])
                yield out

    return docs.select("doc_id", "text").mapInPandas(run, schema)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and token_ids for every row; a null or empty text has no tokens."""
    return _in_tasks(docs, ranks, lambda pairs, ids: (ids,), "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and the decoded bytes for every row of (doc_id, token_ids); null ids: no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = shared.value.__getitem__
        for part in batches:
            data = [b"".join(map(token, ids)) if ids is not None else b"" for ids in part.token_ids]
            yield pd.DataFrame({"doc_id": part.doc_id, "data": data})

    return encoded.select("doc_id", "token_ids").mapInPandas(run, "doc_id long, data binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens and fingerprints of the ids and of the bytes they decode to.

    One row per row of `docs`; the fingerprints are SHA-256 in hex of the decimal ids joined
    by commas, and of the decoded bytes.  A null text counts as empty.
    """
    def digest(pairs: BytePairs, ids: list[int]) -> tuple[int, str, str]:
        return (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                sha256(pairs.decode(ids)).hexdigest())

    return _in_tasks(docs, ranks, digest,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document of the folder and decode it again."""
    return token_digests(read(spark, tables_dir, "documents"), read_ranks())
