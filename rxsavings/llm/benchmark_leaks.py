"""Test items that leaked into training documents, also when copied with edits.

Runs of three words from the items are looked up in the documents.  Where a document holds
several runs of an item, or one that is not common elsewhere, Smith-Waterman alignment
compares the words around them with the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsavings.llm.hashing import ngrams, word_hashes
from rxsavings.llm.tables import read, written

SEED_WORDS = 3
# A run is common when more documents than this hold it without any other run of its item.
COMMON_DOCS = 1000
# Size of the lookup table sent to every task, whatever the number of test items.
SLOTS = 2 ** 22
_SPACES = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(128)) + bytes(range(128, 256))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words in lower case, with ASCII punctuation read as spaces."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(_SPACES))


def _item_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for items in batches:
        rows = []
        for item_id, text in zip(items.item_id, items.text):
            words = plain_words(text)
            runs = ngrams(words, SEED_WORDS).view(np.int64)
            rows += [(item_id, len(words), place, run) for place, run in enumerate(runs.tolist())]
        yield pd.DataFrame(rows, columns=["item_id", "words", "place", "run"])


def _slots(runs: DataFrame) -> np.ndarray:
    """Which of the SLOTS are taken by a run: a filter of fixed size, checked by a later join."""
    taken = runs.select(F.pmod("run", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()
    table = np.zeros(SLOTS, bool)
    table[taken.slot.to_numpy(np.int64)] = True
    return np.packbits(table)


def _found_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """doc_id, run and at for the runs of words in `docs` that pass the filter of `runs`."""
    packed = docs.sparkSession.sparkContext.broadcast(_slots(runs))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = np.unpackbits(packed.value).astype(bool)
        for part in batches:
            ids, found, places = [], [], []
            for row, text in enumerate(part.text):
                seen = ngrams(plain_words(text), SEED_WORDS)
                at = np.flatnonzero(taken[seen & np.uint64(SLOTS - 1)])
                ids.append(np.full(len(at), row))
                found.append(seen[at].view(np.int64))
                places.append(at)
            rows = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
            yield pd.DataFrame({"doc_id": part.doc_id.to_numpy()[rows],
                                "run": np.concatenate([np.zeros(0, np.int64), *found]),
                                "at": np.concatenate([np.zeros(0, np.int64), *places])})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id long, run long, at long")


def alignment(item: np.ndarray, words: np.ndarray) -> float:
    """Smith-Waterman score: 1 for an equal word, -0.5 for a changed, added or missing one."""
    step = 0.5 * np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1), 0.0
    for word in item:
        new = np.maximum(row - 0.5, 0)
        np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -0.5), out=new[1:])
        row = np.maximum.accumulate(new + step) - step  # words added in the document
        best = max(best, float(row.max()))
    return best


def _aligned(least_share: float, least_words: int) -> Callable:
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = []
            for doc_id, text, candidates in zip(part.doc_id, part.text, part.candidates):
                words, best = plain_words(text), {}
                for c in candidates:
                    item = plain_words(c["item"])
                    slack = 8 + len(item) // 2
                    near = words[max(0, c["start"] - slack):c["start"] + len(item) + slack]
                    least = max(least_share * len(item), min(least_words, len(item)))
                    # The score is at most the number of the item's words that are there at all.
                    score = alignment(item, near) if np.isin(item, near).sum() >= least else 0
                    if score >= least:
                        best[c["item_id"]] = max(best.get(c["item_id"], 0.0), score / len(item))
                rows += [(doc_id, item_id, score) for item_id, score in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score"])

    return align


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5,
                 least_words: int = 8) -> DataFrame:
    """doc_id, item_id and score for every test item that a document contains.

    score is the alignment score per word of the item, 1 for an exact copy; it reaches
    `least_share` for copies with up to a third of their words changed.  At least
    `least_words` words must agree, or the whole item if it is shorter.  Items of fewer than
    three words, null texts and rows without an id match nothing; other columns are ignored.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    runs = written(items.mapInPandas(_item_runs, "item_id long, words long, place long, run long"), "runs")
    hits = written(_found_runs(docs, runs).join(runs, "run").select(
        "doc_id", "item_id", "run", (F.col("at") - F.col("place")).alias("start")), "hits")
    held = hits.groupBy("doc_id", "item_id").agg(F.min("run").alias("run"), F.max("run").alias("other"))
    # Copies of an item hold several of its runs, so they do not make its runs look common.
    alone = held.where("run = other").groupBy("item_id", "run").agg(F.count("*").alias("docs"))
    by_rarity = Window.partitionBy("item_id").orderBy(F.coalesce("docs", F.lit(0)))
    common = (runs.select("item_id", "words", "run").distinct().join(alone, ["item_id", "run"], "left")
              .withColumn("order", F.rank().over(by_rarity))
              .where(F.col("docs") > COMMON_DOCS).where("order > greatest(4, (words + 1) div 2)")
              .select("item_id", "run", F.col("run").alias("other")))
    pairs = held.join(common, ["item_id", "run", "other"], "left_anti").select("doc_id", "item_id")
    # Hits of one copy lie on nearly the same diagonal: one candidate for each stretch of them.
    start = F.col("start")
    candidates = (hits.join(pairs, ["doc_id", "item_id"])
                  .groupBy("doc_id", "item_id", F.floor(start / 16).alias("stretch"))
                  .agg(F.min(start).alias("start"))
                  .join(items.withColumnRenamed("text", "item"), "item_id")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "start")).alias("candidates")))
    found = docs.join(candidates, "doc_id").mapInPandas(
        _aligned(least_share, least_words), "doc_id long, item_id long, score double")
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no test item."""
    leaking = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which test items of the folder's benchmark its documents contain."""
    return leaked_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
