"""Document quality: histogram gradient-boosted trees over statistics of the text.

The trees are complete binary trees stored as flat arrays (node i has children 2i+1 and
2i+2), so a batch of documents walks all of them with one numpy gather per level.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rxsavings.llm.tables import read

STATISTICS = (
    "log_chars", "log_words", "log_lines", "mean_word_length", "distinct_words", "top_word",
    "repeated_neighbours", "distinct_lines", "upper_case", "digits", "white_space",
    "sentence_marks", "other_marks", "not_ascii", "byte_entropy", "compression",
)
SENTENCE_MARKS = ".,;:?'\"()-"
_UPPER, _DIGITS, _SPACE, _SENTENCE = (
    np.frombuffer(s.encode(), np.uint8)
    for s in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\v\f", SENTENCE_MARKS))
_OTHER = np.array([c for c in range(33, 127)
                   if not chr(c).isalnum() and chr(c) not in SENTENCE_MARKS])


def text_statistics(text: str | None) -> np.ndarray:
    """The values named in STATISTICS; all 0 for a null or empty text."""
    out = np.zeros(len(STATISTICS), np.float32)
    if not text:
        return out
    data = text.encode("utf-8", "replace")
    size = len(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    tally = Counter(words)
    share = counts[counts > 0] / size
    out[:] = (
        np.log1p(len(text)), np.log1p(len(words)), np.log(len(lines)), len(text) / n,
        len(tally) / n, max(tally.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
        counts[_UPPER].sum() / size, counts[_DIGITS].sum() / size, counts[_SPACE].sum() / size,
        counts[_SENTENCE].sum() / size, counts[_OTHER].sum() / size, counts[128:].sum() / size,
        -(share * np.log2(share)).sum(), len(zlib.compress(data, 1)) / size,
    )
    return out


@F.pandas_udf(BinaryType())
def packed_statistics(texts: pd.Series) -> pd.Series:
    """text_statistics of each text as the bytes of 32-bit floats."""
    return texts.map(lambda t: text_statistics(t).tobytes())


@dataclass
class BoostedTrees:
    """feature and threshold per inner node, value per leaf; a row goes right above the threshold."""

    base: float
    feature: np.ndarray    # trees x (2^depth - 1)
    threshold: np.ndarray  # trees x (2^depth - 1)
    value: np.ndarray      # trees x 2^depth

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, least_weight: float = 2.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit logistic boosting on histograms of binned statistics.

    Without rows the score is 0.5 everywhere; with one class only, the smoothed share of
    that class.
    """
    n, width = x.shape
    prior = (y.sum() + 1) / (n + 2)
    model = BoostedTrees(float(np.log(prior / (1 - prior))),
                         np.zeros((0, 2 ** depth - 1), np.int64), np.zeros((0, 2 ** depth - 1)),
                         np.zeros((0, 2 ** depth)))
    if n == 0 or y.min() == y.max():
        return model
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], 1)
    cells = binned + np.arange(width) * bins  # one histogram cell per (feature, bin)
    total = np.full(n, model.base)
    parts = ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, weight = y - p, p * (1 - p)
        feature = np.zeros(2 ** depth - 1, np.int64)
        threshold = np.full(2 ** depth - 1, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            g, w = (np.bincount(at, np.repeat(v, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(2) for v in (grad, weight))
            g_all, w_all = g[:, :, -1:], w[:, :, -1:]
            gain = (g ** 2 / (w + ridge) + (g_all - g) ** 2 / (w_all - w + ridge)
                    - g_all ** 2 / (w_all + ridge))
            gain[(w < least_weight) | (w_all - w < least_weight)] = 0
            best = gain[:, :, :-1].reshape(count, -1).argmax(1)
            f, cut = np.divmod(best, bins - 1)
            split = gain[np.arange(count), f, cut] > 1e-6
            feature[first:first + count] = f
            threshold[first:first + count] = np.where(split, cuts[f, cut], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf = node - (2 ** depth - 1)
        value = rate * (np.bincount(leaf, grad, 2 ** depth)
                        / (np.bincount(leaf, weight, 2 ** depth) + ridge))
        total += value[leaf]
        for part, new in zip(parts, (feature, threshold, value)):
            part.append(new)
    model.feature, model.threshold, model.value = map(np.stack, parts)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> BoostedTrees:
    """Learn `labels.quality` (0 or 1) from the statistics of the labelled documents.

    At most `max_rows` labelled rows (those with the smallest hashed ids) reach the driver,
    16 numbers each.  Rows without a label or held out are not used.
    """
    marked = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")))
    rows = (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", packed_statistics("text").alias("stats"))
            .join(marked, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "stats").limit(max_rows)
            .select("stats", "label").collect())
    x = np.frombuffer(b"".join(r.stats for r in rows), np.float32).reshape(-1, len(STATISTICS))
    return fit_trees(x, np.array([r.label for r in rows], float))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Probability of label 1 for each whole text; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(model.probability(x))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from `threshold` on), one row per row of `docs`.

    A row without a doc_id is scored and counts as not held out.  Other columns are ignored.
    """
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs`, unchanged, whose score reaches `threshold`."""
    model = fit_quality(docs, labels)
    return docs.where(quality_score(model, F.col("text")) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the folder, learning from its labels."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
