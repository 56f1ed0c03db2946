"""Clean a document corpus for training, stage by stage, and tokenize what remains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxsavings.llm import benchmark_leaks, byte_pairs, near_duplicates, quality, repeated_lines
from rxsavings.llm.tables import read, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, read(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, with repeated multi-line passages left in one place only.

    A document that loses more than three quarters of its text to earlier ones is a copy of them
    and goes altogether; fragments and empty texts are nothing to train on.
    """
    return repeated_lines.remove_repeated_lines(docs, least_left=0.25)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no test item."""
    return benchmark_leaks.drop_leaking_documents(docs, read(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids, ready for training."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks())


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
