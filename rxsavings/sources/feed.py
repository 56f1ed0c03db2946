"""The reprice feed: monthly repricing totals delivered as CSV text.

Every column is read as text, so package codes keep their leading zeros, and then typed
with strict rules: a value that is not a plain number fails the job instead of becoming
NULL and silently dropping out of the totals.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.schemas import REPRICE_FEED
from rxsavings.functions.columns import is_package_code

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

INTEGER_COLUMNS = ("year", "month", "rx_ct")
DECIMAL_COLUMNS = ("qty", "current_total", "mc_ic")


def _headers(spark: SparkSession, path: str) -> list[tuple[tuple[str, ...], list[str]]]:
    """The column names in use at the head of the CSV files at `path`, with the files that have them."""
    lines = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                          F.monotonically_increasing_id().alias("place"))
             .where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header")))
    files: dict[tuple[str, ...], list[str]] = {}
    for file, header in lines.collect():
        names = tuple(name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), []))
        # Characters that stand for others in a path pattern are taken literally.
        files.setdefault(names, []).append(re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file)))
    return list(files.items())


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The feed from CSV files, every column as text, found by its name in each file's own header.

    `path` is a file, a folder or a pattern.  The order of columns may differ between files, and
    other columns are ignored.  A file without one of the feed's columns fails and is named.
    Values are quoted where needed, with quotes doubled, and may hold line breaks, so a file is
    read by one task.  An empty value is NULL.
    """
    parts = []
    for names, files in _headers(spark, path):
        missing = [c for c in REPRICE_FEED.fieldNames() if names.count(c) != 1]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {missing}, or has them twice; it has {list(names)}")
        # Unneeded columns may share a name, so all are numbered.
        read = (spark.read.schema(", ".join(f"c{i} string" for i in range(len(names))))
                .option("header", True).option("multiLine", True).option("escape", '"')
                .option("mode", "FAILFAST").csv(files))
        parts.append(read.select(*[F.nullif(F.col(f"c{names.index(c)}"), F.lit("")).alias(c)
                                   for c in REPRICE_FEED.fieldNames()]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], REPRICE_FEED)


def _plain(c: str, pattern: str) -> Column:
    # Java's `$` also matches before a trailing newline; reject any line break outright.
    return F.col(c).rlike(pattern) & ~F.col(c).rlike("[\\r\\n]")


def is_plain_number(c: str) -> Column:
    """NULL, or text that is a plain decimal number (an integer for counts and dates)."""
    pattern = INTEGER_TEXT if c in INTEGER_COLUMNS else DECIMAL_TEXT
    return F.col(c).isNull() | _plain(c, pattern)


def _problem(c: str) -> Column:
    """What is wrong with a value that should be a number, else NULL."""
    return F.when(~is_plain_number(c), F.concat(F.lit(f"reprice feed: {c} is not a number: "), F.col(c)))


def _strict(c: str, dtype: str) -> Column:
    return F.when(_problem(c).isNotNull(), F.raise_error(_problem(c))).otherwise(F.col(c).cast(dtype))


def type_feed(feed: DataFrame) -> DataFrame:
    """Typed feed: year, month, rx_ct integers; qty, total (from current_total), mc_ic doubles.

    The package code stays text exactly as given.  Any unparsable value, or a month
    outside 1 to 12, raises an error when the job runs.  The package code carries the checks
    of the whole row, so a join on it cannot drop a bad row before it is noticed.
    """
    month_number = F.col("month").try_cast("int")
    problem = F.coalesce(*map(_problem, (*INTEGER_COLUMNS, *DECIMAL_COLUMNS)),
                         F.when(~month_number.between(1, 12),
                                F.concat(F.lit("reprice feed: month out of range: "), F.col("month"))))
    month = _strict("month", "int")
    month = F.when(~month.between(1, 12),
                   F.raise_error(F.concat(F.lit("reprice feed: month out of range: "),
                                          F.col("month")))).otherwise(month)
    return feed.select(
        F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.col("ndc")).alias("ndc"),
        _strict("year", "int").alias("year"),
        month.alias("month"),
        _strict("qty", "double").alias("qty"),
        _strict("current_total", "double").alias("total"),
        _strict("mc_ic", "double").alias("mc_ic"),
        _strict("rx_ct", "bigint").alias("rx_ct"),
    )


def feed_problem() -> Column:
    """Why the feed build cannot use a row of the text feed: the first failing rule, else NULL."""
    numbers_ok = F.lit(True)
    for c in (*INTEGER_COLUMNS, *DECIMAL_COLUMNS):
        numbers_ok = numbers_ok & is_plain_number(c)
    month = F.col("month").try_cast("int")
    return (F.when(~numbers_ok, F.lit("bad_number"))
            .when(month.isNull() | ~month.between(1, 12), F.lit("bad_month"))
            .when(F.col("ndc").isNull() | ~is_package_code("ndc"), F.lit("ndc_malformed"))
            .when(F.col("current_total").isNull(), F.lit("total_missing")))


def feed_problems(feed: DataFrame) -> DataFrame:
    """Feed rows the feed build cannot use, with the first failing rule as `reason`."""
    return (feed.withColumn("reason", feed_problem()).where(F.col("reason").isNotNull())
            .select(*REPRICE_FEED.fieldNames(), "reason"))
