"""Removal of passages of whole lines that repeat anywhere in the corpus.

Texts are cut into chunks of lines by their content.  A hash rolls over every two neighbouring
lines and is looked up in the whole corpus.  A chunk ends where the same lines go on otherwise
elsewhere, so where a repetition starts or stops, and at one in sixteen hashes besides, so that
chunks stay short.  Lines put in before a passage thus do not shift its chunks.  Chunks whose
bytes are equal are copies, of which one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsavings.llm.tables import read, written

# Passages with fewer characters are ordinary text, such as closing braces or short answers.
PASSAGE = 40
# A line of this many characters is a passage of its own.
LONG_LINE = 200


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; null for a null text."""
    return F.split(text, r"\n(?=[^\S\n]*\S)", -1)


def line_keys(text: Column) -> Column:
    """(key, size) of the lines of a text; the key is null for blank lines.

    A key is the first half of a SHA-256 digest in hex, so that equal keys mean equal bytes.
    """
    alone = F.transform(text_lines(text), lambda line: F.substring_index(line, "\n", 1))
    return F.transform(alone, lambda line: F.struct(
        F.when(F.rlike(line, F.lit(r"\S")), F.substring(F.sha2(line, 256), 1, 32)).alias("key"), F.length(line).alias("size")))


def line_windows(known: Column) -> Column:
    """(place, last, key, size, last_size, next) of every two neighbouring lines and of every long line.

    `known` holds the `line_keys`, which make up the windows' keys; the sizes are those of the first
    and last line, and `next` is a hash of the line after them.  Blank lines do not count.
    """
    def window(place: Column, more: int, key: Column, line: Column, last_size: Column, following: Column) -> Column:
        return F.struct(place.alias("place"), (place + more).alias("last"), F.unhex(key).alias("key"),
                        line["size"].alias("size"), last_size.alias("last_size"), following.alias("next"))

    after = F.zip_with(F.slice(known, F.lit(2), F.size(known)), F.slice(known, F.lit(3), F.size(known)),
                       lambda line, following: F.struct(line.alias("line"), F.xxhash64(following["key"]).alias("next")))
    pairs = F.transform(
        F.zip_with(known, after, lambda line, other: F.struct(line.alias("line"), other.alias("other"))),
        lambda pair, place: window(place, 1, F.concat(pair["line"]["key"], pair["other"]["line"]["key"]),
                                   pair["line"], pair["other"]["line"]["size"], pair["other"]["next"]))
    long = F.transform(known, lambda line, place: window(
        place, 0, F.when(line["size"] >= LONG_LINE, line["key"]), line, F.lit(0), F.lit(0).cast("long")))
    return F.filter(F.concat(pairs, long), lambda found: found["key"].isNotNull())


def _position(place: Column) -> Column:
    return F.col("id").cast("decimal(20,0)") * F.lit(2 ** 31).cast("decimal(10,0)") + place


def repeated_chunks(windows: DataFrame) -> DataFrame:
    """(id, version, first, last, key) of the chunks of lines that may repeat elsewhere.

    `windows` holds those of `line_windows` that occur more than once, with their number `n` and
    whether all `go_on` with the same line.
    """
    document = ["id", "version", "pair"]
    order = Window.partitionBy(*document).orderBy("place")
    follows = F.coalesce(F.lag("place").over(order) + 1 == F.col("place"), F.lit(False)) & F.col("pair")
    cut = (F.lag("n").over(order) != F.col("n")) | ~F.lag("go_on").over(order) | (F.substring("key", 1, 1) < F.unhex(F.lit("10")))
    runs = (windows.withColumn("pair", F.col("last") > F.col("place")).repartition("id", "version")
            .dropDuplicates([*document, "place"])  # of rows that share doc_id and text
            .withColumns({"starts": (~follows).cast("int"), "cuts": (~follows | cut).cast("int")})
            .withColumns({"run": F.sum("starts").over(order), "chunk": F.sum("cuts").over(order)}))
    run = Window.partitionBy(*document, "run")
    size = F.sum("size").over(run) + F.max_by("last_size", "place").over(run)
    keys = F.array_sort(F.collect_list(F.struct("place", F.hex("key").alias("key"))))["key"]
    return (runs.withColumn("passage", size).where(F.col("passage") >= PASSAGE)
            .groupBy(*document, "chunk")
            .agg(F.min("place").alias("first"), F.max("last").alias("last"), F.unhex(F.sha2(F.array_join(keys, ""), 256)).alias("key"))
            .select("id", "version", "first", "last", "key"))


def remove_repeated_lines(docs: DataFrame, least_left: float = 0) -> DataFrame:
    """`docs` with every later copy of a repeated passage taken out of its text.

    A passage is two or more lines with PASSAGE characters, or one line of LONG_LINE.  The copy with
    the smallest (doc_id, place in the document) stays whole, so no passage is lost: a line stays
    where it is part of the first copy of a chunk.  All rows and columns are kept, and a document made
    of copies alone ends with an empty text; with `least_left`, rows drop that lose lines and keep less
    than this share of their characters, for what is left of a copy is no text.  Null texts, rows
    without a doc_id, and documents of a single line stay as they are.  Rows that share doc_id and text
    are treated alike.
    """
    version = F.xxhash64("text").alias("version")
    # Both large joins are sorted ones at every size: what repeats grows with the corpus.
    # The keys are a column of their own, so that each line is hashed once.
    keys = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), version, line_keys(F.col("text")).alias("known"))
    windows = written(keys.select("id", "version", F.inline(line_windows(F.col("known")))), "line-windows")
    repeated = written(windows.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("next") == F.max("next")).alias("go_on")).where("n > 1"), "repeated-windows")
    chunks = written(repeated_chunks(windows.join(repeated.hint("merge"), "key")), "line-chunks")
    first = written(chunks.groupBy("key").agg(F.min(_position(F.col("first"))).alias("kept"), F.count("*").alias("n"))
                    .where("n > 1").select("key", "kept"), "first-chunks")
    stays = _position(F.col("first")) == F.col("kept")
    dropped = (chunks.join(first, "key")
               .select("id", "version", stays.alias("stays"), F.explode(F.sequence("first", "last")).alias("line"))
               .groupBy("id", "version")
               .agg(F.sort_array(F.array_except(F.collect_set(F.when(~F.col("stays"), F.col("line"))),
                                                F.collect_set(F.when(F.col("stays"), F.col("line"))))).alias("dropped"))
               .where(F.size("dropped") > 0))
    # Keep the runs of lines between dropped ones.
    others = [c for c in docs.columns if c != "text"]
    found = (docs.select(F.struct(*others).alias("row"), "text", F.col("doc_id").alias("id"), version)
             .join(written(dropped, "dropped-lines").hint("merge"), ["id", "version"], "left").withColumn("lines", text_lines(F.col("text"))))
    edges = F.col("dropped")
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), edges), F.concat(edges, F.array(F.size("lines"))),
        lambda after, upto: F.slice("lines", after + 2, upto - after - 1))
    whole = edges.isNull() | (F.size("lines") == 1)
    left = F.when(whole, F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return (found.withColumn("left", left)
            .where(whole | (F.length("left") >= least_left * F.length("text")))
            .select("row.*", F.col("left").alias("text")).select(*docs.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the folder, with repeated passages left in one place only."""
    return remove_repeated_lines(read(spark, tables_dir, "documents"))
