"""Numbering rows in sort order without moving them all into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsavings.session import ensure_checkpoint_dir


def number_in_order(df: DataFrame, order: Column, name: str = "position") -> DataFrame:
    """`df` with a 1-based `name` following `order`, which must not tie.

    The rows are range-partitioned and sorted within partitions; the sorted partitions
    are checkpointed so that partition ids and row offsets are fixed, and each partition
    is shifted by the row count of the partitions before it.  Only the per-partition
    counts are combined in one place.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # No fixed partition count: adaptive execution sizes the range partitions from the data.
    tagged = (df.repartitionByRange(order).sortWithinPartitions(order)
              .withColumns({"_part": F.spark_partition_id(),
                            "_row": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    # One row per partition: its size is bounded by the partition count.
    local_row = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local_row + 1).cast("int"))
            .drop("_part", "_row", "_offset"))


def top_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first `n` rows in `order`, numbered from 1.

    The limit is taken per task before the rows meet, so only `n` rows per task move.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], n: int, order: list[Column],
                    rank: str = "rank") -> DataFrame:
    """The first `n` rows of each group in `order`, numbered from 1 within the group.

    Spark keeps each group's first `n` rows per task before shuffling, so a group
    with many rows still sends only `n` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)
