"""Join sides whose size the planner can know.

The planner broadcasts a join side when its files are smaller than
`spark.sql.autoBroadcastJoinThreshold`.  A side that is itself the result of a join has no
usable estimate (the planner multiplies its inputs' sizes), so such a side is written to
the shared folder once and read back.  Its bytes then decide, and it is computed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxsavings.session import work_dir


def with_known_size(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to a new folder under the shared root and read from there."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
