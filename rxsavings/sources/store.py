"""The savings summary store: one Parquet table partitioned by payer dataset.

Builds replace whole datasets.  A dynamic overwrite replaces exactly the datasets present
in the new rows and leaves every other dataset untouched; a static overwrite of one named
dataset also removes it when the new build has no rows.  A rerun after a failure rewrites
the same partitions and leaves the same store.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsavings import schemas


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class SummaryStore:
    """A summary table at `path`, partitioned by `partition_by` (dataset first).

    The folder is all there is to a store: it needs no catalog entry, and opening it again
    finds its rows.
    """

    def __init__(self, spark: SparkSession, path: str,
                 partition_by: tuple[str, ...] = ("dataset",),
                 schema: T.StructType = schemas.SUMMARY):
        self.spark, self.path, self.schema = spark, path, schema
        self.partition_by = tuple(partition_by)
        digest = hashlib.sha1(f"{path}|{','.join(partition_by)}".encode()).hexdigest()[:16]
        self.name = f"rxsavings_store_{digest}"
        self._columns = ([f for f in schema.fields if f.name not in self.partition_by]
                         + [schema[c] for c in self.partition_by])

    def read(self) -> DataFrame:
        """The stored rows, in the summary's column order; none if nothing was written yet."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        return rows.select(*self.schema.fieldNames())

    def _in_table_order(self, rows: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
        rows = schemas.conform(rows, self.schema)
        return rows.select(*[F.col(f.name) for f in self._columns if f.name not in exclude])

    def replace_datasets(self, rows: DataFrame) -> None:
        """Replace every partition present in `rows`; other partitions stay as they are.

        Rows are rebalanced on the partition columns first, so each partition is written
        by few tasks in files near the advisory size, and a large dataset is split.
        """
        (self._in_table_order(rows).hint("rebalance", *self.partition_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.path))

    def replace_dataset(self, rows: DataFrame, dataset: str) -> None:
        """Make `rows` the whole of `dataset`; with no rows the dataset disappears."""
        if self.partition_by != ("dataset",):
            raise ValueError("replace_dataset needs a store partitioned by dataset alone")
        if not dataset:
            raise ValueError("a dataset needs a name; an empty one would be stored as NULL")
        incoming = f"{self.name}_incoming"
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in self._columns)
        self._in_table_order(rows.where(F.col("dataset") == F.lit(dataset)), exclude=("dataset",)) \
            .hint("rebalance").createOrReplaceTempView(incoming)
        # Only SQL can overwrite a named partition with no rows.  The table entry is dropped
        # afterwards, which leaves the files of an external table in place.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                       f"PARTITIONED BY (dataset) LOCATION {_sql_text(self.path)}")
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} "
                           f"PARTITION (dataset = {_sql_text(dataset)}) SELECT * FROM {incoming}")
        finally:
            self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.catalog.dropTempView(incoming)

    def datasets(self) -> DataFrame:
        """Names of the stored datasets."""
        return self.read().select("dataset").distinct()


def saved_summary_rows(saved: DataFrame) -> DataFrame:
    """Saved summaries in the store's schema: amounts widened to double, month to int."""
    return schemas.conform(saved, schemas.SUMMARY)
