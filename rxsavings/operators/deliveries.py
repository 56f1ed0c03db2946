"""Keeping a named summary store current from claim files that arrive in deliveries.

What each delivery adds is kept beside the store, as a summary of its own.  The months that a
delivery touches are then totalled again over all deliveries and replaced in the store.  Every
step gives the same result when it is repeated, so a delivery that was interrupted is simply
taken again.  The log names the deliveries that are in the store for good; those are not taken
a second time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsavings import schemas
from rxsavings.functions.columns import count_sum, sum0
from rxsavings.operators.summary import build_from_unit_prices, summarize
from rxsavings.schemas import D, DBL, L
from rxsavings.sources.store import SummaryStore

MONTH = ("year", "month")
LOG = schemas.struct(("delivery", D), ("claims", L), ("months_changed", L), ("store_total", DBL), ("store_rx_ct", L))
ADDED = T.StructType([*schemas.SUMMARY.fields, T.StructField("delivery", D)])
#: Summary rows that one task totals, about; each takes up to half a kilobyte of its memory.
ROWS_PER_TASK = 300_000


class DeliveredStore:
    """A summary store at `path` and, in a folder inside it that its readers skip, its deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.store = SummaryStore(spark, self.path, MONTH)
        self.added = SummaryStore(spark, f"{self.path}/_deliveries/added", ("delivery",), ADDED)

    def log(self) -> DataFrame:
        """One row per delivery: its claims, the payers' months it changed, and the store's totals after it."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.path}/_deliveries/log/*")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def take(self, delivery: dt.date, claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame) -> None:
        """Add the claims of a delivery, named by its day, unless it is in the store already."""
        if not self.log().where(F.col("delivery") == F.lit(delivery)).isEmpty():
            return
        named = F.col("delivery") == F.lit(delivery)
        self.added.replace_datasets(build_from_unit_prices(claims, drug_ref, price_list)
                                    .withColumn("delivery", F.lit(delivery)))
        changed = self.added.read().where(named).select("dataset", *MONTH).distinct()
        months = changed.count()
        if months:
            # Months are few, so a shuffle on them, for this join, would total a whole month in one task.
            touched = self.added.read().join(F.broadcast(changed.select(*MONTH).distinct()), list(MONTH), "left_semi")
            tasks = touched.count() // ROWS_PER_TASK + 1
            self.store.replace_datasets(summarize(touched.repartition(tasks, *schemas.SUMMARY_KEYS), count_rows=False))
        (self.store.read().agg(sum0("total").alias("store_total"), count_sum().alias("store_rx_ct"))
         .select(F.lit(delivery).alias("delivery"), F.lit(claims.count()).cast("bigint").alias("claims"),
                 F.lit(months).cast("bigint").alias("months_changed"), "store_total", "store_rx_ct")
         .write.mode("overwrite").parquet(f"{self.path}/_deliveries/log/{delivery}"))
