"""Keeping the savings summary current while claims arrive.

Claims are read as a stream of Parquet files with the declared claim schema and priced
with stream-static joins against the drug reference and price list.  A streaming
aggregation keeps the running totals of every summary key in the state store; there is
no watermark, because a claim may arrive more than a year after its date of service and
must still update its own month.  The state is the summary itself, far smaller than the
claims.

Each micro-batch emits the keys it changed, with their full running totals.  The merge
rewrites only the (dataset, year, month) partitions those keys belong to, replacing the
changed keys and keeping the others.  It first writes the new contents of those months
to a staging folder of the attempt and marks it done, then overwrites the store from it;
a batch replayed after a failure reuses a completed attempt.  Progress and state are
checkpointed, so a restart neither loses nor double-counts a claim.

Starting a stream switches the session's state store to RocksDB when it still uses the
default heap-backed store; this applies to streams started afterwards with new
checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxsavings import schemas
from rxsavings.functions.columns import count_sum, per_prescription, sum0
from rxsavings.operators.pricing import priced_claims
from rxsavings.operators.summary import summarize
from rxsavings.session import ensure_checkpoint_dir
from rxsavings.sources.store import SummaryStore

MONTH_PARTITIONS = ("dataset", "year", "month")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def claim_stream(spark: SparkSession, source_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim files arriving in `source_dir`, read with the declared claim schema."""
    reader = spark.readStream.schema(schemas.RX_CLAIMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def monthly_store(spark: SparkSession, path: str) -> SummaryStore:
    """A summary store partitioned by dataset and month, so a month can be rewritten alone."""
    return SummaryStore(spark, path, partition_by=MONTH_PARTITIONS)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state in RocksDB on local disk with checkpointed changes, not on the heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _partition_label(*cols) -> "F.Column":
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def touched_months(store: SummaryStore, updated: DataFrame) -> DataFrame:
    """The store's rows in the (dataset, year, month) partitions that `updated` touches.

    The partitions are named in a filter on the partition columns, so only their files are
    read.  The names are as many as the folders that the merge rewrites.
    """
    months = updated.select(_partition_label(*MONTH_PARTITIONS).alias("label")).distinct()
    return store.read().where(_partition_label(*MONTH_PARTITIONS).isin([r.label for r in months.collect()]))


def committed_attempt(spark: SparkSession, staging_root: str, batch_id: int) -> str | None:
    """The staging folder of a completed earlier attempt at `batch_id`, if there is one.

    An attempt is complete once its marker `<folder>.done`, written after the attempt's
    data, names the batch.
    """
    try:
        markers = spark.read.schema("batch long, path string").json(f"{staging_root}/*.done")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = markers.where(F.col("batch") == batch_id).agg(F.min("path")).first()
    return found[0]


def replace_keys(current: DataFrame, updated: DataFrame) -> DataFrame:
    """`current` with the summary keys of `updated` replaced by its rows."""
    same_key = [F.col(f"cur.{k}").eqNullSafe(F.col(f"new.{k}")) for k in schemas.SUMMARY_KEYS]
    return current.alias("cur").join(updated.alias("new"), same_key, "left_anti").unionByName(updated)


def merge_months(store: SummaryStore, updated: DataFrame, staging_root: str | None = None,
                 batch_id: int | None = None, run: str | None = None,
                 combine: Callable[[DataFrame, DataFrame], DataFrame] = replace_keys) -> None:
    """Write changed summary keys into the months they belong to, keeping the other keys.

    `combine` makes the months' new contents from their stored rows and `updated`.

    With a staging folder the merge is in two steps: the complete new contents of the
    touched months are first written to a folder of this attempt, and only then copied
    over the store's partitions.  A replay of the same batch after a failure finds a
    completed attempt and copies it again, so a failure in the middle of the overwrite
    cannot lose the months' other keys.  The batches of one `run` alternate between two
    folders: when a batch starts, the one before the last is in the store for good.
    """
    spark = updated.sparkSession
    staged = committed_attempt(spark, staging_root, batch_id) if staging_root else None
    if staged is None:
        merged = combine(touched_months(store, updated), updated)
        if staging_root is None:
            # Cut the lineage to the store before overwriting the partitions it was read from.
            ensure_checkpoint_dir(spark)
            store.replace_datasets(merged.checkpoint(eager=True))
            return
        staged = f"{staging_root}/{run or uuid.uuid4().hex[:12]}-{batch_id % 2}"
        schemas.conform(merged).write.mode("overwrite").parquet(staged)
        spark.createDataFrame([(batch_id, staged)], "batch long, path string").coalesce(1) \
            .write.mode("overwrite").json(f"{staged}.done")
    store.replace_datasets(spark.read.schema(schemas.SUMMARY).parquet(staged))


def start_summary_stream(spark: SparkSession, source_dir: str, drug_ref: DataFrame,
                         price_list: DataFrame, store: SummaryStore, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming build; the store must be partitioned by dataset and month."""
    if store.partition_by != MONTH_PARTITIONS:
        raise ValueError("the streaming build needs a store partitioned by dataset, year, month")
    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    totals = summarize(priced_claims(claim_stream(spark, source_dir, max_files_per_trigger),
                                     drug_ref, price_list))

    staging, run = f"{checkpoint_dir.rstrip('/')}/merges", uuid.uuid4().hex[:12]

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                merge_months(store, batch, staging, batch_id, run)
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir)
              .queryName(f"summary_stream_{store.name}"))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=available_now)
    return writer.start()


def totals_store(spark: SparkSession, path: str) -> SummaryStore:
    """A table of running totals per dataset, partitioned by dataset."""
    return SummaryStore(spark, path, partition_by=("dataset",), schema=schemas.DATASET_TOTALS)


def start_kpi_stream(spark: SparkSession, source_dir: str, drug_ref: DataFrame,
                     price_list: DataFrame, totals: SummaryStore, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start running headline totals per dataset (see `totals_store`).

    The aggregation state is one row per dataset; each batch replaces the partitions of
    the datasets it holds, so a replayed batch writes the same totals again.
    """
    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    priced = priced_claims(claim_stream(spark, source_dir, max_files_per_trigger),
                           drug_ref, price_list)
    running = priced.groupBy("dataset").agg(sum0("total").alias("total"),
                                            sum0("mc_total").alias("mc_total"),
                                            F.count(F.lit(1)).cast("bigint").alias("rx_ct"))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals.replace_datasets(batch)

    writer = (running.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def kpi_by_dataset(totals: DataFrame) -> DataFrame:
    """Headline totals per dataset from the running totals."""
    return (totals.groupBy("dataset")
            .agg(sum0("total").alias("total"), sum0("mc_total").alias("mc_total"),
                 count_sum().alias("rx_ct"))
            .withColumn("diff", F.col("total") - F.col("mc_total"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct"))
            .select("dataset", "total", "mc_total", "diff", "rx_ct", "per_rx"))
