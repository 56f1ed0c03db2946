"""Keeping the savings summary right while payers correct and withdraw claims.

Each message states a whole claim as it stands from its revision on.  Messages come late, twice and
in any order.  The stream's state holds, per claim number, the version that the summary counts.  When a
higher revision arrives, the stream gives out the old version with the sign -1 and the new one with
1; a withdrawn claim has no new one.  Both are priced alike, so a claim leaves the group that it was
counted in, even if its payer, month or package changed.

The signed amounts of a micro-batch are added to the months they belong to by the replay-safe merge
of the claim stream.  A batch repeated after a failure starts from the same state and
the same store, so a restart neither loses nor repeats a message.

Amounts are taken out at the prices of the running stream.  After a change of the price list or the
drug reference, start again with a new store and checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxsavings import schemas
from rxsavings.functions.columns import count_sum, sum0
from rxsavings.operators.pricing import CLAIM_COLUMNS, priced_claims
from rxsavings.operators.summary import summarize
from rxsavings.session import ensure_checkpoint_dir
from rxsavings.sources.store import SummaryStore
from rxsavings.streaming.claims_stream import MONTH_PARTITIONS, merge_months, use_rocksdb_state


def _replaced_versions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The version of one claim that no longer counts and the one that now does, if they differ."""
    before = latest = state.get if state.exists else (-1, -1, None)
    for batch in batches:
        for revision, change_id, claim in zip(batch["revision"], batch["change_id"], batch["claim"]):
            if (revision, change_id) > tuple(latest[:2]):
                latest = (int(revision), int(change_id), claim)
    if latest is not before:
        state.update(latest)
    if latest[2] != before[2]:
        versions = [(claim, sign) for claim, sign in ((before[2], -1), (latest[2], 1)) if claim is not None]
        yield pd.DataFrame(versions, columns=["claim", "sign"])


def signed_claims(changes: DataFrame) -> DataFrame:
    """Claims to count (`sign` 1) and to take out again (`sign` -1), from a stream of messages."""
    claim = F.when(~F.coalesce("is_withdrawn", F.lit(False)), F.to_json(F.struct(*CLAIM_COLUMNS)))
    versions = (changes.select("claim_id", "revision", "change_id", claim.alias("claim")).groupBy("claim_id")
                .applyInPandasWithState(_replaced_versions, "claim string, sign int",
                                        "revision int, change_id long, claim string", "update", GroupStateTimeout.NoTimeout))
    columns = schemas.struct(*[(c, schemas.CLAIM_CHANGES[c].dataType) for c in CLAIM_COLUMNS])
    return versions.select(F.from_json("claim", columns).alias("c"), "sign").select("c.*", "sign")


def add_amounts(current: DataFrame, change: DataFrame) -> DataFrame:
    """Summary rows with signed amounts added.

    A group without claims left stays as a row of zeros, since a month in which no group is left
    must still be overwritten.
    """
    total = current.unionByName(change).groupBy(*schemas.SUMMARY_KEYS).agg(
        *[sum0(m).alias(m) for m in ("total", "mc_total", "nadac")], count_sum().alias("rx_ct"))
    return total.withColumns({m: F.when(F.col("rx_ct") == 0, 0.0).otherwise(F.col(m)) for m in ("total", "mc_total", "nadac")})


def corrected_summary(store: SummaryStore) -> DataFrame:
    """The summary of all claims that stand."""
    return store.read().where("rx_ct > 0")


def start_corrections_stream(spark: SparkSession, source_dir: str, drug_ref: DataFrame, price_list: DataFrame,
                             store: SummaryStore, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Start counting the messages that arrive in `source_dir`; read the result with `corrected_summary`.

    The store must be partitioned by dataset and month.  Without `processing_time` the stream ends
    when it has read all files there are.
    """
    if store.partition_by != MONTH_PARTITIONS:
        raise ValueError("corrections need a store partitioned by dataset, year, month")
    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schemas.CLAIM_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    priced = priced_claims(signed_claims(reader.parquet(source_dir)), drug_ref, price_list, (*CLAIM_COLUMNS, "sign"))
    signed = priced.withColumns({m: F.col(m) * F.col("sign") for m in ("total", "mc_total", "nadac")} | {"rx_ct": F.col("sign")})
    staging, run = f"{checkpoint_dir.rstrip('/')}/merges", uuid.uuid4().hex[:12]

    def merge(batch: DataFrame, batch_id: int) -> None:
        change = summarize(batch, count_rows=False).persist()
        try:
            if not change.isEmpty():
                merge_months(store, change, staging, batch_id, run, add_amounts)
        finally:
            change.unpersist()

    writer = signed.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
