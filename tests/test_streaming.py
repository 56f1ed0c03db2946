"""The streaming build ends equal to the batch build, across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from rxsavings.operators import summary
from rxsavings.streaming import claims_stream
from tests import builders
from tests.conftest import assert_same_rows

D = dt.date


def test_stream_with_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    drugs = builders.drug_ref(spark, builders.EXAMPLE_DRUGS)
    prices = builders.price_list(spark, builders.EXAMPLE_PRICES)
    # Made-up claims, including a repeat, a very late claim, and unknown and NULL codes.
    early = builders.EXAMPLE_CLAIMS[:5] + [builders.EXAMPLE_CLAIMS[0]]
    late = builders.EXAMPLE_CLAIMS[5:] + [("N1", D(2023, 3, 1), 30.0, 2.0, None, True),
                                          (None, D(2024, 6, 1), 1.0, 1.0, 1.0, None)]
    store = claims_stream.monthly_store(spark, f"{root}/store")
    for part in (early, late):
        builders.claims(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        q = claims_stream.start_summary_stream(spark, f"{root}/landing", drugs, prices, store,
                                               f"{root}/checkpoint", max_files_per_trigger=1)
        q.awaitTermination()
    everything = builders.claims(spark, early + late)
    expected = summary.build_from_unit_prices(everything, drugs, prices)
    assert_same_rows([tuple(r) for r in store.read().collect()],
                     [tuple(r) for r in expected.collect()])


def test_kpi_stream(spark):
    root = tempfile.mkdtemp(prefix="kpi-", dir="/tmp")
    drugs = builders.drug_ref(spark, builders.EXAMPLE_DRUGS)
    prices = builders.price_list(spark, builders.EXAMPLE_PRICES)
    totals = claims_stream.totals_store(spark, f"{root}/out")
    for part in (builders.EXAMPLE_CLAIMS[:4], builders.EXAMPLE_CLAIMS[4:]):
        builders.claims(spark, part).write.mode("append").parquet(f"{root}/landing")
        claims_stream.start_kpi_stream(spark, f"{root}/landing", drugs, prices, totals,
                                       f"{root}/checkpoint").awaitTermination()
    r = claims_stream.kpi_by_dataset(totals.read()).collect()[0]
    assert (r.dataset, r.total, r.mc_total, r.diff, r.rx_ct, r.per_rx) == \
        ("payer_a", 1748.0, 334.0, 1414.0, 6, 235.67)


def test_merge_reads_only_touched_partitions(spark):
    root = tempfile.mkdtemp(prefix="touch-", dir="/tmp")
    store = claims_stream.monthly_store(spark, f"{root}/store")
    rows = [("a", "p", "g", "c", 2024, m, True, False, 1.0, 1.0, 1.0, 1) for m in range(1, 7)]
    store.replace_datasets(builders.summary(spark, rows))
    updated = builders.summary(spark, [("a", "p", "g", "c", 2024, 3, True, False, 5.0, 1.0, 1.0, 2)])
    current = claims_stream.touched_months(store, updated)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(concat_ws(" in plan
    claims_stream.merge_months(store, updated)
    got = sorted((r.month, r.total, r.rx_ct) for r in store.read().collect())
    assert got == [(1, 1.0, 1), (2, 1.0, 1), (3, 5.0, 2), (4, 1.0, 1), (5, 1.0, 1), (6, 1.0, 1)]


def test_replayed_merge_recovers_from_an_interrupted_overwrite(spark):
    import glob
    import shutil
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    store = claims_stream.monthly_store(spark, f"{root}/store")
    rows = [("a", "p", g, "c", 2024, 3, True, False, 1.0, 1.0, 1.0, 1) for g in ("g1", "g2")]
    store.replace_datasets(builders.summary(spark, rows))
    updated = builders.summary(spark, [("a", "p", "g1", "c", 2024, 3, True, False, 5.0, 1.0, 1.0, 2)])
    staging = f"{root}/merges"
    claims_stream.merge_months(store, updated, staging, 7)
    first = sorted(tuple(r) for r in store.read().collect())
    # Simulate a failure inside the overwrite: the month's folder is gone, not yet replaced.
    for folder in glob.glob(f"{root}/store/dataset=a/year=2024/month=3"):
        shutil.rmtree(folder)
    assert store.read().count() == 0
    claims_stream.merge_months(store, updated, staging, 7)
    assert sorted(tuple(r) for r in store.read().collect()) == first
    assert sorted((r.generic_name, r.total) for r in store.read().collect()) == \
        [("g1", 5.0), ("g2", 1.0)]


def test_running_stream_picks_up_files_as_they_arrive(spark):
    root = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    drugs = builders.drug_ref(spark, builders.EXAMPLE_DRUGS)
    prices = builders.price_list(spark, builders.EXAMPLE_PRICES)
    store = claims_stream.monthly_store(spark, f"{root}/store")
    first, second = builders.EXAMPLE_CLAIMS[:3], builders.EXAMPLE_CLAIMS[3:]
    builders.claims(spark, first).coalesce(1).write.parquet(f"{root}/landing/part1")
    q = claims_stream.start_summary_stream(spark, f"{root}/landing/*", drugs, prices, store,
                                           f"{root}/checkpoint", processing_time="1 second")
    try:
        q.processAllAvailable()
        after_first = store.read().count()
        builders.claims(spark, second).coalesce(1).write.parquet(f"{root}/landing/part2")
        q.processAllAvailable()
    finally:
        q.stop()
    expected = summary.build_from_unit_prices(builders.claims(spark, first + second), drugs, prices)
    assert after_first == summary.build_from_unit_prices(
        builders.claims(spark, first), drugs, prices).count()
    assert_same_rows([tuple(r) for r in store.read().collect()],
                     [tuple(r) for r in expected.collect()])
