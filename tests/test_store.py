"""The summary store replaces whole datasets and nothing else."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rxsavings.operators.summary import FEED_DATASET, build_from_unit_prices
from rxsavings.plans import build_jobs
from rxsavings.sources.store import SummaryStore
from tests import builders
from tests.conftest import assert_same_rows, tables_dir


def _row(dataset, total, month=1):
    return (dataset, "p", "g", "c", 2024, month, True, False, total, 1.0, 1.0, 1)


def _store(spark):
    return SummaryStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/summary")


def _rows(store):
    return sorted((r.dataset, r.total) for r in store.read().collect())


def test_dynamic_replace_keeps_other_datasets(spark):
    store = _store(spark)
    store.replace_datasets(builders.summary(spark, [_row("a", 1.0), _row("b", 2.0), _row("b", 3.0)]))
    store.replace_datasets(builders.summary(spark, [_row("b", 9.0), _row("c", 4.0)]))
    assert _rows(store) == [("a", 1.0), ("b", 9.0), ("c", 4.0)]


def test_replace_one_dataset_is_idempotent_and_empty_removes_it(spark):
    store = _store(spark)
    store.replace_datasets(builders.summary(spark, [_row("a", 1.0), _row("b", 2.0)]))
    new_b = builders.summary(spark, [_row("b", 5.0), _row("b", 6.0, month=2)])
    store.replace_dataset(new_b, "b")
    first = _rows(store)
    store.replace_dataset(new_b, "b")
    assert _rows(store) == first == [("a", 1.0), ("b", 5.0), ("b", 6.0)]
    store.replace_dataset(new_b.where(F.lit(False)), "b")
    assert _rows(store) == [("a", 1.0)]


def test_reopening_a_store_sees_its_rows(spark):
    store = _store(spark)
    store.replace_datasets(builders.summary(spark, [_row("a", 1.0)]))
    again = SummaryStore(spark, store.path)
    assert_same_rows([tuple(r) for r in again.read().collect()],
                     [tuple(r) for r in store.read().collect()])


@pytest.mark.parametrize("job,dataset", [
    ("build_from_unit_prices", "state_plan_east"), ("build_from_feed", FEED_DATASET),
    ("write_summary", "state_plan_east"), ("refresh_summary_store", "state_plan_east")])
def test_running_a_job_again_on_a_named_store_leaves_the_same_rows(spark, job, dataset):
    store = _store(spark)
    store.replace_datasets(builders.summary(spark, [_row("kept payer", 1.0), _row(dataset, 2.0)]))
    run = getattr(build_jobs, job)
    first = [tuple(r) for r in run(spark, tables_dir("sf0.001"), store_path=store.path).collect()]
    # As after a run that ended between removing the dataset's files and writing new ones.
    store.replace_dataset(builders.summary(spark, []), dataset)
    assert store.read().where(F.col("dataset") == dataset).isEmpty()
    again = [tuple(r) for r in run(spark, tables_dir("sf0.001"), store_path=store.path).collect()]
    assert_same_rows(again, first)
    assert {"kept payer", dataset} <= {r[0] for r in first}
    assert not [t.name for t in spark.catalog.listTables() if store.name in t.name]


def test_claims_from_several_files(spark):
    root = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    claims, drugs, prices = builders.example(spark)
    claims.where("claim_id <= 4").write.parquet(f"{root}/carrier1.parquet")
    claims.where("claim_id > 4").write.parquet(f"{root}/carrier2.parquet")
    drugs.write.parquet(f"{root}/drug_ref.parquet")
    prices.write.parquet(f"{root}/price_list.parquet")
    got = build_jobs.build_from_unit_prices(spark, root, claim_files="carrier*.parquet")
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in build_from_unit_prices(claims, drugs, prices).collect()])


def test_loading_chosen_datasets_prunes_partitions(spark):
    from rxsavings.operators.view import summary_view
    store = _store(spark)
    store.replace_datasets(builders.summary(spark, [_row("a", 1.0), _row("b", 2.0)]))
    view = summary_view(store.read(), ["b"])
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dataset" in plan and "(dataset" in plan
    assert [r.total for r in view.collect()] == [2.0]


def test_union_and_narrowing(spark):
    from rxsavings.operators.view import union_summaries
    from rxsavings.schemas import downcast_floats
    a = builders.summary(spark, [_row("a", 1234567.89)])
    both = union_summaries(a, a)
    assert both.count() == 2 and both.collect()[0].total == 1234567.89
    assert downcast_floats(a).collect()[0].total == 1234567.875
