"""Physical plans: range joins on equality keys, no Python, pushed-down filters."""

from __future__ import annotations

from rxsavings.operators.view import summary_view
from rxsavings.plans import build_jobs, summary_jobs
from rxsavings.sources.tables import Tables
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_join_uses_equality_keys_and_no_python(spark):
    rows = build_jobs.unit_price_rows(Tables(spark, tables_dir("sf0.001")))
    plan = _plan(rows)
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_feed_join_is_not_nested_loop(spark):
    plan = _plan(build_jobs.feed_rows(Tables(spark, tables_dir("sf0.001"))))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_dataset_filter_reaches_the_scan(spark):
    view = summary_view(Tables(spark, tables_dir("sf0.001")).summary_files, ["state_plan_east"])
    plan = _plan(view)
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,state_plan_east)]" in plan


def test_reports_read_only_needed_columns(spark):
    plan = _plan(summary_jobs.totals_by_month(spark, tables_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "generic_name" not in scan and "product" not in scan


def test_shuffle_join_path_gives_the_same_summary(spark):
    """With broadcasting disabled the claims are shuffled on the package code instead."""
    from tests.conftest import assert_same_rows
    t = Tables(spark, tables_dir("sf0.001"))
    broadcast = [tuple(r) for r in build_jobs.unit_price_rows(t).collect()]
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                  "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        rows = build_jobs.unit_price_rows(t)
        shuffled = [tuple(r) for r in rows.collect()]
        plan = _plan(rows)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "NestedLoop" not in plan
    assert_same_rows(shuffled, broadcast)


def test_savings_report_reads_one_shared_aggregate(spark):
    assert "FileScan" not in _plan(summary_jobs.savings_report(spark, tables_dir("sf0.001")))


def _all_jobs():
    import importlib
    for m in ("summary_jobs", "pricing_jobs", "claims_jobs", "build_jobs", "review_jobs"):
        mod = importlib.import_module(f"rxsavings.plans.{m}")
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and not n.startswith("_")):
            job = getattr(mod, const[:-4].lower(), None)
            if callable(job) and job.__module__ == mod.__name__:
                yield job


def test_no_job_plans_python_cartesian_or_nested_loops(spark):
    bad = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
           "BroadcastNestedLoopJoin")
    for job in _all_jobs():
        plan = _plan(job(spark, tables_dir("sf0.001")))
        found = [b for b in bad if b in plan]
        assert not found, (job.__name__, found)
