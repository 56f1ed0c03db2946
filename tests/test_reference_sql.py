"""Every job with reference SQL returns what the SQL states, on real and odd tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir

MODULES = ("summary_jobs", "pricing_jobs", "claims_jobs", "build_jobs", "review_jobs")
FRAGMENTS = {"summary_view", "saved_rows"}


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"rxsavings.plans.{m}")
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and not n.startswith("_")):
            name = const[:-4].lower()
            job = getattr(mod, name, None)
            if name in FRAGMENTS or not callable(job):
                continue
            yield pytest.param(mod, name, id=name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(scale)


@pytest.mark.parametrize("mod,name", list(_pairs()))
def test_job_matches_reference_sql(spark, scale, con, mod, name):
    df = getattr(mod, name)(spark, tables_dir(scale))
    got = [tuple(r) for r in df.collect()]
    result = con.execute(getattr(mod, name.upper() + "_SQL"))
    columns = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == columns
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ["build_from_unit_prices", "unpriced_claims_report",
                                  "price_overlaps", "refresh_summary_store"])
def test_larger_scale(spark, name):
    mod = next(importlib.import_module(f"rxsavings.plans.{m}") for m in MODULES
               if hasattr(importlib.import_module(f"rxsavings.plans.{m}"), name))
    got = [tuple(r) for r in getattr(mod, name)(spark, tables_dir("sf0.01")).collect()]
    assert_same_rows(got, duck("sf0.01").execute(getattr(mod, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,column", [("drug_class_options", "drug_class"),
                                         ("product_options", "product"),
                                         ("list_datasets", "dataset")])
def test_positions_follow_byte_order_with_null_first(spark, scale, name, column):
    from rxsavings.plans import summary_jobs
    rows = getattr(summary_jobs, name)(spark, tables_dir(scale)).collect()
    by_position = [r[column] for r in sorted(rows, key=lambda r: r.position)]
    values = [v for v in by_position if v is not None]
    expected = ([None] if None in by_position else []) + sorted(values, key=lambda v: v.encode())
    assert by_position == expected
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
