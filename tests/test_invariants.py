"""Invariants that hold on any input, checked on the real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxsavings.operators import pricing, quality, reports, summary
from rxsavings.operators.view import SummaryFilter, filtered_view, summary_view
from rxsavings.plans import build_jobs
from rxsavings.sources.tables import Tables
from tests.conftest import same_value, tables_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(spark, request):
    return Tables(spark, tables_dir(request.param))


def test_summed_prescriptions_equal_matched_rows(t):
    built = summary.build_from_unit_prices(t.rx_claims, t.drug_ref, t.price_list)
    matched = pricing.match_price_versions(t.rx_claims, t.drug_ref,
                                           pricing.backdate_prices(t.price_list))
    assert built.agg(F.sum("rx_ct")).collect()[0][0] == matched.count()


def test_extra_rows_explain_the_difference(t):
    built = summary.build_from_unit_prices(t.rx_claims, t.drug_ref, t.price_list)
    doubled = quality.double_priced_claims(t.rx_claims, t.drug_ref, t.price_list)
    d = doubled.agg(F.sum("priced"), F.sum("extra_rows")).collect()[0]
    assert built.agg(F.sum("rx_ct")).collect()[0][0] == d[0] + d[1]


def test_unpriced_report_accounts_for_every_claim(t):
    r = quality.unpriced_claims_report(t.rx_claims, t.drug_ref, t.price_list) \
        .agg(*[F.sum(c) for c in ("claims", "no_package", "brand", "no_price", "priced")]).collect()[0]
    assert r[0] == t.rx_claims.count() == r[1] + r[2] + r[3] + r[4]


def test_savings_only_never_lowers_total_saving(t):
    saved = t.summary_files
    everything = reports.kpi_summary(filtered_view(saved, SummaryFilter())).collect()[0].diff
    cheaper = reports.kpi_summary(filtered_view(saved, SummaryFilter(savings_only=True))) \
        .collect()[0].diff
    assert cheaper >= everything


def test_specialty_flag_keeps_every_package(t):
    assert pricing.flag_specialty(t.drug_ref, t.price_list).count() == t.drug_ref.count()


def test_compaction_keeps_every_stored_measure(t):
    # The saving per row is derived (NULL where either amount is), so it is not kept.
    measures = ["total", "mc_total", "nadac", "rx_ct"]
    before = reports.grand_totals(summary_view(t.summary_files)).select(measures).collect()[0]
    after = reports.grand_totals(summary_view(summary.compact_summary(t.summary_files))) \
        .select(measures).collect()[0]
    assert all(same_value(a, b) for a, b in zip(before, after))


def test_refresh_keeps_unbuilt_datasets_whole(spark, t):
    refreshed = build_jobs.refresh_summary_store(spark, t.root)
    built = {r.dataset for r in build_jobs.unit_price_rows(t).select("dataset").distinct().collect()}
    saved = t.summary_files
    for ds in {r.dataset for r in saved.select("dataset").distinct().collect()} - built:
        assert refreshed.where(F.col("dataset") == ds).count() == \
            saved.where(F.col("dataset") == ds).count()
