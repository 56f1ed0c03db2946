"""The nine-claim worked example, checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rxsavings.operators import reports, summary
from rxsavings.operators.view import summary_view
from tests import builders
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def built(spark):
    return summary.build_from_unit_prices(*builders.example(spark)).cache()


@pytest.fixture(scope="module")
def view(built):
    return summary_view(built)


def test_build_rows(built):
    got = [(r.generic_name, r.year, r.month, r.is_less, r.affiliated, r.total, r.mc_total,
            r.nadac, r.rx_ct) for r in built.collect()]
    assert_same_rows(got, [
        ("alpha", 2023, 3, True, True, 60.0, 29.0, 3.0, 2),
        ("alpha", 2024, 5, True, False, 33.0, 16.0, 1.5, 1),
        ("alpha", 2024, 5, False, False, 15.0, 19.0, 0.0, 1),
        ("beta", 2024, 6, True, None, 1500.0, 130.0, 30.0, 1),
        ("beta", 2024, 6, False, True, 140.0, 140.0, 35.0, 1),
    ])


def test_kpi(view):
    r = reports.kpi_summary(view).collect()[0]
    assert (r.total, r.mc_total, r.diff, r.rx_ct) == (1748.0, 334.0, 1414.0, 6)
    assert r.per_rx == 235.67
    assert (r.total_label, r.mc_total_label, r.diff_label) == ("$1.75K", "$334.0", "$1.41K")
    assert (r.rx_ct_label, r.per_rx_label) == ("6", "$235.67")


def test_top_saving_drugs(view):
    got = [(r.rank, r.generic_name, r.diff, r.per_rx)
           for r in reports.top_saving_drugs(view).collect()]
    assert got == [(2, "alpha", 44.0, 11.0), (1, "beta", 1370.0, 685.0)]


def test_monthly_spend_keeps_order(view):
    got = [(r.dos, r.total, r.mc_total, r.nadac) for r in reports.monthly_spend(view, 10).collect()]
    assert got == [(dt.date(2023, 3, 1), 60.0, 29.0, 23.0), (dt.date(2024, 5, 1), 48.0, 35.0, 21.5),
                   (dt.date(2024, 6, 1), 1640.0, 270.0, 85.0)]


def test_average_charge(view):
    got = {r.variable: round(r.value, 2) for r in reports.average_charge(view).collect()}
    assert got == {"total": 291.33, "mc_total": 55.67}


def test_class_share(view):
    got = {r.drug_class: round(r.share, 4) for r in reports.class_share(view).collect()}
    assert got == {"Cardiovascular": 0.0311, "Unlisted Class (00-00)": 0.9689}


def test_rx_count_equals_matched_rows(spark, built):
    from rxsavings.operators.pricing import priced_claims
    priced = priced_claims(*builders.example(spark))
    assert built.groupBy().sum("rx_ct").collect()[0][0] == priced.count() == 6


def test_repartitioning_changes_nothing(spark, built):
    claims, drugs, prices = builders.example(spark)
    again = summary.build_from_unit_prices(claims.repartition(7), drugs.repartition(3), prices)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in built.collect()])
