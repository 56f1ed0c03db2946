"""Pharmacy price outliers against an exact computation."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from rxsavings.operators import analytics
from rxsavings.plans import claims_jobs
from rxsavings.schemas import RX_CLAIMS
from tests.conftest import duck, tables_dir


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def _exact(rows, min_claims=20, factor=2.0):
    groups, pharm = defaultdict(list), defaultdict(list)
    for dataset, pharmacy, ndc, dos, qty, icp in rows:
        if ndc is None or icp is None or qty is None or qty <= 0:
            continue
        key = (dataset, ndc, dos.year, dos.month)
        groups[key].append(icp)
        pharm[key + (pharmacy,)].append(icp)
    out = {}
    for (dataset, ndc, y, m, pharmacy), prices in pharm.items():
        group = groups[(dataset, ndc, y, m)]
        if len(group) < min_claims:
            continue
        median = _lower_median(group)
        avg = sum(prices) / len(prices)
        if avg > factor * median:
            out[(dataset, pharmacy, ndc, y, m)] = (len(prices), avg, len(group), median)
    return out


def _got(df):
    return {(r.dataset, r.pharmacy_id, r.ndc, r.year, r.month):
            (r.claims, r.avg_unit_price, r.package_claims, r.median_unit_price)
            for r in df.collect()}


def _close(a, b):
    return a.keys() == b.keys() and all(
        x[0] == y[0] and x[2] == y[2] and math.isclose(x[1], y[1], rel_tol=1e-9)
        and math.isclose(x[3], y[3], rel_tol=1e-9) for x, y in ((a[k], b[k]) for k in a))


def test_made_up_outlier_is_found(spark):
    # Made-up claims: 30 at about one dollar, one pharmacy at five, a NULL price, a reversal.
    day = dt.date(2024, 3, 5)
    rows = [(i, "p", f"PH{i % 3}", "N1", None, day, None, 1.0, 30, 1.0 + i / 1000, None, None)
            for i in range(30)]
    rows += [(100, "p", "PH9", "N1", None, day, None, 1.0, 30, 5.0, None, None),
             (101, "p", "PH9", "N1", None, day, None, 1.0, 30, None, None, None),
             (102, "p", "PH9", "N1", None, day, None, -1.0, 30, 50.0, None, None)]
    df = spark.createDataFrame(rows, RX_CLAIMS)
    got = _got(analytics.pharmacy_price_outliers(df))
    raw = [(r[1], r[2], r[3], r[5], r[7], r[9]) for r in rows]
    assert _close(got, _exact(raw)) and list(got) == [("p", "PH9", "N1", 2024, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_exact_medians_on_claims(spark, scale):
    rows = duck(scale).execute(
        "SELECT dataset, pharmacy_id, ndc, dos, qty, icp_unit FROM rx_claims").fetchall()
    got = _got(claims_jobs.pharmacy_price_outliers(spark, tables_dir(scale)))
    assert _close(got, _exact(rows))
