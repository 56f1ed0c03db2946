"""The approximate jobs against exact answers on the real and odd tables."""

from __future__ import annotations

import bisect

import pytest

from rxsavings.plans import claims_jobs
from rxsavings.plans.common_sql import PRICED_CLAIMS_ALL_SQL
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, scale):
    got = {r.dataset: r for r in
           claims_jobs.saving_per_claim_quantiles(spark, tables_dir(scale)).collect()}
    rows = duck(scale).execute(
        f"SELECT dataset, list(diff ORDER BY diff) FROM ({PRICED_CLAIMS_ALL_SQL}) p "
        "WHERE diff IS NOT NULL GROUP BY dataset").fetchall()
    assert set(got) == {d for d, _ in rows}
    for dataset, diffs in rows:
        n = len(diffs)
        r = got[dataset]
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(diffs, value), bisect.bisect_right(diffs, value)
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1, (dataset, q, value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_pharmacies_within_five_percent(spark, scale):
    got = {(r.dataset, r.year, r.month): (r.claims, r.pharmacies) for r in
           claims_jobs.distinct_pharmacies_by_month(spark, tables_dir(scale)).collect()}
    exact = duck(scale).execute(
        "SELECT dataset, CAST(year(dos) AS INTEGER), CAST(month(dos) AS INTEGER), count(*), "
        "count(DISTINCT pharmacy_id) FROM rx_claims GROUP BY ALL").fetchall()
    assert set(got) == {(d, y, m) for d, y, m, _, _ in exact}
    for d, y, m, claims, pharmacies in exact:
        got_claims, got_pharmacies = got[(d, y, m)]
        assert got_claims == claims
        assert abs(got_pharmacies - pharmacies) <= 0.05 * pharmacies
