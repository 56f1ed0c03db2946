"""Price shifts, pricing formulas, error ranges and paper claims on rows made up for the tests."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from rxsavings import schemas
from rxsavings.operators import estimates, paper, payer_terms, pricing
from tests import builders
from tests.builders import D
from tests.conftest import tables_dir


def cheapest_cuts(x):
    """All ways to cut `x` into runs of three or more, tried one by one."""
    n = len(x)
    charge = float(np.mean(np.diff(x) ** 2)) * math.log(n)
    ways = []
    for number in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), number):
            ends = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(ends, ends[1:])):
                spread = sum(float(((x[a:b] - x[a:b].mean()) ** 2).sum()) for a, b in zip(ends, ends[1:]))
                ways.append((round(spread + charge * number, 9), number, cuts))
    return min(ways)[2]


@pytest.mark.parametrize("n", [5, 6, 7, 9, 13])
def test_levels_start_where_trying_all_cuts_puts_them(n):
    draw = np.random.default_rng(n)
    noisy = draw.integers(0, 3, (40, n)) + 4 * (np.arange(n) >= draw.integers(2, n, (40, 1)))
    # Constant series, and series of a few whole numbers, in which many cuts cost the same.
    x = np.vstack([noisy, np.ones((1, n)), draw.integers(0, 2, (40, n))]).astype(float)
    starts = payer_terms.level_starts(x)
    assert [tuple(np.flatnonzero(s)) for s in starts] == [cheapest_cuts(row) if n >= 6 else () for row in x]


def test_price_shift_is_dated_and_priced(spark):
    months = [D(2023 + m // 12, m % 12 + 1, 5) for m in range(8, 16)]
    rows = [("N1", day, 10.0, 1.0 if i < 4 else 2.0, None, True) for i, day in enumerate(months)]
    rows += [("N2", day, 10.0, 1.0, None, True) for day in months]
    # Without a price, or with quantities that cancel out, a month has no value.
    rows += [("N1", D(2024, 8, 1), 5.0, None, None, True), ("N1", D(2024, 9, 1), 5.0, 9.0, None, True),
             ("N1", D(2024, 9, 1), -5.0, 9.0, None, True), (None, D(2024, 9, 1), 5.0, 9.0, None, True)]
    (found,) = payer_terms.paid_price_shifts(builders.claims(spark, rows)).collect()
    assert found[:4] == ("payer_a", "N1", 2024, 1)
    assert found[4:] == pytest.approx((1.0, 2.0))


def smallest_error(cost, paid):
    """The best line passes through two of the points, so all pairs are tried."""
    best = math.inf
    for a, b in itertools.combinations(range(len(cost)), 2):
        if cost[a] != cost[b]:
            m = (paid[a] - paid[b]) / (cost[a] - cost[b])
            best = min(best, float(np.abs(paid - m * cost - (paid[a] - m * cost[a])).mean()))
    return best


def test_formula_has_the_smallest_error(spark):
    draw = np.random.default_rng(3)
    drugs = [("N1", "G1", False, "alpha", "alpha", "Misc"), ("N2", "G1", True, "Alphax", "alpha", "Misc")]
    rows, expected = [], {}
    for payer, noise in (("noisy", 5.0), ("close", 0.01), ("exact", 0.0)):
        cost = draw.lognormal(2, 1.5, 120)
        paid = 1.4 * cost + 3 + noise * draw.standard_normal(120)
        if noise:
            paid[:12] *= 40
        rows += [("N1", D(2024, 1, 1), 2.0, p / 2, c / 2, True, payer) for c, p in zip(cost.tolist(), paid.tolist())]
        expected[payer] = smallest_error(cost, paid)
    rows += [("N2", D(2024, 1, 1), 1.0, 900.0, 1.0, True, "close"), ("N1", D(2024, 1, 1), 0.0, 9.0, 1.0, True, "close"),
             ("N1", D(2024, 1, 1), 1.0, 9.0, None, True, "close"), ("N1", D(2024, 1, 1), 1.0, 9.0, 2.0, True, "single")]
    found = {r.dataset: r for r in payer_terms.payer_pricing_formula(builders.claims(spark, rows), builders.drug_ref(spark, drugs)).collect()}
    assert {p: r.claims for p, r in found.items()} == {"noisy": 120, "close": 120, "exact": 120, "single": 1}
    assert found["single"].mean_error == pytest.approx(0, abs=1e-6)
    for payer, least in expected.items():
        assert found[payer].mean_error <= least * 1.001 + 1e-6
    assert (found["close"].multiple, found["close"].fee) == pytest.approx((1.4, 3), abs=0.02)


def test_formula_error_is_that_of_the_formula(spark):
    folder = tables_dir("sf0.001")
    claims, drugs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("rx_claims", "drug_ref"))
    rows = pricing.join_drug_ref(claims, drugs).where("not is_brand and qty > 0 and icp_unit is not null and nadac_unit_reported is not null") \
        .selectExpr("dataset", "qty * nadac_unit_reported as cost", "qty * icp_unit as paid").toPandas()
    found = payer_terms.payer_pricing_formula(claims, drugs).collect()
    assert {r.dataset for r in found} == set(rows["dataset"])
    for r in found:
        own = rows[rows["dataset"] == r.dataset]
        cost, paid = own["cost"].to_numpy(), own["paid"].to_numpy()
        assert r.claims == len(own)
        assert r.mean_error == pytest.approx(np.abs(paid - r.multiple * cost - r.fee).mean())
        # No small change of either number does better by more than is allowed.
        for m, f in itertools.product((-0.02, 0, 0.02), (-0.2, 0, 0.2)):
            assert np.abs(paid - (r.multiple + m) * cost - r.fee - f).mean() * 1.001 >= r.mean_error


def test_error_ranges_are_quantiles_of_resamples(spark):
    drugs = [("N1", "G1", False, "alpha", "alpha", "Large"), ("N2", "G1", False, "beta", "beta", None)]
    prices = [("G1", D(2024, 1, 1), D(2024, 12, 31), 1.0, False)]
    day, draw = D(2024, 6, 1), np.random.default_rng(5)
    price = draw.lognormal(1, 1, 150).round(2)
    # Each claim number of the large class comes up three times; the other class has one claim.
    claims = [("N1", day, 10.0, p, None, True, "payer", i // 3) for i, p in enumerate(price.tolist())]
    claims += [("N2", day, 10.0, 4.0, None, True, "payer", 1000), ("N1", day, 10.0, None, None, True, "payer", 1001)]
    args = builders.claims(spark, claims), builders.drug_ref(spark, drugs), builders.price_list(spark, prices)
    found = {r.drug_class: r for r in estimates.savings_error_ranges(*args).collect()}
    # One claim that saves 20: it is drawn 0 times in 37% of the resamples, and at most 3 times in 98%.
    assert found[None][2:] == pytest.approx((1, 20.0, 0.0, 60.0, 20.0, 20.0, 20.0))
    diff = (10 * price - 20).reshape(50, 3).sum(axis=1)
    times = draw.poisson(1, (100_000, 50))
    sums, rates = times @ diff, times @ diff / np.maximum(3 * times.sum(axis=1), 1)
    large = found["Large"]
    assert (large.rx_ct, large.diff, large.per_rx) == pytest.approx((150, diff.sum(), diff.sum() / 150))
    for limit, values, level in ((large.diff_low, sums, 0.025), (large.diff_high, sums, 0.975),
                                 (large.per_rx_low, rates, 0.025), (large.per_rx_high, rates, 0.975)):
        assert abs((values <= limit).mean() - level) < 0.02


def test_paper_names_find_the_one_nearest_drug(spark):
    drugs = [(f"N{i}", f"G{i}", brand, name, "x", "Misc") for i, (name, brand) in enumerate([
        ("Alphadol 10 mg", False), ("alphadol 100 mg", False), ("betamol 5 mg", False), ("betanol 5 mg", False), ("gamma", True), ("ab", False)])]
    prices = [("G0", D(2024, 1, 1), D(2024, 12, 31), 1.0, False), ("G0", D(2024, 6, 1), D(2024, 12, 31), 0.5, False)]
    typed = [(" ALPHADOL  10 mg ", 0), ("alfadol 10 mg", 2), ("lphadol 10 mgx", 2), ("alphadol 1 mg", None), ("alphadol 100mg", 1),
             ("betaol 5 mg", None), ("betamol 5 mg", 0), ("gama", 1), ("alfadoll 10 mg", None), ("", 2), (None, None), ("b", 1)]
    rows = [(i, "payer", name, D(2024, 7, 1), 10.0 if i else None, 50.0) for i, (name, _) in enumerate(typed)]
    found = paper.price_paper_claims(spark.createDataFrame(rows, schemas.PAPER_CLAIMS), builders.drug_ref(spark, drugs),
                                     builders.price_list(spark, prices)).collect()
    by_id = {r.paper_id: r for r in found}
    assert len(found) == len(typed)
    assert [by_id[i].distance for i in range(len(typed))] == [distance for _, distance in typed]
    assert tuple(by_id[0]) == (0, "alphadol 10 mg", 0, 50.0, None, None)
    assert tuple(by_id[1]) == (1, "alphadol 10 mg", 2, 50.0, 15.0, 35.0)
    assert by_id[7].product == "gamma" and by_id[7].mc_total is None
