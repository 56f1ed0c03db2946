"""Claim analytics on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from rxsavings import schemas
from rxsavings.operators import analytics, quality
from tests import builders

D = dt.date


def _summary(spark, months):
    """One summary row per (year, month, total, mc_total, rx_ct) of a made-up payer."""
    return builders.summary(spark, [("a", "p", "g", "c", y, m, True, False, total, charge, None, n)
                                    for y, m, total, charge, n in months])


def test_monthly_change_over_a_missing_month(spark):
    built = _summary(spark, [(2023, 12, 10.0, 4.0, 1), (2024, 1, 9.0, 1.0, 1), (2024, 3, 5.0, 5.0, 1)])
    got = {r.dos: (r.diff, r.prev_diff, r.change) for r in analytics.monthly_savings_change(built).collect()}
    assert got == {D(2023, 12, 1): (6.0, None, None), D(2024, 1, 1): (8.0, 6.0, 2.0),
                   D(2024, 3, 1): (0.0, None, None)}


def test_rolling_year_counts_calendar_months(spark):
    built = _summary(spark, [(2023, 1, 3.0, 1.0, 1), (2023, 2, 5.0, 1.0, 2), (2024, 1, 9.0, 1.0, 4)])
    got = {r.dos: (r.diff_12m, r.rx_ct_12m) for r in analytics.rolling_12_month_savings(built).collect()}
    assert got == {D(2023, 1, 1): (2.0, 1), D(2023, 2, 1): (6.0, 3), D(2024, 1, 1): (12.0, 6)}


def test_late_claims_are_those_over_thirty_days(spark):
    rows = [(i, "a", "PH1", "N1", None, D(2024, 1, 1), dt.datetime(2024, 1, 1, 12) + dt.timedelta(days), 1.0, 1,
             1.0, None, None) for i, days in enumerate((0, 30, 31, 400))]
    r, = quality.late_claims_report(spark.createDataFrame(rows, schemas.RX_CLAIMS)).collect()
    assert (r.claims, r.late, r.late_share) == (4, 2, 0.5)


def test_compare_saved_with_rebuild_keeps_months_of_either_side(spark):
    saved = _summary(spark, [(2024, 1, 10.0, 1.0, 1), (2024, 2, 20.0, 1.0, 2)])
    rebuilt = _summary(spark, [(2024, 2, 25.0, 1.0, 3), (2024, 3, 7.0, 1.0, 1)])
    got = {r.month: (r.saved_total, r.saved_rx_ct, r.new_total, r.new_rx_ct, r.total_change)
           for r in analytics.compare_saved_with_rebuild(saved, rebuilt, "a").collect()}
    assert got == {1: (10.0, 1, None, None, None), 2: (20.0, 2, 25.0, 3, 5.0), 3: (None, None, 7.0, 1, None)}


def test_reversals_lower_the_month_of_their_payment(spark):
    drugs, prices = (builders.drug_ref(spark, builders.EXAMPLE_DRUGS),
                     builders.price_list(spark, builders.EXAMPLE_PRICES))
    at, day = dt.datetime(2024, 7, 1), D(2024, 6, 1)

    def row(number, reverses, qty, icp=1.0):
        return (number, 1, reverses, "a", "PH1", "N1", day, at, qty, icp, None, None)

    # Half taken back; all taken back in two steps; a reversal without its payment; no paid price.
    rows = [row(1, None, 30.0), row(2, 1, -15.0), row(3, None, 10.0), row(4, 3, -4.0), row(5, 3, -6.0),
            row(6, 99, -5.0), row(7, None, 20.0, None)]
    r, = analytics.savings_after_reversals(spark.createDataFrame(rows, schemas.CLAIM_TRANSACTIONS),
                                           drugs, prices).collect()
    # 15 units and 20 units at 0.30 with a fee of 10 each; only the first has a paid amount.
    assert (r.dataset, r.year, r.month, r.rx_ct) == ("a", 2024, 6, 2)
    assert [round(x, 6) for x in (r.total, r.mc_total, r.diff)] == [15.0, 30.5, 0.5]


def test_spend_change_splits_into_price_volume_and_mix(spark):
    rows = [("N1", D(2023, 5, 1), 10.0, 2.0, None, None), ("N1", D(2024, 5, 9), 20.0, 3.0, None, None),
            ("N2", D(2023, 5, 1), 1.0, 7.0, None, None), (None, D(2024, 5, 1), 1.0, 4.0, None, None),
            ("N1", D(2024, 6, 1), 5.0, 1.0, None, None)]
    r, = analytics.spend_change_drivers(builders.claims(spark, rows)).collect()
    assert (r.year, r.month, r.spend, r.prior_spend) == (2024, 5, 64.0, 27.0)
    assert (r.price_effect, r.volume_effect, r.mix_effect) == (20.0, 20.0, -3.0)
