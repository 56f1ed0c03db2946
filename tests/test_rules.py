"""One test per pricing and reporting rule, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.functions.columns import money_label, round_half_away
from rxsavings.operators import reports, summary
from rxsavings.operators.view import SummaryFilter, filtered_view, summary_view
from rxsavings.sources import feed
from tests import builders

D = dt.date


def _summary_row(dataset="d1", product="p", generic="g", cls="Cardiovascular Agents (31-40)",
                 year=2024, month=1, is_less=True, affiliated=True, total=10.0, mc_total=5.0,
                 nadac=3.0, rx_ct=1):
    return (dataset, product, generic, cls, year, month, is_less, affiliated, total, mc_total,
            nadac, rx_ct)


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.REPRICE_FEED)


def _nadac(spark, rows):
    return spark.createDataFrame(rows, schemas.NADAC_PRICE)


def test_r1_feed_uses_price_valid_on_first_of_month(spark):
    typed = feed.type_feed(_feed(spark, [("N1", "2024", "12", "10.0", "50.0", "20.0", "1")]))
    bench = _nadac(spark, [("N1", D(2024, 1, 1), D(2024, 12, 1), 1.0, "EA", D(2024, 1, 1)),
                           ("N1", D(2024, 12, 2), D(2027, 12, 31), 2.0, "EA", D(2024, 12, 2))])
    from rxsavings.operators.pricing import join_nadac_interval
    rows = join_nadac_interval(typed, bench).collect()
    assert [(r.unit_price, r.nadac) for r in rows] == [(1.0, 10.0)]


def test_r1_open_end_date_matches_nothing(spark):
    claims = builders.claims(spark, [("N1", D(2025, 2, 1), 1.0, 5.0, 1.0, True)])
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p", "g", "c")])
    prices = builders.price_list(spark, [("G1", D(2025, 1, 1), None, 1.0, False)])
    assert summary.build_from_unit_prices(claims, drugs, prices).count() == 0


def test_r4_feed_fee_is_once_per_row(spark):
    typed = feed.type_feed(_feed(spark, [("N1", "2024", "6", "10.0", "500.0", "100", "5")]))
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p", "g", "c")])
    prices = builders.price_list(spark, [("G1", D(2024, 1, 1), D(2099, 12, 31), 1.0, False)])
    row = summary.build_from_feed(typed, _nadac(spark, []), drugs, prices).collect()[0]
    assert (row.mc_total, row.rx_ct, row.nadac, row.dataset, row.affiliated) == \
        (110.0, 5, None, "feed", False)


def test_r4_specialty_fee_and_null_flag(spark):
    claims = builders.claims(spark, [("N1", D(2024, 6, 1), 1.0, 100.0, 1.0, True),
                                     ("N2", D(2024, 6, 1), 1.0, 100.0, 1.0, True)])
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p1", "g1", "c"),
                                      ("N2", "G2", False, "p2", "g2", "c")])
    prices = builders.price_list(spark, [("G1", D(2024, 6, 1), D(2024, 6, 30), 1.0, True),
                                         ("G2", D(2024, 6, 1), D(2024, 6, 30), 1.0, None)])
    got = {r.generic_name: r.mc_total
           for r in summary.build_from_unit_prices(claims, drugs, prices).collect()}
    assert got == {"g1": 71.0, "g2": 11.0}


def test_r5_equal_prices_are_not_savings(spark):
    claims = builders.claims(spark, [("N1", D(2024, 6, 1), 1.0, 11.0, 1.0, True)])
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p", "g", "c")])
    prices = builders.price_list(spark, [("G1", D(2024, 6, 1), D(2024, 6, 30), 1.0, False)])
    assert summary.build_from_unit_prices(claims, drugs, prices).collect()[0].is_less is False


def test_r6_missing_benchmark_counted_in_kpi_not_in_monthly(spark):
    rows = builders.summary(spark, [_summary_row(nadac=None, total=100.0),
                                    _summary_row(month=2, nadac=1.0, total=10.0)])
    view = summary_view(rows)
    assert reports.kpi_summary(view).collect()[0].total == 110.0
    monthly = reports.monthly_spend(view).collect()
    assert [(r.dos.month, r.total) for r in monthly] == [(2, 10.0)]


def test_r6_group_without_benchmark_sums_to_zero(spark):
    claims = builders.claims(spark, [("N1", D(2024, 6, 1), 1.0, 5.0, None, True)])
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p", "g", "c")])
    prices = builders.price_list(spark, [("G1", D(2024, 6, 1), D(2024, 6, 30), 1.0, False)])
    assert summary.build_from_unit_prices(claims, drugs, prices).collect()[0].nadac == 0.0


def test_r7_empty_lists_filter_nothing(spark):
    rows = builders.summary(spark, [_summary_row(), _summary_row(affiliated=None, is_less=None)])
    assert filtered_view(rows, SummaryFilter()).count() == 2
    assert filtered_view(rows, SummaryFilter(affiliated=True)).count() == 1
    assert filtered_view(rows, SummaryFilter(affiliated=False)).count() == 0


def test_r8_filters_use_short_names(spark):
    rows = builders.summary(spark, [_summary_row()])
    assert filtered_view(rows, SummaryFilter(classes=["Cardiovascular"])).count() == 1
    assert filtered_view(rows, SummaryFilter(classes=["Cardiovascular Agents (31-40)"])).count() == 0


def test_r8_variants_pass_through(spark):
    rows = builders.summary(spark, [_summary_row(cls="cardiovascular agents (31-40) "),
                                    _summary_row(cls=None), _summary_row(cls="Unlisted Class (00-00)")])
    got = sorted((r.drug_class or "") for r in summary_view(rows).collect())
    assert got == ["", "Unlisted Class (00-00)", "cardiovascular agents (31-40) "]


def test_r9_ties_for_tenth_keep_first_name(spark):
    rows = [_summary_row(generic=f"g{i:02d}", total=100.0 - i, mc_total=0.0) for i in range(9)]
    rows += [_summary_row(generic="zz", total=50.0, mc_total=0.0),
             _summary_row(generic="yy", total=50.0, mc_total=0.0)]
    top = reports.top_saving_drugs(summary_view(builders.summary(spark, rows))).collect()
    assert len(top) == 10 and {r.generic_name for r in top if r.rank == 10} == {"yy"}


def test_r10_class_value_sums_generic_ratios(spark):
    rows = builders.summary(spark, [_summary_row(generic="a", total=10.0, mc_total=0.0),
                                    _summary_row(generic="b", total=30.0, mc_total=0.0)])
    got = reports.class_share(summary_view(rows), "per_rx").collect()
    assert [(r.value, r.share) for r in got] == [(40.0, 1.0)]


def test_r10_negative_class_has_no_share(spark):
    rows = builders.summary(spark, [_summary_row(cls="x", total=10.0, mc_total=0.0),
                                    _summary_row(cls="y", total=0.0, mc_total=5.0)])
    got = {r.drug_class: r.share for r in reports.class_share(summary_view(rows)).collect()}
    assert got == {"x": 1.0, "y": None}


def test_r11_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    assert got == [0.13, -0.13, 1.0]


def test_r12_labels(spark):
    df = spark.createDataFrame([(999.5,), (1000.0,), (999999.0,), (1e6,), (-25e6,), (None,)],
                               "v double")
    got = [r[0] for r in df.select(money_label("v")).collect()]
    assert got == ["$999.5", "$1.0K", "$1000.0K", "$1.0M", "$-25000000.0", None]


def test_r14_empty_selection(spark):
    view = filtered_view(builders.summary(spark, [_summary_row()]),
                         SummaryFilter(products=["nothing"]))
    k = reports.kpi_summary(view).collect()
    assert len(k) == 1 and (k[0].total, k[0].rx_ct, k[0].per_rx) == (0.0, 0, None)
    assert sorted((r.variable, r.value) for r in reports.average_charge(view).collect()) == \
        [("mc_total", None), ("total", None)]
    assert reports.top_saving_drugs(view).count() == 0
    assert reports.monthly_spend(view).count() == 0


@pytest.mark.parametrize("row", [
    ("N1", "2024", "13", "1.0", "1.0", "1.0", "1"),
    ("N1", "2024", "6", "x", "1.0", "1.0", "1"),
    ("N1", "2024", "6", "1.0", "1.0", "1.0", "1.5"),
    ("N1", "2024", "6", "1e3", "1.0", "1.0", "1"),
])
def test_r15_bad_feed_values_fail(spark, row):
    with pytest.raises(Exception):
        feed.type_feed(_feed(spark, [row])).collect()


def test_r15_feed_nulls_stay_null_and_codes_stay_text(spark):
    got = feed.type_feed(_feed(spark, [("0012345678", "2024", "6", "1.5", None, "2.25", "3")])) \
        .collect()[0]
    assert (got.ndc, got.month, got.qty, got.total, got.mc_ic, got.rx_ct) == \
        ("0012345678", 6, 1.5, None, 2.25, 3)


def test_r16_null_class_is_first_option(spark):
    rows = builders.summary(spark, [_summary_row(cls="Nutritional Products (77-81)"),
                                    _summary_row(cls=None), _summary_row(cls="Aaa")])
    got = [(r.position, r.drug_class) for r in
           reports.drug_class_options(rows).orderBy("position").collect()]
    assert got == [(1, None), (2, "Aaa"), (3, "Nutritional")]


def test_r16_options_ignore_savings_only_and_cascade(spark):
    rows = builders.summary(spark, [_summary_row(product="p1", is_less=False),
                                    _summary_row(product="p2", cls="Gastrointestinal Agents (46-52)")])
    got = [r.product for r in reports.product_options(rows, classes=["Cardiovascular"]).collect()]
    assert got == ["p1"]


def test_r2_backdated_versions_count_twice(spark):
    claims = builders.claims(spark, [("N1", D(2023, 3, 1), 1.0, 5.0, 1.0, True)])
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p", "g", "c")])
    prices = builders.price_list(spark, [("G1", D(2023, 6, 1), D(2023, 12, 31), 1.0, False),
                                         ("G1", D(2024, 1, 1), D(2024, 5, 14), 2.0, False)])
    row = summary.build_from_unit_prices(claims, drugs, prices).collect()[0]
    assert (row.rx_ct, row.total) == (2, 10.0)


def test_r3_affiliation_column_must_be_unique(spark):
    claims = builders.claims(spark, [("N1", D(2024, 6, 1), 1.0, 5.0, 1.0, True)])
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "p", "g", "c")])
    prices = builders.price_list(spark, [("G1", D(2024, 6, 1), D(2024, 6, 30), 1.0, False)])
    with pytest.raises(ValueError):
        summary.build_from_unit_prices(claims.withColumn("affiliate_code", F.lit(1)), drugs, prices)
    with pytest.raises(ValueError):
        summary.build_from_unit_prices(claims.drop("is_affiliated"), drugs, prices)


def test_r15_impossible_month_fails_monthly_report(spark):
    rows = builders.summary(spark, [_summary_row(month=13)])
    with pytest.raises(Exception):
        reports.monthly_spend(summary_view(rows)).collect()


# Made-up feed values that are not plain decimal numbers.
NOT_PLAIN = [" 5", "5 ", "+5", ".5", "5.", "1e3", "0x10", "1_000", "5\n", "", "NaN", "1,5"]


@pytest.mark.parametrize("text", NOT_PLAIN)
def test_feed_rejects_text_that_is_not_a_plain_number(spark, text):
    row = ("00012345678", "2024", "6", text, "1.0", "1.0", "1")
    bad = feed.feed_problems(_feed(spark, [row])).collect()
    assert [r.reason for r in bad] == ["bad_number"]
    with pytest.raises(Exception):
        feed.type_feed(_feed(spark, [row])).collect()


@pytest.mark.parametrize("text,value", [("-3.25", -3.25), ("007", 7.0), ("84.0", 84.0)])
def test_feed_accepts_plain_numbers(spark, text, value):
    row = ("00012345678", "2024", "6", text, "1.0", "1.0", "1")
    assert feed.feed_problems(_feed(spark, [row])).count() == 0
    assert feed.type_feed(_feed(spark, [row])).collect()[0].qty == value
