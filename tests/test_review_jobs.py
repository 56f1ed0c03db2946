"""Reviews of claims against results worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.operators import corrections, deliveries, estimates, repairs, reports, summary
from rxsavings.operators.deliveries import DeliveredStore
from rxsavings.operators.view import summary_view
from tests import builders
from tests.builders import D
from tests.conftest import assert_same_rows


def test_package_codes_are_completed_only_when_one_fits(spark):
    drugs = [(ndc, "G1", brand, "alpha", "alpha", "Misc") for ndc, brand in
             [("01234567890", False), ("11111111111", False), ("21111111111", False), ("51234500099", True), ("00000000007", False)]]
    prices = [("G1", D(2024, 1, 1), D(2024, 12, 31), 1.0, False)]
    day = D(2024, 6, 1)
    claims = [(code, day, 10.0, 3.0, 1.0, True) for code in
              ["01234-5678-90", "1234567890", "1234567890", "1111111111", "1234500099", " 00000000007\t", "999", "01234567890", None]]
    claims.append(("1234567890", day, 5.0, None, 1.0, True))
    found = repairs.repair_package_codes(builders.claims(spark, claims), builders.drug_ref(spark, drugs), builders.price_list(spark, prices))
    # 10 units at 3.00 paid and at 1.00 plus a fee of 10 save 10; an unknown payment counts but adds nothing.
    assert {tuple(r) for r in found.collect()} == {
        ("01234-5678-90", "01234567890", 1, 1, 30.0, 10.0), ("1234567890", "01234567890", 3, 3, 60.0, 20.0),
        ("1111111111", None, 1, 0, 0.0, 0.0), ("1234500099", "51234500099", 1, 0, 0.0, 0.0),
        (" 00000000007\t", "00000000007", 1, 1, 30.0, 10.0), ("999", None, 1, 0, 0.0, 0.0)}


def test_recent_months_grow_as_earlier_ones_did(spark):
    def claim(served, received, paid):
        return (1, "payer", "PH1", "N1", "x", served, dt.datetime.combine(received, dt.time(12)), paid, 30, 1.0, 1.0, True)

    rows = [claim(D(2024, 1, 5), D(2024, 1, 9), 100.0), claim(D(2024, 1, 5), D(2024, 2, 9), 50.0), claim(D(2024, 1, 5), D(2024, 3, 9), 30.0),
            claim(D(2024, 2, 5), D(2024, 2, 9), 100.0), claim(D(2024, 2, 5), D(2024, 3, 1), 100.0),
            claim(D(2024, 3, 5), D(2024, 3, 9), 80.0), claim(D(2024, 3, 5), D(2024, 6, 1), 7.0), claim(D(2024, 5, 5), D(2024, 5, 9), 1.0)]
    found = estimates.complete_recent_months(spark.createDataFrame(rows, schemas.RX_CLAIMS), "2024-03").collect()
    # After one month 350 of 200 had arrived, after the next 180 of 150.
    assert_same_rows(found, [("payer", 2024, 1, 180.0, 180.0, 180.0), ("payer", 2024, 2, 200.0, 200 * 180 / 150, 200.0),
                             ("payer", 2024, 3, 80.0, 80 * 350 / 200 * 180 / 150, 87.0)])


def changes(spark, rows):
    """rows: (claim_id, revision, withdrawn, dos, qty, icp_unit, dataset, pharmacy_id[, days_supply])."""
    full = [(i, r[0], r[1], r[2], 7, dt.datetime(2024, 1, 1), r[6], r[7], "N1", r[3], r[4], r[8] if len(r) > 8 else 30, r[5], 1.0, True)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.CLAIM_CHANGES)


def test_double_billing_takes_the_claims_that_stand(spark):
    rows = [(1, 1, False, D(2024, 1, 1), 10.0, 1.0, "a", "P1"), (2, 2, False, D(2024, 1, 6), 10.0, 2.0, "b", "P1"),
            (2, 1, False, D(2024, 3, 1), 99.0, 9.0, "b", "P1"), (3, 1, False, D(2024, 1, 11), 10.0, None, "a", "P2"),
            (4, 1, False, D(2024, 1, 17), 10.0, 1.0, "a", "P1"), (5, 1, False, D(2024, 1, 2), 10.0, 1.0, "a", "P1"),
            (5, 2, True, D(2024, 1, 2), 10.0, 1.0, "a", "P1"), (6, 1, False, D(2024, 1, 3), 0.0, 1.0, "a", "P1")]
    found = corrections.suspected_double_billing(changes(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(7, "N1", D(2024, 1, 1), D(2024, 1, 11), 3, 2, 2, 30.0, 20.0)]


def test_refills_share_an_order_while_they_fit(spark):
    drugs = builders.drug_ref(spark, [("N1", "G1", False, "alpha", "alpha", "Misc")])
    # Two versions hold in June; the special one sets the fee.
    prices = builders.price_list(spark, [("G1", D(2024, 6, 1), D(2024, 12, 31), 1.0, False), ("G1", D(2024, 6, 1), D(2024, 6, 30), 1.0, True)])
    days = [D(2024, 6, 1), D(2024, 7, 1), D(2024, 7, 31), D(2024, 8, 29), D(2024, 12, 1), D(2025, 1, 1)]
    rows = [(i, 1, False, day, 1.0, 1.0, "a", "P1") for i, day in enumerate(days)]
    # Three months fit the first order; the fourth and fifth start their own; the last has no price.
    found = corrections.combined_refill_fees(changes(spark, rows), drugs, prices).collect()
    assert [tuple(r) for r in found] == [("a", 5, 3, 110, 90)]


def test_withheld_classes_hide_each_other(spark):
    def rows(month, counts):
        return [("p", "x", "g", name, 2024, month, True, True, 2.0, 1.0, 1.0, n) for name, n in counts.items()]

    table = rows(1, {"a": 5, "b": 20, "c": 30, None: 20}) + rows(2, {"a": 11, "b": 12}) + rows(3, {"a": 4, "b": 5}) + rows(4, {"a": 6, "b": 7, "c": 50})
    found = reports.publishable_summary(summary_view(builders.summary(spark, table))).collect()
    shown = {(r.month, r.all_classes, r.drug_class): r.rx_ct for r in found if not r.withheld}
    assert shown == {(1, False, None): 20, (1, False, "c"): 30, (1, True, None): 75, (2, False, "a"): 11, (2, False, "b"): 12,
                     (2, True, None): 23, (4, False, "c"): 50, (4, True, None): 63}
    assert all(r.total is None and r.rx_ct is None for r in found if r.withheld) and len(found) == 15


class Interrupted:
    """A store whose writes succeed, but that fails before the delivery is logged."""

    def __init__(self, store):
        self.replace_datasets = store.replace_datasets

    def read(self):
        raise RuntimeError("interrupted")


def test_deliveries_leave_the_store_of_a_full_build(spark, tmp_path):
    claims, drugs, prices = builders.example(spark)
    first, second = claims.where("claim_id <= 4"), claims.where("claim_id > 4")
    store = DeliveredStore(spark, str(tmp_path / "store"))
    store.take(D(2024, 1, 1), first, drugs, prices)
    before = [tuple(r) for r in store.log().collect()]
    store.store = Interrupted(store.store)
    with pytest.raises(RuntimeError, match="interrupted"):
        store.take(D(2024, 4, 1), second, drugs, prices)
    assert [tuple(r) for r in store.log().collect()] == before
    for _ in range(2):
        again = DeliveredStore(spark, str(tmp_path / "store"))
        again.take(D(2024, 4, 1), second, drugs, prices)
        again.take(D(2024, 1, 1), first, drugs, prices)
        built = summary.build_from_unit_prices(claims, drugs, prices)
        assert_same_rows(again.store.read().collect(), built.collect())
        log = sorted(tuple(r) for r in again.log().collect())
        assert log[0] == before[0] and [r[1] for r in log] == [4, 5]
        assert log[1][4] == sum(r.rx_ct for r in built.collect())


def test_a_delivery_without_priced_claims_is_logged(spark, tmp_path):
    claims, drugs, prices = builders.example(spark)
    store = DeliveredStore(spark, str(tmp_path / "store"))
    store.take(D(2024, 1, 1), claims.where("ndc = 'N9'"), drugs, prices)
    assert [tuple(r) for r in store.log().collect()] == [(D(2024, 1, 1), 1, 0, 0.0, 0)]


def test_a_month_is_totalled_in_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 20, raising=False)
    codes = [f"N{i}" for i in range(80)]
    drugs = builders.drug_ref(spark, [(c, "G1", False, f"product {c}", "alpha", "Misc") for c in codes])
    prices = builders.price_list(spark, [("G1", D(2024, 1, 1), D(2024, 12, 31), 1.0, False)])
    store = DeliveredStore(spark, str(tmp_path / "store"))
    tasks = []

    replace = store.store.replace_datasets

    def watched(rows):
        tasks.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        replace(rows)

    store.store.replace_datasets = watched
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        store.take(D(2024, 1, 1), builders.claims(spark, [(c, D(2024, 2, 1), 2.0, 3.0, 1.0, True) for c in codes]), drugs, prices)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(tasks) == 80 and max(tasks) <= 40
    assert [tuple(r) for r in store.log().collect()] == [(D(2024, 1, 1), 80, 1, 480.0, 80)]
