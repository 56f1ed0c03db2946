"""Operators checked against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from rxsavings.operators import analytics, quality
from rxsavings.operators.ordering import number_in_order
from rxsavings.sources import feed
from tests import builders

D = dt.date


def test_number_in_order_spans_partitions(spark):
    values = [f"v{random.Random(7).random():.6f}{i}" for i in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(6)
    got = [(r.position, r.x) for r in number_in_order(df, F.col("x").asc_nulls_first()).collect()]
    expected = list(enumerate([None] + sorted(v for v in values if v is not None), start=1))
    assert sorted(got, key=lambda t: t[0]) == expected


def _backdate(start):
    return D(2022, 12, 31) if start < D(2024, 5, 15) else start


def _pairs_brute(rows):
    out = {}
    rows = [(g, _backdate(s), e) for g, s, e in rows]
    for key, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        g = list(group)
        pairs = sum(1 for a, b in itertools.combinations(g, 2)
                    if a[2] is not None and b[2] is not None and a[1] <= b[2] and b[1] <= a[2])
        if pairs:
            out[key] = (len(g), pairs)
    return out


def test_price_overlaps_against_brute_force(spark):
    rng = random.Random(3)
    base = D(2024, 5, 15)
    rows = []
    for k in range(40):
        for _ in range(rng.randint(1, 7)):
            start = base + dt.timedelta(days=rng.randint(-600, 60))
            end = None if rng.random() < 0.15 else start + dt.timedelta(days=rng.randint(-30, 90))
            rows.append((f"G{k}", start, end))
    rows += [rows[0], rows[0]]  # exact repeats form pairs
    prices = builders.price_list(spark, [(g, s, e, 1.0, False) for g, s, e in rows])
    got = {r.gpi: (r.versions, r.overlapping_pairs)
           for r in quality.price_overlaps(prices).collect()}
    assert got == _pairs_brute(rows)


def test_duplicate_report_counts_rows_and_versions(spark):
    c = builders.claims(spark, [("N1", D(2024, 1, 1), 1.0, 1.0, 1.0, True, "a", 1),
                                ("N1", D(2024, 1, 1), 1.0, 1.0, 1.0, True, "a", 1),
                                ("N1", D(2024, 1, 1), 2.0, 1.0, 1.0, True, "a", 1),
                                ("N1", D(2024, 1, 1), 2.0, 1.0, None, None, "a", 2),
                                ("N1", D(2024, 1, 1), 2.0, 1.0, None, None, "a", 2),
                                ("N1", D(2024, 1, 1), 2.0, 1.0, 1.0, True, "a", 3)])
    got = sorted(tuple(r) for r in quality.duplicate_claims_report(c).collect())
    assert got == [(1, 3, 2), (2, 2, 1)]
    assert quality.distinct_claims(c).count() == 4


def test_quantiles_within_rank_error(spark):
    rng = random.Random(11)
    values = [rng.gauss(5, 20) for _ in range(20000)]
    df = spark.createDataFrame([("a", v) for v in values], "dataset string, diff double")
    r = analytics.saving_per_claim_quantiles(df).collect()[0]
    ordered = sorted(values)
    n = len(ordered)
    for q, got in ((0.5, r.p50), (0.9, r.p90)):
        lo = ordered[max(0, int(q * n - 0.01 * n))]
        hi = ordered[min(n - 1, int(q * n + 0.01 * n))]
        assert lo <= got <= hi
    assert r.n == n


def test_distinct_pharmacies_within_five_percent(spark):
    rows = [(i, "a", f"PH{i % 3000:06d}", "N1", None, D(2024, 1, 1 + i % 28), None, 1.0, 1,
             1.0, 1.0, True) for i in range(30000)]
    from rxsavings.schemas import RX_CLAIMS
    df = spark.createDataFrame(rows, RX_CLAIMS)
    r = analytics.distinct_pharmacies_by_month(df).collect()[0]
    assert r.claims == 30000 and abs(r.pharmacies - 3000) <= 150


def test_feed_csv_round_trip_keeps_codes(spark, tmp_path):
    path = str(tmp_path / "feed.csv")
    # Made-up feed rows with a leading-zero code and a short code.
    with open(path, "w") as f:
        f.write("ndc,year,month,qty,current_total,mc_ic,rx_ct\n")
        f.write("00012345678,2024,6,84.0,7.81,3.5,3\n1234567890,2024,7,1,2,,1\n")
    rows = feed.type_feed(feed.read_feed_csv(spark, path)).orderBy("month").collect()
    assert [r.ndc for r in rows] == ["00012345678", "1234567890"]
    assert rows[1].mc_ic is None and rows[0].total == 7.81


def test_feed_problems_first_rule(spark):
    from rxsavings.schemas import REPRICE_FEED
    df = spark.createDataFrame([
        ("00012345678", "2024", "6", "1", "2", "3", "1"),
        ("00012345678", "2024", "6", "1", "2", "3", "1.0"),
        ("00012345678", "2024", "0", "1", "2", "3", "1"),
        ("0001234567", "2024", "6", "1", "2", "3", "1"),
        ("00012345678", "2024", "6", "1", None, "3", "1"),
    ], REPRICE_FEED)
    got = [r.reason for r in feed.feed_problems(df).collect()]
    assert sorted(got) == ["bad_month", "bad_number", "ndc_malformed", "total_missing"]


def test_number_in_order_without_adaptive_execution(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                             "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.createDataFrame([(f"p{i:03d}",) for i in range(37)] + [(None,)], "x string")
        got = sorted((r.position, r.x) for r in
                     number_in_order(df, F.col("x").asc_nulls_first()).collect())
        assert got == list(enumerate([None] + [f"p{i:03d}" for i in range(37)], start=1))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_glob_reads_every_matching_file_with_declared_schema(spark, tmp_path):
    from rxsavings.schemas import RX_CLAIMS
    from rxsavings.sources.tables import read_parquet
    rows = [("N1", D(2024, 1, 1), 1.0, 1.0, 1.0, True)]
    builders.claims(spark, rows * 2).write.parquet(str(tmp_path / "carrier_a.parquet"))
    builders.claims(spark, rows * 3).write.parquet(str(tmp_path / "carrier_b.parquet"))
    builders.claims(spark, rows).write.parquet(str(tmp_path / "other.parquet"))
    df = read_parquet(spark, str(tmp_path / "carrier*.parquet"), RX_CLAIMS)
    assert df.count() == 5 and df.schema == RX_CLAIMS


def test_quarantine_passes_good_claims_on(spark, tmp_path):
    # Made-up claims: a good one, a hyphenated code, a missing quantity, a missing price.
    c = builders.claims(spark, [("00012345678", D(2024, 1, 1), 1.0, 1.0, None, None),
                                ("0001-234-5678", D(2024, 1, 1), 1.0, 1.0, 1.0, True),
                                ("00012345678", D(2024, 1, 1), None, 1.0, 1.0, True),
                                ("00012345678", D(2024, 1, 1), -2.0, None, 1.0, True)])
    passing = quality.quarantine_claims(c, str(tmp_path / "q"))
    assert [r.claim_id for r in passing.collect()] == [1]
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert reasons == ["ndc_malformed", "price_missing", "qty_missing"]


def test_fingerprint_tells_nulls_apart_and_folds_negative_zero(spark):
    from rxsavings.operators.quality import row_fingerprint
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (0.0, 2.0), (-0.0, 2.0)],
                               "a double, b double")
    fp1, fp2 = row_fingerprint(df)
    got = [tuple(r) for r in df.select(fp1, fp2).collect()]
    assert got[0] != got[1] and got[2] == got[3]
    assert df.distinct().count() == len(set(got))


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from rxsavings.__main__ import jobs, main
    from tests.conftest import tables_dir
    assert {"kpi_summary", "build_from_unit_prices", "priced_claims"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "kpi_summary:" in capsys.readouterr().out
    assert main(["grand_totals", tables_dir("sf0.001"), "--show", "1"]) == 0
    assert "rx_ct" in capsys.readouterr().out


def test_sizing_conf_scales_partitions_with_the_largest_shuffle():
    from rxsavings.session import sizing_conf
    small = sizing_conf(1 << 20, executors_cores=8)
    large = sizing_conf(40 << 40, executors_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert large["spark.sql.shuffle.partitions"] == str((40 << 40) // (256 << 20))
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_a_table_without_a_declared_column_fails(spark, tmp_path):
    from rxsavings.sources.tables import Tables
    spark.createDataFrame([("00000000001", "G1")], "ndc string, gpi string").write.parquet(str(tmp_path / "drug_ref.parquet"))
    with pytest.raises(ValueError, match="labeler_code"):
        Tables(spark, str(tmp_path)).drug_ref


def test_claims_need_exactly_one_affiliation_column(spark, tmp_path):
    from rxsavings.schemas import RX_CLAIMS
    from rxsavings.sources.tables import Tables
    claims = spark.createDataFrame([], RX_CLAIMS).withColumn("old_affiliation", F.lit(True))
    claims.write.parquet(str(tmp_path / "rx_claims.parquet"))
    with pytest.raises(ValueError, match="exactly one column"):
        Tables(spark, str(tmp_path)).rx_claims


def test_valid_claims_give_an_empty_quarantine(spark, tmp_path):
    import datetime as dt

    from rxsavings.plans.claims_jobs import validate_claims
    from rxsavings.schemas import RX_CLAIMS
    # Made-up claims; the payer's name looks like a number.
    when = dt.datetime(2024, 1, 2)
    good = (1, "007", "PH1", "00000000001", "x", when.date(), when, 1.0, 30, 2.0, 1.0, True)
    for name, rows, expected in (("good", [good], []), ("bad", [good, (2, *good[1:7], None, *good[8:])], ["007"])):
        spark.createDataFrame(rows, RX_CLAIMS).write.parquet(str(tmp_path / name / "rx_claims.parquet"))
        assert [r.dataset for r in validate_claims(spark, str(tmp_path / name)).collect()] == expected


def test_feed_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("year,month,ndc,qty,current_total,mc_ic,rx_ct\n2024,5,00000000001,1,2,3,4\n")
    row = feed.read_feed_csv(spark, str(tmp_path / "feed.csv")).first()
    assert (row.ndc, row.year, row.rx_ct) == ("00000000001", "2024", "4")


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_a_bad_feed_value_fails_even_if_the_package_is_unknown(spark, broadcast):
    from rxsavings.schemas import REPRICE_FEED
    rows = spark.createDataFrame([("99999999999", "2024", "5", "x", "1", "1", "1")],
                                 "ndc string, year string, month string, qty string, current_total string, mc_ic string, rx_ct string")
    known = spark.createDataFrame([("00000000001",)], "ndc string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        with pytest.raises(Exception, match="qty is not a number"):
            feed.type_feed(rows.select(*REPRICE_FEED.fieldNames())).join(known, "ndc").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_union_summaries_matches_columns_by_name(spark):
    from rxsavings.operators.view import union_summaries
    a = builders.summary(spark, [("d", "p", "g", "c", 2024, 1, True, False, 1.0, 2.0, 3.0, 4)])
    b = a.select(*reversed(a.columns))
    rows = union_summaries(a, b).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
