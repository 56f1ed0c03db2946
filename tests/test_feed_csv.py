"""The reprice feed from CSV files as payers deliver them.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from rxsavings.plans import build_jobs
from rxsavings.sources import feed
from tests import builders
from tests.builders import D


def _write(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).write_text(text, newline="")
    return str(folder)


def test_columns_are_found_by_each_files_header(spark, tmp_path):
    path = _write(tmp_path, {
        "a.csv": "ndc,year,month,qty,current_total,mc_ic,rx_ct\n00000000011,2024,1,1,2,3,4\n",
        "b[1] +.csv": "rx_ct,note,ndc,note,year,month,qty,mc_ic,current_total\r\n8,x,00000000022,y,2023,12,5,7,6\r\n",
        "c.csv": '﻿"ndc","year","month","qty","current_total","mc_ic","rx_ct"\n"0,1","a ""b""","c\r\nd\n\ne"," f ","",\\,9\n',
        "only-a-header.csv": "month,ndc,year,qty,current_total,mc_ic,rx_ct\n", "empty.csv": ""})
    rows = {tuple(r) for r in feed.read_feed_csv(spark, path).collect()}
    assert rows == {("00000000011", "2024", "1", "1", "2", "3", "4"), ("00000000022", "2023", "12", "5", "6", "7", "8"),
                    ("0,1", 'a "b"', "c\r\nd\n\ne", " f ", None, "\\", "9")}


@pytest.mark.parametrize("header", ["ndc,year,month,qty,mc_ic,rx_ct", "ndc,year,month,qty,current_total,current_total,mc_ic,rx_ct"])
def test_a_missing_or_doubled_column_is_named(spark, tmp_path, header):
    path = _write(tmp_path, {"good.csv": "ndc,year,month,qty,current_total,mc_ic,rx_ct\n1,2,3,4,5,6,7\n", "bad.csv": header + "\n"})
    with pytest.raises(ValueError, match=r"bad\.csv.*current_total"):
        feed.read_feed_csv(spark, path)


def test_unusable_rows_are_set_aside_and_the_rest_replaces_the_feed(spark, tmp_path):
    tables = tmp_path / "tables"
    builders.drug_ref(spark, [("00000000011", "G1", False, "alpha 10mg", "alpha", "Misc")]).write.parquet(f"{tables}/drug_ref.parquet")
    builders.price_list(spark, [("G1", D(2024, 1, 1), D(2024, 12, 31), 1.0, True)]).write.parquet(f"{tables}/price_list.parquet")
    spark.createDataFrame([("00000000011", D(2024, 1, 1), D(2024, 12, 31), 0.5, "EA", None)], "ndc string, effective_date date, "
                          "end_date date, unit_price double, pricing_unit string, as_of_date date").write.parquet(f"{tables}/nadac_price.parquet")
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir()
    second.mkdir()
    header = "ndc,year,month,qty,current_total,mc_ic,rx_ct\n"
    good = "00000000011,2024,3,10,100,20,2\n"
    _write(first, {"a.csv": header + good + good + "00000000011,2024,13,1,1,1,1\n00000000011,2024,3,x,1,1,1\n",
                   "b.csv": "rx_ct,mc_ic,current_total,qty,month,year,ndc\n1,1,,1,3,2024,00000000011\n1,1,1,1,3,2024,0000000011\n"})
    store, aside = str(tmp_path / "store"), str(tmp_path / "aside")
    row = ("feed", "alpha 10mg", "alpha", "Misc", 2024, 3, True, False, 100.0, 90.0, 5.0, 2)

    def load(folder):
        return [tuple(r) for r in build_jobs.import_feed_csv(spark, str(tables), str(folder), store, aside).collect()]

    assert load(first) == [row, row]
    assert sorted(r.reason for r in spark.read.parquet(aside).collect()) == ["bad_month", "bad_number", "ndc_malformed", "total_missing"]
    _write(second, {"a.csv": header + good})
    assert load(second) == [row] and load(second) == [row]
    assert spark.read.parquet(aside).count() == 0
