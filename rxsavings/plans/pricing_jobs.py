"""Pricing jobs: price versions, drug attributes, interval joins and priced claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.operators import pricing, quality
from rxsavings.plans.common_sql import (BACKDATED_PRICES_SQL, JOIN_DRUG_REF_SQL,
                                        MATCHED_CLAIMS_SQL, PRICED_CLAIMS_ALL_SQL)
from rxsavings.sources.tables import Tables

PRICE_COLUMNS = ("gpi", "size", "is_brand", "effective_date", "end_date", "unit_price",
                 "is_special")


def backdate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost-plus list with early versions moved to the floor date."""
    return pricing.backdate_prices(Tables(spark, tables_dir).price_list).select(*PRICE_COLUMNS)


BACKDATE_PRICES_SQL = BACKDATED_PRICES_SQL


def price_in_effect(spark: SparkSession, tables_dir: str,
                    day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Published price versions in effect on `day`."""
    return pricing.price_in_effect(Tables(spark, tables_dir).price_list, day).select(*PRICE_COLUMNS)


PRICE_IN_EFFECT_SQL = """
SELECT gpi, size, is_brand, effective_date, end_date, unit_price, is_special FROM price_list
WHERE effective_date <= DATE '2025-01-01' AND end_date >= DATE '2025-01-01'"""


def join_drug_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with the attributes of their package."""
    t = Tables(spark, tables_dir)
    return pricing.join_drug_ref(t.rx_claims, t.drug_ref).select(
        "claim_id", "dataset", "ndc", "dos", "qty", "icp_unit", "nadac_unit_reported",
        "is_affiliated", "gpi", "size", "is_brand", "product", "generic_name", "drug_class")


JOIN_DRUG_REF_SQL = JOIN_DRUG_REF_SQL


def join_price_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic claims paired with every backdated price version valid on their day."""
    t = Tables(spark, tables_dir)
    matched = pricing.match_price_versions(t.rx_claims, t.drug_ref,
                                           pricing.backdate_prices(t.price_list))
    return matched.select(
        "claim_id", "dataset", "dos", "qty", "icp_unit", "nadac_unit_reported", "is_affiliated",
        "gpi", "size", "is_brand", "product", "generic_name", "drug_class", "effective_date",
        "end_date", "unit_price", "is_special")


JOIN_PRICE_INTERVAL_SQL = f"""
SELECT claim_id, dataset, dos, qty, icp_unit, nadac_unit_reported, is_affiliated, gpi, size,
       is_brand, product, generic_name, drug_class, effective_date, end_date, unit_price,
       is_special
FROM ({MATCHED_CLAIMS_SQL}) m"""


def priced_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched claim: paid, cost-plus charge, benchmark cost and saving."""
    t = Tables(spark, tables_dir)
    return pricing.priced_claims(t.rx_claims, t.drug_ref, t.price_list).select(
        "claim_id", "dataset", "dos", "product", "generic_name", "drug_class", "affiliated",
        F.col("fee").cast("int"), "total", "mc_total", "nadac", "diff", "is_less")


PRICED_CLAIMS_SQL = f"""
SELECT claim_id, dataset, dos, product, generic_name, drug_class, affiliated,
       CAST(fee AS INTEGER) AS fee, total, mc_total, nadac, diff, is_less
FROM ({PRICED_CLAIMS_ALL_SQL}) p"""


def specialty_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes that are specialty items on the cost-plus list."""
    return pricing.specialty_codes(Tables(spark, tables_dir).price_list)


SPECIALTY_CODES_SQL = "SELECT DISTINCT gpi FROM price_list WHERE is_special = true"


def flag_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drug reference package marked as specialty or not."""
    t = Tables(spark, tables_dir)
    return pricing.flag_specialty(t.drug_ref.select("ndc", "gpi"), t.price_list)


FLAG_SPECIALTY_SQL = """
SELECT ndc, gpi,
       CASE WHEN gpi IS NULL THEN NULL
            ELSE gpi IN (SELECT gpi FROM price_list WHERE is_special = true) END AS is_special
FROM drug_ref"""


def price_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price keys whose backdated versions overlap, with the number of overlapping pairs."""
    return quality.price_overlaps(Tables(spark, tables_dir).price_list)


PRICE_OVERLAPS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS id, * FROM ({BACKDATED_PRICES_SQL}) b),
pairs AS (
  SELECT a.gpi, a.size, a.is_brand, count(*) AS overlapping_pairs
  FROM p a JOIN p b
    ON a.gpi = b.gpi AND a.size = b.size AND a.is_brand = b.is_brand AND a.id < b.id
   AND a.effective_date <= b.end_date AND b.effective_date <= a.end_date
  GROUP BY a.gpi, a.size, a.is_brand),
versions AS (SELECT gpi, size, is_brand, count(*) AS versions FROM p GROUP BY gpi, size, is_brand)
SELECT v.gpi, v.size, v.is_brand, CAST(v.versions AS BIGINT) AS versions,
       CAST(pairs.overlapping_pairs AS BIGINT) AS overlapping_pairs
FROM versions v JOIN pairs ON v.gpi = pairs.gpi AND v.size = pairs.size
 AND v.is_brand = pairs.is_brand"""


def nadac_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark snapshots collapsed to one row per package price period."""
    return quality.nadac_price_history(Tables(spark, tables_dir).nadac_price)


NADAC_PRICE_HISTORY_SQL = """
SELECT ndc, effective_date, end_date, unit_price, pricing_unit, min(as_of_date) AS first_seen,
       CAST(count(*) AS BIGINT) AS snapshots
FROM nadac_price GROUP BY ndc, effective_date, end_date, unit_price, pricing_unit"""
