"""Claim-level jobs: quality checks, coverage and savings analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.operators import analytics, pricing, quality, summary
from rxsavings.operators.pricing import CLAIM_COLUMNS, priced_claims
from rxsavings.plans.common_sql import (BACKDATED_PRICES_SQL, FEE, MATCHED_CLAIMS_SQL,
                                        PRICED_CLAIMS_ALL_SQL, SAVED_ROWS_SQL,
                                        UNIT_PRICE_BUILD_SQL, per_rx)
from rxsavings.session import work_dir
from rxsavings.sources.tables import Tables

B = f"({UNIT_PRICE_BUILD_SQL}) b"
_MATCHED_FOR_LABELER_SQL = f"""
SELECT ndc, qty * icp_unit AS total, qty * unit_price + {FEE} AS mc_total,
       qty * icp_unit - (qty * unit_price + {FEE}) AS diff
FROM ({MATCHED_CLAIMS_SQL}) m"""
P = f"({PRICED_CLAIMS_ALL_SQL}) p"


def _priced(t: Tables, *extra: str) -> DataFrame:
    return priced_claims(t.rx_claims, t.drug_ref, t.price_list,
                         claim_columns=CLAIM_COLUMNS + tuple(extra))


def _build(t: Tables) -> DataFrame:
    return summary.build_from_unit_prices(t.rx_claims, t.drug_ref, t.price_list)


def validate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims set aside before repricing, written to a quarantine table with the reason."""
    claims = Tables(spark, tables_dir).rx_claims
    path = work_dir(spark, "claims-quarantine")
    quality.quarantine_claims(claims, path)
    # Declared, as a run in which every claim passes writes no file to infer it from.
    found = spark.read.schema("claim_id long, dataset string, ndc string, dos date, reason string").parquet(path)
    return found.select("claim_id", "dataset", "ndc", "dos", "reason")


VALIDATE_CLAIMS_SQL = """
SELECT * FROM (
  SELECT claim_id, dataset, ndc, dos,
         CASE WHEN ndc IS NULL THEN 'ndc_missing'
              WHEN length(ndc) <> 11 OR regexp_matches(ndc, '[^0-9]') THEN 'ndc_malformed'
              WHEN qty IS NULL THEN 'qty_missing'
              WHEN icp_unit IS NULL THEN 'price_missing' END AS reason
  FROM rx_claims) c
WHERE reason IS NOT NULL"""


def distinct_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims without exact repeats."""
    return quality.distinct_claims(Tables(spark, tables_dir).rx_claims)


DISTINCT_CLAIMS_SQL = "SELECT DISTINCT * FROM rx_claims"


def duplicate_claims_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim numbers on several rows, exact repeats told from differing versions."""
    return quality.duplicate_claims_report(Tables(spark, tables_dir).rx_claims)


DUPLICATE_CLAIMS_REPORT_SQL = """
SELECT claim_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM rx_claims GROUP BY ALL) d
GROUP BY claim_id HAVING sum(n) >= 2"""


def late_claims_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims received more than 30 days after service, per payer and month."""
    return quality.late_claims_report(Tables(spark, tables_dir).rx_claims)


LATE_CLAIMS_REPORT_SQL = """
SELECT dataset, CAST(year(dos) AS INTEGER) AS year, CAST(month(dos) AS INTEGER) AS month,
       count(*) AS claims,
       count(*) FILTER (WHERE date_diff('day', dos, CAST(timezone('UTC', received_at) AS DATE)) > 30)
         AS late,
       count(*) FILTER (WHERE date_diff('day', dos, CAST(timezone('UTC', received_at) AS DATE)) > 30)
         / count(*) AS late_share
FROM rx_claims GROUP BY ALL"""


def _classified_sql() -> str:
    return f"""
SELECT c.dataset, d.ndc IS NULL AS no_package, coalesce(d.is_brand <> false, true) AS brandish,
       (SELECT count(*) FROM drug_ref d2
          JOIN ({BACKDATED_PRICES_SQL}) p
            ON d2.gpi = p.gpi AND d2.size = p.size AND d2.is_brand = p.is_brand
         WHERE d2.ndc = c.ndc AND d2.is_brand = false
           AND c.dos BETWEEN p.effective_date AND p.end_date) AS matches
FROM rx_claims c LEFT JOIN drug_ref d ON c.ndc = d.ndc"""


def unpriced_claims_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer, every claim accounted for: priced, or why it vanished from the build."""
    t = Tables(spark, tables_dir)
    return quality.unpriced_claims_report(t.rx_claims, t.drug_ref, t.price_list)


UNPRICED_CLAIMS_REPORT_SQL = f"""
SELECT dataset, count(*) AS claims,
       count(*) FILTER (WHERE no_package) AS no_package,
       count(*) FILTER (WHERE NOT no_package AND brandish) AS brand,
       count(*) FILTER (WHERE NOT no_package AND NOT brandish AND matches = 0) AS no_price,
       count(*) FILTER (WHERE NOT no_package AND NOT brandish AND matches > 0) AS priced
FROM ({_classified_sql()}) k GROUP BY dataset"""


def double_priced_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often backdated versions make a claim count more than once, per payer."""
    t = Tables(spark, tables_dir)
    return quality.double_priced_claims(t.rx_claims, t.drug_ref, t.price_list)


DOUBLE_PRICED_CLAIMS_SQL = f"""
SELECT dataset, count(*) AS priced, count(*) FILTER (WHERE matches >= 2) AS multi,
       CAST(sum(matches - 1) AS BIGINT) AS extra_rows
FROM ({_classified_sql()}) k WHERE matches > 0 GROUP BY dataset"""


def nadac_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of priced claims with a reported benchmark cost, per payer and month."""
    return quality.nadac_coverage(_priced(Tables(spark, tables_dir)))


NADAC_COVERAGE_SQL = f"""
SELECT dataset, CAST(year(dos) AS INTEGER) AS year, CAST(month(dos) AS INTEGER) AS month,
       count(*) AS rows, count(nadac) AS with_nadac, count(nadac) / count(*) AS share
FROM {P} GROUP BY ALL"""


def savings_by_pharmacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repriced spend and saving per payer and dispensing pharmacy."""
    return analytics.savings_by_pharmacy(_priced(Tables(spark, tables_dir), "pharmacy_id"))


_BY_PHARMACY_SQL = f"""
SELECT dataset, pharmacy_id, total, mc_total, diff, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx
FROM (SELECT dataset, pharmacy_id, coalesce(sum(total), 0) AS total,
             coalesce(sum(mc_total), 0) AS mc_total, coalesce(sum(diff), 0) AS diff,
             count(*) AS rx_ct
      FROM {P} GROUP BY dataset, pharmacy_id) s"""
SAVINGS_BY_PHARMACY_SQL = _BY_PHARMACY_SQL


def top_pharmacies_by_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty pharmacies where cost-plus pricing saves most."""
    by_pharmacy = analytics.savings_by_pharmacy(_priced(Tables(spark, tables_dir), "pharmacy_id"))
    return analytics.top_pharmacies_by_savings(by_pharmacy)


TOP_PHARMACIES_BY_SAVINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY diff DESC, pharmacy_id ASC NULLS LAST) AS INTEGER)
           AS rank, pharmacy_id, diff, total, rx_ct
  FROM (SELECT pharmacy_id, sum(diff) AS diff, sum(total) AS total,
               CAST(sum(rx_ct) AS BIGINT) AS rx_ct
        FROM ({_BY_PHARMACY_SQL}) s GROUP BY pharmacy_id) t) r
WHERE rank <= 20"""


def saving_per_claim_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the saving per priced claim, per payer."""
    return analytics.saving_per_claim_quantiles(_priced(Tables(spark, tables_dir)))


def distinct_pharmacies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and approximate distinct pharmacies per payer and service month."""
    return analytics.distinct_pharmacies_by_month(Tables(spark, tables_dir).rx_claims)


def cost_plus_vs_benchmark_by_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-plus charge against benchmark cost per generic in the unit-price build."""
    return analytics.cost_plus_vs_benchmark_by_generic(_build(Tables(spark, tables_dir)))


COST_PLUS_VS_BENCHMARK_BY_GENERIC_SQL = f"""
SELECT generic_name, mc_total, nadac, rx_ct, mc_total / NULLIF(nadac, 0) AS ratio
FROM (SELECT generic_name, sum(mc_total) AS mc_total, sum(nadac) AS nadac,
             CAST(sum(rx_ct) AS BIGINT) AS rx_ct
      FROM {B} GROUP BY generic_name) g"""


def savings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals per payer from the unit-price build."""
    return analytics.savings_by_year(_build(Tables(spark, tables_dir)))


SAVINGS_BY_YEAR_SQL = f"""
SELECT dataset, year, total, mc_total, total - mc_total AS diff, rx_ct,
       {per_rx('total - mc_total', 'rx_ct')} AS per_rx
FROM (SELECT dataset, year, sum(total) AS total, sum(mc_total) AS mc_total,
             CAST(sum(rx_ct) AS BIGINT) AS rx_ct
      FROM {B} GROUP BY dataset, year) y"""

_MONTHLY_SQL = f"""
SELECT dataset, year, month, year * 12 + month - 1 AS m, sum(total - mc_total) AS diff,
       CAST(sum(rx_ct) AS BIGINT) AS rx_ct
FROM {B} GROUP BY dataset, year, month"""


def monthly_savings_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in saving per payer."""
    return analytics.monthly_savings_change(_build(Tables(spark, tables_dir)))


MONTHLY_SAVINGS_CHANGE_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT a.dataset, make_date(a.year, a.month, 1) AS dos, a.diff, b.diff AS prev_diff,
       a.diff - b.diff AS change
FROM m a LEFT JOIN m b ON a.dataset = b.dataset AND b.m = a.m - 1"""


def rolling_12_month_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month saving and prescriptions per payer."""
    return analytics.rolling_12_month_savings(_build(Tables(spark, tables_dir)))


ROLLING_12_MONTH_SAVINGS_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT a.dataset, make_date(a.year, a.month, 1) AS dos, sum(b.diff) AS diff_12m,
       CAST(sum(b.rx_ct) AS BIGINT) AS rx_ct_12m
FROM m a JOIN m b ON a.dataset = b.dataset AND b.m BETWEEN a.m - 11 AND a.m
GROUP BY a.dataset, a.year, a.month"""


def generic_monthly_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly saving and prescriptions per generic across payers."""
    return analytics.generic_monthly_savings(_build(Tables(spark, tables_dir)))


GENERIC_MONTHLY_SAVINGS_SQL = f"""
SELECT generic_name, make_date(year, month, 1) AS dos, sum(total - mc_total) AS diff,
       CAST(sum(rx_ct) AS BIGINT) AS rx_ct,
       CAST(sum(CASE WHEN is_less THEN rx_ct ELSE 0 END) AS BIGINT) AS less_rx_ct
FROM {B} GROUP BY generic_name, make_date(year, month, 1)"""

COMPARED_DATASET = "state_plan_east"


def compare_saved_with_rebuild(spark: SparkSession, tables_dir: str,
                               dataset: str = COMPARED_DATASET) -> DataFrame:
    """A payer's saved summary against a fresh unit-price build, month by month."""
    t = Tables(spark, tables_dir)
    claims = t.rx_claims.where(F.col("dataset") == F.lit(dataset))
    rebuilt = summary.build_from_unit_prices(claims, t.drug_ref, t.price_list)
    return analytics.compare_saved_with_rebuild(t.summary_files, rebuilt, dataset)


COMPARE_SAVED_WITH_REBUILD_SQL = f"""
WITH s AS (SELECT year, month, coalesce(sum(total), 0) AS saved_total,
                  CAST(sum(rx_ct) AS BIGINT) AS saved_rx_ct
           FROM ({SAVED_ROWS_SQL}) x WHERE dataset = '{COMPARED_DATASET}' GROUP BY year, month),
     n AS (SELECT year, month, coalesce(sum(total), 0) AS new_total,
                  CAST(sum(rx_ct) AS BIGINT) AS new_rx_ct
           FROM {B} WHERE dataset = '{COMPARED_DATASET}' GROUP BY year, month)
SELECT coalesce(s.year, n.year) AS year, coalesce(s.month, n.month) AS month, saved_total,
       saved_rx_ct, new_total, new_rx_ct, new_total - saved_total AS total_change
FROM s FULL OUTER JOIN n ON s.year = n.year AND s.month = n.month"""


def savings_by_labeler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which labelers' generics drive the savings: totals per labeler code."""
    t = Tables(spark, tables_dir)
    return analytics.savings_by_labeler(t.rx_claims, t.drug_ref, t.price_list)


SAVINGS_BY_LABELER_SQL = f"""
SELECT labeler_code, packages, total, mc_total, diff, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx
FROM (SELECT d.labeler_code, count(DISTINCT p.ndc) AS packages,
             coalesce(sum(p.total), 0) AS total, coalesce(sum(p.mc_total), 0) AS mc_total,
             coalesce(sum(p.diff), 0) AS diff, count(*) AS rx_ct
      FROM ({_MATCHED_FOR_LABELER_SQL}) p JOIN drug_ref d ON p.ndc = d.ndc
      GROUP BY d.labeler_code) s"""


def cost_plus_coverage_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the price list is thin: share of generic claims with a cost-plus price."""
    t = Tables(spark, tables_dir)
    return quality.cost_plus_coverage_by_class(t.rx_claims, t.drug_ref, t.price_list)


COST_PLUS_COVERAGE_BY_CLASS_SQL = f"""
SELECT drug_class, year, month, generic_claims, priced, priced / generic_claims AS share
FROM (SELECT d.gpi_0_category AS drug_class, CAST(year(k.dos) AS INTEGER) AS year,
             CAST(month(k.dos) AS INTEGER) AS month, count(*) AS generic_claims,
             count(*) FILTER (WHERE k.matches > 0) AS priced
      FROM (SELECT c.ndc, c.dos,
                   (SELECT count(*) FROM ({BACKDATED_PRICES_SQL}) p
                     WHERE p.gpi = d2.gpi AND p.size = d2.size AND p.is_brand = d2.is_brand
                       AND c.dos BETWEEN p.effective_date AND p.end_date) AS matches
            FROM rx_claims c JOIN drug_ref d2 ON c.ndc = d2.ndc
            WHERE d2.is_brand = false) k
      JOIN drug_ref d ON k.ndc = d.ndc
      GROUP BY ALL) s"""


def brand_claims_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the unit-price build does not cover: brand claims and their paid amount."""
    t = Tables(spark, tables_dir)
    return quality.brand_claims_excluded(t.rx_claims, t.drug_ref)


BRAND_CLAIMS_EXCLUDED_SQL = """
SELECT c.dataset, CAST(year(c.dos) AS INTEGER) AS year, CAST(month(c.dos) AS INTEGER) AS month,
       count(*) AS claims, coalesce(sum(c.qty * c.icp_unit), 0) AS paid
FROM rx_claims c JOIN drug_ref d ON c.ndc = d.ndc
WHERE d.is_brand IS NULL OR d.is_brand = true
GROUP BY ALL"""


def savings_per_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saving per 30 days of supply for every generic."""
    return analytics.savings_per_30_days(_priced(Tables(spark, tables_dir), "days_supply"))


SAVINGS_PER_30_DAYS_SQL = f"""
SELECT generic_name, rx_ct, days_supply, diff,
       round(diff / days_supply * 30 * 100) / 100 AS diff_per_30_days
FROM (SELECT d.gpi_10_generic_name AS generic_name, count(*) AS rx_ct,
             CAST(sum(c.days_supply) AS BIGINT) AS days_supply,
             sum(c.qty * c.icp_unit - (c.qty * p.unit_price + {FEE})) AS diff
      FROM rx_claims c
      JOIN drug_ref d ON c.ndc = d.ndc
      JOIN ({BACKDATED_PRICES_SQL}) p
        ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand
       AND c.dos BETWEEN p.effective_date AND p.end_date
      WHERE d.is_brand = false AND c.days_supply > 0
        AND c.qty * c.icp_unit - (c.qty * p.unit_price + {FEE}) IS NOT NULL
      GROUP BY d.gpi_10_generic_name) s"""


def pharmacy_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pharmacies paid more than twice a package's median unit price in a payer's month."""
    return analytics.pharmacy_price_outliers(Tables(spark, tables_dir).rx_claims)


def generic_substitution_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand claims a cost-plus generic could have filled, and what that would have saved."""
    t = Tables(spark, tables_dir)
    return pricing.generic_substitution_savings(t.rx_claims, t.drug_ref, t.price_list)


GENERIC_SUBSTITUTION_SAVINGS_SQL = f"""
WITH gp AS (SELECT gpi, size, effective_date, end_date, unit_price, {FEE} AS fee
            FROM ({BACKDATED_PRICES_SQL}) b WHERE is_brand = false),
best AS (SELECT c.ndc, c.dos, min({{'p': gp.unit_price, 'f': gp.fee}}) AS b
         FROM (SELECT DISTINCT ndc, dos FROM rx_claims) c
         JOIN drug_ref d ON c.ndc = d.ndc
         JOIN gp ON d.gpi = gp.gpi AND d.size = gp.size
          AND c.dos BETWEEN gp.effective_date AND gp.end_date
         WHERE d.is_brand = true
         GROUP BY c.ndc, c.dos)
SELECT dataset, year, month, claims, paid, generic_cost, saving
FROM (SELECT c.dataset, CAST(year(c.dos) AS INTEGER) AS year,
             CAST(month(c.dos) AS INTEGER) AS month, count(*) AS claims,
             coalesce(sum(c.qty * c.icp_unit), 0) AS paid,
             coalesce(sum(c.qty * best.b.p + best.b.f), 0) AS generic_cost,
             coalesce(sum(c.qty * c.icp_unit - (c.qty * best.b.p + best.b.f)), 0) AS saving
      FROM rx_claims c JOIN best ON c.ndc = best.ndc AND c.dos = best.dos
      GROUP BY ALL) s"""


def affiliated_pharmacy_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more affiliated pharmacies were paid per unit than the others."""
    return analytics.affiliated_pharmacy_markup(Tables(spark, tables_dir).rx_claims)


AFFILIATED_PHARMACY_MARKUP_SQL = """
SELECT *, affiliated_unit_price / NULLIF(other_unit_price, 0) - 1 AS markup
FROM (SELECT dataset, ndc, CAST(year(dos) AS INTEGER) AS year, CAST(month(dos) AS INTEGER) AS month,
             count(*) FILTER (WHERE is_affiliated) AS affiliated_claims,
             avg(icp_unit) FILTER (WHERE is_affiliated) AS affiliated_unit_price,
             count(*) FILTER (WHERE NOT is_affiliated) AS other_claims,
             avg(icp_unit) FILTER (WHERE NOT is_affiliated) AS other_unit_price
      FROM rx_claims
      WHERE ndc IS NOT NULL AND icp_unit IS NOT NULL AND is_affiliated IS NOT NULL
      GROUP BY ALL) s
WHERE affiliated_claims > 0 AND other_claims > 0"""


def reversal_netting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repriced totals per payer and month with every payment net of its reversals."""
    t = Tables(spark, tables_dir)
    return analytics.savings_after_reversals(t.claim_transactions, t.drug_ref, t.price_list)


REVERSAL_NETTING_SQL = f"""
WITH back AS (SELECT reverses_id, sum(qty) AS qty FROM claim_transactions
              WHERE reverses_id IS NOT NULL GROUP BY reverses_id),
net AS (SELECT t.* EXCLUDE (qty), round(coalesce(t.qty, 0) + coalesce(b.qty, 0), 3) AS qty
        FROM claim_transactions t LEFT JOIN back b ON t.transaction_id = b.reverses_id
        WHERE t.reverses_id IS NULL),
priced AS (SELECT n.dataset, n.dos, n.qty * n.icp_unit AS total, n.qty * p.unit_price + {FEE} AS mc_total
           FROM net n JOIN drug_ref d ON n.ndc = d.ndc
           JOIN ({BACKDATED_PRICES_SQL}) p
             ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand
            AND n.dos BETWEEN p.effective_date AND p.end_date
           WHERE d.is_brand = false AND n.qty > 0)
SELECT dataset, CAST(year(dos) AS INTEGER) AS year, CAST(month(dos) AS INTEGER) AS month,
       coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
       coalesce(sum(total - mc_total), 0) AS diff, count(*) AS rx_ct
FROM priced GROUP BY ALL"""

CURRENT_DAY = dt.date(2025, 1, 1)


def savings_at_current_prices(spark: SparkSession, tables_dir: str, day: dt.date = CURRENT_DAY) -> DataFrame:
    """What each payer's past prescriptions would save at the prices in effect on `day`."""
    t = Tables(spark, tables_dir)
    return analytics.savings_at_current_prices(t.rx_claims, t.drug_ref, t.price_list, day)


SAVINGS_AT_CURRENT_PRICES_SQL = f"""
SELECT *, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT dataset, generic_name, coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
         coalesce(sum(total - mc_total), 0) AS diff, count(*) AS rx_ct
  FROM (SELECT c.dataset, d.gpi_10_generic_name AS generic_name, c.qty * c.icp_unit AS total,
               c.qty * p.unit_price + {FEE} AS mc_total
        FROM rx_claims c JOIN drug_ref d ON c.ndc = d.ndc
        JOIN price_list p ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand
        WHERE d.is_brand = false AND DATE '{CURRENT_DAY}' BETWEEN p.effective_date AND p.end_date) r
  GROUP BY dataset, generic_name) s"""


def benchmark_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark costs as payers report them against the published ones."""
    t = Tables(spark, tables_dir)
    return analytics.benchmark_audit(t.rx_claims, t.nadac_price)


BENCHMARK_AUDIT_SQL = """
WITH days AS (SELECT DISTINCT ndc, dos FROM rx_claims),
best AS (SELECT d.ndc, d.dos, b.unit_price AS price FROM days d JOIN nadac_price b
           ON d.ndc = b.ndc AND d.dos BETWEEN b.effective_date AND b.end_date
         QUALIFY row_number() OVER (PARTITION BY d.ndc, d.dos
                                    ORDER BY b.effective_date DESC, b.unit_price) = 1)
SELECT dataset, CAST(year(c.dos) AS INTEGER) AS year, CAST(month(c.dos) AS INTEGER) AS month,
       count(*) AS claims,
       count(*) FILTER (WHERE price IS NOT NULL AND nadac_unit_reported IS NOT NULL) AS compared,
       coalesce(sum(qty * nadac_unit_reported) FILTER (WHERE price IS NOT NULL), 0) AS reported_cost,
       coalesce(sum(qty * price) FILTER (WHERE nadac_unit_reported IS NOT NULL), 0) AS published_cost,
       count(*) FILTER (WHERE price IS NOT NULL AND nadac_unit_reported IS NULL) AS filled,
       coalesce(sum(qty * price) FILTER (WHERE nadac_unit_reported IS NULL), 0) AS filled_cost
FROM rx_claims c LEFT JOIN best ON c.ndc = best.ndc AND c.dos = best.dos GROUP BY ALL"""


def spend_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices, volumes and the mix of drugs changed monthly spend within a year."""
    return analytics.spend_change_drivers(Tables(spark, tables_dir).rx_claims)


SPEND_CHANGE_DRIVERS_SQL = """
WITH k AS (SELECT dataset, year(dos) AS y, month(dos) AS m, ndc, sum(qty * icp_unit) AS s,
                  round(sum(qty), 3) AS u
           FROM rx_claims WHERE qty IS NOT NULL AND icp_unit IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.dataset, b.dataset) AS dataset, coalesce(a.y, b.y + 1) AS y,
             coalesce(a.m, b.m) AS m, a.s, a.u, b.s AS s0, b.u AS u0,
             coalesce(a.u > 0 AND b.u > 0, false) AS paired
      FROM k a FULL JOIN k b ON a.dataset = b.dataset AND a.y = b.y + 1 AND a.m = b.m
                            AND a.ndc IS NOT DISTINCT FROM b.ndc)
SELECT dataset, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, sum(s) AS spend,
       sum(s0) AS prior_spend,
       coalesce(sum((s / u - s0 / u0) * u) FILTER (WHERE paired), 0) AS price_effect,
       coalesce(sum((u - u0) * s0 / u0) FILTER (WHERE paired), 0) AS volume_effect,
       coalesce(sum(coalesce(s, 0) - coalesce(s0, 0)) FILTER (WHERE NOT paired), 0) AS mix_effect
FROM j GROUP BY dataset, y, m HAVING count(s) > 0 AND count(s0) > 0"""
