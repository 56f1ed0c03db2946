"""Jobs that review claims after the fact: corrections, repairs, estimates and publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rxsavings.operators import corrections, estimates, paper, payer_terms, repairs, reports
from rxsavings.operators.deliveries import DeliveredStore
from rxsavings.operators.view import summary_view
from rxsavings.plans.common_sql import BACKDATED_PRICES_SQL, FEE, SUMMARY_VIEW_SQL
from rxsavings.sources.tables import Tables


def refresh_from_delivery(spark: SparkSession, tables_dir: str, store_path: str, claim_files: str,
                          delivery: str | dt.date) -> DataFrame:
    """Add one delivery of claim files to the store at `store_path`; return the log of deliveries.

    `claim_files` names the files in the folder, such as `2025-q1/*.parquet`, and `delivery` the
    day that stands for them.  Deliveries are taken in order; taking one again changes nothing.
    """
    t = Tables(spark, tables_dir, rx_claims=claim_files)
    store = DeliveredStore(spark, store_path)
    day = dt.date.fromisoformat(delivery) if isinstance(delivery, str) else delivery
    store.take(day, t.rx_claims, t.drug_ref, t.price_list)
    return store.log()


def repair_package_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package codes the drug reference doesn't know, what they mean, and the saving missed by them."""
    t = Tables(spark, tables_dir)
    return repairs.repair_package_codes(t.rx_claims, t.drug_ref, t.price_list)


REPAIR_PACKAGE_CODES_SQL = f"""
WITH codes AS (
  SELECT ndc, regexp_replace(ndc, '[-\\s]', '', 'g') AS plain, count(*) AS claims FROM rx_claims
  WHERE ndc IS NOT NULL AND ndc NOT IN (SELECT ndc FROM drug_ref) GROUP BY ndc),
repaired AS (
  SELECT c.ndc, c.claims, coalesce(
      (SELECT max(ndc) FROM drug_ref d WHERE d.ndc = c.plain),
      CASE WHEN regexp_full_match(c.plain, '[0-9]{{10}}') THEN
        (SELECT max(ndc) FROM drug_ref d WHERE regexp_full_match(d.ndc, '[0-9]{{11}}') AND d.ndc[2:] = c.plain
         HAVING count(*) = 1) END) AS repaired_ndc
  FROM codes c),
priced AS (
  SELECT c.ndc, c.qty * c.icp_unit AS total, c.qty * p.unit_price + {FEE} AS mc_total
  FROM rx_claims c JOIN repaired r ON c.ndc = r.ndc JOIN drug_ref d ON r.repaired_ndc = d.ndc
  JOIN ({BACKDATED_PRICES_SQL}) p ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand
   AND c.dos BETWEEN p.effective_date AND p.end_date
  WHERE d.is_brand = false)
SELECT r.ndc, any_value(repaired_ndc) AS repaired_ndc, any_value(claims) AS claims, count(p.ndc) AS rx_ct,
       coalesce(sum(total), 0) AS total, coalesce(sum(total - mc_total), 0) AS diff
FROM repaired r LEFT JOIN priced p ON r.ndc = p.ndc GROUP BY r.ndc"""


def complete_recent_months(spark: SparkSession, tables_dir: str, known_at: str = "2025-06") -> DataFrame:
    """What recent service months will have cost once their late claims are in, beside what did arrive."""
    return estimates.complete_recent_months(Tables(spark, tables_dir).rx_claims, known_at)


COMPLETE_RECENT_MONTHS_SQL = """
WITH c AS (
  SELECT dataset, year(dos) * 12 + month(dos) - 1 AS m, 2025 * 12 + 5 AS v, coalesce(qty * icp_unit, 0) AS paid,
         greatest(year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC')
                  - year(dos) * 12 - month(dos), 0) AS lag FROM rx_claims),
months AS (SELECT dataset, m, v, sum(paid) AS actual, sum(paid) FILTER (WHERE lag <= v - m) AS paid,
                  min(m) OVER (PARTITION BY dataset) AS f FROM c GROUP BY dataset, m, v),
arrived AS (SELECT o.dataset, o.m, o.v, k, coalesce(sum(c.paid) FILTER (WHERE lag <= k), 0) AS paid
            FROM months o, range(0, 2000) r(k), c
            WHERE o.m + k <= o.v AND c.dataset = o.dataset AND c.m = o.m GROUP BY ALL),
growth AS (SELECT a.dataset, a.k, CASE WHEN sum(a.paid) > 0 THEN sum(b.paid) / sum(a.paid) ELSE 1 END AS g
           FROM arrived a JOIN arrived b ON a.dataset = b.dataset AND a.m = b.m AND b.k = a.k + 1 GROUP BY ALL)
SELECT dataset, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, paid,
       paid * coalesce((SELECT product(g) FROM growth g WHERE g.dataset = o.dataset AND k >= v - m AND k < v - f), 1) AS expected,
       actual
FROM months o WHERE paid IS NOT NULL"""

# The current row of every claim that stands.
STANDING_CLAIMS_SQL = """
SELECT * FROM (SELECT * FROM claim_changes
               QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY revision DESC, change_id DESC) = 1) s
WHERE NOT is_withdrawn"""


def suspected_double_billing(spark: SparkSession, tables_dir: str, days: int = 5) -> DataFrame:
    """Prescriptions that seem to have been billed more than once under different claim numbers."""
    return corrections.suspected_double_billing(Tables(spark, tables_dir).claim_changes, days)


SUSPECTED_DOUBLE_BILLING_SQL = f"""
WITH c AS (SELECT *, qty * coalesce(icp_unit, 0) AS amount,
                  coalesce(dos - lag(dos) OVER w > 5, true) AS starts
           FROM ({STANDING_CLAIMS_SQL}) s WHERE ndc IS NOT NULL AND qty > 0
           WINDOW w AS (PARTITION BY patient_id, ndc ORDER BY dos, claim_id)),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY patient_id, ndc ORDER BY dos, claim_id) AS run FROM c)
SELECT patient_id, ndc, min(dos) AS first_dos, max(dos) AS last_dos, count(*) AS claims,
       count(DISTINCT pharmacy_id) AS pharmacies, count(DISTINCT dataset) AS payers, sum(amount) AS paid,
       sum(amount) - first(amount ORDER BY dos, claim_id) AS at_stake
FROM runs GROUP BY patient_id, ndc, run HAVING count(*) > 1"""


def combined_refill_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispensing fees that payers would avoid if patients' refills were sent together."""
    t = Tables(spark, tables_dir)
    return corrections.combined_refill_fees(t.claim_changes, t.drug_ref, t.price_list)


COMBINED_REFILL_FEES_SQL = f"""
WITH RECURSIVE charged AS (
  SELECT c.claim_id, c.dataset, c.patient_id, c.ndc, c.dos, c.days_supply, max({FEE}) AS fee
  FROM ({STANDING_CLAIMS_SQL}) c JOIN drug_ref d ON c.ndc = d.ndc
  JOIN ({BACKDATED_PRICES_SQL}) p ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand
   AND c.dos BETWEEN p.effective_date AND p.end_date
  WHERE d.is_brand = false AND c.qty > 0 AND c.days_supply > 0 GROUP BY ALL),
priced AS (SELECT *, row_number() OVER (PARTITION BY dataset, patient_id, ndc ORDER BY dos, claim_id) AS n FROM charged),
walk AS (
  SELECT dataset, patient_id, ndc, n, fee, fee AS order_fee, dos AS start, days_supply AS supply FROM priced WHERE n = 1
  UNION ALL
  SELECT p.dataset, p.patient_id, p.ndc, p.n, p.fee, CASE WHEN joins THEN NULL ELSE p.fee END,
         CASE WHEN joins THEN w.start ELSE p.dos END, CASE WHEN joins THEN w.supply ELSE 0 END + p.days_supply
  FROM walk w JOIN priced p ON w.dataset = p.dataset AND w.patient_id = p.patient_id AND w.ndc = p.ndc AND p.n = w.n + 1,
       LATERAL (SELECT p.dos - w.start < 90 AND w.supply + p.days_supply <= 90 AS joins) j)
SELECT dataset, count(*) AS claims, count(order_fee) AS orders, CAST(sum(fee) AS BIGINT) AS claim_fees,
       CAST(sum(order_fee) AS BIGINT) AS order_fees
FROM walk GROUP BY dataset"""


def publishable_summary(spark: SparkSession, tables_dir: str, least: int = 11) -> DataFrame:
    """Monthly class totals with small groups withheld, and enough others to hide them."""
    return reports.publishable_summary(summary_view(Tables(spark, tables_dir).summary_files), least)


PUBLISHABLE_SUMMARY_SQL = f"""
WITH c AS (SELECT dataset, year, month, drug_class, coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
                  coalesce(sum(diff), 0) AS diff, CAST(sum(rx_ct) AS BIGINT) AS rx_ct
           FROM ({SUMMARY_VIEW_SQL}) v GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, year, month ORDER BY rx_ct, drug_class NULLS LAST) AS n,
                  sum(rx_ct) OVER (PARTITION BY dataset, year, month ORDER BY rx_ct, drug_class NULLS LAST) AS running FROM c),
-- The first place at which the classes up to there hide each other.
enough AS (SELECT dataset, year, month, min(rx_ct) < 11 AS needed,
                  coalesce(min(n) FILTER (WHERE n >= 2 AND running >= 11), 1000000) AS upto,
                  sum(total) AS total, sum(mc_total) AS mc_total, sum(diff) AS diff, CAST(sum(rx_ct) AS BIGINT) AS rx_ct
           FROM ranked GROUP BY ALL),
marked AS (SELECT r.dataset, r.year, r.month, false AS all_classes, drug_class, r.rx_ct < 11 OR needed AND n <= upto AS withheld,
                  r.total, r.mc_total, r.diff, r.rx_ct FROM ranked r JOIN enough e USING (dataset, year, month)
           UNION ALL SELECT dataset, year, month, true, NULL, rx_ct < 11, total, mc_total, diff, rx_ct FROM enough)
SELECT dataset, year, month, all_classes, drug_class, withheld, CASE WHEN NOT withheld THEN total END AS total,
       CASE WHEN NOT withheld THEN mc_total END AS mc_total, CASE WHEN NOT withheld THEN diff END AS diff,
       CASE WHEN NOT withheld THEN rx_ct END AS rx_ct
FROM marked"""


def paid_price_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which the unit price that a payer pays for a package moved to a new level."""
    return payer_terms.paid_price_shifts(Tables(spark, tables_dir).rx_claims)


def payer_pricing_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payer's generic prices as a multiple of the benchmark cost plus a fee per prescription."""
    t = Tables(spark, tables_dir)
    return payer_terms.payer_pricing_formula(t.rx_claims, t.drug_ref)


def savings_error_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far chance alone could move each payer's savings per drug class."""
    t = Tables(spark, tables_dir)
    return estimates.savings_error_ranges(t.rx_claims, t.drug_ref, t.price_list)


def price_paper_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims typed from paper receipts, repriced by the drug that each misspelt name means."""
    t = Tables(spark, tables_dir)
    return paper.price_paper_claims(t.paper_claims, t.drug_ref, t.price_list)


PRICE_PAPER_CLAIMS_SQL = f"""
WITH typed AS (SELECT *, trim(regexp_replace(lower(drug_name), '\\s+', ' ', 'g')) AS name FROM paper_claims),
packages AS (SELECT *, trim(regexp_replace(lower(product), '\\s+', ' ', 'g')) AS name FROM drug_ref),
near AS (SELECT t.name, p.name AS product, levenshtein(t.name, p.name) AS distance
         FROM (SELECT DISTINCT name FROM typed) t JOIN (SELECT DISTINCT name FROM packages) p
           ON regexp_replace(t.name, '[^0-9.]', '', 'g') = regexp_replace(p.name, '[^0-9.]', '', 'g')
         WHERE levenshtein(t.name, p.name) <= 2),
meant AS (SELECT name, min(product) AS product, min(distance) AS distance
          FROM (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY name)) n
          GROUP BY name HAVING count(*) = 1),
prices AS (SELECT d.name, p.* FROM packages d JOIN ({BACKDATED_PRICES_SQL}) p
             ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand WHERE d.is_brand = false),
charges AS (SELECT t.paper_id, min(t.qty * p.unit_price + {FEE}) AS mc_total
            FROM typed t JOIN meant m ON t.name = m.name JOIN prices p
              ON m.product = p.name AND t.dos BETWEEN p.effective_date AND p.end_date GROUP BY t.paper_id)
SELECT t.paper_id, m.product, CAST(m.distance AS INTEGER) AS distance, t.paid AS total, c.mc_total, t.paid - c.mc_total AS diff
FROM typed t LEFT JOIN meant m ON t.name = m.name LEFT JOIN charges c ON t.paper_id = c.paper_id"""
