"""DuckDB SQL fragments shared by the reference statements of the jobs.

They state the same rules as the Spark code in plain SQL over views named after the
input tables (rx_claims, drug_ref, price_list, nadac_price, prepriced_claims,
reprice_feed, summary_files).
"""

from __future__ import annotations

from rxsavings.functions.columns import (DRUG_CLASS_SHORT_NAMES, PRICE_CUTOFF, PRICE_FLOOR,
                                         SPECIALTY_FEE, STANDARD_FEE)


def text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def recode(column: str) -> str:
    """CASE expression giving the short class name of `column`."""
    whens = " ".join(f"WHEN {text(k)} THEN {text(v)}" for k, v in DRUG_CLASS_SHORT_NAMES.items())
    return f"CASE {column} {whens} ELSE {column} END"


def cents(x: str) -> str:
    """Round a double to cents, halves away from zero."""
    return f"(round(({x}) * 100) / 100)"


def per_rx(diff: str, rx_ct: str) -> str:
    return cents(f"CAST({diff} AS DOUBLE) / NULLIF({rx_ct}, 0)")


def money_label(v: str) -> str:
    return (f"CASE WHEN {v} >= 1000000 THEN '$' || CAST({cents(f'{v} / 1000000')} AS VARCHAR) || 'M' "
            f"WHEN {v} >= 1000 THEN '$' || CAST({cents(f'{v} / 1000')} AS VARCHAR) || 'K' "
            f"ELSE '$' || CAST({cents(v)} AS VARCHAR) END")


FEE = f"(CASE WHEN is_special THEN {SPECIALTY_FEE} ELSE {STANDARD_FEE} END)"

# The report view of the saved summaries: widened amounts, saving and short class names.
SUMMARY_VIEW_SQL = f"""
SELECT dataset, product, generic_name, {recode('drug_class')} AS drug_class,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, is_less, affiliated,
       CAST(total AS DOUBLE) AS total, CAST(mc_total AS DOUBLE) AS mc_total,
       CAST(nadac AS DOUBLE) AS nadac, CAST(rx_ct AS BIGINT) AS rx_ct,
       CAST(total AS DOUBLE) - CAST(mc_total AS DOUBLE) AS diff
FROM summary_files"""

SAVED_ROWS_SQL = """
SELECT dataset, product, generic_name, drug_class, CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month, is_less, affiliated, CAST(total AS DOUBLE) AS total,
       CAST(mc_total AS DOUBLE) AS mc_total, CAST(nadac AS DOUBLE) AS nadac,
       CAST(rx_ct AS BIGINT) AS rx_ct
FROM summary_files"""

BACKDATED_PRICES_SQL = f"""
SELECT gpi, size, is_brand,
       CASE WHEN effective_date < DATE '{PRICE_CUTOFF}' THEN DATE '{PRICE_FLOOR}'
            ELSE effective_date END AS effective_date,
       end_date, unit_price, is_special
FROM price_list"""

JOIN_DRUG_REF_SQL = """
SELECT c.claim_id, c.dataset, c.ndc, c.dos, c.qty, c.icp_unit, c.nadac_unit_reported,
       c.is_affiliated, d.gpi, d.size, d.is_brand, d.product,
       d.gpi_10_generic_name AS generic_name, d.gpi_0_category AS drug_class
FROM rx_claims c JOIN drug_ref d ON c.ndc = d.ndc"""

# Every generic claim paired with each backdated price version valid on its day.
MATCHED_CLAIMS_SQL = f"""
SELECT c.claim_id, c.dataset, c.pharmacy_id, c.ndc, c.dos, c.qty, c.icp_unit,
       c.nadac_unit_reported, c.is_affiliated, d.gpi, d.size, d.is_brand, d.product,
       d.gpi_10_generic_name AS generic_name, d.gpi_0_category AS drug_class,
       p.effective_date, p.end_date, p.unit_price, p.is_special
FROM rx_claims c
JOIN drug_ref d ON c.ndc = d.ndc
JOIN ({BACKDATED_PRICES_SQL}) p
  ON d.gpi = p.gpi AND d.size = p.size AND d.is_brand = p.is_brand
 AND c.dos BETWEEN p.effective_date AND p.end_date
WHERE d.is_brand = false"""

PRICED_CLAIMS_ALL_SQL = f"""
SELECT *, total - mc_total AS diff, mc_total < total AS is_less FROM (
  SELECT claim_id, dataset, pharmacy_id, dos, product, generic_name, drug_class,
         is_affiliated AS affiliated, {FEE} AS fee, qty * icp_unit AS total,
         qty * unit_price + {FEE} AS mc_total, qty * nadac_unit_reported AS nadac
  FROM ({MATCHED_CLAIMS_SQL}) m)"""


def summarize(rows_sql: str, count: str = "count(*)") -> str:
    return f"""
SELECT dataset, product, generic_name, drug_class, year, month, is_less, affiliated,
       coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
       coalesce(sum(nadac), 0) AS nadac, CAST(coalesce({count}, 0) AS BIGINT) AS rx_ct
FROM ({rows_sql}) r
GROUP BY dataset, product, generic_name, drug_class, year, month, is_less, affiliated"""


UNIT_PRICE_BUILD_SQL = summarize(f"""
SELECT dataset, product, generic_name, drug_class, CAST(year(dos) AS INTEGER) AS year,
       CAST(month(dos) AS INTEGER) AS month, is_less, affiliated, total, mc_total, nadac
FROM ({PRICED_CLAIMS_ALL_SQL}) p""")

PREPRICED_BUILD_SQL = summarize("""
SELECT c.dataset, c.product, d.gpi_10_generic_name AS generic_name,
       d.gpi_0_category AS drug_class, CAST(year(c.dos) AS INTEGER) AS year,
       CAST(month(c.dos) AS INTEGER) AS month, c.mc_total < c.total AS is_less,
       c.affiliated, c.total, c.mc_total, c.nadac
FROM prepriced_claims c JOIN drug_ref d ON c.ndc = d.ndc
WHERE c.is_cp_listed = true AND c.is_brand = false""")

TYPED_FEED_SQL = """
SELECT ndc, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(qty AS DOUBLE) AS qty, CAST(current_total AS DOUBLE) AS total,
       CAST(mc_ic AS DOUBLE) AS mc_ic, CAST(rx_ct AS BIGINT) AS rx_ct
FROM reprice_feed"""

FEED_WITH_NADAC_SQL = f"""
SELECT f.ndc, f.year, f.month, f.qty, f.total, f.mc_ic, f.rx_ct, b.unit_price,
       b.unit_price * f.qty AS nadac
FROM ({TYPED_FEED_SQL}) f
LEFT JOIN nadac_price b
  ON f.ndc = b.ndc AND make_date(f.year, f.month, 1) BETWEEN b.effective_date AND b.end_date"""

FEED_BUILD_SQL = f"""
SELECT 'feed' AS dataset, product, generic_name, drug_class, year, month,
       mc_total < total AS is_less, false AS affiliated, total, mc_total, nadac, rx_ct
FROM (
  SELECT f.*, d.product, d.gpi_10_generic_name AS generic_name,
         d.gpi_0_category AS drug_class,
         f.mc_ic + CASE WHEN d.gpi IN (SELECT gpi FROM price_list WHERE is_special)
                        THEN {SPECIALTY_FEE} ELSE {STANDARD_FEE} END AS mc_total
  FROM ({FEED_WITH_NADAC_SQL}) f JOIN drug_ref d ON f.ndc = d.ndc) j"""
