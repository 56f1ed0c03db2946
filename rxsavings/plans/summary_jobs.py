"""Report jobs over the saved summaries (`summary_files`) of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.functions.columns import short_drug_class
from rxsavings.operators import quality, reports, summary
from rxsavings.operators.ordering import number_in_order
from rxsavings.operators.view import SummaryFilter, filtered_view, summary_view
from rxsavings.plans.common_sql import (SAVED_ROWS_SQL, SUMMARY_VIEW_SQL,
                                        UNIT_PRICE_BUILD_SQL, money_label, per_rx, recode)
from rxsavings.sources.tables import Tables


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_view(Tables(spark, tables_dir).summary_files)


V = f"({SUMMARY_VIEW_SQL}) v"


def recode_drug_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class name of the drug reference with the short name reports show."""
    classes = Tables(spark, tables_dir).drug_ref.select(
        F.col("gpi_0_category").alias("drug_class")).distinct()
    return classes.withColumn("short_name", short_drug_class("drug_class"))


RECODE_DRUG_CLASS_SQL = f"""
SELECT drug_class, {recode('drug_class')} AS short_name
FROM (SELECT DISTINCT gpi_0_category AS drug_class FROM drug_ref) d"""


def load_datasets(spark: SparkSession, tables_dir: str, datasets=()) -> DataFrame:
    """The report view of the chosen saved datasets (all by default)."""
    return summary_view(Tables(spark, tables_dir).summary_files, datasets)


LOAD_DATASETS_SQL = SUMMARY_VIEW_SQL


def list_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the saved datasets, numbered in byte order."""
    names = Tables(spark, tables_dir).summary_files.select("dataset").distinct()
    return number_in_order(names, F.col("dataset").asc_nulls_first())


LIST_DATASETS_SQL = """
SELECT dataset, CAST(row_number() OVER (ORDER BY dataset NULLS FIRST) AS INTEGER) AS position
FROM (SELECT DISTINCT dataset FROM summary_files) d"""

# The filter the example report applies: Cardiovascular, non-affiliated, cheaper claims.
EXAMPLE_FILTER = SummaryFilter(classes=("Cardiovascular",), affiliated=False, savings_only=True)


def filter_summary(spark: SparkSession, tables_dir: str,
                   f: SummaryFilter = EXAMPLE_FILTER) -> DataFrame:
    """The report view under the report filters."""
    return filtered_view(Tables(spark, tables_dir).summary_files, f)


FILTER_SUMMARY_SQL = f"""
SELECT * FROM {V}
WHERE drug_class IN ('Cardiovascular') AND affiliated = false AND is_less = true"""


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure of the report view summed in one row."""
    return reports.grand_totals(_view(spark, tables_dir))


GRAND_TOTALS_SQL = f"""
SELECT coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
       coalesce(sum(nadac), 0) AS nadac, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct,
       coalesce(sum(diff), 0) AS diff
FROM {V}"""


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's headline totals with labels."""
    return reports.kpi_summary(_view(spark, tables_dir))


KPI_SUMMARY_SQL = f"""
SELECT total, mc_total, diff, rx_ct, per_rx,
       {money_label('total')} AS total_label, {money_label('mc_total')} AS mc_total_label,
       {money_label('diff')} AS diff_label, format('{{:,}}', rx_ct) AS rx_ct_label,
       '$' || format('{{:,}}', per_rx) AS per_rx_label
FROM (SELECT *, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
         coalesce(sum(diff), 0) AS diff, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct
  FROM {V}) s) k"""


def totals_by_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and saving per prescription for every generic."""
    return reports.totals_by_generic(_view(spark, tables_dir))


_BY_GENERIC_SQL = f"""
SELECT generic_name, diff, total, mc_total, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT generic_name, coalesce(sum(diff), 0) AS diff, coalesce(sum(total), 0) AS total,
         coalesce(sum(mc_total), 0) AS mc_total, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct
  FROM {V} GROUP BY generic_name) g"""
TOTALS_BY_GENERIC_SQL = _BY_GENERIC_SQL


def totals_by_class_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saving, spend and prescriptions per drug class and generic."""
    return reports.totals_by_class_generic(_view(spark, tables_dir))


_BY_CLASS_GENERIC_SQL = f"""
SELECT drug_class, generic_name, diff, total, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT drug_class, generic_name, coalesce(sum(diff), 0) AS diff,
         coalesce(sum(total), 0) AS total, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct
  FROM {V} GROUP BY drug_class, generic_name) g"""
TOTALS_BY_CLASS_GENERIC_SQL = _BY_CLASS_GENERIC_SQL


def top_saving_drugs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten generics that would save the most."""
    return reports.top_saving_drugs(_view(spark, tables_dir), n)


def _top_generics_sql(metric: str, n: int) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, generic_name ASC NULLS LAST)
              AS INTEGER) AS rank, generic_name, diff, total, mc_total, rx_ct, per_rx
  FROM ({_BY_GENERIC_SQL}) g) r
WHERE rank <= {n}"""


TOP_SAVING_DRUGS_SQL = _top_generics_sql("diff", 10)


def top_drugs_by_metric(spark: SparkSession, tables_dir: str, metric: str = "per_rx",
                        n: int = 10) -> DataFrame:
    """Top generics by a chosen metric; the example ranks by saving per prescription."""
    return reports.top_drugs_by_metric(_view(spark, tables_dir), metric, n)


TOP_DRUGS_BY_METRIC_SQL = _top_generics_sql("per_rx", 10)


def top_saving_drugs_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten generics saving most within each drug class."""
    return reports.top_saving_drugs_by_class(_view(spark, tables_dir))


TOP_SAVING_DRUGS_BY_CLASS_SQL = f"""
SELECT drug_class, rank, generic_name, diff, total, rx_ct, per_rx FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY drug_class
                 ORDER BY diff DESC NULLS LAST, generic_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({_BY_CLASS_GENERIC_SQL}) g) r
WHERE rank <= 10"""


def class_share(spark: SparkSession, tables_dir: str, metric: str = "diff") -> DataFrame:
    """Each drug class's saving and share, as the class chart shows it."""
    return reports.class_share(_view(spark, tables_dir), metric)


def _class_share_sql(view_sql: str, metric: str = "diff") -> str:
    by_class_generic = f"""
SELECT drug_class, generic_name, diff, total, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT drug_class, generic_name, coalesce(sum(diff), 0) AS diff,
         coalesce(sum(total), 0) AS total, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct
  FROM ({view_sql}) v GROUP BY drug_class, generic_name) g"""
    return f"""
WITH c AS (SELECT drug_class, CAST(sum({metric}) AS DOUBLE) AS value
           FROM ({by_class_generic}) g GROUP BY drug_class)
SELECT drug_class, value,
       CASE WHEN value >= 0 THEN value / NULLIF((SELECT sum(value) FROM c WHERE value >= 0), 0)
       END AS share
FROM c"""


CLASS_SHARE_SQL = _class_share_sql(SUMMARY_VIEW_SQL)


def totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly paid, cost-plus and benchmark totals over every row."""
    return reports.totals_by_month(_view(spark, tables_dir))


TOTALS_BY_MONTH_SQL = f"""
SELECT make_date(year, month, 1) AS dos, coalesce(sum(total), 0) AS total,
       coalesce(sum(mc_total), 0) AS mc_total, coalesce(sum(nadac), 0) AS nadac,
       CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct
FROM {V} GROUP BY make_date(year, month, 1)"""


def monthly_spend(spark: SparkSession, tables_dir: str, fee: int = 10) -> DataFrame:
    """Monthly spend as paid, at cost-plus and at benchmark plus a fee."""
    return reports.monthly_spend(_view(spark, tables_dir), fee)


def _monthly_spend_sql(view_sql: str, fee: int = 10, by_class: bool = False) -> str:
    cls = "drug_class, " if by_class else ""
    return f"""
SELECT {cls}make_date(year, month, 1) AS dos, coalesce(sum(total), 0) AS total,
       coalesce(sum(mc_total), 0) AS mc_total, coalesce(sum(nadac + rx_ct * {fee}), 0) AS nadac
FROM ({view_sql}) v WHERE nadac IS NOT NULL
GROUP BY {cls}make_date(year, month, 1)"""


MONTHLY_SPEND_SQL = _monthly_spend_sql(SUMMARY_VIEW_SQL) + "\nORDER BY dos"


def monthly_spend_by_class(spark: SparkSession, tables_dir: str, fee: int = 10) -> DataFrame:
    """The monthly spend series per drug class."""
    return reports.monthly_spend_by_class(_view(spark, tables_dir), fee)


MONTHLY_SPEND_BY_CLASS_SQL = _monthly_spend_sql(SUMMARY_VIEW_SQL, by_class=True)


def fee_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly spend series for each benchmark fee from 1 to 20 dollars."""
    return reports.fee_sensitivity(_view(spark, tables_dir))


FEE_SENSITIVITY_SQL = f"""
SELECT CAST(f.fee AS INTEGER) AS fee, make_date(year, month, 1) AS dos,
       coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
       coalesce(sum(nadac + rx_ct * f.fee), 0) AS nadac
FROM {V}, (SELECT range AS fee FROM range(1, 21)) f
WHERE nadac IS NOT NULL
GROUP BY f.fee, make_date(year, month, 1)"""


def average_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average charge per prescription, paid and at cost-plus, in long form."""
    return reports.average_charge(_view(spark, tables_dir))


def _average_charge_sql(view_sql: str) -> str:
    return f"""
WITH s AS (SELECT coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
                  coalesce(sum(rx_ct), 0) AS rx_ct FROM ({view_sql}) v)
SELECT 'total' AS variable, total / NULLIF(rx_ct, 0) AS value FROM s
UNION ALL
SELECT 'mc_total', mc_total / NULLIF(rx_ct, 0) FROM s"""


AVERAGE_CHARGE_SQL = _average_charge_sql(SUMMARY_VIEW_SQL)


def savings_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals per saved dataset, with money labels."""
    return reports.savings_by_dataset(_view(spark, tables_dir))


SAVINGS_BY_DATASET_SQL = f"""
SELECT dataset, total, mc_total, diff, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx,
       {money_label('total')} AS total_label, {money_label('diff')} AS diff_label
FROM (SELECT dataset, coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
             coalesce(sum(diff), 0) AS diff, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct
      FROM {V} GROUP BY dataset) s"""


def savings_by_affiliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings at affiliated pharmacies against the others and the unknown."""
    return reports.savings_by_affiliation(_view(spark, tables_dir))


SAVINGS_BY_AFFILIATION_SQL = f"""
SELECT affiliated, total, mc_total, diff, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx, less_rx_ct
FROM (SELECT affiliated, coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
             coalesce(sum(diff), 0) AS diff, CAST(coalesce(sum(rx_ct), 0) AS BIGINT) AS rx_ct,
             CAST(coalesce(sum(CASE WHEN is_less THEN rx_ct ELSE 0 END), 0) AS BIGINT) AS less_rx_ct
      FROM {V} GROUP BY affiliated) s"""


def drug_class_options(spark: SparkSession, tables_dir: str, datasets=(),
                       affiliated: bool | None = None) -> DataFrame:
    """Class choices of the report filter for the chosen datasets and affiliation (all by default)."""
    return reports.drug_class_options(Tables(spark, tables_dir).summary_files, datasets, affiliated)


DRUG_CLASS_OPTIONS_SQL = f"""
SELECT drug_class,
       CAST(row_number() OVER (ORDER BY drug_class ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT DISTINCT drug_class FROM {V}) d"""

EXAMPLE_PRODUCT_CLASSES = ("Cardiovascular", "Stomach/GI")


def product_options(spark: SparkSession, tables_dir: str,
                    classes=EXAMPLE_PRODUCT_CLASSES, datasets=(),
                    affiliated: bool | None = None) -> DataFrame:
    """Product choices of the report filter for the chosen classes, datasets and affiliation."""
    return reports.product_options(Tables(spark, tables_dir).summary_files, datasets, affiliated, classes)


PRODUCT_OPTIONS_SQL = f"""
SELECT product,
       CAST(row_number() OVER (ORDER BY product ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT DISTINCT product FROM {V}
      WHERE drug_class IN ('Cardiovascular', 'Stomach/GI')) d"""


def savings_report(spark: SparkSession, tables_dir: str,
                   f: SummaryFilter = SummaryFilter(), fee: int = 10,
                   metric: str = "diff") -> DataFrame:
    """A whole dashboard refresh, stacked as (report, key, measure, value)."""
    return reports.savings_report(Tables(spark, tables_dir).summary_files, f, fee, metric)


def _savings_report_sql(view_sql: str) -> str:
    kpi = f"""
SELECT total, mc_total, diff, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
         coalesce(sum(diff), 0) AS diff, coalesce(sum(rx_ct), 0) AS rx_ct FROM ({view_sql}) v) s"""
    top = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY diff DESC, generic_name ASC NULLS LAST) AS rank, * FROM (
    SELECT generic_name, diff, total, mc_total, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
      SELECT generic_name, coalesce(sum(diff), 0) AS diff, coalesce(sum(total), 0) AS total,
             coalesce(sum(mc_total), 0) AS mc_total, coalesce(sum(rx_ct), 0) AS rx_ct
      FROM ({view_sql}) v GROUP BY generic_name) g) g2) r WHERE rank <= 10"""
    monthly = _monthly_spend_sql(view_sql)
    shares = _class_share_sql(view_sql)
    average = _average_charge_sql(view_sql)

    def rows(report: str, source: str, key: str, measures: list[str]) -> str:
        return "\nUNION ALL\n".join(
            f"SELECT '{report}' AS report, CAST({key} AS VARCHAR) AS key, '{m}' AS measure, "
            f"CAST({m} AS DOUBLE) AS value FROM ({source}) s_{report}_{m}" for m in measures)

    return "\nUNION ALL\n".join([
        rows("kpi", kpi, "NULL", ["total", "mc_total", "diff", "rx_ct", "per_rx"]),
        rows("class_share", shares, "drug_class", ["value", "share"]),
        rows("top_drugs", top, "generic_name",
             ["rank", "diff", "total", "mc_total", "rx_ct", "per_rx"]),
        rows("monthly", monthly, "strftime(dos, '%Y-%m-%d')", ["total", "mc_total", "nadac"]),
        rows("average", average, "variable", ["value"]),
    ])


SAVINGS_REPORT_SQL = _savings_report_sql(SUMMARY_VIEW_SQL)


def validate_summary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved summary rows that break the summary rules, with the broken rule."""
    return quality.validate_summary_files(Tables(spark, tables_dir).summary_files)


VALIDATE_SUMMARY_FILES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT coalesce(month BETWEEN 1 AND 12, false) THEN 'bad_month'
                 WHEN NOT coalesce(rx_ct >= 1, false) THEN 'rx_ct_not_positive'
                 WHEN total IS NULL OR mc_total IS NULL THEN 'total_missing'
                 WHEN drug_class IS NULL THEN 'class_missing' END AS reason
  FROM ({SAVED_ROWS_SQL}) s) r
WHERE reason IS NOT NULL"""


def top_saving_drugs_rebuilt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten generics that would save the most, from a fresh unit-price build of the claims."""
    t = Tables(spark, tables_dir)
    return reports.top_saving_drugs(summary_view(
        summary.build_from_unit_prices(t.rx_claims, t.drug_ref, t.price_list)))


TOP_SAVING_DRUGS_REBUILT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY diff DESC, generic_name ASC NULLS LAST) AS INTEGER)
           AS rank, generic_name, diff, total, mc_total, rx_ct, per_rx
  FROM (SELECT generic_name, diff, total, mc_total, rx_ct, {per_rx('diff', 'rx_ct')} AS per_rx
        FROM (SELECT generic_name, coalesce(sum(total - mc_total), 0) AS diff,
                     coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
                     CAST(sum(rx_ct) AS BIGINT) AS rx_ct
              FROM ({UNIT_PRICE_BUILD_SQL}) b GROUP BY generic_name) g) g2) r
WHERE rank <= 10"""


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals for every choice of the dashboard's filters, so a new choice needs no scan."""
    return reports.dashboard_cube(_view(spark, tables_dir))


DASHBOARD_CUBE_SQL = f"""
SELECT *, {per_rx('diff', 'rx_ct')} AS per_rx FROM (
  SELECT d.every AS all_datasets, CASE WHEN NOT d.every THEN v.dataset END AS dataset,
         c.every AS all_classes, CASE WHEN NOT c.every THEN v.drug_class END AS drug_class,
         a.affiliation, s.savings_only,
         coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
         coalesce(sum(diff), 0) AS diff, CAST(sum(rx_ct) AS BIGINT) AS rx_ct
  FROM {V}, (VALUES (true), (false)) d(every), (VALUES (true), (false)) c(every),
       (VALUES ('All'), ('Affiliated'), ('Non-Affiliated')) a(affiliation),
       (VALUES (true), (false)) s(savings_only)
  WHERE (a.affiliation = 'All' OR v.affiliated = (a.affiliation = 'Affiliated'))
    AND (NOT s.savings_only OR v.is_less)
  GROUP BY ALL) k"""
