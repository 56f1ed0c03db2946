"""Build jobs: the three summary builds, the feed steps, and summary store updates.

Builds write to a summary store and return the store's rows read back, so what a job
returns is what a report would later read.  `store_path` names the store to keep current;
running a build on it again leaves the same rows.  Without it, each run writes a new store
under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.operators import pricing, summary
from rxsavings.plans.common_sql import (FEED_BUILD_SQL, FEED_WITH_NADAC_SQL,
                                        PREPRICED_BUILD_SQL, SAVED_ROWS_SQL, TYPED_FEED_SQL,
                                        UNIT_PRICE_BUILD_SQL)
from rxsavings.session import work_dir
from rxsavings.sources import feed
from rxsavings.sources.store import SummaryStore, saved_summary_rows
from rxsavings.sources.tables import Tables

REPLACED_DATASET = "state_plan_east"


def _store(spark: SparkSession, purpose: str, path: str | None = None) -> SummaryStore:
    return SummaryStore(spark, path or work_dir(spark, purpose))


def _saved_store(spark: SparkSession, t: Tables, path: str | None) -> SummaryStore:
    """The store at `path`, or else a new one that starts as the saved summaries."""
    store = _store(spark, "summary-store", path)
    if path is None:
        store.replace_datasets(saved_summary_rows(t.summary_files))
    return store


def unit_price_rows(t: Tables) -> DataFrame:
    return summary.build_from_unit_prices(t.rx_claims, t.drug_ref, t.price_list)


def prepriced_rows(t: Tables) -> DataFrame:
    return summary.build_from_prepriced(t.prepriced_claims, t.drug_ref)


def feed_rows(t: Tables, text: DataFrame | None = None) -> DataFrame:
    return summary.build_from_feed(feed.type_feed(t.reprice_feed if text is None else text),
                                   t.nadac_price, t.drug_ref, t.price_list)


def build_from_unit_prices(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                           claim_files: str | None = None) -> DataFrame:
    """Reprice claims at cost-plus unit prices into a store; return the stored summary.

    `claim_files` names the claims' files in the folder, such as `carrier*.parquet`.
    """
    store = _store(spark, "unit-price-build", store_path)
    store.replace_datasets(unit_price_rows(Tables(spark, tables_dir, rx_claims=claim_files)))
    return store.read()


BUILD_FROM_UNIT_PRICES_SQL = UNIT_PRICE_BUILD_SQL


def build_from_prepriced(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Summarise prepriced claims into a store; return the stored summary."""
    store = _store(spark, "prepriced-build", store_path)
    store.replace_datasets(prepriced_rows(Tables(spark, tables_dir)))
    return store.read()


BUILD_FROM_PREPRICED_SQL = PREPRICED_BUILD_SQL


def build_from_feed(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                    feed_csv: str | None = None) -> DataFrame:
    """Turn the reprice feed into summary rows in a store; return the stored summary.

    The feed is the folder's `reprice_feed` table, or the CSV files at `feed_csv`.
    """
    store = _store(spark, "feed-build", store_path)
    text = feed.read_feed_csv(spark, feed_csv) if feed_csv else None
    store.replace_dataset(feed_rows(Tables(spark, tables_dir), text), summary.FEED_DATASET)
    return store.read()


BUILD_FROM_FEED_SQL = FEED_BUILD_SQL


def import_feed_csv(spark: SparkSession, tables_dir: str, feed_csv: str, store_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Load the reprice feed from the CSV files at `feed_csv`; return the stored summary.

    Rows that `validate_reprice_feed` would report are set aside with their reason, in a table at
    `quarantine_path` that each import replaces, and never fail the job.  The others replace the
    store's dataset `feed`.  All files' headers are checked before anything is written.
    """
    text = feed.read_feed_csv(spark, feed_csv)
    feed.feed_problems(text).write.mode("overwrite").parquet(quarantine_path or work_dir(spark, "feed-quarantine"))
    store = _store(spark, "feed-import", store_path)
    store.replace_dataset(feed_rows(Tables(spark, tables_dir), text.where(feed.feed_problem().isNull())),
                          summary.FEED_DATASET)
    return store.read()


def read_reprice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reprice feed with typed columns; a bad value fails the job."""
    return feed.type_feed(Tables(spark, tables_dir).reprice_feed)


READ_REPRICE_FEED_SQL = TYPED_FEED_SQL


def join_nadac_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with the benchmark cost valid on the first of their month."""
    t = Tables(spark, tables_dir)
    return pricing.join_nadac_interval(feed.type_feed(t.reprice_feed), t.nadac_price).select(
        "ndc", "year", "month", "qty", "total", "mc_ic", "rx_ct", "unit_price", "nadac")


JOIN_NADAC_INTERVAL_SQL = FEED_WITH_NADAC_SQL


def validate_reprice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the feed build cannot use, written to a quarantine table with the reason."""
    path = work_dir(spark, "feed-quarantine")
    feed.feed_problems(Tables(spark, tables_dir).reprice_feed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_REPRICE_FEED_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN NOT (coalesce(regexp_full_match(year, '-?[0-9]+'), true)
                AND coalesce(regexp_full_match(month, '-?[0-9]+'), true)
                AND coalesce(regexp_full_match(rx_ct, '-?[0-9]+'), true)
                AND coalesce(regexp_full_match(qty, '-?[0-9]+([.][0-9]+)?'), true)
                AND coalesce(regexp_full_match(current_total, '-?[0-9]+([.][0-9]+)?'), true)
                AND coalesce(regexp_full_match(mc_ic, '-?[0-9]+([.][0-9]+)?'), true))
        THEN 'bad_number'
      WHEN coalesce(NOT (CAST(month AS INTEGER) BETWEEN 1 AND 12), true) THEN 'bad_month'
      WHEN ndc IS NULL OR length(ndc) <> 11 OR regexp_matches(ndc, '[^0-9]') THEN 'ndc_malformed'
      WHEN current_total IS NULL THEN 'total_missing' END AS reason
  FROM reprice_feed) f
WHERE reason IS NOT NULL"""


def write_summary(spark: SparkSession, tables_dir: str,
                  dataset: str = REPLACED_DATASET, store_path: str | None = None) -> DataFrame:
    """Replace one payer's rows of a store with a fresh build.

    Only `dataset` is rewritten, and an empty build removes it.  Writing twice leaves the
    same store.  Without `store_path` a new store starts as the saved summaries.
    """
    t = Tables(spark, tables_dir)
    store = _saved_store(spark, t, store_path)
    claims = t.rx_claims.where(F.col("dataset") == F.lit(dataset))
    store.replace_dataset(summary.build_from_unit_prices(claims, t.drug_ref, t.price_list),
                          dataset)
    return store.read()


WRITE_SUMMARY_SQL = f"""
SELECT * FROM ({SAVED_ROWS_SQL}) s WHERE dataset <> '{REPLACED_DATASET}'
UNION ALL
SELECT * FROM ({UNIT_PRICE_BUILD_SQL}) b WHERE dataset = '{REPLACED_DATASET}'"""


def refresh_summary_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Run the three builds and merge them into a store.

    Without `store_path` a new store starts as the saved summaries.

    The builds are unioned and written in one dynamic overwrite, so each built dataset
    is replaced as a whole, the others are kept, and the order of builds cannot matter.
    """
    t = Tables(spark, tables_dir)
    store = _saved_store(spark, t, store_path)
    built = unit_price_rows(t).unionByName(prepriced_rows(t)).unionByName(feed_rows(t))
    store.replace_datasets(built)
    return store.read()


_ALL_BUILDS_SQL = f"""
SELECT * FROM ({UNIT_PRICE_BUILD_SQL}) u
UNION ALL SELECT * FROM ({PREPRICED_BUILD_SQL}) p
UNION ALL SELECT * FROM ({FEED_BUILD_SQL}) f"""

REFRESH_SUMMARY_STORE_SQL = f"""
WITH built AS ({_ALL_BUILDS_SQL})
SELECT * FROM built
UNION ALL
SELECT * FROM ({SAVED_ROWS_SQL}) s WHERE dataset NOT IN (SELECT DISTINCT dataset FROM built)"""


def summary_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved summaries collapsed to one row per key, written to a new store."""
    store = _store(spark, "compacted-store")
    store.replace_datasets(summary.compact_summary(Tables(spark, tables_dir).summary_files))
    return store.read()


SUMMARY_COMPACTION_SQL = f"""
SELECT dataset, product, generic_name, drug_class, year, month, is_less, affiliated,
       coalesce(sum(total), 0) AS total, coalesce(sum(mc_total), 0) AS mc_total,
       coalesce(sum(nadac), 0) AS nadac, CAST(sum(rx_ct) AS BIGINT) AS rx_ct
FROM ({SAVED_ROWS_SQL}) s
GROUP BY dataset, product, generic_name, drug_class, year, month, is_less, affiliated"""


def downcast_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unit-price build with its amounts narrowed to single precision, the way older
    summaries were stored (money keeps double precision everywhere else)."""
    return schemas.downcast_floats(unit_price_rows(Tables(spark, tables_dir)))


DOWNCAST_FLOATS_SQL = f"""
SELECT dataset, product, generic_name, drug_class, year, month, is_less, affiliated,
       CAST(total AS FLOAT) AS total, CAST(mc_total AS FLOAT) AS mc_total,
       CAST(nadac AS FLOAT) AS nadac, rx_ct
FROM ({UNIT_PRICE_BUILD_SQL}) b"""
