"""The three builds of the monthly savings summary, and summary compaction.

Each build ends in the same schema (`schemas.SUMMARY`).  The unit-price and prepriced
builds group by the summary keys; the aggregation is computed partially before the
shuffle, so a hot package or payer contributes one partial row per task, not its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.functions.columns import (PRICE_CUTOFF, PRICE_FLOOR, SPECIALTY_FEE,
                                         STANDARD_FEE, count_sum, dispensing_fee,
                                         is_cheaper, sum0)
from rxsavings.operators.pricing import (drug_attributes,
                                         flag_specialty, join_nadac_interval, priced_claims)

FEED_DATASET = "feed"


def summarize(rows: DataFrame, count_rows: bool = True) -> DataFrame:
    """Group rows by the summary keys (NULL keys group together) and total the measures.

    Amounts are sums ignoring NULL, 0 when a group has none.  With `count_rows` each row
    is one prescription; otherwise an `rx_ct` column is summed.
    """
    rx = F.count(F.lit(1)).cast("bigint") if count_rows else count_sum("rx_ct")
    keyed = rows
    if "dos" in rows.columns:
        keyed = rows.withColumns({"year": F.year("dos"), "month": F.month("dos")})
    out = keyed.groupBy(*schemas.SUMMARY_KEYS).agg(
        sum0("total").alias("total"), sum0("mc_total").alias("mc_total"),
        sum0("nadac").alias("nadac"), rx.alias("rx_ct"))
    return schemas.conform(out)


def build_from_unit_prices(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame,
                           cutoff: dt.date = PRICE_CUTOFF, floor: dt.date = PRICE_FLOOR,
                           standard_fee: int = STANDARD_FEE,
                           specialty_fee: int = SPECIALTY_FEE) -> DataFrame:
    """Reprice generic claims at cost-plus unit prices and summarise them by month.

    A claim matching two backdated price versions counts twice, in every measure.
    """
    priced = priced_claims(claims, drug_ref, price_list, cutoff=cutoff, floor=floor,
                           standard_fee=standard_fee, specialty_fee=specialty_fee)
    return summarize(priced)


def build_from_prepriced(prepriced: DataFrame, drug_ref: DataFrame) -> DataFrame:
    """Summarise claims that arrive priced, keeping generics on the cost-plus list.

    The product name is the claim's own; only the generic name and class come from the
    drug reference.  No de-duplication: every row counts.
    """
    names = drug_attributes(drug_ref).select("ndc", "generic_name", "drug_class")
    kept = prepriced.where((F.col("is_cp_listed") == F.lit(True))
                           & (F.col("is_brand") == F.lit(False)))
    rows = (kept.select("dataset", "ndc", "product", "dos", "affiliated", "total",
                        "mc_total", "nadac")
            .join(names, "ndc", "inner")
            .withColumn("is_less", is_cheaper()))
    return summarize(rows)


def build_from_feed(typed_feed: DataFrame, nadac_price: DataFrame, drug_ref: DataFrame,
                    price_list: DataFrame, standard_fee: int = STANDARD_FEE,
                    specialty_fee: int = SPECIALTY_FEE,
                    dataset: str = FEED_DATASET) -> DataFrame:
    """Summary rows from the typed reprice feed, one per feed row and benchmark match.

    Not grouped: each feed row already holds a month's totals for a package.  One
    dispensing fee is added per row, whatever its prescription count.
    """
    with_cost = join_nadac_interval(typed_feed, nadac_price)
    attrs = drug_attributes(drug_ref).select("ndc", "gpi", "product", "generic_name",
                                             "drug_class")
    joined = flag_specialty(with_cost.join(attrs, "ndc", "inner"), price_list)
    rows = (joined
            .withColumn("mc_total", F.col("mc_ic") + dispensing_fee("is_special", standard_fee,
                                                                   specialty_fee))
            .withColumn("is_less", is_cheaper())
            .withColumn("affiliated", F.lit(False))
            .withColumn("dataset", F.lit(dataset)))
    return schemas.conform(rows)


def compact_summary(summary: DataFrame) -> DataFrame:
    """One row per distinct summary key; every measure's grand total is unchanged."""
    return summarize(schemas.conform(summary), count_rows=False)
