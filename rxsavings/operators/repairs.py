"""Finding the packages that claims mean but do not name exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsavings.functions.columns import sum0
from rxsavings.operators.pricing import (backdate_prices, match_price_versions, package_totals,
                                         price_totals)
from rxsavings.operators.sizing import with_known_size


def repaired_codes(codes: DataFrame, drug_ref: DataFrame) -> DataFrame:
    """Each distinct package code of `codes` (ndc) with the known package it means, or NULL.

    Hyphens and white space are left out.  A ten-digit code lost its first digit: it means the
    eleven-digit code that ends with it, provided only one does.
    """
    known = drug_ref.select("ndc").distinct()
    endings = (known.where(F.col("ndc").rlike(r"^[0-9]{11}\z")).groupBy(F.substring("ndc", 2, 10).alias("_ending"))
               .agg(F.min("ndc").alias("_completed"), F.count("*").alias("_n")).where("_n = 1"))
    plain = codes.select("ndc").distinct().withColumn("_plain", F.regexp_replace("ndc", r"[-\s]", ""))
    return (plain.join(known.withColumnRenamed("ndc", "_same"), F.col("_plain") == F.col("_same"), "left")
            .join(endings, F.col("_plain") == F.col("_ending"), "left")
            .select("ndc", F.coalesce("_same", "_completed").alias("repaired_ndc")))


def repair_package_codes(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame) -> DataFrame:
    """Package codes unknown to the drug reference, what they mean, and the saving missed by them.

    `claims` counts the claims with the code as submitted; rx_ct, total and diff cover those that
    can be repriced under the repaired code, and are 0 when none can.
    """
    # One row per code and day, of which only the unknown codes go on.
    unknown = with_known_size(
        package_totals(claims.where(F.col("ndc").isNotNull()), "dos")
        .join(drug_ref.select("ndc"), "ndc", "left_anti"), "unknown-codes")
    codes = with_known_size(repaired_codes(unknown, drug_ref), "repaired-codes")
    totals = (unknown.withColumnRenamed("ndc", "submitted")
              .join(codes.where(F.col("repaired_ndc").isNotNull())
                    .select(F.col("ndc").alias("submitted"), F.col("repaired_ndc").alias("ndc")), "submitted"))
    priced = (price_totals(match_price_versions(totals, drug_ref, backdate_prices(price_list), tuple(totals.columns)))
              .groupBy("submitted").agg(F.sum("rx_ct").alias("rx_ct"), sum0("total").alias("total"), sum0("diff").alias("diff")))
    counts = unknown.groupBy("ndc").agg(F.sum("claims").alias("claims"))
    return (codes.join(counts, "ndc").join(priced, F.col("ndc") == F.col("submitted"), "left")
            .select("ndc", "repaired_ndc", "claims", F.coalesce("rx_ct", F.lit(0).cast("bigint")).alias("rx_ct"),
                    F.coalesce("total", F.lit(0.0)).alias("total"), F.coalesce("diff", F.lit(0.0)).alias("diff")))
