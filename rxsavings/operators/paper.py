"""Claims typed from paper receipts, which name their drug instead of giving a package code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsavings.functions.columns import dispensing_fee
from rxsavings.operators.pricing import backdate_prices, generic_package_prices
from rxsavings.operators.sizing import with_known_size

MOST_EDITS = 2


def plain_name(name: str | Column) -> Column:
    """A drug name in lower case, with single blanks and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _piece(length: Column, piece: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the pieces into which a name of `length` is cut."""
    pieces = MOST_EDITS + 1
    start = F.floor(length * piece / pieces).cast("int")
    return start, F.floor(length * (piece + 1) / pieces).cast("int") - start


def nearest_names(typed: DataFrame, names: DataFrame) -> DataFrame:
    """For each `name` of `typed` the nearest `product` of `names`, and their `distance`.

    Distance is the number of characters inserted, deleted or replaced, at most two, and digits
    and points must be the same in the same order, so that strengths never mix.  A name without
    such a product, or with several equally near ones, has no row.

    A product name is cut into three pieces.  Two edits leave at least one of them whole, moved
    by at most two places, so names that share no piece need not be compared.
    """
    digits = F.regexp_replace("name", r"[^0-9.]", "").alias("digits")
    pieces = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("piece")
    start, size = _piece(F.col("length"), F.col("piece"))
    known = (names.select(F.col("product").alias("name"), F.length("product").alias("length")).distinct()
             .select(F.col("name").alias("product"), digits, "length", pieces)
             .withColumn("text", F.col("product").substr(start + 1, size)))
    own = F.length("name")
    lengths = F.explode(F.sequence(F.greatest(own - MOST_EDITS, F.lit(0)), own + MOST_EDITS)).alias("length")
    moved = F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))).alias("moved")
    place = start + F.col("moved")
    parts = (typed.select("name").where(F.col("name").isNotNull()).distinct().select("name", digits, lengths)
             .select("*", pieces).select("*", moved).where((place >= 0) & (place + size <= own))
             .select("name", "digits", "length", "piece", F.col("name").substr(place + 1, size).alias("text")))
    pairs = (parts.join(known, ["digits", "length", "piece", "text"])
             .select("name", "product", F.levenshtein("name", "product", MOST_EDITS).alias("distance")))
    at = [F.when(F.col("distance") == d, F.col("product")) for d in range(MOST_EDITS + 1)]
    # The first and last product by name at each distance: if they differ, several are equally near.
    found = pairs.groupBy("name").agg(F.array(*[
        F.struct(F.min(p).alias("first"), F.max(p).alias("last"), F.lit(d).alias("distance")) for d, p in enumerate(at)]).alias("at"))
    nearest = F.get(F.filter("at", lambda a: a["first"].isNotNull()), F.lit(0))
    return (found.select("name", nearest.alias("nearest")).where(F.col("nearest.first") == F.col("nearest.last"))
            .select("name", F.col("nearest.first").alias("product"), "nearest.distance"))


def price_paper_claims(paper_claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame) -> DataFrame:
    """Paper claims with the drug that each name means, and the lowest cost-plus charge for it.

    The charge is taken over all generic packages of that name and their price versions valid on the
    date of service.  Every claim keeps its row; what can't be told is NULL.
    """
    claims = paper_claims.withColumn("name", plain_name("drug_name"))
    versions = (generic_package_prices(drug_ref, backdate_prices(price_list))
                .groupBy(plain_name("product").alias("product"))
                .agg(F.collect_set(F.struct("effective_date", "end_date", "unit_price",
                                            dispensing_fee("is_special").alias("fee"))).alias("versions")))
    names = nearest_names(claims, drug_ref.select(plain_name("product").alias("product")))
    meant = with_known_size(names.join(versions, "product", "left"), "paper-claim-names")
    valid = F.filter("versions", lambda v: F.col("dos").between(v["effective_date"], v["end_date"]))
    charge = F.array_min(F.transform(valid, lambda v: F.col("qty") * v["unit_price"] + v["fee"]))
    return (claims.join(meant, "name", "left")
            .select("paper_id", "product", "distance", F.col("paid").alias("total"), charge.alias("mc_total"))
            .withColumn("diff", F.col("total") - F.col("mc_total")))
