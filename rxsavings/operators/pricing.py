"""Repricing: drug attributes, cost-plus price versions, benchmark costs and amounts.

The claims table is the only large input.  Price versions are first joined to the
generic packages of the drug reference (a join between two dimension tables), so the
claims are joined once, on the package code, with the date of service tested against
each version's period.  That is one shuffle of the claims at most, and none when the
package-price table is small enough to broadcast.  Totals that need no claim-level detail
are formed per package and day before that join, so a package with very many claims is one
row per day in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.functions.columns import (PRICE_CUTOFF, PRICE_FLOOR, SPECIALTY_FEE,
                                         STANDARD_FEE, backdated, col, dispensing_fee,
                                         is_cheaper, month_start, savings, sum0)
from rxsavings.operators.sizing import with_known_size

PRICE_KEY = ("gpi", "size", "is_brand")
CLAIM_COLUMNS = ("claim_id", "dataset", "ndc", "dos", "qty", "icp_unit",
                 "nadac_unit_reported", "is_affiliated")
PACKAGE_COLUMNS = ("gpi", "size", "is_brand", "product", "generic_name", "drug_class")


def drug_attributes(drug_ref: DataFrame) -> DataFrame:
    """Package attributes under the names the summary uses."""
    return drug_ref.select(
        "ndc", "gpi", "size", "is_brand", "product",
        F.col("gpi_10_generic_name").alias("generic_name"),
        F.col("gpi_0_category").alias("drug_class"))


def backdate_prices(price_list: DataFrame, cutoff: dt.date = PRICE_CUTOFF,
                    floor: dt.date = PRICE_FLOOR) -> DataFrame:
    """Price versions starting before `cutoff` start on `floor` instead; ends unchanged."""
    return price_list.withColumn("effective_date", backdated("effective_date", cutoff, floor))


def price_in_effect(price_list: DataFrame, day: dt.date) -> DataFrame:
    """Published versions whose closed period contains `day`; an open end is not in effect."""
    d = F.lit(day)
    return price_list.where((F.col("effective_date") <= d) & (F.col("end_date") >= d))


def join_drug_ref(claims: DataFrame, drug_ref: DataFrame,
                  claim_columns: tuple[str, ...] = CLAIM_COLUMNS) -> DataFrame:
    """Claims with package attributes; unknown, malformed and NULL codes drop."""
    attrs = drug_attributes(drug_ref)
    return claims.select(*claim_columns).join(attrs, "ndc", "inner")


def generic_package_prices(drug_ref: DataFrame, prices: DataFrame) -> DataFrame:
    """Every generic package with every price version of its (gpi, size, brand flag) key.

    Versions without an end date can never match a claim and are left out here.
    """
    generic = drug_attributes(drug_ref).where(F.col("is_brand") == F.lit(False))
    versions = prices.where(F.col("end_date").isNotNull()
                            & F.col("effective_date").isNotNull()).select(
        *PRICE_KEY, "effective_date", "end_date", "unit_price", "is_special")
    return generic.join(versions, list(PRICE_KEY), "inner")


def match_price_versions(claims: DataFrame, drug_ref: DataFrame, prices: DataFrame,
                         claim_columns: tuple[str, ...] = CLAIM_COLUMNS) -> DataFrame:
    """Each generic claim paired with every price version valid on its date of service.

    `prices` are the versions to match against, normally `backdate_prices(price_list)`.
    A claim matching two versions appears twice; a claim matching none drops.
    """
    packages = with_known_size(generic_package_prices(drug_ref, prices), "package-prices")
    c = claims.select(*claim_columns).alias("c")
    p = packages.alias("p")
    cond = ((F.col("c.ndc") == F.col("p.ndc"))
            & (F.col("c.dos") >= F.col("p.effective_date"))
            & (F.col("c.dos") <= F.col("p.end_date")))
    return c.join(p, cond, "inner").select(
        *[F.col(f"c.{x}") for x in claim_columns],
        *[F.col(f"p.{x}") for x in PACKAGE_COLUMNS],
        "p.effective_date", "p.end_date", "p.unit_price", "p.is_special")


def price_claims(matched: DataFrame, standard_fee: int = STANDARD_FEE,
                 specialty_fee: int = SPECIALTY_FEE) -> DataFrame:
    """Amounts per matched claim: paid, cost-plus charge with fee, benchmark, saving."""
    fee = dispensing_fee("is_special", standard_fee, specialty_fee)
    return (matched
            .withColumn("fee", fee)
            .withColumns({
                "total": F.col("qty") * F.col("icp_unit"),
                "nadac": F.col("qty") * F.col("nadac_unit_reported"),
                "mc_total": F.col("qty") * F.col("unit_price") + F.col("fee"),
            })
            .withColumn("diff", savings())
            .withColumn("is_less", is_cheaper())
            .withColumnRenamed("is_affiliated", "affiliated"))


def affiliation_column(claims: DataFrame) -> str:
    """The claims' affiliation column: the one whose name contains 'aff'."""
    return schemas.column_matching(claims, "aff")


def priced_claims(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame,
                  claim_columns: tuple[str, ...] = CLAIM_COLUMNS,
                  cutoff: dt.date = PRICE_CUTOFF, floor: dt.date = PRICE_FLOOR,
                  standard_fee: int = STANDARD_FEE,
                  specialty_fee: int = SPECIALTY_FEE) -> DataFrame:
    """Generic claims repriced at every cost-plus version valid on their date of service."""
    aff = affiliation_column(claims)
    if aff != "is_affiliated":
        claims = claims.withColumnRenamed(aff, "is_affiliated")
    matched = match_price_versions(claims, drug_ref, backdate_prices(price_list, cutoff, floor),
                                   claim_columns)
    return price_claims(matched, standard_fee, specialty_fee)


def specialty_codes(price_list: DataFrame) -> DataFrame:
    """Product codes with a specialty price row at any date, size or brand flag."""
    return price_list.where(F.col("is_special") == F.lit(True)).select("gpi").distinct()


def flag_specialty(df: DataFrame, price_list: DataFrame, gpi: str = "gpi") -> DataFrame:
    """`df` with `is_special`: whether its product code is a specialty item; NULL code, NULL."""
    codes = specialty_codes(price_list).select(F.col("gpi").alias("_special_gpi"))
    return (df.join(codes, F.col(gpi) == F.col("_special_gpi"), "left")
            .withColumn("is_special", F.when(F.col(gpi).isNull(), F.lit(None).cast("boolean"))
                        .otherwise(F.col("_special_gpi").isNotNull()))
            .drop("_special_gpi"))


def join_nadac_interval(feed: DataFrame, nadac_price: DataFrame) -> DataFrame:
    """Typed feed rows with the benchmark unit cost valid on the 1st of their month.

    Every matching benchmark row yields a row; a feed row with none keeps NULL cost.
    """
    bench = (nadac_price.where(F.col("end_date").isNotNull())
             .select(F.col("ndc").alias("b_ndc"), F.col("effective_date").alias("b_start"),
                     F.col("end_date").alias("b_end"), F.col("unit_price")))
    dated = feed.withColumn("_on", month_start())
    cond = ((F.col("ndc") == F.col("b_ndc")) & (F.col("_on") >= F.col("b_start"))
            & (F.col("_on") <= F.col("b_end")))
    return (dated.join(bench, cond, "left")
            .withColumn("nadac", F.col("unit_price") * F.col("qty"))
            .drop("_on", "b_ndc", "b_start", "b_end"))


def package_totals(claims: DataFrame, *by: str) -> DataFrame:
    """Claims totalled per package and the columns `by`, to be priced in place of the claims.

    A charge is linear in the quantity and the number of claims, so claims that meet the same
    price version can be priced together.  With "dos" in `by`, that holds for every version.
    """
    paid = F.col("qty") * F.col("icp_unit")
    return claims.groupBy(*by, "ndc").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(paid).alias("paid"),
        F.sum("qty").alias("qty"), F.count("qty").alias("qty_claims"),
        F.sum(F.when(paid.isNotNull(), F.col("qty"))).alias("paid_qty"),
        F.count(paid).alias("paid_claims"))


def price_totals(matched: DataFrame, unit_price: str = "unit_price",
                 fee: str | Column | None = None) -> DataFrame:
    """Rows of `package_totals` that met a price version, with total, mc_total, diff and rx_ct.

    NULL quantities and prices are left out, as in a sum over claims; `diff` covers the
    claims whose paid amount is known.
    """
    fee = dispensing_fee("is_special") if fee is None else col(fee)
    price = F.col(unit_price)
    return matched.withColumns({
        "total": F.col("paid"),
        "mc_total": F.col("qty") * price + F.col("qty_claims") * fee,
        "diff": F.col("paid") - (F.col("paid_qty") * price + F.col("paid_claims") * fee),
        "rx_ct": F.col("claims")})


def priced_totals(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame, *by: str) -> DataFrame:
    """Generic claims repriced as in `priced_claims`, but as totals per package, day and `by`."""
    totals = package_totals(claims, *by, "dos")
    return price_totals(match_price_versions(totals, drug_ref, backdate_prices(price_list),
                                             tuple(totals.columns)))


def net_payments(transactions: DataFrame) -> DataFrame:
    """Payments with what is left of their quantity after all their reversals.

    A reversal lowers the payment it names, whenever it arrives.  Payments with nothing left
    drop, and so do reversals, also those whose payment is absent.
    """
    taken_back = (transactions.where(F.col("reverses_id").isNotNull())
                  .groupBy(F.col("reverses_id").alias("_payment")).agg(sum0("qty").alias("_back")))
    payments = transactions.where(F.col("reverses_id").isNull())
    left = F.coalesce(F.col("qty"), F.lit(0.0)) + F.coalesce(F.col("_back"), F.lit(0.0))
    return (payments.join(taken_back, F.col("transaction_id") == F.col("_payment"), "left")
            .withColumn("qty", F.round(left, 3)).where(F.col("qty") > 0).drop("_payment", "_back"))


def generic_substitution_savings(claims: DataFrame, drug_ref: DataFrame,
                                 price_list: DataFrame, standard_fee: int = STANDARD_FEE,
                                 specialty_fee: int = SPECIALTY_FEE) -> DataFrame:
    """Brand claims a cost-plus generic could have filled, per payer and service month.

    A brand claim (drug reference brand flag true) has a generic alternative when a
    backdated generic price version of the same product code and size is valid on its
    date of service.  It is priced at the cheapest such version (lowest unit price, then
    the lower fee): quantity times unit price plus that version's fee.  `saving` covers the
    claims whose paid amount is known, as only those can be compared.
    """
    brands = drug_attributes(drug_ref).where(F.col("is_brand") == F.lit(True)) \
        .select("ndc", "gpi", "size")
    generic = (backdate_prices(price_list)
               .where((F.col("is_brand") == F.lit(False)) & F.col("end_date").isNotNull()
                      & F.col("effective_date").isNotNull())
               .select("gpi", "size", "effective_date", "end_date", "unit_price",
                       dispensing_fee("is_special", standard_fee, specialty_fee).alias("fee")))
    a = with_known_size(brands.join(generic, ["gpi", "size"], "inner"), "brand-alternatives").alias("a")
    totals = package_totals(claims, "dataset", "dos")
    t = totals.alias("t")
    cheapest = (t.join(a, (F.col("t.ndc") == F.col("a.ndc"))
                       & (F.col("t.dos") >= F.col("a.effective_date"))
                       & (F.col("t.dos") <= F.col("a.end_date")), "inner")
                .groupBy(*[F.col(f"t.{c}") for c in totals.columns])
                .agg(F.min(F.struct("a.unit_price", "a.fee")).alias("best")))
    return (price_totals(cheapest, "best.unit_price", "best.fee")
            .groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.sum("rx_ct").alias("claims"), sum0("total").alias("paid"),
                 sum0("mc_total").alias("generic_cost"), sum0("diff").alias("saving")))
