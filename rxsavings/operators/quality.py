"""Checks on incoming claims, price lists and saved summaries.

Each check returns the failing rows with the first failing rule as `reason`, so they
can be written to a quarantine table while the passing rows go on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.functions.columns import is_package_code, utc_date
from rxsavings.operators.pricing import (backdate_prices, drug_attributes,
                                         generic_package_prices)
from rxsavings.operators.sizing import with_known_size

PRICE_KEY = ["gpi", "size", "is_brand"]


def claim_problem(claims: DataFrame) -> DataFrame:
    """Claims with `reason`: the first rule they fail, or NULL when they pass."""
    reason = (F.when(F.col("ndc").isNull(), F.lit("ndc_missing"))
              .when(~is_package_code("ndc"), F.lit("ndc_malformed"))
              .when(F.col("qty").isNull(), F.lit("qty_missing"))
              .when(F.col("icp_unit").isNull(), F.lit("price_missing")))
    return claims.withColumn("reason", reason)


def split_claims(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing claims unchanged, failing claims with their reason)."""
    tagged = claim_problem(claims)
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing


def quarantine_claims(claims: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the claims that cannot be repriced, with their reason, to `quarantine_path`
    (partitioned by dataset, replacing those datasets) and return the other claims unchanged."""
    passing, failing = split_claims(claims)
    (failing.hint("rebalance", "dataset").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset").parquet(quarantine_path))
    return passing


def validate_claims(claims: DataFrame) -> DataFrame:
    """Claims that cannot be repriced, with why: code missing or malformed, no qty, no price."""
    return split_claims(claims)[1].select("claim_id", "dataset", "ndc", "dos", "reason")


def distinct_claims(claims: DataFrame) -> DataFrame:
    """Claims without exact repeats; adjustments that differ in any column all stay."""
    return claims.distinct()


def row_fingerprint(df: DataFrame) -> tuple:
    """Two 64-bit hashes of the whole row, equal for rows that `distinct()` treats as equal.

    NULLs are recorded in a mask (the hash functions skip them), and negative zero is
    folded into zero as grouping does.  Two differing rows share both hashes with a
    probability of about 2**-128.
    """
    masks, values = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if i % 62 == 0:
            masks.append(F.lit(0).cast("long"))
        bit = F.when(c.isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)).cast("long")
        masks[-1] = masks[-1] + bit
        values.append(c + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else c)
    return F.xxhash64(*masks, *values), F.xxhash64(F.lit("second"), *masks, *values)


def duplicate_claims_report(claims: DataFrame) -> DataFrame:
    """Claim numbers on two or more rows: row count and number of distinct versions.

    Versions are told apart by a 128-bit fingerprint of the whole row, so the shuffles
    carry (claim, fingerprint, count) instead of whole claim rows.  Rows are counted per
    (claim, fingerprint) and then per claim; both steps aggregate before their shuffle,
    so a claim number with many rows stays cheap.
    """
    fp1, fp2 = row_fingerprint(claims)
    versions = (claims.select("claim_id", fp1.alias("_fp1"), fp2.alias("_fp2"))
                .groupBy("claim_id", "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("claim_id")
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("row_count") >= 2))


def late_claims_report(claims: DataFrame, days: int = 30) -> DataFrame:
    """Per payer and service month: claims, and those received more than `days` late."""
    late = F.date_diff(utc_date("received_at"), F.col("dos")) > days
    return (claims.groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                 F.count(F.when(late, F.lit(1))).cast("bigint").alias("late"))
            .withColumn("late_share", F.col("late") / F.col("claims")))


def _claims_by_package_day(claims: DataFrame) -> DataFrame:
    # Price matching depends only on the package and the day, so the claims are counted
    # per (dataset, package, day) first; a hot package collapses to one row per day.
    return claims.groupBy("dataset", "ndc", "dos").agg(F.count(F.lit(1)).alias("_n"))


def _price_matches(keyed: DataFrame, drug_ref: DataFrame, price_list: DataFrame) -> DataFrame:
    """(dataset, ndc, dos, _n) with the package category and the number of price matches."""
    ref = drug_attributes(drug_ref).select("ndc", "is_brand")
    packages = with_known_size(
        generic_package_prices(drug_ref, backdate_prices(price_list))
        .select(F.col("ndc").alias("p_ndc"), "effective_date", "end_date"), "package-periods")
    with_ref = keyed.join(ref.withColumn("_known", F.lit(True)), "ndc", "left")
    cond = ((F.col("ndc") == F.col("p_ndc")) & (F.col("dos") >= F.col("effective_date"))
            & (F.col("dos") <= F.col("end_date")))
    return (with_ref.join(packages, cond, "left")
            .groupBy("dataset", "ndc", "dos", "_n", "_known", "is_brand")
            .agg(F.count("p_ndc").alias("_matches")))


def unpriced_claims_report(claims: DataFrame, drug_ref: DataFrame,
                           price_list: DataFrame) -> DataFrame:
    """Per dataset, every claim row in one column: no_package, brand, no_price or priced."""
    m = _price_matches(_claims_by_package_day(claims), drug_ref, price_list)
    n = F.col("_n")
    no_package = F.col("_known").isNull()
    brand = ~no_package & ~F.coalesce(F.col("is_brand") == F.lit(False), F.lit(False))
    priced = F.col("_matches") > 0

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return m.groupBy("dataset").agg(
        total(F.lit(True)).alias("claims"), total(no_package).alias("no_package"),
        total(brand).alias("brand"), total(~no_package & ~brand & ~priced).alias("no_price"),
        total(priced).alias("priced"))


def double_priced_claims(claims: DataFrame, drug_ref: DataFrame,
                         price_list: DataFrame) -> DataFrame:
    """Per dataset: priced claim rows, those matching 2+ price versions, and extra rows."""
    m = _price_matches(_claims_by_package_day(claims), drug_ref, price_list) \
        .where(F.col("_matches") > 0)
    n = F.col("_n")
    return m.groupBy("dataset").agg(
        F.sum(n).cast("bigint").alias("priced"),
        F.coalesce(F.sum(F.when(F.col("_matches") >= 2, n)), F.lit(0)).cast("bigint").alias("multi"),
        F.sum(n * (F.col("_matches") - 1)).cast("bigint").alias("extra_rows"))


def nadac_coverage(priced: DataFrame) -> DataFrame:
    """Share of priced claim rows carrying a benchmark cost, per payer and month."""
    return (priced.groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count("nadac").cast("bigint").alias("with_nadac"))
            .withColumn("share", F.col("with_nadac") / F.col("rows")))


def validate_summary_files(saved: DataFrame) -> DataFrame:
    """Saved summary rows breaking the summary rules (month 1-12, at least one
    prescription, both amounts, a class), with the first broken rule."""
    rows = schemas.conform(saved)
    reason = (F.when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("bad_month"))
              .when(~F.coalesce(F.col("rx_ct") >= 1, F.lit(False)), F.lit("rx_ct_not_positive"))
              .when(F.col("total").isNull() | F.col("mc_total").isNull(), F.lit("total_missing"))
              .when(F.col("drug_class").isNull(), F.lit("class_missing")))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def price_overlaps(price_list: DataFrame) -> DataFrame:
    """Price keys whose backdated versions overlap, with the number of overlapping pairs.

    Two versions overlap when both ends are known and each starts no later than the
    other ends.  Pairs are counted, not listed.  For ordinary versions (start <= end)
    the overlapping pairs are all pairs less those where one ends strictly before the
    other starts; those are counted by a running count of end dates over each key's
    distinct days, so the sweep sees one row per (key, day) however many versions a key
    has.  A version that ends before it starts (never seen in a consistent list)
    overlaps no other such version; its overlaps with ordinary versions are found with a
    join restricted to those rows.
    """
    prices = backdate_prices(price_list).select(*PRICE_KEY, "effective_date", "end_date")
    valid = (F.col("end_date").isNotNull() & F.col("effective_date").isNotNull()
             & (F.col("effective_date") <= F.col("end_date")))
    flag = valid.cast("int")
    events = prices.select(*PRICE_KEY, F.explode(F.array(
        F.struct(F.col("effective_date").alias("day"), F.lit(1).alias("rows"),
                 flag.alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.when(valid, F.col("end_date")).alias("day"), F.lit(0).alias("rows"),
                 F.lit(0).alias("starts"), flag.alias("ends")))).alias("e")).select(
        *PRICE_KEY, "e.*")
    by_day = events.groupBy(*PRICE_KEY, "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "starts", "ends")])
    # Ends on days strictly before this one: a version ending on the day another starts
    # still overlaps it.
    earlier = Window.partitionBy(*PRICE_KEY).orderBy(F.col("day").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    swept = by_day.select(
        *PRICE_KEY, F.col("rows").alias("_versions"), F.col("starts").alias("_valid"),
        (F.col("starts") * F.coalesce(F.sum("ends").over(earlier), F.lit(0))).alias("_apart"),
        F.lit(0).cast("bigint").alias("_mixed"))

    inverted = prices.where(F.col("end_date").isNotNull() & ~valid).alias("i")
    ordinary = prices.where(valid).alias("v")
    mixed = inverted.join(
        ordinary,
        [F.col(f"i.{k}") == F.col(f"v.{k}") for k in PRICE_KEY]
        + [F.col("v.effective_date") <= F.col("i.end_date"),
           F.col("v.end_date") >= F.col("i.effective_date")], "inner").select(
        *[F.col(f"i.{k}").alias(k) for k in PRICE_KEY], *[F.lit(0).cast("bigint").alias(c)
                                                        for c in ("_versions", "_valid", "_apart")],
        F.lit(1).cast("bigint").alias("_mixed"))

    # Both kinds of rows are totalled per key in one aggregation.
    per_key = swept.unionByName(mixed).groupBy(*PRICE_KEY).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("_versions", "_valid", "_apart", "_mixed")])
    pairs = F.col("_valid") * (F.col("_valid") - 1) / 2 - F.col("_apart") + F.col("_mixed")
    return (per_key.select(*PRICE_KEY, F.col("_versions").alias("versions"),
                           pairs.cast("bigint").alias("overlapping_pairs"))
            .where(F.col("overlapping_pairs") > 0))


def nadac_price_history(nadac_price: DataFrame) -> DataFrame:
    """One row per package price period: first snapshot date and number of snapshots."""
    return (nadac_price.groupBy("ndc", "effective_date", "end_date", "unit_price", "pricing_unit")
            .agg(F.min("as_of_date").alias("first_seen"),
                 F.count(F.lit(1)).cast("bigint").alias("snapshots")))


def cost_plus_coverage_by_class(claims: DataFrame, drug_ref: DataFrame,
                                price_list: DataFrame) -> DataFrame:
    """Per drug class and service month: generic claim rows and the share with a cost-plus price."""
    m = _price_matches(_claims_by_package_day(claims), drug_ref, price_list) \
        .where(F.col("is_brand") == F.lit(False))
    classes = drug_attributes(drug_ref).select(F.col("ndc").alias("_c_ndc"), "drug_class")
    n = F.col("_n")
    return (m.join(classes, F.col("ndc") == F.col("_c_ndc"), "inner")
            .groupBy("drug_class", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.sum(n).cast("bigint").alias("generic_claims"),
                 F.coalesce(F.sum(F.when(F.col("_matches") > 0, n)), F.lit(0)).cast("bigint")
                 .alias("priced"))
            .withColumn("share", F.col("priced") / F.col("generic_claims")))


def brand_claims_excluded(claims: DataFrame, drug_ref: DataFrame) -> DataFrame:
    """Per payer and service month: claims of known packages that are brand (or of unknown
    brand status), which the unit-price build leaves out, and what was paid for them."""
    ref = drug_ref.select("ndc", F.col("is_brand").alias("_brand"))
    brandish = F.coalesce(F.col("_brand") != F.lit(False), F.lit(True))
    return (claims.join(ref, "ndc", "inner").where(brandish)
            .groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                 F.coalesce(F.sum(F.col("qty") * F.col("icp_unit")), F.lit(0.0)).alias("paid")))
