"""Claim-level and build-level savings analytics: pharmacies, years, trends, quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsavings.functions.columns import (count_sum, month_index, month_start,
                                         per_prescription, sum0)
from rxsavings.operators.ordering import top_n
from rxsavings.operators.pricing import (generic_package_prices, net_payments, package_totals,
                                         price_in_effect, price_totals, priced_totals)


def _money(*names: str):
    return [sum0(n).alias(n) for n in names]


def savings_by_pharmacy(priced: DataFrame) -> DataFrame:
    """Repriced spend and saving per (dataset, pharmacy); each priced row is one prescription."""
    return (priced.groupBy("dataset", "pharmacy_id")
            .agg(*_money("total", "mc_total", "diff"), F.count(F.lit(1)).cast("bigint").alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct")))


def top_pharmacies_by_savings(by_pharmacy: DataFrame, n: int = 20) -> DataFrame:
    """The `n` pharmacies with the largest saving over all datasets."""
    totals = by_pharmacy.groupBy("pharmacy_id").agg(
        *_money("diff", "total"), count_sum().alias("rx_ct"))
    return top_n(totals, n, [F.col("diff").desc_nulls_last(),
                             F.col("pharmacy_id").asc_nulls_last()]) \
        .select("rank", "pharmacy_id", "diff", "total", "rx_ct")


def cost_plus_vs_benchmark_by_generic(summary: DataFrame) -> DataFrame:
    """Per generic: cost-plus charge against benchmark cost (no fee), and their ratio."""
    return (summary.groupBy("generic_name")
            .agg(*_money("mc_total", "nadac"), count_sum().alias("rx_ct"))
            .withColumn("ratio", F.try_divide(F.col("mc_total"), F.col("nadac"))))


def savings_by_year(summary: DataFrame) -> DataFrame:
    """Yearly paid, cost-plus and saving totals per payer."""
    return (summary.groupBy("dataset", "year")
            .agg(*_money("total", "mc_total"), count_sum().alias("rx_ct"))
            .withColumn("diff", F.col("total") - F.col("mc_total"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct"))
            .select("dataset", "year", "total", "mc_total", "diff", "rx_ct", "per_rx"))


def _monthly_by_dataset(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("dataset", "year", "month")
            .agg(sum0(F.col("total") - F.col("mc_total")).alias("diff"),
                 count_sum().alias("rx_ct"))
            .withColumn("_m", month_index()))


def monthly_savings_change(summary: DataFrame) -> DataFrame:
    """Saving per payer and month, with the calendar month before and the change.

    The window runs over one payer's months, a few dozen rows, after aggregation.
    """
    prev = Window.partitionBy("dataset").orderBy("_m").rangeBetween(-1, -1)
    return (_monthly_by_dataset(summary)
            .withColumn("prev_diff", F.sum("diff").over(prev))
            .select("dataset", month_start().alias("dos"), "diff", "prev_diff",
                    (F.col("diff") - F.col("prev_diff")).alias("change")))


def rolling_12_month_savings(summary: DataFrame, months: int = 12) -> DataFrame:
    """Trailing saving and prescriptions per payer over the calendar months ending here."""
    trailing = Window.partitionBy("dataset").orderBy("_m").rangeBetween(-(months - 1), 0)
    return (_monthly_by_dataset(summary)
            .select("dataset", month_start().alias("dos"),
                    F.sum("diff").over(trailing).alias("diff_12m"),
                    F.sum("rx_ct").over(trailing).cast("bigint").alias("rx_ct_12m")))


def generic_monthly_savings(summary: DataFrame) -> DataFrame:
    """Saving, prescriptions and cheaper prescriptions per generic and month."""
    less = F.when(F.col("is_less") == F.lit(True), F.col("rx_ct")).otherwise(F.lit(0))
    return (summary.groupBy("generic_name", month_start().alias("dos"))
            .agg(sum0(F.col("total") - F.col("mc_total")).alias("diff"),
                 count_sum().alias("rx_ct"), count_sum(less).alias("less_rx_ct")))


def compare_saved_with_rebuild(saved: DataFrame, rebuilt: DataFrame, dataset: str) -> DataFrame:
    """Month by month, a dataset's saved totals against a fresh build of the same dataset."""
    def monthly(df: DataFrame, prefix: str) -> DataFrame:
        return (df.where(F.col("dataset") == F.lit(dataset))
                .groupBy(F.col("year").cast("int").alias("year"),
                         F.col("month").cast("int").alias("month"))
                .agg(sum0(F.col("total").cast("double")).alias(f"{prefix}_total"),
                     count_sum().alias(f"{prefix}_rx_ct")))
    both = monthly(saved, "saved").join(monthly(rebuilt, "new"), ["year", "month"], "full")
    return both.select("year", "month", "saved_total", "saved_rx_ct", "new_total", "new_rx_ct",
                       (F.col("new_total") - F.col("saved_total")).alias("total_change"))


def saving_per_claim_quantiles(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the saving per priced claim, per payer.

    Quantile sketches are merged across tasks, so a payer with most of the claims is
    summarised without gathering its rows.  The rank error is at most 1/`accuracy`.
    """
    q = F.percentile_approx("diff", [0.5, 0.9], accuracy)
    return (priced.where(F.col("diff").isNotNull()).groupBy("dataset")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("dataset", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_pharmacies_by_month(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Claims and an estimate of distinct dispensing pharmacies per payer and service month.

    HyperLogLog sketches with relative standard deviation `rsd` are merged across tasks.
    """
    return (claims.groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                 F.approx_count_distinct("pharmacy_id", rsd).cast("bigint").alias("pharmacies")))


def savings_by_labeler(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame) -> DataFrame:
    """Saving, spend and prescriptions per labeler (the package's manufacturer code).

    Claims are totalled per package and day before they meet the prices, so a package with
    a large share of the claims is a few rows in both joins.
    """
    per_package = priced_totals(claims, drug_ref, price_list).groupBy("ndc").agg(
        *_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"))
    labelers = drug_ref.select("ndc", "labeler_code")
    return (per_package.join(labelers, "ndc", "inner").groupBy("labeler_code")
            .agg(F.count(F.lit(1)).cast("bigint").alias("packages"),
                 *_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct")))


def savings_per_30_days(priced: DataFrame) -> DataFrame:
    """Saving per 30 days of supply, per generic, so long fills compare with short ones.

    Over priced rows with a known saving and a positive days' supply.
    """
    rows = priced.where(F.col("diff").isNotNull() & (F.col("days_supply") > 0))
    return (rows.groupBy("generic_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rx_ct"),
                 F.sum("days_supply").cast("bigint").alias("days_supply"),
                 F.sum("diff").alias("diff"))
            .withColumn("diff_per_30_days",
                        F.round(F.col("diff") / F.col("days_supply") * 30 * 100, 0) / 100))


def pharmacy_price_outliers(claims: DataFrame, min_claims: int = 20, factor: float = 2.0,
                            accuracy: int = 10_000) -> DataFrame:
    """Pharmacies paid far above the usual unit price for a package, per payer and month.

    Over claims with a package code, a paid unit price and a positive quantity: for each
    (dataset, package, year, month) with at least `min_claims` claims, the median paid
    unit price (a merged quantile sketch, rank error at most 1/`accuracy`); for each
    pharmacy there, its claims and average paid unit price.  Rows are kept where the
    pharmacy's average exceeds `factor` times the median.
    """
    valid = claims.where(F.col("ndc").isNotNull() & F.col("icp_unit").isNotNull()
                         & (F.col("qty") > 0))
    keyed = valid.withColumns({"year": F.year("dos"), "month": F.month("dos")})
    keys = ["dataset", "ndc", "year", "month"]
    medians = (keyed.groupBy(*keys)
               .agg(F.count(F.lit(1)).cast("bigint").alias("package_claims"),
                    F.percentile_approx("icp_unit", 0.5, accuracy).alias("median_unit_price"))
               .where(F.col("package_claims") >= min_claims))
    by_pharmacy = (keyed.groupBy(*keys, "pharmacy_id")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                        F.avg("icp_unit").alias("avg_unit_price")))
    ratio = F.try_divide(F.col("avg_unit_price"), F.col("median_unit_price"))
    return (by_pharmacy.join(medians, keys, "inner")
            .withColumn("ratio", ratio)
            .where(F.col("avg_unit_price") > F.col("median_unit_price") * F.lit(factor))
            .select("dataset", "pharmacy_id", "ndc", "year", "month", "claims",
                    "avg_unit_price", "package_claims", "median_unit_price", "ratio"))


def affiliated_pharmacy_markup(claims: DataFrame) -> DataFrame:
    """Paid unit price at affiliated against other pharmacies for the same package and month.

    Over claims with a package code, a paid unit price and a known affiliation: one row per
    (dataset, package, year, month) with claims on both sides; markup is the affiliated
    average over the other average, less one.  One aggregation, partial before its shuffle.
    """
    rows = claims.where(F.col("ndc").isNotNull() & F.col("icp_unit").isNotNull()
                        & F.col("is_affiliated").isNotNull())
    aff = F.col("is_affiliated")
    out = (rows.groupBy("dataset", "ndc", F.year("dos").alias("year"), F.month("dos").alias("month"))
           .agg(F.count(F.when(aff, 1)).cast("bigint").alias("affiliated_claims"),
                F.avg(F.when(aff, F.col("icp_unit"))).alias("affiliated_unit_price"),
                F.count(F.when(~aff, 1)).cast("bigint").alias("other_claims"),
                F.avg(F.when(~aff, F.col("icp_unit"))).alias("other_unit_price"))
           .where((F.col("affiliated_claims") > 0) & (F.col("other_claims") > 0)))
    return out.withColumn("markup", F.try_divide(F.col("affiliated_unit_price"),
                                                 F.col("other_unit_price")) - F.lit(1.0))


def savings_after_reversals(transactions: DataFrame, drug_ref: DataFrame, price_list: DataFrame) -> DataFrame:
    """Repriced totals per payer and service month, each payment counted net of its reversals."""
    priced = priced_totals(net_payments(transactions), drug_ref, price_list, "dataset")
    return (priced.groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct")))


def savings_at_current_prices(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame,
                              day: dt.date) -> DataFrame:
    """Per payer and generic, all past generic claims at the cost-plus prices in effect on `day`.

    Prices are taken as published, and the claims' own dates do not matter.
    """
    current = generic_package_prices(drug_ref, price_in_effect(price_list, day))
    return (price_totals(package_totals(claims, "dataset").join(current, "ndc", "inner"))
            .groupBy("dataset", "generic_name")
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct")))


def benchmark_audit(claims: DataFrame, nadac_price: DataFrame) -> DataFrame:
    """Reported against published benchmark costs, per payer and service month.

    The published price is the one valid on the date of service: of several the latest to
    start, then the lowest.  Claims that report no benchmark cost are costed at it (`filled`).
    Claims are totalled per package and day first, as the published price depends on these.
    """
    reported = F.col("nadac_unit_reported")
    totals = claims.groupBy("dataset", "ndc", "dos").agg(
        F.count(F.lit(1)).alias("claims"), F.count(reported).alias("reporting"),
        F.sum(F.col("qty") * reported).alias("reported_cost"),
        F.sum(F.when(reported.isNotNull(), F.col("qty"))).alias("reporting_qty"),
        F.sum(F.when(reported.isNull(), F.col("qty"))).alias("silent_qty"))
    t, b = totals.alias("t"), nadac_price.where(F.col("end_date").isNotNull()).alias("b")
    found = (t.join(b, (F.col("t.ndc") == F.col("b.ndc")) & (F.col("t.dos") >= F.col("b.effective_date"))
                    & (F.col("t.dos") <= F.col("b.end_date")), "left")
             .groupBy(*[F.col(f"t.{c}") for c in totals.columns])
             .agg(F.max(F.struct("b.effective_date", (-F.col("b.unit_price")).alias("minus_price"))).alias("best")))
    price = -F.col("best.minus_price")
    known = price.isNotNull()
    return (found.groupBy("dataset", F.year("dos").alias("year"), F.month("dos").alias("month"))
            .agg(F.sum("claims").alias("claims"),
                 count_sum(F.when(known, F.col("reporting"))).alias("compared"),
                 sum0(F.when(known, F.col("reported_cost"))).alias("reported_cost"),
                 sum0(F.col("reporting_qty") * price).alias("published_cost"),
                 count_sum(F.when(known, F.col("claims") - F.col("reporting"))).alias("filled"),
                 sum0(F.col("silent_qty") * price).alias("filled_cost")))


def spend_change_drivers(claims: DataFrame) -> DataFrame:
    """Monthly spend against the same month a year earlier, split by cause, per payer.

    For packages bought in both months, the change splits into a price effect (new units at
    the change in average price) and a volume effect (change in units at the old price); all
    other packages make the mix effect.  Every month's package totals are filed under the
    month itself and under the one a year later, so one grouping brings the two together.
    """
    spend = F.col("qty") * F.col("icp_unit")
    monthly = (claims.where(spend.isNotNull())
               .groupBy("dataset", "ndc", month_index(F.year("dos"), F.month("dos")).alias("m"))
               .agg(F.sum(spend).alias("s"), F.round(F.sum("qty"), 3).alias("u")))
    none = F.lit(None).cast("double")
    sides = F.array(F.struct(F.col("m").alias("at"), F.col("s").alias("s"), F.col("u").alias("u"),
                             none.alias("s0"), none.alias("u0")),
                    F.struct((F.col("m") + 12).alias("at"), none.alias("s"), none.alias("u"),
                             F.col("s").alias("s0"), F.col("u").alias("u0")))
    pairs = (monthly.select("dataset", "ndc", F.inline(sides)).groupBy("dataset", "ndc", "at")
             .agg(*[F.sum(c).alias(c) for c in ("s", "u", "s0", "u0")]))
    both = (F.col("u") > 0) & (F.col("u0") > 0)
    old_price = F.col("s0") / F.col("u0")
    zero = F.lit(0.0)
    return (pairs.groupBy("dataset", "at")
            .agg(F.sum("s").alias("spend"), F.sum("s0").alias("prior_spend"),
                 sum0(F.when(both, (F.col("s") / F.col("u") - old_price) * F.col("u"))).alias("price_effect"),
                 sum0(F.when(both, (F.col("u") - F.col("u0")) * old_price)).alias("volume_effect"),
                 sum0(F.when(~F.coalesce(both, F.lit(False)),
                             F.coalesce("s", zero) - F.coalesce("s0", zero))).alias("mix_effect"))
            .where(F.col("spend").isNotNull() & F.col("prior_spend").isNotNull())
            .select("dataset", F.floor(F.col("at") / 12).cast("int").alias("year"),
                    (F.col("at") % 12 + 1).cast("int").alias("month"),
                    "spend", "prior_spend", "price_effect", "volume_effect", "mix_effect"))
