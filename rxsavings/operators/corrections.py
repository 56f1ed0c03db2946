"""Claims as they stand after payers' corrections, and what can be said of a patient's refills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsavings.functions.columns import dispensing_fee
from rxsavings.operators.pricing import backdate_prices, match_price_versions

ORDER_DAYS = 90


def standing_claims(changes: DataFrame) -> DataFrame:
    """The current row of every claim that stands: its highest revision, then highest change_id,
    whatever the order of arrival, unless that row withdraws the claim."""
    latest = F.max_by(F.struct(*changes.columns), F.struct("revision", "change_id"))
    return (changes.groupBy("claim_id").agg(latest.alias("_claim")).select("_claim.*")
            .where(~F.coalesce("is_withdrawn", F.lit(False))))


def suspected_double_billing(changes: DataFrame, days: int = 5) -> DataFrame:
    """Fills of one drug by one patient at most `days` after each other, under several claim numbers.

    One row per run of such claims.  `at_stake` is what was paid beyond the first of them.
    """
    claims = (standing_claims(changes).where(F.col("ndc").isNotNull() & (F.col("qty") > 0))
              .withColumn("_paid", F.col("qty") * F.coalesce("icp_unit", F.lit(0.0))))
    by_patient = Window.partitionBy("patient_id", "ndc").orderBy("dos", "claim_id")
    starts = F.date_diff("dos", F.lag("dos").over(by_patient)) > days
    runs = claims.withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("int")) \
        .withColumn("_run", F.sum("_starts").over(by_patient))
    paid = F.sum("_paid")
    return (runs.groupBy("patient_id", "ndc", "_run")
            .agg(F.min("dos").alias("first_dos"), F.max("dos").alias("last_dos"), F.count("*").alias("claims"),
                 F.size(F.collect_set("pharmacy_id")).cast("bigint").alias("pharmacies"),
                 F.size(F.collect_set("dataset")).cast("bigint").alias("payers"), paid.alias("paid"),
                 (paid - F.min_by("_paid", F.struct("dos", "claim_id"))).alias("at_stake"))
            .where("claims > 1").drop("_run"))


def combined_refill_fees(changes: DataFrame, drug_ref: DataFrame, price_list: DataFrame,
                         order_days: int = ORDER_DAYS) -> DataFrame:
    """Dispensing fees per payer, as charged per claim and if refills were sent in shared orders.

    An order takes a patient's next refill of a package while it starts less than `order_days`
    after the order's first and their supply lasts `order_days` at most.  It bears the fee of its
    first claim.
    """
    claims = standing_claims(changes).where("qty > 0 and days_supply > 0")
    columns = ("claim_id", "dataset", "patient_id", "ndc", "dos", "days_supply")
    # A claim that meets several price versions counts once, with the highest fee.
    priced = (match_price_versions(claims, drug_ref, backdate_prices(price_list), columns)
              .groupBy(*columns).agg(F.max(dispensing_fee("is_special").cast("bigint")).alias("fee")))
    refills = (priced.groupBy("dataset", "patient_id", "ndc")
               .agg(F.array_sort(F.collect_list(F.struct("dos", "claim_id", "days_supply", "fee"))).alias("refills")))
    nothing = F.struct(F.lit(None).cast("date").alias("start"), F.lit(0).cast("bigint").alias("supply"),
                       F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("bigint").alias("fees"))

    def add(order, refill):
        supply = order["supply"] + refill["days_supply"]
        joins = F.coalesce((F.date_diff(refill["dos"], order["start"]) < order_days) & (supply <= order_days), F.lit(False))
        return F.when(joins, F.struct(order["start"].alias("start"), supply.alias("supply"),
                                      order["orders"].alias("orders"), order["fees"].alias("fees"))) \
            .otherwise(F.struct(refill["dos"].alias("start"), refill["days_supply"].cast("bigint").alias("supply"),
                                (order["orders"] + 1).alias("orders"), (order["fees"] + refill["fee"]).alias("fees")))

    fees = F.aggregate("refills.fee", F.lit(0).cast("bigint"), lambda total, fee: total + fee)
    return (refills.select("dataset", F.size("refills").alias("claims"), fees.alias("claim_fees"),
                           F.aggregate("refills", nothing, add).alias("order"))
            .groupBy("dataset").agg(F.sum("claims").alias("claims"), F.sum("order.orders").alias("orders"),
                                    F.sum("claim_fees").alias("claim_fees"), F.sum("order.fees").alias("order_fees")))
