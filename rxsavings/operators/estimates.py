"""Estimates from the claims that have arrived so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsavings.functions.columns import sum0, utc_date
from rxsavings.operators.pricing import priced_claims


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def complete_recent_months(claims: DataFrame, known_at: str = "2025-06") -> DataFrame:
    """What each payer's service months will have cost once their late claims are in.

    Seen from the month `known_at` (YYYY-MM): `paid` had arrived by then, `expected` is its
    estimate of the final amount, and `actual` is what did arrive, later claims included.

    Claims are first totalled by the months they were late.  How much a month still grows from
    one month of lateness to the next is taken from all earlier months for which both are known;
    a month's amount is raised by every step that is still ahead of it.
    """
    year, month = map(int, known_at.split("-"))
    known = F.lit(year * 12 + month - 1)
    served, received = _month_number(F.col("dos")), _month_number(utc_date("received_at"))
    paid = F.coalesce(F.col("qty") * F.col("icp_unit"), F.lit(0.0))
    # At most one row per payer, service month and month of lateness; all that follows is small.
    cells = (claims.groupBy("dataset", served.alias("month"), F.greatest(received - served, F.lit(0)).alias("late"))
             .agg(F.sum(paid).alias("paid")))
    first = F.min("month").alias("first")
    age = known - F.col("month")
    step = F.explode(F.when(age >= F.greatest("late", F.lit(1)),
                            F.sequence(F.greatest(F.col("late") - 1, F.lit(0)), age - 1)))
    before = F.sum(F.when(F.col("late") <= F.col("step"), F.col("paid")))
    growth = (cells.select("dataset", "late", "paid", step.alias("step")).groupBy(F.col("dataset").alias("payer"), "step")
              .agg(F.when(before > 0, F.sum("paid") / before).otherwise(1.0).alias("growth")))
    months = (cells.groupBy("dataset", "month")
              .agg(sum0(F.when(F.col("late") <= age, F.col("paid"))).alias("paid"), F.sum("paid").alias("actual"),
                   F.min("late").alias("late")).where(F.col("late") <= age))
    ahead = F.col("dataset").eqNullSafe(F.col("payer")) & (F.col("step") >= age)
    return (months.join(growth, ahead, "left").groupBy("dataset", "month", "paid", "actual")
            .agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"))
            .select("dataset", F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).alias("month"),
                    "paid", (F.col("paid") * F.col("growth")).alias("expected"), "actual"))


ERROR_RANGES = """dataset string, drug_class string, rx_ct long, diff double, diff_low double, diff_high double,
                  per_rx double, per_rx_low double, per_rx_high double"""


def savings_error_ranges(claims: DataFrame, drug_ref: DataFrame, price_list: DataFrame,
                         resamples: int = 2000, seed: int = 1) -> DataFrame:
    """Savings per payer and drug class, with the range in which chance alone could move them.

    The ranges hold 95% of the resamples, in which each claim counts a random number of times (Poisson
    with mean 1), with all its rows.

    Claims whose savings differ by less than 0.2% are counted together first.  How often such a
    cell's claims are drawn is again Poisson, with their number as its mean, so the resamples are
    drawn from a limited number of cells, however many claims there are.
    """
    def ranges(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["rows", "diff"])
        number, rows, diff = (cells[c].to_numpy() for c in ("claims", "rows", "diff"))
        draw = np.random.default_rng(seed)
        sums, counts = np.zeros(resamples), np.zeros(resamples)
        for i in range(0, len(cells), 256):
            part = slice(i, i + 256)
            times = draw.poisson(number[part], (resamples, len(number[part])))
            sums += times @ (diff[part] / number[part])
            counts += times @ rows[part]
        # Limits are values that resamples take: between two of them there may be nothing.
        limits = [0.025, 0.975]
        low, high = np.quantile(sums, limits, method="inverted_cdf")
        some = counts > 0
        rate_low, rate_high = np.quantile(sums[some] / counts[some], limits, method="inverted_cdf")
        total, rx_ct = diff.sum(), int((number * rows).sum())
        return pd.DataFrame([(cells["dataset"].iloc[0], cells["drug_class"].iloc[0], rx_ct, total, low, high,
                              total / rx_ct, rate_low, rate_high)], columns=[f.split()[0] for f in ERROR_RANGES.split(",")])

    size = F.floor(500 * F.log1p(F.abs("diff") / 0.01))
    # The draws are work that the cells' few bytes don't show, so the number of tasks is set here.
    tasks = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (priced_claims(claims, drug_ref, price_list).where(F.col("diff").isNotNull())
            .groupBy("dataset", "drug_class", "claim_id").agg(F.sum("diff").alias("diff"), F.count(F.lit(1)).alias("rows"))
            .groupBy("dataset", "drug_class", "rows", (F.col("diff") < 0).alias("_loss"), size.alias("_size"))
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("diff").alias("diff"))
            .repartition(tasks, "dataset", "drug_class")
            .groupBy("dataset", "drug_class").applyInPandas(ranges, ERROR_RANGES))
