"""What payers pay by: months in which a price moved, and the formula behind generic prices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsavings.operators.pricing import join_drug_ref
from rxsavings.operators.sizing import with_known_size

LEAST_RUN = 3


def level_starts(x: np.ndarray, least: int = LEAST_RUN) -> np.ndarray:
    """Where new levels start in each row of `x`, one series of equal length per row.

    Each series is cut into runs of at least `least` values so that the squared distances from
    the runs' means, plus a charge per cut, add up to the least.  The charge grows with the noise,
    taken from the steps between neighbours.  If several ways cost the same, the one with the fewest cuts
    is taken, then the earliest.  The best way to cut the end of a series is found first, from
    its last values backwards.
    """
    count, n = x.shape
    starts = np.zeros(x.shape, bool)
    if n < 2 * least:
        return starts
    x = x - x.mean(axis=1, keepdims=True)
    charge = (np.diff(x) ** 2).mean(axis=1, keepdims=True) * np.log(n)
    sums = np.pad(x.cumsum(axis=1), ((0, 0), (1, 0)))
    squares = np.pad((x ** 2).cumsum(axis=1), ((0, 0), (1, 0)))
    rounding = 1e-9 * squares[:, -1:]
    cost, cuts, run_end = np.zeros((count, n + 1)), np.zeros((count, n + 1), int), np.full((count, n + 1), n)
    rows = np.arange(count)
    for i in range(n - least, -1, -1):
        ends = np.append(np.arange(i + least, n - least + 1), n)
        spread = squares[:, ends] - squares[:, [i]] - (sums[:, ends] - sums[:, [i]]) ** 2 / (ends - i)
        total = spread + cost[:, ends] + charge * (ends < n)
        number = cuts[:, ends] + (ends < n)
        cheapest = total <= total.min(axis=1, keepdims=True) + rounding
        best = np.where(cheapest, number, n + 1).argmin(axis=1)
        cost[:, i], cuts[:, i], run_end[:, i] = total[rows, best], number[rows, best], ends[best]
    at = run_end[:, 0]
    while (at < n).any():
        open_ = at < n
        starts[rows[open_], at[open_]] = True
        at = run_end[rows, at]
    return starts


def _shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for _, alike in batch.groupby(batch["prices"].map(len)):
            x = np.log(np.stack(alike["prices"].to_list()))
            starts = level_starts(x)
            for i in np.flatnonzero(starts.any(axis=1)):
                at = np.flatnonzero(starts[i])
                levels = [np.exp(run.mean()) for run in np.split(x[i], at)]
                series = alike.iloc[i]
                found += [(series["dataset"], series["ndc"], int(series["months"][a]), before, after)
                          for a, before, after in zip(at, levels, levels[1:])]
        yield pd.DataFrame(found, columns=["dataset", "ndc", "at", "price_before", "price_after"])


def paid_price_shifts(claims: DataFrame) -> DataFrame:
    """Months in which the unit price that a payer pays for a package moved to a new level.

    Claims are first averaged per payer, package and month, so that what follows is at most one
    value per month.  Months without a positive quantity and price are left out, and series too
    short to hold two levels have no shifts.
    """
    at = F.year("dos") * 12 + F.month("dos") - 1
    units = F.round(F.sum("qty"), 3)
    monthly = (claims.where(F.col("ndc").isNotNull() & F.col("qty").isNotNull() & F.col("icp_unit").isNotNull())
               .groupBy("dataset", "ndc", at.alias("at"))
               .agg(units.alias("units"), F.round(F.try_divide(F.sum(F.col("qty") * F.col("icp_unit")), units), 6).alias("price"))
               .where((F.col("units") > 0) & (F.col("price") > 0) & (F.col("price") < float("inf"))))
    series = (monthly.groupBy("dataset", "ndc").agg(F.sort_array(F.collect_list(F.struct("at", "price"))).alias("s"))
              .where(F.size("s") >= 2 * LEAST_RUN)
              .select("dataset", "ndc", F.col("s.at").alias("months"), F.col("s.price").alias("prices")))
    shifts = series.mapInPandas(_shifts, "dataset string, ndc string, at int, price_before double, price_after double")
    return shifts.select("dataset", "ndc", F.floor(F.col("at") / 12).cast("int").alias("year"),
                         (F.col("at") % 12 + 1).alias("month"), "price_before", "price_after")


def least_error_line(cost: np.ndarray, paid: np.ndarray, claims: np.ndarray, near: float) -> tuple[float, float, float]:
    """The multiple and fee with the smallest sum of |paid - multiple * cost - fee * claims|, and that sum.

    For a given multiple the best fee is a weighted median.  The sum is then convex in the
    multiple, so the search closes in on its lowest point from both sides, starting around `near`.
    """
    def best_fee(multiple: float) -> tuple[float, float]:
        left = paid - multiple * cost
        order = np.argsort(left / claims)
        middle = order[np.searchsorted(claims[order].cumsum(), claims.sum() / 2)]
        fee = left[middle] / claims[middle]
        return np.abs(left - fee * claims).sum(), fee

    width, here = 0.01, best_fee(near)[0]
    while min(best_fee(near - width)[0], best_fee(near + width)[0]) < here * (1 - 1e-12):
        width *= 2
    low, high, golden = near - width, near + width, (5 ** 0.5 - 1) / 2
    left, right = high - golden * (high - low), low + golden * (high - low)
    at_left, at_right = best_fee(left)[0], best_fee(right)[0]
    while high - low > 1e-12 * max(1.0, abs(low), abs(high)):
        if at_left <= at_right:
            high, right, at_right = right, left, at_left
            left = high - golden * (high - low)
            at_left = best_fee(left)[0]
        else:
            low, left, at_left = left, right, at_right
            right = low + golden * (high - low)
            at_right = best_fee(right)[0]
    multiple = min((near, left, right), key=lambda m: best_fee(m)[0])
    error, fee = best_fee(multiple)
    return multiple, fee, error


FORMULA = """dataset string, claims long, multiple double, fee double, mean_error double, least double,
             next_multiple double, next_fee double, scale double, proven boolean"""


def payer_pricing_formula(claims: DataFrame, drug_ref: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Each payer's generic prices as a multiple of the benchmark cost plus a fee per prescription.

    The two numbers make the mean absolute difference from what was paid smallest, to within the
    share `tolerance`, so that a few extreme claims can't bend them.

    Every pass over the claims adds them up in cells of similar cost and similar difference from the
    formula so far, never mixing claims above it with claims below.  A payer has a limited number of
    cells, however many its claims.  The error of a formula over the sums of cells is never above its
    error over the claims, so the best formula for the cells shows how far the error could
    still fall.  The passes end when that is within the tolerance for every payer; each begins with the
    formula that was best for the cells before.
    """
    generic = join_drug_ref(claims, drug_ref, ("dataset", "ndc", "qty", "icp_unit", "nadac_unit_reported"))
    rows = with_known_size(
        generic.where((F.col("is_brand") == F.lit(False)) & (F.col("qty") > 0))
        .select("dataset", (F.col("qty") * F.col("nadac_unit_reported")).alias("cost"), (F.col("qty") * F.col("icp_unit")).alias("paid"))
        .dropna(subset=["cost", "paid"]), "generic-amounts")

    def refine(cells: pd.DataFrame) -> pd.DataFrame:
        so_far = cells.iloc[0]
        number = cells["claims"].to_numpy(float)
        multiple, fee, least = least_error_line(cells["cost"].to_numpy(), cells["paid"].to_numpy(), number, so_far["next_multiple"])
        count = number.sum()
        error, least = cells["error"].sum() / count, max(least / count, so_far["least"])
        formula = so_far["next_multiple"], so_far["next_fee"], error
        if so_far["mean_error"] <= error:
            formula = so_far["multiple"], so_far["fee"], so_far["mean_error"]
        # Amounts are known to about nine digits; a smaller error is none.
        nothing = 1e-9 * cells["paid"].abs().sum() / count
        proven = formula[2] <= least * (1 + tolerance) + nothing
        return pd.DataFrame([(so_far["dataset"], int(count), *formula, least, multiple, fee, max(error / 50, nothing), proven)],
                            columns=[field.split()[0] for field in FORMULA.split(",")])

    def cell(amount: Column) -> Column:
        return F.floor(20 * F.log1p(F.abs(amount) / F.col("scale")))

    unknown = F.lit(float("inf"))
    formulas = rows.groupBy("dataset").agg(
        F.lit(0.0).alias("multiple"), F.lit(0.0).alias("fee"), unknown.alias("mean_error"), F.lit(0.0).alias("least"),
        F.lit(0.0).alias("next_multiple"), F.lit(0.0).alias("next_fee"),
        F.greatest(F.avg(F.abs("paid")) / 50, F.lit(1e-9)).alias("scale"))
    while True:
        state = ["multiple", "fee", "mean_error", "least", "next_multiple", "next_fee", "scale"]
        known = formulas.select(F.col("dataset").alias("payer"), *state)
        off = F.col("paid") - F.col("next_multiple") * F.col("cost") - F.col("next_fee")
        cells = (rows.join(known, F.col("dataset").eqNullSafe(F.col("payer")))
                 .groupBy("dataset", *state, (F.col("cost") < 0).alias("_below"), cell(F.col("cost")).alias("_cost"),
                          (off < 0).alias("_under"), cell(off).alias("_off"))
                 .agg(F.count(F.lit(1)).alias("claims"), F.sum("cost").alias("cost"), F.sum("paid").alias("paid"),
                      F.sum(F.abs(off)).alias("error")))
        formulas = with_known_size(cells.groupBy("dataset").applyInPandas(refine, FORMULA), "pricing-formulas")
        if formulas.where(~F.col("proven")).isEmpty():
            return formulas.select("dataset", "claims", "multiple", "fee", "mean_error")
