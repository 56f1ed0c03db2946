"""Savings reports over the report view (`view.summary_view`).

The view's keys need not be unique (saved summaries repeat keys), so every report
aggregates again.  Sums ignore NULL and are 0 when there is nothing to add.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsavings.functions.columns import (BENCHMARK_FEES, DEFAULT_BENCHMARK_FEE,
                                         benchmark_plus_fee, count_label,
                                         count_sum, dollars_label, money_label, month_start,
                                         per_prescription, sum0)
from rxsavings.operators.ordering import number_in_order, top_n, top_n_per_group
from rxsavings.operators.view import (SummaryFilter, filter_affiliation, filter_classes,
                                      filtered_view, summary_view)
from rxsavings.session import ensure_checkpoint_dir

METRICS = ("total", "diff", "per_rx")


def _money(*names: str) -> list[Column]:
    return [sum0(n).alias(n) for n in names]


def grand_totals(view: DataFrame) -> DataFrame:
    """One row with the sum of every measure; also one row for an empty view."""
    return view.agg(*_money("total", "mc_total", "nadac"), count_sum().alias("rx_ct"),
                    sum0("diff").alias("diff"))


def kpi_summary(view: DataFrame) -> DataFrame:
    """Headline totals with the dashboard's display labels, in one row."""
    sums = view.agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"))
    return (sums.withColumn("per_rx", per_prescription("diff", "rx_ct"))
            .withColumns({
                "total_label": money_label("total"),
                "mc_total_label": money_label("mc_total"),
                "diff_label": money_label("diff"),
                "rx_ct_label": count_label("rx_ct"),
                "per_rx_label": dollars_label("per_rx"),
            }))


def totals_by_generic(view: DataFrame) -> DataFrame:
    """Saving, spend, cost-plus charge, prescriptions and saving per prescription per generic."""
    return (view.groupBy("generic_name")
            .agg(*_money("diff", "total", "mc_total"), count_sum().alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct")))


def totals_by_class_generic(view: DataFrame) -> DataFrame:
    """Saving, spend and prescriptions per (drug class, generic)."""
    return (view.groupBy("drug_class", "generic_name")
            .agg(*_money("diff", "total"), count_sum().alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct")))


def _metric_order(metric: str) -> list[Column]:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    return [F.col(metric).desc_nulls_last(), F.col("generic_name").asc_nulls_last()]


def top_drugs_by_metric(view: DataFrame, metric: str = "diff", n: int = 10) -> DataFrame:
    """The `n` generics with the largest `metric`; ties by name, NULL metric last."""
    ranked = top_n(totals_by_generic(view), n, _metric_order(metric))
    return ranked.select("rank", "generic_name", "diff", "total", "mc_total", "rx_ct", "per_rx")


def top_saving_drugs(view: DataFrame, n: int = 10) -> DataFrame:
    """The ten generics with the largest total saving, smallest first; rank 1 saves most."""
    return top_drugs_by_metric(view, "diff", n).orderBy(F.desc("rank"))


def top_saving_drugs_by_class(view: DataFrame, n: int = 10) -> DataFrame:
    """Within each drug class, the `n` generics with the largest saving."""
    ranked = top_n_per_group(totals_by_class_generic(view), ["drug_class"], n,
                             _metric_order("diff"))
    return ranked.select("drug_class", "rank", "generic_name", "diff", "total", "rx_ct",
                         "per_rx")


def class_share(view: DataFrame, metric: str = "diff") -> DataFrame:
    """Each class's value of `metric` and its share of the non-negative class values.

    The value is summed over the class's generics, so for `per_rx` it is a sum of
    rounded averages, as the class chart shows it.
    """
    _metric_order(metric)
    by_class = (totals_by_class_generic(view).groupBy("drug_class")
                .agg(F.sum(metric).cast("double").alias("value")))
    # One row per class: the window over all classes sees only those few rows.
    positive = F.sum(F.when(F.col("value") >= 0, F.col("value"))).over(Window.partitionBy())
    share = F.when(F.col("value") >= 0, F.try_divide(F.col("value"), positive))
    return by_class.withColumn("share", share)


def totals_by_month(view: DataFrame) -> DataFrame:
    """Paid, cost-plus and benchmark totals and prescriptions per month present."""
    return (view.groupBy(month_start().alias("dos"))
            .agg(*_money("total", "mc_total", "nadac"), count_sum().alias("rx_ct")))


def _with_benchmark_fee(view: DataFrame, fee: int) -> DataFrame:
    return (view.where(F.col("nadac").isNotNull())
            .withColumn("nadac", benchmark_plus_fee("nadac", "rx_ct", fee)))


def monthly_spend(view: DataFrame, fee: int = DEFAULT_BENCHMARK_FEE) -> DataFrame:
    """Monthly spend as paid, at cost-plus, and at benchmark plus `fee` per prescription.

    Rows without a benchmark cost are left out of all three series.
    """
    return (_with_benchmark_fee(view, fee).groupBy(month_start().alias("dos"))
            .agg(*_money("total", "mc_total", "nadac")).orderBy("dos"))


def monthly_spend_by_class(view: DataFrame, fee: int = DEFAULT_BENCHMARK_FEE) -> DataFrame:
    """The monthly spend series per drug class."""
    return (_with_benchmark_fee(view, fee)
            .groupBy("drug_class", month_start().alias("dos"))
            .agg(*_money("total", "mc_total", "nadac")))


def fee_sensitivity(view: DataFrame, fees: Iterable[int] = BENCHMARK_FEES) -> DataFrame:
    """The monthly spend series for every allowed benchmark fee.

    The months are aggregated once; the fee enters linearly (benchmark plus fee times
    prescriptions), so each fee's series is derived from the same monthly sums.
    """
    fees = [int(f) for f in fees]
    monthly = (view.where(F.col("nadac").isNotNull())
               .groupBy(month_start().alias("dos"))
               .agg(*_money("total", "mc_total", "nadac"), count_sum().alias("rx_ct")))
    return (monthly.withColumn("fee", F.explode(F.array(*[F.lit(f) for f in fees])))
            .select("fee", "dos", "total", "mc_total",
                    (F.col("nadac") + F.col("rx_ct") * F.col("fee")).alias("nadac")))


def average_charge(view: DataFrame) -> DataFrame:
    """Average charge per prescription as paid and at cost-plus, as (variable, value)."""
    sums = view.agg(*_money("total", "mc_total"), count_sum().alias("rx_ct"))
    ratios = sums.select(F.try_divide("total", "rx_ct").alias("total"),
                         F.try_divide("mc_total", "rx_ct").alias("mc_total"))
    return unpivot_measures(ratios, [], ["total", "mc_total"], "variable", "value")


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and measure, values as double."""
    wide = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(list(ids), list(measures), name, value)


def savings_by_dataset(view: DataFrame) -> DataFrame:
    """Headline totals per dataset, with money labels."""
    return (view.groupBy("dataset")
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct"))
            .withColumns({"total_label": money_label("total"),
                          "diff_label": money_label("diff")}))


def savings_by_affiliation(view: DataFrame) -> DataFrame:
    """Totals at affiliated, non-affiliated and unknown pharmacies."""
    less = F.when(F.col("is_less") == F.lit(True), F.col("rx_ct")).otherwise(F.lit(0))
    return (view.groupBy("affiliated")
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"),
                 count_sum(less).alias("less_rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct"))
            .select("affiliated", "total", "mc_total", "diff", "rx_ct", "per_rx", "less_rx_ct"))


def drug_class_options(summary: DataFrame, datasets: Sequence[str] = (),
                       affiliated: bool | None = None) -> DataFrame:
    """Class choices for the chosen datasets and affiliation, numbered NULL first."""
    view = filter_affiliation(summary_view(summary, datasets), affiliated)
    return number_in_order(view.select("drug_class").distinct(),
                           F.col("drug_class").asc_nulls_first())


def product_options(summary: DataFrame, datasets: Sequence[str] = (),
                    affiliated: bool | None = None,
                    classes: Sequence[str] = ()) -> DataFrame:
    """Product choices cascading from datasets, affiliation and classes, NULL first."""
    view = filter_classes(filter_affiliation(summary_view(summary, datasets), affiliated),
                          classes)
    return number_in_order(view.select("product").distinct(),
                           F.col("product").asc_nulls_first())


def report_grain(view: DataFrame) -> DataFrame:
    """The view totalled per (class, generic, month, benchmark known), in the view's columns.

    Every dashboard report is a sum over these groups, so one aggregation of the view
    serves them all; rows without a benchmark cost keep a NULL `nadac`, so the monthly
    spend series still leaves them out.
    """
    return (view.groupBy("drug_class", "generic_name", "year", "month",
                         F.col("nadac").isNull().alias("_no_benchmark"))
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"),
                 F.sum("nadac").alias("nadac"))
            .drop("_no_benchmark"))


def savings_report(summary: DataFrame, f: SummaryFilter = SummaryFilter(),
                   fee: int = DEFAULT_BENCHMARK_FEE, metric: str = "diff") -> DataFrame:
    """One dashboard refresh under `f`, every report stacked as (report, key, measure, value).

    The filtered view is aggregated once to `report_grain` and checkpointed, so the five
    reports read that small aggregate instead of scanning the summary five times.
    """
    ensure_checkpoint_dir(summary.sparkSession)
    view = report_grain(filtered_view(summary, f)).checkpoint(eager=True)

    def stack(report: str, df: DataFrame, key: Column | None, measures: Sequence[str]):
        keyed = df.withColumn("key", (key if key is not None else F.lit(None)).cast("string"))
        return (unpivot_measures(keyed, ["key"], measures, "measure", "value")
                .select(F.lit(report).alias("report"), "key", "measure", "value"))

    parts = [
        stack("kpi", kpi_summary(view), None, ["total", "mc_total", "diff", "rx_ct", "per_rx"]),
        stack("class_share", class_share(view, metric), F.col("drug_class"), ["value", "share"]),
        stack("top_drugs", top_saving_drugs(view), F.col("generic_name"),
              ["rank", "diff", "total", "mc_total", "rx_ct", "per_rx"]),
        stack("monthly", monthly_spend(view, fee), F.date_format("dos", "yyyy-MM-dd"),
              ["total", "mc_total", "nadac"]),
        stack("average", average_charge(view), F.col("variable"), ["value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_cube(view: DataFrame) -> DataFrame:
    """Headline totals for every choice of dataset, class, affiliation and savings filter.

    The view is totalled once per combination of the four columns.  Each of these few rows
    then counts in every choice that keeps it: its own value and "all".
    """
    kept = (view.groupBy("dataset", "drug_class", "affiliated", "is_less")
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct")))

    def own_or_all(column: str, flag: str) -> Column:
        value = F.col(column)
        return F.inline(F.array(
            F.struct(F.lit(True).alias(flag), F.lit(None).cast("string").alias(f"_{column}")),
            F.struct(F.lit(False).alias(flag), value.alias(f"_{column}"))))

    affiliation = F.array(F.lit("All"), F.when(F.col("affiliated"), F.lit("Affiliated"))
                          .when(~F.col("affiliated"), F.lit("Non-Affiliated")))
    savings_only = F.array(F.lit(False), F.when(F.col("is_less"), F.lit(True)))
    choices = (kept.select("*", own_or_all("dataset", "all_datasets"))
               .select("*", own_or_all("drug_class", "all_classes"))
               .select("*", F.explode(F.array_compact(affiliation)).alias("affiliation"))
               .select("*", F.explode(F.array_compact(savings_only)).alias("savings_only")))
    return (choices.groupBy("all_datasets", F.col("_dataset").alias("dataset"), "all_classes",
                            F.col("_drug_class").alias("drug_class"), "affiliation", "savings_only")
            .agg(*_money("total", "mc_total", "diff"), count_sum().alias("rx_ct"))
            .withColumn("per_rx", per_prescription("diff", "rx_ct")))


def publishable_summary(view: DataFrame, least: int = 11) -> DataFrame:
    """Monthly class totals for publication, with small groups withheld.

    Groups with fewer than `least` prescriptions are withheld, and then the smallest others of the
    same payer and month, until those withheld are at least two and hold `least` prescriptions
    together, so that none can be worked out from the month's total.  A withheld row has no measures.
    """
    month = ("dataset", "year", "month")
    measures = ("total", "mc_total", "diff")

    def totals(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(*[sum0(m).alias(m) for m in measures], count_sum().alias("rx_ct"))

    classes = totals(view, *month, "drug_class")
    own = F.col("rx_ct") < least
    # From the smallest up, a class is withheld while those before it do not yet hide each other.
    before = (Window.partitionBy(*month).orderBy("rx_ct", F.asc_nulls_last("drug_class"))
              .rowsBetween(Window.unboundedPreceding, -1))
    alone = (F.count("*").over(before) < 2) | (F.coalesce(F.sum("rx_ct").over(before), F.lit(0)) < least)
    withheld = own | (F.max(own).over(Window.partitionBy(*month)) & alone)
    rows = (classes.select(*month, F.lit(False).alias("all_classes"), "drug_class", withheld.alias("withheld"), *measures, "rx_ct")
            .unionByName(totals(classes, *month).select(
                *month, F.lit(True).alias("all_classes"), F.lit(None).cast("string").alias("drug_class"),
                own.alias("withheld"), *measures, "rx_ct")))
    return rows.select(*month, "all_classes", "drug_class", "withheld",
                       *[F.when(~F.col("withheld"), F.col(m)).alias(m) for m in (*measures, "rx_ct")])
