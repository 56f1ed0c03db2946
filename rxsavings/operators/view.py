"""The report view of saved summaries, and the report filters.

The view adds the saving per row and replaces long class names with short ones before
any filter, so class filters and option lists use the short names.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsavings import schemas
from rxsavings.functions.columns import savings, short_drug_class


def union_summaries(*summaries: DataFrame) -> DataFrame:
    """Several summaries as one, by column name, duplicates kept."""
    rows = [schemas.conform(s) for s in summaries]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def summary_view(summary: DataFrame, datasets: Sequence[str] = ()) -> DataFrame:
    """Chosen datasets (all when none is chosen) with `diff` and short class names.

    The dataset test is on the partition column, so a partitioned store reads only the
    chosen datasets' files.
    """
    rows = summary
    if datasets:
        rows = rows.where(F.col("dataset").isin(list(datasets)))
    rows = schemas.conform(rows)
    return rows.withColumn("drug_class", short_drug_class("drug_class")) \
               .withColumn("diff", savings())


@dataclass(frozen=True)
class SummaryFilter:
    """Report filters.  An empty list filters nothing; `affiliated=None` keeps all rows."""

    datasets: Sequence[str] = field(default_factory=tuple)
    classes: Sequence[str] = field(default_factory=tuple)
    products: Sequence[str] = field(default_factory=tuple)
    affiliated: bool | None = None
    savings_only: bool = False


def filter_affiliation(view: DataFrame, affiliated: bool | None) -> DataFrame:
    """Rows with the chosen affiliation; an unknown affiliation is in neither choice."""
    if affiliated is None:
        return view
    return view.where(F.col("affiliated") == F.lit(bool(affiliated)))


def filter_classes(view: DataFrame, classes: Sequence[str]) -> DataFrame:
    return view.where(F.col("drug_class").isin(list(classes))) if classes else view


def filter_products(view: DataFrame, products: Sequence[str]) -> DataFrame:
    return view.where(F.col("product").isin(list(products))) if products else view


def filter_savings_only(view: DataFrame, savings_only: bool) -> DataFrame:
    """Rows whose prescriptions were cheaper at cost-plus, when asked for."""
    return view.where(F.col("is_less") == F.lit(True)) if savings_only else view


def apply_filters(view: DataFrame, f: SummaryFilter) -> DataFrame:
    """All report filters combined with AND, each skipped when empty."""
    if f.datasets:
        view = view.where(F.col("dataset").isin(list(f.datasets)))
    view = filter_classes(view, f.classes)
    view = filter_products(view, f.products)
    view = filter_affiliation(view, f.affiliated)
    return filter_savings_only(view, f.savings_only)


def filtered_view(summary: DataFrame, f: SummaryFilter) -> DataFrame:
    """The report view of `summary` under `f`."""
    return apply_filters(summary_view(summary, f.datasets), f)
