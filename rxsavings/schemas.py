"""Declared schemas of the input tables and of the savings summary.

Inputs are read with these schemas rather than inferred, so a file with a missing or
retyped column fails at read time instead of producing wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, B, DBL, I, L = (T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType(),
                      T.IntegerType(), T.LongType())

RX_CLAIMS = struct(
    ("claim_id", L), ("dataset", S), ("pharmacy_id", S), ("ndc", S),
    ("drug_name_submitted", S), ("dos", D), ("received_at", T.TimestampType()),
    ("qty", DBL), ("days_supply", I), ("icp_unit", DBL), ("nadac_unit_reported", DBL),
    ("is_affiliated", B))

# Payments and their reversals; `reverses_id` is the payment that a reversal takes back.
CLAIM_TRANSACTIONS = struct(
    ("transaction_id", L), ("claim_id", L), ("reverses_id", L), ("dataset", S), ("pharmacy_id", S),
    ("ndc", S), ("dos", D), ("received_at", T.TimestampType()), ("qty", DBL), ("icp_unit", DBL),
    ("nadac_unit_reported", DBL), ("is_affiliated", B))

# Messages that each state a whole claim as it stands from that revision on.
CLAIM_CHANGES = struct(
    ("change_id", L), ("claim_id", L), ("revision", I), ("is_withdrawn", B), ("patient_id", L),
    ("received_at", T.TimestampType()), ("dataset", S), ("pharmacy_id", S), ("ndc", S), ("dos", D), ("qty", DBL),
    ("days_supply", I), ("icp_unit", DBL), ("nadac_unit_reported", DBL), ("is_affiliated", B))

# Claims typed from paper receipts, with a drug name instead of a package code.
PAPER_CLAIMS = struct(
    ("paper_id", L), ("dataset", S), ("drug_name", S), ("dos", D), ("qty", DBL), ("paid", DBL))

DRUG_REF = struct(
    ("ndc", S), ("gpi", S), ("size", DBL), ("is_brand", B), ("product", S),
    ("gpi_10_generic_name", S), ("gpi_0_category", S), ("labeler_code", S))

PRICE_LIST = struct(
    ("gpi", S), ("size", DBL), ("is_brand", B), ("effective_date", D), ("end_date", D),
    ("unit_price", DBL), ("is_special", B))

NADAC_PRICE = struct(
    ("ndc", S), ("effective_date", D), ("end_date", D), ("unit_price", DBL),
    ("pricing_unit", S), ("as_of_date", D))

PREPRICED_CLAIMS = struct(
    ("claim_id", L), ("dataset", S), ("ndc", S), ("product", S), ("dos", D),
    ("is_cp_listed", B), ("is_brand", B), ("affiliated", B), ("total", DBL),
    ("mc_total", DBL), ("nadac", DBL))

# The reprice feed arrives as CSV; every column is read as text and typed afterwards.
FEED_COLUMNS = ("ndc", "year", "month", "qty", "current_total", "mc_ic", "rx_ct")
REPRICE_FEED = struct(*((name, S) for name in FEED_COLUMNS))

# Saved summaries as older builds wrote them: single-precision amounts, one-byte month.
SAVED_SUMMARY = struct(
    ("dataset", S), ("product", S), ("generic_name", S), ("drug_class", S), ("year", I),
    ("month", T.ByteType()), ("is_less", B), ("affiliated", B), ("total", T.FloatType()),
    ("mc_total", T.FloatType()), ("nadac", T.FloatType()), ("rx_ct", L))

SUMMARY_KEYS = ("dataset", "product", "generic_name", "drug_class", "year", "month",
                "is_less", "affiliated")
SUMMARY_MEASURES = ("total", "mc_total", "nadac", "rx_ct")

# Running headline totals per dataset, as the claim stream keeps them.
DATASET_TOTALS = struct(("dataset", S), ("total", DBL), ("mc_total", DBL), ("rx_ct", L))

# The one summary schema every build writes and every report reads.
SUMMARY = struct(
    ("dataset", S), ("product", S), ("generic_name", S), ("drug_class", S), ("year", I),
    ("month", I), ("is_less", B), ("affiliated", B), ("total", DBL), ("mc_total", DBL),
    ("nadac", DBL), ("rx_ct", L))

TABLES = {
    "rx_claims": RX_CLAIMS,
    "claim_transactions": CLAIM_TRANSACTIONS,
    "claim_changes": CLAIM_CHANGES,
    "paper_claims": PAPER_CLAIMS,
    "drug_ref": DRUG_REF,
    "price_list": PRICE_LIST,
    "nadac_price": NADAC_PRICE,
    "prepriced_claims": PREPRICED_CLAIMS,
    "reprice_feed": REPRICE_FEED,
    "summary_files": SAVED_SUMMARY,
}


def conform(df: DataFrame, schema: T.StructType = SUMMARY) -> DataFrame:
    """Select `schema`'s columns in order, cast to its types; fail if any is missing."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def column_matching(df: DataFrame, fragment: str) -> str:
    """The single column whose name contains `fragment`; anything else is an error."""
    matches = [name for name in df.columns if fragment in name]
    if len(matches) != 1:
        raise ValueError(
            f"expected exactly one column containing {fragment!r}, found {matches}")
    return matches[0]


def select_by_pattern(df: DataFrame, *fragments: str) -> list[Column]:
    """Columns whose names contain any of the fragments, in the frame's order."""
    return [F.col(name) for name in df.columns if any(f in name for f in fragments)]


def downcast_floats(df: DataFrame) -> DataFrame:
    """Narrow every double column to single precision, as older summaries were stored."""
    doubles = {f.name: F.col(f.name).cast("float") for f in df.schema.fields
               if isinstance(f.dataType, T.DoubleType)}
    return df.withColumns(doubles) if doubles else df
