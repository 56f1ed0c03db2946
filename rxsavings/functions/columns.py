"""Column expressions: pricing rules, recoding, rounding and display labels.

Everything here returns a `Column`, so it stays inside Spark's generated code.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price versions that started before the cut-off are treated as starting on the floor
# date, so that claims from the start of the claim history find a cost-plus price.
PRICE_CUTOFF = dt.date(2024, 5, 15)
PRICE_FLOOR = dt.date(2022, 12, 31)

# Dispensing fee added to every cost-plus charge: the standard fee, and the higher fee
# for specialty items.
STANDARD_FEE = 10
SPECIALTY_FEE = 70

# Fees a user may add per prescription to the benchmark cost in the monthly spend report.
BENCHMARK_FEES = range(1, 21)
DEFAULT_BENCHMARK_FEE = 10

# Long therapeutic class names and the short names the reports show.  Matching is exact:
# other spellings, including case or spacing variants, are left as they are.
DRUG_CLASS_SHORT_NAMES = {
    "Antihistamines/Nasal Agents/Cough & Cold/Respiratory/Misc (41-45)": "Cold/Cough/Allergy",
    "Neuromuscular Agents (72-76)": "Neuromuscular",
    "Gastrointestinal Agents (46-52)": "Stomach/GI",
    "Anti-Infective Agents (01-16)": "Anti-Infective",
    "Endocrine and Metabolic Agents (22-30)": "Thyroid/Metabolic",
    "ADHD/Anti-Narcolepsy /Anti-Obesity/Anorexiant Agents (61-61)": "ADHD/Obesity/Anorexiant",
    "Nutritional Products (77-81)": "Nutritional",
    "Central Nervous System Agents (57-60)": "Central Nervous System",
    "Genitourinary Antispasmodics/Vaginal Products/Misc (53-56)": "Genitourinary",
    "Hematological Agents (82-85)": "Blood/Hematological",
    "Psychotherapeutic and Neurological Agents - Miscellaneous (62-63)": "Parkinson/Neurological",
    "Miscellaneous Products (92-99)": "Miscellaneous",
    "Dermatological/Anorectal/Mouth-Throat/Dental/Ophthalmic/Otic (86-91)": "Dermatological/ENT",
    "Analgesic/Anti-Inflammatory/Migraine/Gout Agents/Anesthetics (64-71)": "Analgesic/Anesthetics",
    "Antineoplastic Agents and Adjunctive Therapies (21-21)": "Cancer",
    "Cardiovascular Agents (31-40)": "Cardiovascular",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def backdated(effective_date: str | Column, cutoff: dt.date = PRICE_CUTOFF,
              floor: dt.date = PRICE_FLOOR) -> Column:
    """Start date after backdating: any start before `cutoff` becomes `floor`."""
    d = col(effective_date)
    return F.when(d < F.lit(cutoff), F.lit(floor)).otherwise(d)


def dispensing_fee(is_special: str | Column, standard: int = STANDARD_FEE,
                   specialty: int = SPECIALTY_FEE) -> Column:
    """The specialty fee when the flag is true; the standard fee when false or unknown."""
    return F.when(col(is_special), F.lit(specialty)).otherwise(F.lit(standard))


def is_cheaper(mc_total: str | Column = "mc_total", total: str | Column = "total") -> Column:
    """Cost-plus strictly cheaper than what was paid; NULL when either is unknown."""
    return col(mc_total) < col(total)


def savings(total: str | Column = "total", mc_total: str | Column = "mc_total") -> Column:
    """What the cost-plus price would have saved; negative when it costs more."""
    return col(total) - col(mc_total)


def short_drug_class(drug_class: str | Column = "drug_class",
                     mapping: dict[str, str] | None = None) -> Column:
    """Short class name where the long name matches exactly; any other value unchanged."""
    mapping = DRUG_CLASS_SHORT_NAMES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    c = col(drug_class)
    return F.coalesce(F.try_element_at(lookup, c), c)


def month_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First day of the month; an impossible month fails the job in any SQL mode."""
    m = col(month)
    bad = F.concat(F.lit("no such month: "), col(year).cast("string"), F.lit("-"), m.cast("string"))
    return F.when(~m.between(1, 12), F.raise_error(bad)).otherwise(
        F.make_date(col(year), m, F.lit(1)))


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so that calendar-month distances are differences."""
    return col(year).cast("int") * 12 + col(month).cast("int") - 1


def round_half_away(x: str | Column, places: int = 2) -> Column:
    """Round a double to `places` decimals, halves away from zero, on the scaled value."""
    scale = 10 ** places
    return F.round(col(x) * scale, 0) / scale


def benchmark_plus_fee(nadac: str | Column = "nadac", rx_ct: str | Column = "rx_ct",
                       fee: int = DEFAULT_BENCHMARK_FEE) -> Column:
    """Benchmark cost with a dispensing fee added per prescription."""
    return col(nadac) + col(rx_ct) * F.lit(fee)


def per_prescription(amount: str | Column, rx_ct: str | Column) -> Column:
    """Amount per prescription in cents; NULL when there are no prescriptions."""
    return round_half_away(F.try_divide(col(amount).cast("double"), col(rx_ct)))


def sum0(c: str | Column, zero_type: str = "double") -> Column:
    """Sum ignoring NULL, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast(zero_type))


def count_sum(c: str | Column = "rx_ct") -> Column:
    """Sum of a count column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("bigint")


def decimal_text(x: str | Column) -> Column:
    """A two-decimal double as plain text with at least one decimal: 1000.0, 1.25, -25000000.0."""
    return F.call_function("format_number", col(x), F.lit("0.0#"))


def money_label(value: str | Column) -> Column:
    """Dashboard money label: $1.23M from a million, $1.23K from a thousand, else $1.23.

    The thresholds are tested on the signed, unrounded value, so large negative amounts
    are never shortened.
    """
    v = col(value)
    return (F.when(v >= 1_000_000, F.concat(F.lit("$"), decimal_text(round_half_away(v / 1_000_000)), F.lit("M")))
            .when(v >= 1_000, F.concat(F.lit("$"), decimal_text(round_half_away(v / 1_000)), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), decimal_text(round_half_away(v)))))


def count_label(n: str | Column) -> Column:
    """Whole number with comma grouping: 1,234,567."""
    return F.format_number(col(n), 0)


def dollars_label(x: str | Column) -> Column:
    """Dollar amount with comma grouping and one or two decimals: $1,234.5."""
    return F.concat(F.lit("$"), F.call_function("format_number", col(x), F.lit("#,##0.0#")))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))


def is_package_code(ndc: str | Column) -> Column:
    """Exactly eleven ASCII digits."""
    c = col(ndc)
    return (F.length(c) == 11) & ~c.rlike("[^0-9]")
