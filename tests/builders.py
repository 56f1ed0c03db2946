"""Small hand-made tables for rule tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from rxsavings import schemas

D = dt.date


def claims(spark, rows):
    """rows: (ndc, dos, qty, icp_unit, nadac_unit_reported, is_affiliated[, dataset, claim_id])."""
    full = []
    for i, r in enumerate(rows):
        ndc, dos, qty, icp, nadac, aff = r[:6]
        dataset = r[6] if len(r) > 6 else "payer_a"
        claim_id = r[7] if len(r) > 7 else i + 1
        received = dt.datetime.combine(dos, dt.time(12)) if dos else None
        full.append((claim_id, dataset, "PH000001", ndc, "made-up drug", dos, received,
                     qty, 30, icp, nadac, aff))
    return spark.createDataFrame(full, schemas.RX_CLAIMS)


def drug_ref(spark, rows):
    """rows: (ndc, gpi, is_brand, product, generic_name, category[, size])."""
    full = [(r[0], r[1], r[6] if len(r) > 6 else 30.0, r[2], r[3], r[4], r[5], r[0][:5])
            for r in rows]
    return spark.createDataFrame(full, schemas.DRUG_REF)


def price_list(spark, rows):
    """rows: (gpi, effective_date, end_date, unit_price, is_special[, size, is_brand])."""
    full = [(r[0], r[5] if len(r) > 5 else 30.0, r[6] if len(r) > 6 else False,
             r[1], r[2], r[3], r[4]) for r in rows]
    return spark.createDataFrame(full, schemas.PRICE_LIST)


def summary(spark, rows):
    """rows in the summary's column order."""
    return spark.createDataFrame(rows, schemas.SUMMARY)


# The worked example: three packages, five price versions, nine claims.
EXAMPLE_DRUGS = [
    ("N1", "G1", False, "alpha 10mg", "alpha", "Cardiovascular Agents (31-40)"),
    ("N2", "G2", False, "beta 5mg", "beta", "Unlisted Class (00-00)"),
    ("N3", "G1", True, "Alphax", "alpha", "Cardiovascular Agents (31-40)"),
]
EXAMPLE_PRICES = [
    ("G1", D(2023, 6, 1), D(2023, 12, 31), 0.10, False),
    ("G1", D(2024, 1, 1), D(2024, 5, 14), 0.20, False),
    ("G1", D(2024, 5, 15), D(2024, 12, 31), 0.30, None),
    ("G2", D(2024, 5, 15), D(2024, 12, 31), 2.00, True),
    ("G2", D(2025, 1, 1), None, 2.50, True),
]
EXAMPLE_CLAIMS = [
    ("N1", D(2023, 3, 1), 30.0, 1.00, 0.05, True),
    ("N1", D(2024, 5, 14), 30.0, 1.10, 0.05, False),
    ("N1", D(2024, 5, 15), 30.0, 0.50, None, False),
    ("N2", D(2024, 6, 10), 30.0, 50.00, 1.00, None),
    ("N2", D(2024, 6, 20), 35.0, 4.00, 1.00, True),
    ("N2", D(2025, 2, 1), 30.0, 50.00, 1.00, True),
    ("N3", D(2024, 6, 1), 30.0, 9.00, 1.00, True),
    ("N9", D(2024, 6, 1), 30.0, 1.00, 1.00, True),
    ("N1", D(2022, 12, 30), 30.0, 1.00, 0.05, True),
]


def example(spark):
    return (claims(spark, EXAMPLE_CLAIMS), drug_ref(spark, EXAMPLE_DRUGS),
            price_list(spark, EXAMPLE_PRICES))
