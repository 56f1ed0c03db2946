"""The summary follows corrections in any order.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from rxsavings import schemas
from rxsavings.streaming import claims_stream, corrections_stream
from tests import builders
from tests.builders import D


def test_corrections_move_withdraw_and_restore_claims(spark):
    root = tempfile.mkdtemp(prefix="corrections-", dir="/tmp")
    drugs, prices = builders.drug_ref(spark, builders.EXAMPLE_DRUGS), builders.price_list(spark, builders.EXAMPLE_PRICES)
    store = claims_stream.monthly_store(spark, f"{root}/store")

    def message(change, claim, revision, day, paid, withdrawn=False, ndc="N1"):
        return (change, claim, revision, withdrawn, 1, dt.datetime(2025, 1, 1), "payer", "PH1", ndc, day, 10.0, 30, paid, None, True)

    def after(*messages):
        spark.createDataFrame(list(messages), schemas.CLAIM_CHANGES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        corrections_stream.start_corrections_stream(spark, f"{root}/landing", drugs, prices, store, f"{root}/checkpoint").awaitTermination()
        return sorted((r.month, r.total, r.mc_total, r.rx_ct) for r in corrections_stream.corrected_summary(store).collect())

    june, july = D(2024, 6, 1), D(2024, 7, 1)
    # 10 units cost 3.00 at 0.30 each, plus a fee of 10.
    first = message(1, 1, 1, june, 5.0)
    assert after(first, message(2, 2, 1, june, 6.0)) == [(6, 110.0, 26.0, 2)]
    # Claim 1 moves to July; the message sent again changes nothing, nor does an outdated revision.
    assert after(message(5, 1, 3, july, 7.0), first, message(4, 1, 2, june, 9.0)) == [(6, 60.0, 13.0, 1), (7, 70.0, 13.0, 1)]
    # Claim 2 is withdrawn and leaves its month empty; claim 3 is withdrawn before its first version arrives.
    assert after(message(6, 2, 2, june, 6.0, True), message(8, 3, 2, june, 6.0, True)) == [(7, 70.0, 13.0, 1)]
    # Claim 2 comes back; of two messages with the same revision the later one holds.
    assert after(message(7, 3, 1, june, 6.0), message(10, 2, 3, june, 8.0), message(9, 2, 3, june, 99.0)) == [(6, 80.0, 13.0, 1), (7, 70.0, 13.0, 1)]
    # A package that can't be priced takes the claim out.
    assert after(message(11, 1, 4, july, 7.0, ndc="N9")) == [(6, 80.0, 13.0, 1)]
