"""Repair of chat conversations whose turns are missing, repeated, cut off or misattributed.

A conversation is sound when its roles read: perhaps a system turn, then user and assistant in
alternation, ending with the assistant.  Turns may be kept, given another role, deleted, or
inserted empty, each at a cost; the cheapest edits are found by dynamic programming over the
few states that the order of roles allows.

Conversations are cut into chunks, so that a long one is worked on by many tasks.  What the
rest of a conversation costs from each state is only known once all later chunks are done.
Every chunk therefore starts from a guess.  Then chunks whose successor came out otherwise are
worked out again, until all agree.  Costs that differ by the same amount in every state lead to
the same edits, and a few turns are enough to bring any guess to that point, so hardly a chunk
is worked out more than twice.  Each chunk lists its edits for every state it can be entered
in, and the lists are put together from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsavings.llm.tables import written

CHUNK_BITS = 10  # a chunk has up to 2^10 turns
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# Roles so far: none, system alone, user last, assistant last.  Only the first and last may end.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user or assistant turn leads to, whichever of them is due.
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
END = (0, 2 * INSERT, INSERT, 0)
Costs = tuple[int, int, int, int]


def state_after(state: int, role: str) -> int | None:
    """The state that a kept turn leads to; None where its role is out of order."""
    if role == "s":
        return SYSTEM if state == EMPTY else None
    due = DUE[state]
    return due if role == NAMES[due][0] else None


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return costs


def _choices(turn: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what can become of a turn, in the order of the edits' names.

    A turn is the initial of its role, in upper case if its text is cut off, or "-" if it has
    to go.
    """
    found = [("D", DELETE, state)]
    if turn != "-":
        extra = CUT_OFF if turn.isupper() else 0
        kept = state_after(state, turn.lower())
        if kept is not None:
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, DUE[state]))
    return found


def costs_before(turns: str, after: Costs) -> list[list[int]]:
    """For every turn of a chunk, and its end, what the rest costs from each state."""
    costs = [list(after)]
    for turn in reversed(turns):
        rest = costs[-1]
        costs.append(_with_inserts([min(cost + rest[to] for _, cost, to in _choices(turn, state))
                                    for state in range(4)]))
    return costs[::-1]


@lru_cache(100_000)
def entry_costs(turns: str, after: Costs) -> Costs:
    """What a chunk and all after it cost from each state, less the smallest of the four."""
    first = costs_before(turns, after)[0]
    return tuple(cost - min(first) for cost in first)


@lru_cache(100_000)
def cheapest_edits(turns: str, after: Costs, last: bool) -> list[tuple[str, int, int]]:
    """(edits, cost, last state) of a chunk for each state it can be entered in.

    Of equally cheap edits the first in alphabetical order are taken.  Turns missing at the end
    are inserted by the `last` chunk only; elsewhere the next chunk does so.
    """
    costs, out = costs_before(turns, after), []
    for state in range(4):
        edits, spent, place = [], 0, 0
        while place < len(turns) or last and costs[place][state] > 0:
            choices = [(*choice, 1) for choice in _choices(turns[place], state)] if place < len(turns) else []
            choices.append(("I", INSERT, DUE[state], 0))
            edit, cost, state, step = min(c for c in choices if c[1] + costs[place + c[3]][c[2]] == costs[place][state])
            edits.append(edit)
            spent, place = spent + cost, place + step
        out.append(("".join(edits), spent, state))
    return out


def _chunks(turns: DataFrame) -> DataFrame:
    """One row per chunk of a conversation: its turns in order, and counts of their faults.

    Each turn is one letter: in `codes` as `_choices` takes it, in `roles` the plain initial.
    """
    ordered = written(
        turns.repartitionByRange("conv_id", "turn", "role", "text")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
                (~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).alias("blank"),
                F.rlike("text", F.lit(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z")).alias("cut"),
                F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("content"),
                F.monotonically_increasing_id().alias("place")), "turns")
    repeated = written(ordered.where("not blank").groupBy("conv_id", "content")
                       .agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-turns")
    t, r = ordered.alias("t"), repeated.alias("r")
    same = F.col("t.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("t.content") == F.col("r.content"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(F.col("cut"), "truncated").otherwise(""))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper("role")).otherwise(F.col("role")))
    return (t.join(r, same, "left").select("t.conv_id", "place", "turn", role.alias("role"), fault.alias("fault"))
            .groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk"))
            .agg(F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "role", "turn"))).alias("rows"),
                 *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
            .select("conv_id", "chunk", "blank", "duplicate", "truncated",
                    F.array_join("rows.code", "").alias("codes"), F.array_join("rows.role", "").alias("roles"),
                    F.array_compact(F.array_distinct("rows.turn")).alias("turns")))


def _agreed(chunks: DataFrame) -> DataFrame:
    """The chunks with the costs `after` each, worked out again until neighbours agree."""
    @F.pandas_udf("array<int>")
    def before(codes: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([list(entry_costs(turns, tuple(costs))) for turns, costs in zip(codes, after)])

    end = F.array(*map(F.lit, END))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    rest = chunks.columns
    table = written(chunks.select(*rest, end.alias("after"), before("codes", end).alias("before")), "chunk-costs")
    while True:
        told = table.select(*rest, "after", F.coalesce(F.lead("before").over(order), end).alias("told"),
                            F.lead("chunk").over(order).isNull().alias("last"))
        table = written(told.select(*rest, "last", (F.col("told") != F.col("after")).alias("changed"),
                                    F.col("told").alias("after"), before("codes", "told").alias("before")), "chunk-costs")
        if table.where("changed").isEmpty():
            return table


def _spaces(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def cheapest_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of `turns` (conv_id, turn, role, text), and its repair.

    Returns per conv_id: gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated (turns by their first fault: no text, role and text seen earlier, no
    full stop, question or exclamation mark at the end); illegal (neighbours whose roles do not
    follow each other); cost, and audit: the edits' initials in order, for Keep, Rerole, Delete
    and Insert.  Blank and duplicate turns are always deleted.  Of equally cheap repairs the
    alphabetically first is taken.

    Turns are in order of their number (null first), then role, then text.  A null role or text
    counts as one space; rows with a null conv_id form one conversation.  Other columns are ignored.
    """
    @F.pandas_udf("edits array<string>, costs array<long>, states array<int>")
    def edits(codes: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
        found = [zip(*cheapest_edits(turns, tuple(costs), bool(end))) for turns, costs, end in zip(codes, after, last)]
        return pd.DataFrame([[list(part) for part in chunk] for chunk in found], columns=["edits", "costs", "states"])

    @F.pandas_udf("gaps long, illegal long, cost long, audit string")
    def joined(conversations: pd.Series) -> pd.DataFrame:
        out = []
        for chunks in conversations:
            state, cost, audit, numbers, low, high = EMPTY, 0, [], 0, None, None
            for chunk in chunks:
                audit.append(chunk["edits"]["edits"][state])
                cost += chunk["edits"]["costs"][state]
                state = chunk["edits"]["states"][state]
                if len(turns := chunk["turns"]):
                    numbers += len(turns) - (high == turns[0])
                    low, high = turns[0] if low is None else low, turns[-1]
            roles = "".join(chunk["roles"] for chunk in chunks)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            out.append((0 if low is None else high - low + 1 - numbers, illegal, cost, "".join(audit)))
        return pd.DataFrame(out, columns=["gaps", "illegal", "cost", "audit"])

    chunks = _agreed(_chunks(_spaces(turns))).withColumn("edits", edits("codes", "after", "last"))
    faults = ("blank", "duplicate", "truncated")
    return (chunks.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("chunk", "edits", "turns", "roles"))).alias("chunks"),
                 *[F.sum(f).alias(f) for f in faults])
            .select("conv_id", *faults, joined("chunks").alias("found"))
            .select("conv_id", "found.gaps", *faults, "found.illegal", "found.cost", "found.audit"))


def _in_order(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a first row with its edits (no role)."""
    first = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                           F.col("audit").alias("text"))
    return (first.unionByName(_spaces(turns).withColumn("turn", F.col("turn").cast("long")))
            .withColumn("later", F.col("role").isNotNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "later", "turn", "role", "text")
            .select(F.col("conv_id").cast("string"), "role", "text"))


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, str | None, str]]:
    """(conv_id, role, text) of every turn after the edits; a new conversation starts with a null role."""
    edits, place, state = "", 0, EMPTY
    for part in batches:
        for conversation, role, text in zip(part.conv_id, part.role, part.text):
            if role is None:
                edits, place, state = text, 0, EMPTY
                yield conversation, None, ""
            else:
                edit, place = edits[place], place + 1
                if edit != "D":
                    state = state_after(state, role[:1]) if edit == "K" else DUE[state]
                    yield conversation, role if edit == "K" else NAMES[state], text
            while edits[place:place + 1] == "I":
                place, state = place + 1, DUE[state]
                yield conversation, NAMES[state], ""


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while some := list(islice(rows, 1000)):
        yield pd.DataFrame(some, columns=columns)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) after the edits of `cheapest_repairs`, turns numbered from 0."""
    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        number = 0
        for conversation, role, text in _edited(batches):
            if role is None:
                number = 0
            else:
                yield conversation, number, role, text
                number += 1

    kind = turns.schema["conv_id"].dataType
    return (_in_order(turns, repairs).mapInPandas(
        lambda batches: _frames(numbered(batches), ["conv_id", "turn", "role", "text"]),
        "conv_id string, turn long, role string, text string").withColumn("conv_id", F.col("conv_id").cast(kind)))


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over the lines `role:text` of each repaired conversation.

    A digest reads a conversation from front to end, so one task streams it, however long.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        conversation, running, between = None, None, b""
        for following, role, text in _edited(batches):
            if role is None:
                if running:
                    yield conversation, running.hexdigest()
                conversation, running, between = following, hashlib.sha256(), b""
            else:
                running.update(between + f"{role}:{text}".encode("utf-8", "replace"))
                between = b"\n"
        if running:
            yield conversation, running.hexdigest()

    kind = turns.schema["conv_id"].dataType
    return (_in_order(turns, repairs).mapInPandas(
        lambda batches: _frames(digests(batches), ["conv_id", "repaired_sha256"]),
        "conv_id string, repaired_sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind)))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The columns of `cheapest_repairs` and the digest of the repaired text, per conversation.

    `conversations` holds the conv_ids to report on; one without turns has nothing to repair.
    """
    repairs = written(cheapest_repairs(turns), "repairs")
    ids, r, d = (conversations.select("conv_id").distinct().alias("i"), repairs.alias("r"),
                 repaired_digests(turns, repairs).alias("d"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    nothing = hashlib.sha256().hexdigest()
    return (ids.join(r, F.col("i.conv_id").eqNullSafe(F.col("r.conv_id")), "left")
            .join(d, F.col("i.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
            .select("i.conv_id", *[F.coalesce(f"r.{c}", F.lit(0).cast("long")).alias(c) for c in counts],
                    F.coalesce("r.audit", F.lit("")).alias("audit"),
                    F.coalesce("d.repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))
