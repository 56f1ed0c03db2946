"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from rxsavings.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, code string"


def searched(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """(cost, edits, repaired turns) by trying every edit at every turn."""
    faults = [fault_of(turns, i) for i in range(len(turns))]

    @cache
    def best(place: int, roles: str, inserts: int):
        found = []
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, "", ()))

        def then(cost, edit, step, role, text):
            following = roles + role[:1]
            # Only the last two roles matter for what may follow.
            if role and not re.fullmatch("s?(ua)*u?", following):
                return
            following = re.sub("(ua)+(?=ua|u$)", "ua", following)
            rest = best(place + step, following, 0 if step else inserts + 1)
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((role, text),) * bool(role) + rest[2]))

        if inserts < 3:
            for role in ("user", "assistant"):
                then(3, "I", 0, role, "")
        if place < len(turns):
            role, text = turns[place]
            then(4, "D", 1, "", "")
            if faults[place] not in ("blank", "duplicate"):
                extra = 3 * (faults[place] == "truncated")
                if role[:1] in ("s", "u", "a"):
                    then(extra, "K", 1, role, text)
                for other in ("user", "assistant"):
                    then(3 + extra, "R", 1, other, text)
        return min(found, default=None)

    cost, edits, repaired = best(0, "", 0)
    return cost, edits, list(repaired)


def fault_of(turns, i):
    text = turns[i][1].strip(" \t\n\v\f\r")
    return ("blank" if not text else "duplicate" if turns[i] in turns[:i] else "truncated" if text[-1] not in ".!?" else "")


def conversations():
    r = random.Random(5)
    rows = []
    for conversation in range(60):
        for turn in range(r.randint(1, 9)):
            role = r.choice(["user", "assistant"]) if r.random() < 0.3 else ("user", "assistant")[turn % 2]
            if turn == 0 and r.random() < 0.3 or r.random() < 0.03:
                role = "system"
            text = r.choice(["Yes.", "No? ", "cut of", "", " \n", f"Line {turn}.\nMore!", "Ünïcode \x85."])
            rows.append((conversation, turn + 2 * (r.random() < 0.1), role, text))
    # Null numbers, roles and texts, an unknown role, repeated rows, and rows without a conversation.
    rows += [(100, None, "user", "Hi."), (100, None, None, "Hi."), (100, 3, "assistant", None), (101, 0, "tool", "x."),
             (102, None, "user", "a."), (102, None, "assistant", "b.")]
    rows += [(103, 1, "user", "Same.")] * 5 + [(None, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(1, 12)]
    return rows


def expected(rows):
    out = {}
    for conversation in {row[0] for row in rows}:
        own = sorted([(-1 if t is None else t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conversation])
        numbers = {t for t, _, _ in own if t >= 0}
        turns = [(r, x) for _, r, x in own]
        faults = [fault_of(turns, i) for i in range(len(turns))]
        cost, edits, repaired = searched(turns)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conversation] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())
    return out


@pytest.mark.parametrize("bits", [1, 10])
def test_repairs_equal_a_full_search(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", bits)
    rows = conversations()
    turns = spark.createDataFrame([(*row, "p", "c") for row in rows], SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in [*{row[0] for row in rows}, 999]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, everyone).collect()}
    assert found == {**expected(rows), 999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_guesses_of_costs_are_corrected():
    # Whether the first turn is worth deleting shows only many turns later.
    turns, guess = "au" * 300, conversation_repair.END
    whole = conversation_repair.cheapest_edits(turns, guess, True)[0]
    after = conversation_repair.entry_costs(turns[301:], guess)
    first = conversation_repair.cheapest_edits(turns[:301], after, False)[0]
    second = conversation_repair.cheapest_edits(turns[301:], guess, True)[first[2]]
    assert (first[0] + second[0], first[1] + second[1]) == whole[:2]


def test_repaired_turns_are_sound(spark):
    turns = spark.createDataFrame([row for row in conversations()], "conv_id long, turn long, role string, text string")
    repairs = conversation_repair.cheapest_repairs(turns)
    roles: dict = {}
    for row in sorted(conversation_repair.repaired_turns(turns, repairs).collect(), key=lambda r: r.turn):
        roles[row.conv_id] = roles.get(row.conv_id, "") + row.role[0]
    assert roles and all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(empty, empty).collect() == []
