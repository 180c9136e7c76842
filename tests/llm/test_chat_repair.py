"""Conversation repair against every possible sequence of edits, and odd rows.  All conversations are made up for the test."""

import hashlib
import itertools
import re
from collections import defaultdict

import pytest

from partsflow.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(rows):
    """``(cost, audit, turns)`` by trying all edits of ``rows`` (role, text, fault) with up to three inserted turns."""
    found = []
    for edits in itertools.product("DKua", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, (_, _, f) in zip(edits, rows)):
            continue
        cost = sum({"D": 2, "K": 0}.get(e, 1) + (5 if f == "truncated" and e != "D" else 0) for e, (_, _, f) in zip(edits, rows))
        steps = [("D", "", None) if e == "D" else ("K", r[:1], f"{r}:{t}") if e == "K" else ("R", e, f"{ROLES[e]}:{t}") for e, (r, t, _) in zip(edits, rows)]
        for n in range(4):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                for letters in itertools.product("ua", repeat=n):
                    out = []
                    for i in range(len(rows) + 1):
                        out += [("I", letter, f"{ROLES[letter]}:") for letter, place in zip(letters, places) if place == i] + steps[i:i + 1]
                    if re.fullmatch("(s?(ua)+)?", "".join(letter for _, letter, _ in out)):
                        found.append((cost + 5 * n, "".join(e for e, _, _ in out), "\n".join(t for _, _, t in out if t is not None)))
    return min(found)


def conversations():
    texts = ["Fine.", "Breaks off", "", "Fine.", "Other!"]
    roles = ["system", "user", "assistant", "user", "tool"]
    for conv, picks in enumerate(itertools.product(range(5), repeat=3)):
        yield conv, [(roles[(p + conv + i) % 5], texts[p]) for i, p in enumerate(picks)]


def test_repairs_are_the_cheapest(spark):
    convs = dict(conversations())
    rows = [(c, 2 * i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    got = {r["conv_id"]: r for r in chat_repair.reports(chat_repair.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == len(convs)
    for c, turns in convs.items():
        seen, judged = set(), []
        for role, text in turns:
            judged.append((role, text, "blank" if not text else "duplicate" if (role, text) in seen else None if text[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        cost, audit, text = cheapest(judged)
        row = got[c]
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(f == x for _, _, f in judged) for x in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == 2


def test_long_conversation_goes_through_files(spark, monkeypatch):
    """A conversation that outgrows the memory gives the same repair."""
    monkeypatch.setattr(chat_repair, "MEMORY", 1000)
    monkeypatch.setattr(chat_repair, "BLOCK", 64)
    turns = chat_repair.Conversation(1)
    for i in range(2001):
        turns.add((2 + i % 2) * 4, i, ("user", "assistant")[i % 2], f"Turn {i}\nÜ.")
    edits = list(turns.repaired())
    turns.close()
    assert [e[1] for e in edits] == ["K"] * 2000 + ["D"] and edits[7][3:] == (7, "assistant", "assistant", "Turn 7\nÜ.")


def test_odd_rows(spark):
    rows = [(None, None, "user", "Null id."), (None, 4, "assistant", "Yes."), (1, None, None, None), (2, 1, "user", " \t"), (3, 5, "", "No role."),
            (4, 1, "user", "Same."), (4, 1, "user", "Same."), (4, 2, "assistant", "Answer.")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", kind string")
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in chat_repair.reports(chat_repair.repair(docs)).collect()}
    assert got == {None: (0, 0, 0, 0, "KK"), 1: (0, 1, 0, 2, "D"), 2: (0, 1, 0, 2, "D"), 3: (0, 0, 0, 2, "D"), 4: (0, 0, 1, 2, "KDK")}


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "assistant", "How are you?"), (2, 1, "user", "Alone.")]
    got = defaultdict(list)
    for r in chat_repair.repair(spark.createDataFrame(rows, SCHEMA)).collect():
        got[r["conv_id"]].append((r["edit"], r["old_role"], r["role"], r["text"]))
    assert got[1] == [("R", "assistant", "user", "Hello."), ("K", "assistant", "assistant", "How are you?")]
    assert got[2] == [("D", "user", None, "Alone.")]


@pytest.mark.parametrize("fn", [chat_repair.repair, lambda t: chat_repair.reports(chat_repair.repair(t))])
def test_empty_table(spark, fn):
    assert fn(spark.createDataFrame([], SCHEMA)).collect() == []
