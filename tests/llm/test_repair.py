"""Repaired conversations against a search over all edits."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from adpulse.llm.repair import Repair, repair_report, repaired_turns

WHITE = " \t\n\x0b\x0c\r"


def faults(turns):
    """First fault of each (role, text)."""
    out, seen = [], set()
    for role, text in turns:
        end = text.strip(WHITE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least (cost, letters, repaired turns) over all ways to edit, by trying them."""
    found = []
    for own in itertools.product("DKR", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for e, f in zip(own, faults(turns))):
            continue
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            letters = "".join("I" * n + e for n, e in zip(inserts, own + ("",)))
            cost = sum({"D": 3, "K": 0, "R": 2, "I": 2}[e] for e in letters)
            cost += sum(f == "truncated" and e != "D" for e, f in zip(own, faults(turns)))
            left, slots = iter(turns), []
            for e in letters:
                turn = None if e == "I" else next(left)
                if e != "D":
                    slots.append((turn[0] if e == "K" else None, "" if e == "I" else turn[1]))
            for system in (0, 1):
                roles = ["system"] * system + ["user", "assistant"] * len(slots)
                repaired = [(roles[i] if role is None else role, text) for i, (role, text) in enumerate(slots)]
                given = all(role is not None or roles[i] != "system" for i, (role, _) in enumerate(slots))
                if given and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in repaired)):
                    found.append((cost, letters, repaired))
    return min(found)


def edits(turns):
    repair, out = Repair(), []
    for turn, fault in zip(turns, faults(turns)):
        out += repair.add(*turn, fault)
    out += repair.finish()
    return repair.cost, "".join(e for e, _, _ in out), [(r, t) for e, r, t in out if e != "D"]


@pytest.mark.parametrize("seed", range(40))
def test_edits_are_the_cheapest(seed):
    # Made-up turns: few texts, so that faults and ties are common.
    rnd = random.Random(seed)
    turns = [(rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rnd.choice(["a.", "b!", "c", " ", "d?"]))
             for _ in range(rnd.randrange(5))]
    assert edits(turns) == cheapest(turns)


def test_settled_edits_leave_the_tree():
    repair, open_ = Repair(), 0
    for i in range(20_000):
        given = repair.add("user" if i % 2 == 0 or i % 97 == 0 else "assistant", f"{i}.", None)
        open_ += 1 - sum(e != "I" for e, _, _ in given)
        assert open_ < 200


def test_reports_and_edits_of_whole_tables(spark):
    # Made-up conversations with missing numbers, roles and texts.
    rnd = random.Random(3)
    rows = [(c, rnd.choice([None, 0, 1, 2, 3, 5]), rnd.choice(["system", "user", "assistant", None]),
             rnd.choice(["a.", "b", "c!\n", "", None, "é?", "x" * 50_000 + "."]), "x") for c in [None, *range(30)] for _ in range(rnd.randrange(1, 5))]
    rows += [(99, i, "user" if i % 2 == 0 else "assistant", f"{i}.", "x") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    chats = defaultdict(list)
    for c, turn, role, text, _ in rows:
        chats[c].append((-1 if turn is None else turn, role or "", text or ""))
    edited = defaultdict(list)
    for r in repaired_turns(table).collect():
        edited[r["conv_id"]].append((r["position"], r["edit"], r["role"], r["text"]))
    reports = {r["conv_id"]: r for r in repair_report(table).collect()}
    assert reports.keys() == chats.keys() == edited.keys()
    for c, turns in chats.items():
        turns.sort()
        bare = [t[1:] for t in turns]
        cost, letters, repaired = edits(bare) if c == 99 else cheapest(bare)
        r, numbers = reports[c], sorted({t[0] for t in turns if t[0] >= 0})
        assert [x[1] for x in sorted(edited[c])] == list(letters)
        assert [x[2:] for x in sorted(edited[c]) if x[1] != "D"] == repaired
        assert r["gaps"] == (numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0)
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults(bare).count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(bare, bare[1:]))
        assert (r["cost"], r["audit"]) == (cost, letters)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
    assert repair_report(table.limit(0)).count() == repaired_turns(table.limit(0)).count() == 0
