"""Repair of conversations against an exhaustive search. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from cadastre.llm.repair import Repair, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, cost string, fault int"


def cheapest(turns):
    """Least (cost, letters) over all ways to edit (initial, must_go, truncated) turns."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if len(letters) > 2 * len(turns) + 2:
            continue
        heapq.heappush(heap, (cost + 5, letters + "I", i, following[last]))
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last))
            if not must_go:
                stay = cost + 5 * truncated
                if initial == following[last] or (last, initial) == ("", "s"):
                    heapq.heappush(heap, (stay, letters + "K", i + 1, initial))
                heapq.heappush(heap, (stay + 1, letters + "R", i + 1, following[last]))


def test_letters_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice("suuaaat"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 6))]
        repair, steps = Repair(), []
        for number, (initial, must_go, truncated) in enumerate(turns):
            steps += repair.add(number, initial, must_go, truncated and not must_go)
        steps += repair.finish()
        assert "".join(edit for _, made in steps for edit, _ in made) == cheapest(turns)[1]


def test_a_long_conversation_is_decided_on_the_way():
    repair, longest = Repair(), 0
    for number in range(20_000):
        for _ in repair.add(number, "ua"[number % 2], number % 50 == 7, number % 9 == 0):
            pass
        longest = max(longest, len(repair.waiting))
    assert longest < 50


def report(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS)
    ids = turns if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in repair_report(turns, ids).collect()}


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", " \t"),
        (2, 0, "assistant", "First."), (2, 1, "user", "cut off"), (2, 2, "assistant", "Last!"),
        (3, None, None, None),
        (None, 5, "user", "No id."),
    ]
    found = report(spark, rows, [1, 2, 3, None, 9, 9])
    assert len(found) == 5
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 0, 1, 4, "KKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hello?\nassistant:Yes.").hexdigest()
    assert found[2].audit == "RDK" and found[2].truncated == 1
    assert (found[3].blank, found[3].gaps, found[3].audit) == (1, 0, "D")
    assert found[None].audit == "D"
    assert found[9].audit == "" and found[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_conversations(spark):
    rng, rows = random.Random(8), []
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool"])
            rows.append((conv, turn + turn // 3, role, rng.choice(["", " \n", "Yes.", "No!", "well", "So? \x0b", "x" * 9 + "."])))
    found = report(spark, rows)
    for conv in range(150):
        own = sorted(row[1:] for row in rows if row[0] == conv)
        seen, faults = set(), []
        for _, role, text in own:
            if not re.search(r"[^\x20\x09-\x0D]", text):
                faults.append("blank")
            elif (role, text) in seen:
                faults.append("duplicate")
            else:
                faults.append("" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated")
            seen.add((role, text))
        cost, letters = cheapest([(r[0], f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(own, faults)])
        got = found[conv]
        assert (got.cost, got.audit) == (cost, letters)
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = [turn for turn, _, _ in own]
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        roles = "".join(role[0] for _, role, _ in own)
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_edits_keep_their_texts(spark):
    turns = spark.createDataFrame([(1, 0, "user", "A?"), (1, 1, "user", "B.")], "conv_id long, turn long, role string, text string")
    edits = [(r.edit, r.role, r.text) for r in repair_conversations(turns).collect()]
    assert edits == [("K", "user", "A?"), ("R", "assistant", "B.")]
    assert repair_conversations(turns.limit(0)).collect() == []
