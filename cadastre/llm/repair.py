r"""Repair of damaged conversations by the cheapest edits.

After repair a conversation is empty or has an optional system turn first, then user
and assistant turns in alternation, ending with an answer. Turns can be kept, given
another role or deleted, and empty turns can be inserted, each at a cost. Blank turns
and repeated ones are always deleted.

The cheapest edits are found in one pass in turn order. For each role that a repaired
conversation may have reached, one survivor is kept: the cheapest edits that lead
there. Survivors share their past as a tree of decisions. A decision that all of them
share is final, so it is written out and forgotten. Memory thus holds only the stretch
of turns that is still undecided, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What the last kept turn was, and the role that may be given or inserted next.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Kept turns by the initial of their role: where they may follow, and what they lead to.
KEEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
IN_ORDER = {"su", "ua", "au"}
BATCH_ROWS = 4096


class Decision:
    """A node of the tree: the steps chosen for one turn, and what follows from them."""

    __slots__ = ("steps", "before", "followers", "references")

    def __init__(self, steps: tuple, before: Decision | None):
        self.steps, self.before = steps, before
        self.followers: set[Decision] = set()
        self.references = 1
        if before is not None:
            before.followers.add(self)
            before.references += 1

    def release(self) -> None:
        """Give up one reference; a decision without any vanishes, and so on up the tree."""
        node = self
        node.references -= 1
        while not node.references and node.before is not None:
            node.before.followers.discard(node)
            node.before.references -= 1
            node = node.before


class Repair:
    """Edits of one conversation, decided turn by turn.

    `survivors` maps each reachable state to its cost and last decision. They are in
    the order of their complete edits, written as letters. Two ways to one state at the
    same cost differ in an earlier survivor or in the newest steps, so comparing places
    settles a tie between whole histories without walking back.
    """

    def __init__(self) -> None:
        self.root = Decision((), None)
        self.survivors = {"": (0, self.root)}
        self.waiting: deque[tuple] = deque()

    def add(self, turn: object, initial: str, must_go: bool, truncated: bool) -> Iterator[tuple]:
        """Take the next turn, and yield those that are now decided with their steps.

        A step is a letter and the role that it gives: D deletes, K keeps, R gives
        another role, and I inserts an empty turn before this one.
        """
        self.waiting.append((turn, must_go))
        if not must_go:
            self.extend(initial, TRUNCATED if truncated else 0)
        yield from self.decided()

    def extend(self, initial: str, penalty: int) -> None:
        best: dict[str, tuple] = {}

        def offer(state: str, *way) -> None:
            # A way is its cost, the place of the earlier survivor, the new steps and that survivor.
            if state not in best or way[:3] < best[state][:3]:
                best[state] = way

        for place, (state, (cost, last)) in enumerate(self.survivors.items()):
            offer(state, cost + DELETE, place, (("D", ""),), last)
            inserted = NEXT[state]
            for at, before, paid in ((state, (), cost), (inserted[0], (("I", inserted),), cost + INSERT)):
                if (at, initial) in KEEP:
                    offer(KEEP[at, initial], paid + penalty, place, (*before, ("K", "")), last)
                role = NEXT[at]
                offer(role[0], paid + penalty + REROLE, place, (*before, ("R", role)), last)
        # What can follow an empty start or a lone system turn can also follow an answer,
        # at most for the price of deleting one system turn more. Beyond it they are out.
        limit = min(best[s][0] + extra for s, extra in (("a", DELETE), ("u", DELETE + INSERT)) if s in best)
        ways = [(state, way) for state, way in best.items() if state in ("u", "a") or way[0] <= limit]
        old = [last for _, last in self.survivors.values()]
        self.survivors = {
            state: (cost, Decision(steps, before))
            for state, (cost, _, steps, before) in sorted(ways, key=lambda x: x[1][1:3])
        }
        for last in old:
            last.release()

    def decided(self) -> Iterator[tuple]:
        """Turns whose steps all survivors share, in order."""
        while self.waiting:
            turn, must_go = self.waiting[0]
            if must_go:
                steps = (("D", ""),)
            elif self.root.references == 1 and self.root.followers:
                self.root = self.root.followers.pop()
                self.root.before = None
                steps = self.root.steps
            else:
                return
            self.waiting.popleft()
            yield turn, steps

    def finish(self) -> list[tuple]:
        """The turns left to decide, with the steps of the cheapest edits.

        Steps behind the last turn come with None in place of a turn.
        """
        ends = []
        for place, (state, (cost, last)) in enumerate(self.survivors.items()):
            if state in ("", "a"):
                ends.append((cost, place, (), last))
            elif state == "u":
                ends.append((cost + INSERT, place, (("I", NEXT[state]),), last))
        _, _, steps, last = min(ends, key=lambda e: e[:3])
        path = []
        while last is not self.root:
            path.append(last.steps)
            last = last.before
        left = [(turn, (("D", ""),) if must_go else path.pop()) for turn, must_go in self.waiting]
        return left + [(None, steps)] * bool(steps)


COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
EDITS = {
    "conv_id": "long", "turn": "long", "fault": "string", "out_of_order": "boolean",
    "edit": "string", "cost": "long", "role": "string", "text": "string",
}
_ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
_WHITE = " \t\n\x0b\f\r"


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns with their first `fault`, each conversation in one partition and in order.

    Blank: nothing but white space. Duplicate: an earlier turn has the same role and
    text. Truncated: the text doesn't end with a full stop, exclamation or question mark.
    """
    end = F.rtrim(F.col("text"), F.lit(_WHITE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    return (
        turns.select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .withColumn("copy", copy)
        .withColumn(
            "fault",
            F.when(end == "", "blank")
            .when(F.col("copy") > 1, "duplicate")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", "fault")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in the order of the repaired conversation.

    `turns` has `conv_id`, `turn`, `role` and `text`. Turns are taken by number, missing
    numbers first, then by role and text. Returns `conv_id`, `turn`, `fault`,
    `out_of_order` (the role may not follow the one before it), `edit` (D delete, K keep,
    R give another role, I insert), and `role` and `text` after repair, null if deleted.
    `cost` is that of the edit, and of a truncated text that stays. An inserted turn has
    no number, fault or text. Of several cheapest repairs, the one whose letters sort
    first is taken.

    A null role or text counts as empty, a null `conv_id` is one conversation, repeated
    rows are duplicates, and other columns are ignored. The rows of one conversation
    stream through one task and are never held together.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        at, work, previous = None, None, None

        def write(decided: Iterable[tuple]) -> None:
            for turn, steps in decided:
                for edit, role in steps:
                    if edit == "I":
                        out.append((at, None, None, False, edit, INSERT, role, ""))
                        continue
                    number, old, text, fault, wrong = turn
                    if edit == "D":
                        out.append((at, number, fault, wrong, edit, DELETE, None, None))
                    else:
                        cost = COSTS[edit] + (TRUNCATED if fault else 0)
                        out.append((at, number, fault, wrong, edit, cost, role or old, text))

        def flush() -> pa.RecordBatch:
            arrays = [pa.array(column, _ARROW[kind]) for column, kind in zip(zip(*out), EDITS.values())]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, names=list(EDITS))

        for batch in batches:
            for conv_id, number, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if work is None or conv_id != at:
                    if work is not None:
                        write(work.finish())
                    at, work, previous = conv_id, Repair(), None
                must_go = fault in ("blank", "duplicate")
                initial = role[:1]
                wrong = previous is not None and previous + initial not in IN_ORDER
                turn = (number, role, None if must_go else text, fault, wrong)
                write(work.add(turn, initial, must_go, fault == "truncated"))
                previous = initial
                if len(out) >= BATCH_ROWS:
                    yield flush()
        if work is not None:
            write(work.finish())
        if out:
            yield flush()

    return find_faults(turns).mapInArrow(repair, ", ".join(f"{name} {kind}" for name, kind in EDITS.items()))


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_REPORT_SCHEMA = pa.schema(
    [(name, _ARROW[kind]) for name, kind in (column.split() for column in REPORT.split(", "))]
)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct `conv_id` of `conversations`: what was wrong, and the repair.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` the turns
    with these faults; `illegal` the turns whose role may not follow the one before.
    `audit` holds the letters of all edits, `cost` their sum, and `repaired_sha256` the
    digest of the repaired turns, written as `role:text` lines. A conversation without
    turns has zeros and the digest of an empty text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        at, report = None, None

        def finish() -> None:
            if report is not None:
                numbers = report.pop("numbers")
                report["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                report["audit"] = report["audit"].getvalue()
                report["repaired_sha256"] = report["repaired_sha256"].hexdigest()
                out.append(report)

        for batch in batches:
            for conv_id, number, fault, wrong, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != at:
                    finish()
                    at, first = conv_id, True
                    report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
                    report |= {"conv_id": conv_id, "numbers": None, "audit": StringIO(), "repaired_sha256": hashlib.sha256()}
                if fault:
                    report[fault] += 1
                report["illegal"] += wrong
                report["cost"] += cost
                report["audit"].write(edit)
                if role is not None:
                    report["repaired_sha256"].update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
                if number is not None:
                    low, high, distinct = report["numbers"] or (number, None, 0)
                    report["numbers"] = (low, number, distinct + (number != high))
            if len(out) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema=_REPORT_SCHEMA)
                out = []
        finish()
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_REPORT_SCHEMA)

    told = repair_conversations(turns).mapInArrow(digest, REPORT)
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(told, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
