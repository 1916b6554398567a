"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn, or empty.  Turns may be kept (free), given another role
(1) or deleted (2), and empty turns inserted (5); a cut-off turn that stays
costs 5 more, and blank or repeated turns must go.  Among the cheapest repairs
the one whose edit letters (``D``, ``I``, ``K``, ``R``) sort first is taken.

Conversations are dealt over the tasks by their id and sorted by turn.  A
dynamic program then runs along the rows: it holds the best repair for each
of four positions in the role pattern, carried across Arrow batches, and a
running digest of what that repair keeps.  How each was reached takes four
bytes a turn, which go to a spill file when a conversation is very long, so
memory does not grow with it.

Defined cases: turns without a number come first; turns with equal numbers are
taken in order of role and text; a null role or text counts as an empty one,
and an empty or unknown role fits nowhere; rows without a conversation id form
one conversation; other columns are passed over; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Bytes of a conversation's trail that stay in memory.
TRAIL_BYTES = 4 << 20
CONVERSATIONS_PER_BATCH = 1024

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Positions in the role pattern: nothing yet, after a system turn, after a user turn, after a pair.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER_NEXT = (ASKED, ASKED, ANSWERED, ASKED)
EDITS = ("D", "IK", "IR", "K", "R")
# Edits that complete the pattern at the end, by position.
CLOSING = ("", "II", "I", "")
LEGAL_PAIRS = {"su", "ua", "au"}

PLAN = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def _steps(initial: str, fault: int) -> list[tuple[int, int, int, int]]:
    """``(position before, after, edit, cost)`` of everything that can be done with a turn."""
    steps = [(at, at, 0, DELETE) for at in range(4)]
    if fault in (BLANK, DUPLICATE):
        return steps
    extra = CUT_OFF if fault == TRUNCATED else 0
    if initial == "s":
        steps.append((EMPTY, OPENED, EDITS.index("K"), extra))
    for at in range(4):
        for inserted, position in ((0, at), (1, AFTER_NEXT[at])):
            fits = NEXT_ROLE[position][0] == initial
            edit = EDITS.index("I" * inserted + ("K" if fits else "R"))
            steps.append((at, AFTER_NEXT[position], edit, extra + inserted * INSERT + (0 if fits else RELABEL)))
    return steps


class Trail:
    """How each position was reached at every turn, read back from the end."""

    def __init__(self) -> None:
        self.recent, self.spilled = bytearray(), None

    def add(self, step: bytes) -> None:
        self.recent += step
        if len(self.recent) >= TRAIL_BYTES:
            self.spilled = self.spilled or tempfile.TemporaryFile()
            self.spilled.write(self.recent)
            self.recent = bytearray()

    def edits(self, position: int) -> str:
        """The edit letters of the path that ends at a position."""
        letters, block = [], bytes(self.recent)
        left = self.spilled.tell() if self.spilled else 0
        while True:
            for at in range(len(block) - 4, -1, -4):
                step = block[at + position]
                letters.append(EDITS[step >> 2])
                position = step & 3
            if not left:
                break
            left -= TRAIL_BYTES
            self.spilled.seek(left)
            block = self.spilled.read(TRAIL_BYTES)
        if self.spilled:
            self.spilled.close()
        return "".join(reversed(letters))


class Repair:
    """The running state of one conversation's repair."""

    steps: dict[tuple[str, int], list[tuple[int, int, int, int]]] = {}

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.faults = [0, 0, 0, 0]
        self.illegal = 0
        self.initial: str | None = None
        self.first = self.last = None
        self.distinct = 0
        # Per position: cost, place in the order of the edit letters so far, digest of the kept turns.
        self.best = {EMPTY: (0, 0, hashlib.sha256())}
        self.trail = Trail()

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

        steps = self.steps.get((initial, fault)) or self.steps.setdefault((initial, fault), _steps(initial, fault))
        chosen: dict[int, tuple[int, int, int, int]] = {}
        for before, after, edit, cost in steps:
            if before in self.best:
                # EDITS is in order, and no repair's letters so far begin another's.
                reached = self.best[before]
                option = (reached[0] + cost, reached[1], edit, before)
                if after not in chosen or option < chosen[after]:
                    chosen[after] = option
        order = sorted(chosen, key=lambda after: chosen[after][1:3])
        step, best = bytearray(4), {}
        for place, after in enumerate(order):
            cost, _, edit, before = chosen[after]
            step[after] = edit << 2 | before
            best[after] = (cost, place, self._digest(before, EDITS[edit], role, text))
        self.best = best
        self.trail.add(step)

    def _digest(self, position: int, edit: str, role: str, text: str):
        digest = self.best[position][2]
        if edit == "D":
            return digest
        digest = digest.copy()
        for letter in edit:
            kept = role if letter == "K" else NEXT_ROLE[position]
            start = "" if position == EMPTY else "\n"
            digest.update(f"{start}{kept}:{'' if letter == 'I' else text}".encode())
            position = OPENED if letter == "K" and role[:1] == "s" else AFTER_NEXT[position]
        return digest

    def result(self) -> tuple:
        closed = {at: (cost + INSERT * len(CLOSING[at]), place) for at, (cost, place, _) in self.best.items()}
        at = min(closed, key=closed.get)
        digest = self.best[at][2]
        position = at
        for _ in CLOSING[at]:
            digest = digest.copy()
            digest.update(f"\n{NEXT_ROLE[position]}:".encode())
            position = AFTER_NEXT[position]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        audit = self.trail.edits(at) + CLOSING[at]
        return self.conv_id, gaps, *self.faults[1:], self.illegal, closed[at][0], audit, digest.hexdigest()


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with their first fault, by conversation and in order.

    The search for repeated turns and the final order both use the one shuffle
    by conversation.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
    ).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(end == "", BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.substring(end, -1, 1).isin(*SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_id, turn, role, text`` rows.

    Returns ``gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, the
    repair's ``cost`` and edit letters (``audit``), and the SHA-256 of the
    repaired ``role:text`` lines.  ``conversations`` names ids to report even
    if they have no turns.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]]
        + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, *turn in zip(*columns):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.result())
                    current = Repair(conv_id)
                    if len(done) == CONVERSATIONS_PER_BATCH:
                        yield table(done)
                        done = []
                current.add(*turn)
        if current:
            done.append(current.result())
        if done:
            yield table(done)

    plans = _ordered(turns).mapInArrow(run, PLAN)
    if conversations is None:
        return plans
    ids = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = ids.join(plans, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
    rest = [F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in schema.names[1:]]
    return found.select(F.col("asked").alias("conv_id"), *rest)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn, role, text, edit``, turns numbered from 0.

    ``plans`` comes from :func:`plan_repairs` over the same turns.  Each
    plan travels once, ahead of its conversation's rows.
    """
    heads = plans.select("conv_id", F.col("audit").alias("text"), F.lit(-1).alias("fault"))
    rows = _ordered(turns).unionByName(heads, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("fault") >= 0, "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, number, conv_id = "", 0, EMPTY, 0, None
        for batch in batches:
            out: list[tuple] = []

            def put(edit: str, role: str, text: str) -> None:
                nonlocal place, number
                kept = role if edit == "K" else NEXT_ROLE[place]
                out.append((conv_id, number, kept, text, edit))
                place = OPENED if edit == "K" and role[:1] == "s" else AFTER_NEXT[place]
                number += 1

            columns = [batch.column(name).to_pylist() for name in ("conv_id", "role", "text", "fault")]
            for key, role, text, fault in zip(*columns):
                if fault < 0:
                    audit, at, place, number, conv_id = text, 0, EMPTY, 0, key
                    continue
                while audit[at] == "I":
                    put("I", "", "")
                    at += 1
                if audit[at] != "D":
                    put(audit[at], role, text)
                at += 1
                if audit[at:] in ("I", "II"):
                    # No turn follows: these complete the last pair.
                    for _ in audit[at:]:
                        put("I", "", "")
            names = ["conv_id", "turn", "role", "text", "edit"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return ordered.mapInArrow(run, "conv_id long, turn long, role string, text string, edit string")
