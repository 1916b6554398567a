"""Secret scan with one automaton for all rules.

All rules are compiled into one deterministic automaton.  A text is read once,
byte by byte, and only texts in which that pass finds a possible secret are
read again to place every match.

Matches of a rule are its leftmost, longest, non-overlapping ones; a match
whose secret is too short is dropped after it has taken its place.  Offsets
count code points.

Defined cases: a null or empty text has no match; an empty table gives an
empty result; repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.automaton import Automaton, compile_patterns

# Runs of at least this many bytes are remembered for later ones to join.
LONG_RUN = 16


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a candidate; ``least`` is the shortest length of its secret.

    ``lead`` matches what stands before the secret in a candidate.
    """

    kind: str
    pattern: str
    ignore_case: bool = False
    least: int = 1
    lead: str = ""

    def holds(self, match: bytes) -> bool:
        if not self.lead:
            return len(match) >= self.least
        lead = re.match(self.lead.encode(), match, re.IGNORECASE if self.ignore_case else 0)
        return len(match) - lead.end() >= self.least


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]+", ignore_case=True, least=6, lead=_ASSIGN),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]+", least=24),
)
#: Formats that public services give their keys.
SERVICE_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{30,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _possible(rule: Rule) -> str:
    """Shortest text that shows a match of the rule is likely: enough for the first pass."""
    if rule.kind == "assign":
        return rule.pattern[:-1] + "{%d}" % rule.least
    if rule.least > 1:
        fixed = len(rule.pattern.partition("[")[0])
        return rule.pattern[:-1] + "{%d}" % (rule.least - fixed)
    # A service key's unmistakable beginning.
    return re.split(r"\[(?!pousr|abprs|rs)", rule.pattern)[0]


@dataclass(frozen=True)
class Run:
    """The states after each byte from ``start`` on, and where rules last accepted."""

    start: int
    states: list[int]
    longest: dict[int, int]

    def state_at(self, at: int) -> int | None:
        place = at - self.start - 1
        return self.states[place] if place < len(self.states) else None


class Scanner:
    """Finds the matches of all rules in a text.

    A run from one start that meets a long earlier run in the same state ends
    there, so texts that keep beginning a match cost no more than others.
    """

    def __init__(self, first_pass: Automaton, exact: Automaton, rules: tuple[Rule, ...]):
        # Rows refer to each other, so a step is one list access.
        self.start = self._rows(first_pass)
        self.found = [row for row, a in zip(self.all_rows, first_pass.accepts) if a]
        self.rules = rules
        self.table = exact.table.tolist()
        self.accepts = exact.accepts
        self.dead = exact.dead
        self.settled: dict[int, bool] = {}

    def _rows(self, automaton: Automaton) -> list:
        rows: list[list] = [[] for _ in automaton.table]
        for row, targets in zip(rows, automaton.table.tolist()):
            row.extend(rows[t] for t in targets)
        self.all_rows = rows
        return rows[0]

    def may_match(self, data: bytes) -> bool:
        end = reduce(getitem, data, self.start)
        return any(end is row for row in self.found)

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` in bytes, by start, then rule."""
        table, accepts, dead = self.table, self.accepts, self.dead
        free = [0] * len(self.rules)
        first = table[0]
        found = []
        runs: list[Run] = []
        for start, byte in enumerate(data):
            state = first[byte]
            if state == dead:
                continue
            longest: dict[int, int] = {}
            at = start
            states: list[int] = []
            if runs:
                runs = [r for r in runs if r.start + len(r.states) > start]
            while state != dead:
                at += 1
                for rule in accepts[state]:
                    longest[rule] = at
                met = next((r for r in runs if r.state_at(at) == state), None)
                if met:
                    # From here on everything goes as it did in the earlier run.
                    longest.update({rule: end for rule, end in met.longest.items() if end > at})
                    break
                states.append(state)
                # A run whose only rule already has a match here is not followed again.
                if at == len(data) or (self._settled(state) and free[next(iter(accepts[state]))] > at):
                    break
                state = table[state][data[at]]
            if len(states) >= LONG_RUN:
                runs.append(Run(start, states, longest))
            for rule, end in longest.items():
                if start >= free[rule]:
                    free[rule] = end
                    if self.rules[rule].holds(data[start:end]):
                        found.append((start, rule, end))
        return sorted(found)

    def _settled(self, state: int) -> bool:
        """Whether the state accepts one rule, and every way on accepts the same one."""
        known = self.settled
        if len(self.accepts[state]) != 1:
            return False
        if state not in known:
            seen, todo = {state}, [state]
            while todo:
                for target in set(self.table[todo.pop()]):
                    if target != self.dead and target not in seen:
                        seen.add(target)
                        todo.append(target)
            known[state] = all(self.accepts[s] == self.accepts[state] for s in seen)
        return known[state]


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``doc_id, matches``: every document's matches as ``kind, start, end``, by start, then rule."""
    first_pass = compile_patterns([(_possible(r), r.ignore_case) for r in rules], anywhere=True)
    exact = compile_patterns([(r.pattern, r.ignore_case) for r in rules])
    match_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(first_pass, exact, rules)
        for batch in batches:
            matches = []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode()
                row = []
                if scanner.may_match(data):
                    done = chars = 0
                    places = {}
                    found = scanner.scan(data)
                    for place in sorted({p for start, _, end in found for p in (start, end)}):
                        chars += len(data[done:place].decode())
                        places[place], done = chars, place
                    row = [
                        {"kind": rules[rule].kind, "start": places[start], "end": places[end]}
                        for start, rule, end in found
                    ]
                matches.append(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(matches, match_type)], names=["doc_id", "matches"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, matches array<struct<kind string, start long, end long>>"
    )
