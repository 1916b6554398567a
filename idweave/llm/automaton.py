"""Deterministic automata for sets of byte patterns.

Patterns use a small regular-expression syntax: literals, ``\\`` escapes,
``\\xHH``, classes such as ``[A-Za-z0-9+/]``, groups, ``|`` and the repeats
``? * + {m} {m,} {m,n}``.  All patterns are compiled into one automaton by
subset construction over byte classes and then minimised.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Nfa:
    """Byte edges and empty edges between numbered states."""

    edges: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    empty: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1


class _Parser:
    """Recursive-descent parser that adds a pattern's states to an NFA."""

    def __init__(self, pattern: str, nfa: _Nfa, ignore_case: bool):
        self.text, self.at, self.nfa, self.ignore_case = pattern, 0, nfa, ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, start: int) -> int:
        end = self.nfa.state()
        while True:
            self.nfa.empty[self.sequence(start)].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def sequence(self, start: int) -> int:
        while self.peek() not in ("", "|", ")"):
            begin = self.at
            edges, empty = len(self.nfa.edges[start]), len(self.nfa.empty[start])
            after = self.atom(start)
            low, high = self.repeat()
            if (low, high) != (1, 1):
                # The part is parsed again for every copy that the repeat needs.
                del self.nfa.edges[start][edges:], self.nfa.empty[start][empty:]
                resume = self.at
                after = self.copies(begin, start, low, high)
                self.at = resume
            start = after
        return start

    def copies(self, begin: int, start: int, low: int, high: int | None) -> int:
        entry = self.nfa.state()
        self.nfa.empty[start].append(entry)
        end = self.nfa.state()
        for count in range(max(low, 1) if high is None else high):
            if count >= low:
                self.nfa.empty[entry].append(end)
            self.at = begin
            inner = self.nfa.state()
            self.nfa.empty[entry].append(inner)
            after = self.atom(inner)
            if high is None and count + 1 >= max(low, 1):
                self.nfa.empty[after].append(inner)
            entry = self.nfa.state()
            self.nfa.empty[after].append(entry)
        self.nfa.empty[entry].append(end)
        return end

    def repeat(self) -> tuple[int, int | None]:
        sign = self.peek()
        if sign in ("?", "*", "+") and sign:
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign == "{":
            stop = self.text.index("}", self.at)
            low, comma, high = self.text[self.at + 1 : stop].partition(",")
            self.at = stop + 1
            return int(low), (int(high) if high else None) if comma else int(low)
        return 1, 1

    def atom(self, start: int) -> int:
        if self.peek() == "(":
            self.take()
            end = self.choice(start)
            self.take()
            return end
        accepted = self.byte_class() if self.peek() == "[" else {self.byte()}
        if self.ignore_case:
            accepted |= {ord(c) for b in accepted if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        end = self.nfa.state()
        self.nfa.edges[start].append((frozenset(accepted), end))
        return end

    def byte(self) -> int:
        char = self.take()
        if char == "\\":
            char = self.take()
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(char)

    def byte_class(self) -> set[int]:
        self.take()
        accepted: set[int] = set()
        while self.peek() != "]":
            low = self.byte()
            high = low
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte()
            accepted |= set(range(low, high + 1))
        self.take()
        return accepted


@dataclass(frozen=True)
class Automaton:
    """Transition array (state x byte), start state 0, and each state's accepted patterns.

    State ``dead`` leaves no way to a match.
    """

    table: np.ndarray
    accepts: tuple[frozenset[int], ...]
    dead: int


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = False) -> Automaton:
    """One minimal automaton for all ``(pattern, ignore_case)`` pairs.

    With ``anywhere`` a match may start at any byte, and the automaton stays
    in an accepting state once any pattern has matched.
    """
    nfa = _Nfa()
    start = nfa.state()
    finals = {}
    for number, (pattern, ignore_case) in enumerate(patterns):
        begin = nfa.state()
        nfa.empty[start].append(begin)
        finals[_Parser(pattern, nfa, ignore_case).choice(begin)] = number

    # Bytes that no edge tells apart share a column.
    sets = {accepted for edges in nfa.edges for accepted, _ in edges}
    signature = [tuple(b in s for s in sets) for b in range(256)]
    columns = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    column_of = np.array([columns[s] for s in signature])
    sample = [signature.index(s) for s in columns]

    closures: dict[int, frozenset[int]] = {}

    def closure(state: int) -> frozenset[int]:
        if state not in closures:
            seen, todo = {state}, [state]
            while todo:
                for after in nfa.empty[todo.pop()]:
                    if after not in seen:
                        seen.add(after)
                        todo.append(after)
            # Only states with byte edges and final states matter afterwards.
            closures[state] = frozenset(s for s in seen if nfa.edges[s] or s in finals)
        return closures[state]

    begin = closure(start)
    numbers: dict[frozenset[int], int] = {begin: 0}
    rows: list[list[int]] = []
    accepts: list[frozenset[int]] = []
    queue = [begin]
    found = frozenset({-1})
    for states in queue:
        matched = frozenset(finals[s] for s in states if s in finals)
        accepts.append(matched if not anywhere or states != found else frozenset({0}))
        row = []
        for byte in sample:
            if anywhere and states == found:
                after = found
            else:
                reached = {t for s in states for accepted, t in nfa.edges[s] if byte in accepted}
                after = frozenset().union(*[closure(t) for t in reached]) | (begin if anywhere else frozenset())
                if anywhere and any(s in finals for s in after):
                    after = found
            if after not in numbers:
                numbers[after] = len(queue)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)
    return _minimise(np.array(rows), accepts, column_of)


def _minimise(rows: np.ndarray, accepts: list[frozenset[int]], column_of: np.ndarray) -> Automaton:
    """Merge states that accept the same and lead to merged states (partition refinement)."""
    kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    block = np.array([kinds[a] for a in accepts])
    while True:
        keys = np.column_stack([block, block[rows]])
        _, refined = np.unique(keys, axis=0, return_inverse=True)
        refined = refined.ravel()
        if refined.max() == block.max():
            break
        block = refined
    # Number the merged states in order of first use, so that the start is state 0.
    order = {b: i for i, b in enumerate(dict.fromkeys(block.tolist()))}
    merged = np.array([order[b] for b in block])
    first = np.unique(merged, return_index=True)[1]
    table = merged[rows[first]][:, column_of]
    accepted = tuple(accepts[i] for i in first)
    dead = [s for s in range(len(table)) if not accepted[s] and (table[s] == s).all()]
    return Automaton(table, accepted, dead[0] if dead else -1)
