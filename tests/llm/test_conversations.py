"""Conversation repairs against trying every sequence of edits.  All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from idweave.llm import conversations

TURNS = "turn long, text string, conv_id long, role string, fault string"
PATTERN = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """All results of edits to each turn, with inserted turns between them."""
    options = []
    for (_, role, text), fault in zip(rows, faults):
        kinds = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            kinds += [("K", extra, (role, text))] + [("R", 1 + extra, (r, text)) for r in ("user", "assistant")]
        options.append(kinds)
    inserts = [("", 0, ())] + [("I", 5, ((r, ""),)) for r in ("user", "assistant")] + [("II", 10, (("user", ""), ("assistant", "")))]
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost = sum(e[1] for e in edits) + sum(a[1] for a in added)
            if cost > 2 * len(rows):  # deleting everything is always possible
                continue
            audit, kept = added[0][0], [*added[0][2]]
            for e, a in zip(edits, added[1:]):
                audit += e[0] + a[0]
                kept += ([e[2]] if e[2] else []) + [*a[2]]
            if "" not in [r[:1] for r, _ in kept] and PATTERN.fullmatch("".join(r[:1] for r, _ in kept)):
                best = min(best or (cost, audit, kept), (cost, audit, kept))
    return best


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults = faults_of(rows)
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, kept = cheapest(rows, faults)
    lines = "\n".join(f"{r}:{t}" for r, t in kept)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()), kept


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t", "", "Größe. \n", "Ok."]
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    found = {}
    for conv in range(90):
        n = rng.randint(1, 4)
        found[conv] = [(rng.choice([None, *range(5)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]
    found[100] = [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello."), (2, "assistant", "Hello.")]
    found[None] = [(7, "user", "No id.")]
    return found


def test_repairs_match_trying_all_edits(spark, turns, monkeypatch):
    monkeypatch.setattr(conversations, "CONVERSATIONS_PER_BATCH", 7)
    rows = [(turn, text, conv, role, "x") for conv, many in turns.items() for turn, role, text in many]
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*turns, *turns, 555]], "conv_id long")
    plans = conversations.plan_repairs(table, ids)
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    want = {conv: expected(many) for conv, many in turns.items()}
    assert found.pop(555) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv: plan for conv, (plan, _) in want.items()}
    repaired = {conv: [] for conv in turns}
    for r in sorted(conversations.repaired_turns(table, plans).collect(), key=lambda r: (str(r.conv_id), r.turn)):
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: kept for conv, (_, kept) in want.items()}
    assert conversations.plan_repairs(table.limit(0)).count() == 0


def test_long_conversations_spill_and_cross_batches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TRAIL_BYTES", 64)
    rows = [(i, f"Turn {i}.", 1, "user" if i % 2 else "assistant", None) for i in range(1, 20_002)]
    rows += [(20_002, "An answer. " * 100_000, 1, "assistant", None), (5, "Alone.", 2, "assistant", None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 999)
    try:
        found = {r.conv_id: r for r in conversations.plan_repairs(spark.createDataFrame(rows, TURNS)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found[1].audit, found[1].cost) == ("K" * 20_002, 0)
    text = "\n".join(f"{r[3]}:{r[1]}" for r in rows[:-1])
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (found[2].audit, found[2].cost) == ("D", 2)
