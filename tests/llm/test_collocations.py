"""Collocations against counting every phrase in plain Python.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from idweave.llm import collocations
from idweave.llm.collocations import PhraseIndex, mine_collocations

DOCUMENTS = "text string, lang string, word string, n string, shard string"


def brute(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, total = {}, Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in found.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        ranked = []
        for p, a in found.items():
            if around[p] and 100 * around[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "delta", "Über", "über", "x\x00y", "e-mail", "0", "été", "\xa0", "zeta"]
    fixed = ["New York City", "as well as", "été Über", "new york"]
    out = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts)
        out.append((text, rng.choice(["en", "en", "de", None]), "x", "y", None))
    out += [(None, "en", None, None, None), ("", None, None, None, None), (" .\n", "fr", None, None, None)]
    out += [("same text again and again", "en", None, None, None)] * 40
    return out


@pytest.mark.parametrize("shard_words", [50, 1000, 10**6])
def test_collocations_match_brute_force(spark, rows, shard_words):
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    found = mine_collocations(documents, min_count=12, top=25, shard_words=shard_words)
    assert sorted(map(tuple, found.collect())) == brute(rows, 12, 25)


def test_long_texts_are_cut_where_phrases_end(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    rng = random.Random(1)
    text = "".join(rng.choice(["one two", "three", "four five six"]) + rng.choice([" ", " ", ". "]) for _ in range(5000))
    rows = [(text, "en", None, None, None), ("one two " * 500, "en", None, None, None)]
    found = mine_collocations(spark.createDataFrame(rows, DOCUMENTS), shard_words=300)
    assert sorted(map(tuple, found.collect())) == brute(rows, 30, 2000)
    nothing = mine_collocations(spark.createDataFrame([], DOCUMENTS))
    assert nothing.columns == found.columns and nothing.count() == 0


def test_index_finds_every_phrase():
    sequence = np.random.default_rng(2).integers(0, 5, 3000)
    sequence[0] = 0
    index = PhraseIndex.of(sequence)
    phrase = index.single_words()
    for n in range(2, 5):
        phrase, starts, counts = index.extend(phrase)
        found = dict(zip(zip(*(w.tolist() for w in index.words(starts, n))), counts.tolist()))
        windows = [tuple(sequence[i : i + n].tolist()) for i in range(len(sequence) - n + 1)]
        assert found == Counter(w for w in windows if 0 not in w)
