"""License texts and headers, each under its own name, and the alignment against all pairs of words."""

import random

import pytest

from idweave.llm import license_scan
from idweave.llm.license_scan import NOTICES, license_texts

WORDS = "the house stands by a river and people walk along its banks in summer while children play near old trees".split()


def filler(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def scan(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return license_scan.scan_licenses(table).collect()


def test_every_template_is_reported_under_its_own_name(spark):
    templates = NOTICES | license_texts()
    names = sorted(templates)
    texts = [f"{filler(i)} . {templates[name].strip()} . {filler(-i)}" for i, name in enumerate(names)]
    rows = scan(spark, texts)
    assert sorted((r.doc_id, r.license) for r in rows) == list(enumerate(names))
    assert all(r.coverage == 1.0 for r in rows)


def test_changed_license_texts(spark):
    rng = random.Random(3)
    texts, names = [], sorted(license_texts())
    for share in (0.05, 0.6):
        for name in names:
            words = license_texts()[name].split()
            texts.append(" ".join("changed" if rng.random() < share else word for word in words))
    rows = scan(spark, texts)
    # With more than half of the words changed nothing is left to report.
    assert sorted((r.doc_id, r.license) for r in rows) == list(enumerate(names))
    assert all(0.85 < r.coverage < 1 for r in rows)


def test_odd_texts(spark):
    mit, notice = license_texts()["MIT"], NOTICES["MIT notice"]
    marked = "\n".join(" * " + line for line in mit.splitlines())
    rows = scan(spark, [None, "", marked, f"{notice}. {filler(1)}. {notice}", "of the software " * 200_000, mit * 3 + filler(2, 300_000)])
    found = sorted((r.doc_id, r.license) for r in rows)
    assert found == [(2, "MIT"), (3, "MIT notice"), (3, "MIT notice")] + [(5, "MIT")] * 3
    empty = spark.createDataFrame([], "doc_id long, text string, license string")
    assert license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_alignment_finds_the_longest_common_subsequence(seed):
    rng = random.Random(seed)
    for _ in range(200):
        # Short enough that the band holds every alignment.
        template, words = [rng.choices(range(4), k=rng.randint(1, 6)) for _ in range(2)]
        table = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
        for i, a in enumerate(template):
            for j, b in enumerate(words):
                table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
        found, first, last = license_scan.align(template, words, 0)
        assert found == table[-1][-1]
        assert not found or (words[first] in template and words[last] in template and last - first + 1 >= found)
