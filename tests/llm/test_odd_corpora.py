"""Corpora that once cost good texts or endless time.  All texts and credentials are made up."""

import random
import re
import time

import pytest

from idweave.llm import fertility, jobs, near_duplicates, page_text, secret_scan
from idweave.llm.automaton import compile_patterns
from idweave.llm.vocabulary import ByteLevelEncoder

WORDS = "the house stands by a river and people walk along its banks in summer while children play near old trees".split()


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def test_copies_of_a_text_change_no_other_verdict(spark):
    rows = [(i, sentence(i), "en") for i in range(80)]
    copies = [(1000 + i, sentence(3), "en") for i in range(400)]

    def verdicts(rows):
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        found = fertility.score_fertility(table, jobs._vocabulary("piece_bpe_32k.model")).collect()
        return {r.doc_id: r.kept for r in found if r.doc_id < 1000}

    alone = verdicts(rows)
    assert sum(alone.values()) > 70 and verdicts(rows + copies) == alone


@pytest.mark.parametrize("url", ["https://a.example/%d", None])
def test_equal_pages_keep_their_text(spark, url):
    menu = "<div>home news sport weather money travel</div>"
    rows = [(i, url and url % i, f"<html>{menu}<div>{sentence(i // 2)}</div></html>") for i in range(6)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: sentence(i // 2) for i in range(6)}
    twice = spark.createDataFrame([(i, None, f"<p>{sentence(1)}</p>") for i in (1, 2)], "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_text(twice).collect()] == [sentence(1)] * 2


def test_pages_settled_by_markup_show_what_is_repeated(spark):
    notice = "we use cookies to keep this site running well"
    marked = f"<div class='cookie-notice'>{notice}</div><article><p>{sentence(1)}</p></article>"
    unmarked = f"<div>{notice}</div><div>{{}}</div>"
    rows = [(1, "https://a.example/1", marked)]
    rows += [(i, f"https://{host}.example/{i}", unmarked.format(sentence(i))) for i, host in ((2, "a"), (3, "b"))]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: sentence(1), 2: sentence(2), 3: f"{notice}\n{sentence(3)}"}


def test_text_that_keeps_beginning_a_secret_is_scanned_in_seconds():
    rules = secret_scan.BASE_RULES + secret_scan.SERVICE_RULES
    first_pass = compile_patterns([(secret_scan._possible(r), r.ignore_case) for r in rules], anywhere=True)
    exact = compile_patterns([(r.pattern, r.ignore_case) for r in rules])
    scanner = secret_scan.Scanner(first_pass, exact, rules)
    begin = time.monotonic()
    assert scanner.scan(b"eyJ" * 350_000) == []
    assert time.monotonic() - begin < 30
    # Every rule by itself, leftmost and longest, says the same about short mixtures.
    rng = random.Random(4)
    parts = ["eyJabcdefgh", ".", "-----BEGIN ", "PRIVATE KEY-----", "AKIA", "ABCDEFGH12345678", "password=", "deadbeef0123", " ", "token: '", "x_y"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = []
        for number, rule in enumerate(rules):
            for m in re.finditer(rule.pattern, text, re.IGNORECASE if rule.ignore_case else 0):
                if rule.holds(m.group().encode()):
                    want.append((m.start(), number, m.end()))
        assert scanner.scan(text.encode()) == sorted(want), text


def test_special_strings_encode_as_the_library_does():
    from tokenizers import Tokenizer

    path = jobs._vocabulary("byte_bpe_50k.json")
    encode, library = ByteLevelEncoder(path).encode, Tokenizer.from_file(path)
    for text in ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n", "<|endoftext", "plain words"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(2, "little") for i in ids)


def test_clashing_columns_survive(spark):
    rows = [(i, sentence(i // 2), i, f"g{i}", 0.5, 1) for i in range(8)]
    names = "doc_id long, text string, class_id long, expected_grade string, top_probability double, id int"
    documents = spark.createDataFrame(rows, names)
    kept = near_duplicates.keep_one_of_each(documents).collect()
    assert sorted(map(tuple, kept)) == [r for r in rows if r[0] % 2 == 0]
