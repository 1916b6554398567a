"""Quality rules measured with a public tokenizer vocabulary.

Natural prose of a language spends a typical number of characters per token,
rarely falls back to single bytes, and spreads over many tokens.  Shouting,
symbol noise, lists and loops leave one of these bands.  The bands are taken
from the corpus itself: per language, the middle of each measure over all
different texts that pass the base rules, and a multiple of its quartile
distance on either side (wider for short texts, whose measures vary more).
Copies of a text count once, so they cannot narrow a band.

Defined cases: a null or empty text has no words and fails the base rules; a
null language is a language of its own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import stored
from idweave.llm.vocabulary import WORD, WordPieces
from idweave.llm.words import hash_words, shingles, slices

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
# Quartile distances between the middle of a band and its edges.
BAND_WIDTHS = {"chars_per_token": 6.0, "byte_share": 6.0, "token_entropy": 2.0}
# Least distances, however alike a language's texts are.  For the byte band: one
# character outside the vocabulary takes up to four byte tokens, and natural
# prose may hold a rare name or emoji at any length.
MIN_WIDTHS = {"chars_per_token": 0.1, "byte_share": 0.04, "token_entropy": 0.02}
# Entropy is measured against an even spread over at most this many tokens.
FULL_SPREAD = 400
# Texts of this many tokens get bands twice as wide as very long ones.
SHORT_TOKENS = 100

MEASURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(SYMBOLS)] = 1


def repeated_words(words, size: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in it."""
    n_texts = len(words.first) - 1
    total = len(words.hashes)
    windows, owner = shingles(words, size)
    full = words.counts[owner] >= size
    windows, owner = windows[full], owner[full]
    if not len(windows):
        return np.zeros(n_texts, dtype=np.int64)
    order = np.lexsort((windows, owner))
    w, o = windows[order], owner[order]
    same = (w[1:] == w[:-1]) & (o[1:] == o[:-1])
    twice = np.zeros(len(w), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    # Windows keep their order inside a text, so a window's first word follows from its rank.
    before = np.concatenate([[0], np.cumsum(np.maximum(words.counts - size + 1, 0))])[:-1]
    start = words.first[:-1][owner] + np.arange(len(owner)) - before[owner]
    marks = np.zeros(total + 1, dtype=np.int64)
    hit = start[order[twice]]
    np.add.at(marks, hit, 1)
    np.add.at(marks, hit + size, -1)
    covered = np.cumsum(marks[:-1]) > 0
    return np.bincount(words.owners()[covered], minlength=n_texts)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def _entropy(ids: np.ndarray) -> float:
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return float(-(share * np.log2(share)).sum() / np.log2(max(2, min(len(ids), FULL_SPREAD))))


def measure(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Base counts and tokenizer measures of every document (columns of ``MEASURES``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(vocabulary)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                texts = [t or "" for t in part.column("text").to_pylist()]
                words = hash_words(part.column("text"))
                split = [WORD.findall(t) for t in texts]
                ids = pieces.encode(split)
                n_words = words.counts
                chars = np.array([sum(map(len, w)) for w in split], dtype=np.int64)
                tokens = np.array([len(i) for i in ids], dtype=np.int64)
                some = np.maximum(tokens, 1)
                symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "lang": part.column("lang"),
                        "n_words": n_words,
                        "word_chars": chars,
                        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
                        "n_dup_lines": np.array([repeated_lines(t) for t in texts], dtype=np.int64),
                        "n_repeat_words": repeated_words(words),
                        "n_tokens": tokens,
                        "chars_per_token": chars / some,
                        "byte_share": np.array([pieces.is_byte[i].sum() for i in ids]) / some,
                        "token_entropy": np.array([_entropy(i) if len(i) else 0.0 for i in ids]),
                    }
                )

    return documents.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(run, MEASURES)


def judge(measures: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measures = measures.withColumn("base_failed", base_failed)
    bands = (
        measures.where(~F.col("base_failed"))
        .drop("doc_id")
        .distinct()
        .groupBy(F.col("lang").alias("_lang"))
        .agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"_{c}") for c in BAND_WIDTHS])
    )
    slack = 1 + F.lit(SHORT_TOKENS) / F.greatest(F.col("n_tokens"), F.lit(1))

    def edge(name: str, quartile: int):
        middle = F.col(f"_{name}")[1]
        side = 1 if quartile == 2 else -1
        width = F.greatest(F.abs(F.col(f"_{name}")[quartile] - middle) * BAND_WIDTHS[name], F.lit(MIN_WIDTHS[name]))
        return middle + side * width * slack

    inside = (
        F.col("chars_per_token").between(edge("chars_per_token", 0), edge("chars_per_token", 2))
        & (F.col("byte_share") <= edge("byte_share", 2))
        & (F.col("token_entropy") >= edge("token_entropy", 0))
    )
    return (
        measures.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(*measures.columns, "kept")
    )


def score_fertility(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Measures and verdict of every document (``doc_id, lang, text``)."""
    return judge(stored(measure(documents, vocabulary), "fertility"))
