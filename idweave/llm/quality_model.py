"""Ordinal quality model: graded ratings from hashed words.

Ratings are ordered grades (0, 1, 2, ...).  One weight per hashed text feature
is shared by all grades, and ordered thresholds cut the resulting score into
them (cumulative-link regression): ``P(grade >= j) = sigmoid(score - b_j)``.
The expected grade ranks documents, and the tail probability of the top grade
selects them.

The model is fitted on at most ``sample`` rated documents, chosen by a hash of
their id; every document is scored over its whole text.  Features that do not
move the grade of the sample's documents beyond chance are left out, so a
model is a few thousand numbers.

Defined cases: a null or empty text has no features and scores 0; a rating
without a document or a grade is ignored; repeated ratings count repeatedly;
without any usable rating every document gets the top grade; an empty table
gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 19
SAMPLE = 10_000
# A feature stays when the share of its documents at or above some grade lies
# this many standard errors from the overall share, in at least so many documents.
MIN_DEVIATION = 4.0
MIN_DOCUMENTS = 5
STEPS = 250
RATE = 0.1
RIDGE = 1.0
MAX_STORED_WORDS = 500_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one word: itself, its beginnings, and its shape."""
    shape = []
    for char in word:
        kind = "X" if char.isupper() else "x" if char.isalpha() else "9" if char.isdigit() else char
        if not shape or shape[-1] != kind:
            if len(shape) == 8:
                break
            shape.append(kind)
    plain = word.lower().strip(".,!?;:")
    names = ("w" + plain, "4" + plain[:4], "5" + plain[:5], "s" + "".join(shape))
    return tuple(zlib.crc32(name.encode()) % FEATURES for name in names)


REPEATED = zlib.crc32(b"repeated word") % FEATURES


def text_features(text: str, stored: dict[str, tuple[int, ...]]) -> tuple[Counter, int]:
    """Feature counts of a text and its number of words.

    ``stored`` keeps the features of words seen before.
    """
    words = text.encode().split()
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        found = stored.get(word)
        if found is None:
            found = stored[word] = word_features(word.decode())
        for feature in found:
            counts[feature] += n
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    if repeated:
        counts[REPEATED] += repeated
    return counts, len(words)


def _strength(count, n_words):
    return 4.0 * np.log1p(count) / np.log1p(n_words)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and probability of the top grade for each score."""
        if not len(self.thresholds):
            return np.zeros(len(scores)), np.ones(len(scores))
        above = _sigmoid(scores[:, None] - self.thresholds[None, :])
        return above.sum(axis=1), above[:, -1]


def fit_ordinal(texts: list[str], grades: np.ndarray) -> OrdinalModel:
    """Fit the model by gradient steps on the penalised likelihood."""
    top = int(grades.max()) if len(grades) else 0
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    stored: dict = {}
    columns, values, sizes = [], [], []
    for text in texts:
        counts, n_words = text_features(text, stored)
        columns.append(np.fromiter(counts.keys(), np.int32, len(counts)))
        values.append(_strength(np.fromiter(counts.values(), np.float32, len(counts)), max(n_words, 1)).astype(np.float32))
        sizes.append(len(counts))
    column, value = np.concatenate(columns), np.concatenate(values)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    del stored, columns, values
    documents = np.bincount(column, minlength=FEATURES)
    deviation = np.zeros(FEATURES)
    for j in range(1, top + 1):
        above = (grades >= j).astype(float)
        share = np.bincount(column, weights=above[row], minlength=FEATURES) / np.maximum(documents, 1)
        deviation = np.maximum(deviation, np.abs(share - above.mean()) / max(above.std(), 1e-9) * np.sqrt(documents))
    features = np.flatnonzero((deviation >= MIN_DEVIATION) & (documents >= MIN_DOCUMENTS))
    place = np.full(FEATURES, -1)
    place[features] = np.arange(len(features))
    kept = place[column] >= 0
    column, value, row = place[column[kept]], value[kept], row[kept]

    n, size = len(texts), len(features) + top
    # Thresholds start where the grades' shares put them.
    shares = np.array([np.mean(grades >= j) for j in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    state = np.concatenate([np.zeros(len(features)), -np.log(shares / (1 - shares))])
    first, second = np.zeros(size), np.zeros(size)
    low, high = np.maximum(grades - 1, 0), np.minimum(grades, top - 1)
    for step in range(1, STEPS + 1):
        weights, cuts = state[: len(features)], state[len(features) :]
        score = np.bincount(row, weights=value * weights[column], minlength=n)
        upper = np.where(grades > 0, _sigmoid(score - cuts[low]), 1.0)
        lower = np.where(grades < top, _sigmoid(score - cuts[high]), 0.0)
        likelihood = np.maximum(upper - lower, 1e-9) * n
        rise, fall = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        slope = np.concatenate(
            [
                np.bincount(column, weights=value * (fall - rise)[row], minlength=len(features)) + RIDGE * weights / n,
                np.bincount(low, weights=rise, minlength=top) - np.bincount(high, weights=fall, minlength=top),
            ]
        )
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        state = state - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        state[len(features) :].sort()
    return OrdinalModel(features, state[: len(features)], state[len(features) :])


def train(documents: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit a model on at most ``sample`` of the ``ratings`` (``doc_id, grade``).

    The sample's texts are gathered in one task, which returns the weights.
    """
    chosen = (
        ratings.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("grade").cast("long"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(sample)
    )
    rows = F.broadcast(chosen).join(documents.select("doc_id", "text"), "doc_id").repartition(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b.select(["doc_id", "grade", "text"]) for b in batches]
        if not table:
            return
        gathered = pa.Table.from_batches(table).sort_by([("doc_id", "ascending"), ("grade", "ascending")])
        texts = [t or "" for t in gathered.column("text").to_pylist()]
        model = fit_ordinal(texts, gathered.column("grade").to_numpy())
        yield pa.RecordBatch.from_pydict(
            {
                "feature": np.concatenate([model.features, np.full(len(model.thresholds), -1)]).astype(np.int64),
                "weight": np.concatenate([model.weights, model.thresholds]),
            }
        )

    found = rows.mapInArrow(run, "feature long, weight double").toPandas()
    is_cut = found["feature"] < 0
    return OrdinalModel(
        found["feature"][~is_cut].to_numpy(),
        found["weight"][~is_cut].to_numpy(),
        np.sort(found["weight"][is_cut].to_numpy()),
    )


def score(
    documents: DataFrame, model: OrdinalModel, grade_column: str = "expected_grade", top_column: str = "top_probability"
) -> DataFrame:
    """``documents`` with their expected grade and top probability (columns of these names are replaced)."""
    documents = documents.drop(grade_column, top_column)
    fields = documents.withColumn(grade_column, F.lit(0.0)).withColumn(top_column, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of = dict(zip(model.features.tolist(), model.weights.tolist()))
        useful: dict[bytes, tuple[int, ...]] = {}
        for batch in batches:
            if len(useful) > MAX_STORED_WORDS:
                useful.clear()
            scores = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").encode().split()
                if not words:
                    continue
                counts: dict[int, int] = {}
                for word, n in Counter(words).items():
                    found = useful.get(word)
                    if found is None:
                        found = useful[word] = tuple(f for f in word_features(word.decode()) if f in weight_of)
                    for feature in found:
                        counts[feature] = counts.get(feature, 0) + n
                if REPEATED in weight_of:
                    repeated = sum(map(bytes.__eq__, words, words[1:]))
                    if repeated:
                        counts[REPEATED] = counts.get(REPEATED, 0) + repeated
                if counts:
                    n = np.fromiter(counts.values(), np.float64, len(counts))
                    weights = np.array([weight_of[f] for f in counts])
                    scores[i] = (_strength(n, len(words)) * weights).sum()
            grade, top = model.grade(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(grade), pa.array(top)], names=[*batch.schema.names, grade_column, top_column]
            )

    return documents.mapInArrow(run, fields.schema)
