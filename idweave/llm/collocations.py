"""Phrases of two to four words that occur together more than their parts suggest.

The corpus is read once into shards of a bounded number of words.  A shard
keeps its words as numbers, and its phrases in an FM-index: the text rotations
sorted by their first words, of which only the word before each is stored (the
BWT).  The rows that start with a phrase form one interval.  Stepping the
intervals of all phrases to the left at once, through the BWT, gives those of
all phrases with one more word in front; the row's own interval tells whether
the phrase without its last word was kept too.  So phrases grow at both ends.

Counts are sums over shards.  Only words, then pairs, that reach the minimum
over the whole corpus are extended, which loses nothing: no phrase is more
frequent than its parts.

Words are lower-cased (A-Z) runs without blanks; phrases do not cross
punctuation or line ends, and are counted per language.

Defined cases: a null text counts as an empty one and a null language as
``und``; repeated rows count repeatedly; a text longer than a shard is spread
over several; other columns are passed over; an empty table gives an empty
result.  Words are told apart in a shard by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.tables import release, stored
from idweave.llm.words import SLICE_BYTES, hash_spans, mix64, slices, text_bytes

MIN_COUNT = 30
LONGEST = 4
SHARD_WORDS = 2_000_000
SCORE_SCALE = 2_000_000
# A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
RANKED_PARTS = 64

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09]] = True
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

SHARDS = "shard long, words binary, lang string, word string, number int, n long"
INDEXES = "shard long, bwt binary, ids binary, first long, second long, start int, n long"
PHRASES = "w1 long, w2 long, w3 long, w4 long, n long"


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of bytes as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places]))


class ShardBuilder:
    """Collects words of texts until they fill a shard."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]] = []
        self.size = 0

    def add(self, data: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> None:
        """Add texts: their bytes, where each starts, and the number of its language."""
        solid = ~(_BLANK | _BREAK)[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        before[1:], after[:-1] = ~solid[:-1], ~solid[1:]
        starts = np.flatnonzero(solid & (edge[:-1] | before))
        ends = np.flatnonzero(solid & (edge[1:] | after)) + 1
        if not len(starts):
            return
        owner = np.searchsorted(offsets, starts, side="right") - 1
        keys = mix64(hash_spans(data, starts, ends) + language[owner].astype(np.uint64))
        known, sample, numbers = np.unique(keys, return_index=True, return_inverse=True)
        # A break stands between words with punctuation, a line end or a new text between them.
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts]
        apart = np.flatnonzero((np.diff(breaks) > 0) | (np.diff(owner) > 0)) + 1
        sequence = np.insert(numbers, np.concatenate([[0], apart]), -1)
        self.parts.append((known, sequence, _strings(data, starts[sample], ends[sample]), language[owner[sample]]))
        self.size += len(starts)

    def finish(self, shard: int, languages: list[str]) -> Iterator[pa.RecordBatch]:
        """The shard's rows: its words in order, as numbers, and what each number stands for."""
        keys, first = np.unique(np.concatenate([p[0] for p in self.parts]), return_index=True)
        sequence = np.concatenate([np.append(np.searchsorted(keys, known) + 1, 0)[words] for known, words, _, _ in self.parts])
        counts = np.bincount(sequence, minlength=len(keys) + 1)[1:]
        words = pa.chunked_array([p[2] for p in self.parts]).take(pa.array(first)).combine_chunks().cast(pa.string())
        codes = np.concatenate([p[3] for p in self.parts])[first]
        n = len(keys)
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard] * (n + 1), pa.int64()),
                "words": pa.array([sequence.astype("<i4").tobytes()] + [None] * n, pa.binary()),
                "lang": pa.concat_arrays([pa.nulls(1, pa.string()), pa.array(languages, pa.string()).take(pa.array(codes))]),
                "word": pa.concat_arrays([pa.nulls(1, pa.string()), words]),
                "number": pa.array(np.arange(n + 1), pa.int32()),
                "n": pa.array(np.concatenate([[0], counts]), pa.int64()),
            }
        )
        self.parts, self.size = [], 0


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SLICE_BYTES`` that end where a phrase cannot go on."""
    low = 0
    while len(data) - low > 2 * SLICE_BYTES:
        ends = np.flatnonzero(_BREAK[data[low + SLICE_BYTES :]])
        if not len(ends):
            break
        high = low + SLICE_BYTES + int(ends[0]) + 1
        yield low, high
        low = high
    yield low, len(data)


def word_shards(documents: DataFrame, text: str = "text", lang: str = "lang", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The corpus as shards of numbered words (see :data:`SHARDS`), one row with the sequence and one per word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, builder = TaskContext.get().partitionId() << 32, ShardBuilder()
        languages: dict[str, int] = {}
        for batch in batches:
            codes = np.array([languages.setdefault(name, len(languages)) for name in batch.column("lang").to_pylist()], np.int64)
            for low, high in slices(batch.column("text")):
                data, offsets = text_bytes(batch.column("text").slice(low, high - low))
                data = _LOWER[data]
                for begin, end in _pieces(data, offsets):
                    inside = np.clip(offsets, begin, end) - begin
                    builder.add(data[begin:end], inside, codes[low:high])
                    if builder.size >= shard_words:
                        yield from builder.finish(shard, list(languages))
                        shard += 1
        if builder.size:
            yield from builder.finish(shard, list(languages))

    texts = documents.select(F.col(text).alias("text"), F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"))
    return texts.mapInArrow(run, SHARDS)


@dataclass
class PhraseIndex:
    """Rotations of a word sequence sorted by their first words, known by their BWT; 0 is a break."""

    bwt: np.ndarray

    def __post_init__(self) -> None:
        # Rows with the same word in front keep the order of what follows it.
        self.rest = np.argsort(self.bwt, kind="stable")
        self.front = self.bwt[self.rest]

    @classmethod
    def of(cls, sequence: np.ndarray) -> PhraseIndex:
        """Index a sequence that starts with a break, for phrases of up to ``LONGEST`` words."""
        _, pairs = np.unique(sequence * (sequence.max() + 1) + np.roll(sequence, -1), return_inverse=True)
        order = np.argsort(pairs * (pairs.max() + 1) + np.roll(pairs, -2), kind="stable")
        return cls(sequence[order - 1])

    def single_words(self) -> np.ndarray:
        """The phrase number of every row for phrases of one word; -1 for breaks."""
        return self.front - 1

    def extend(self, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put one more word in front of all phrases.

        ``phrase`` numbers the phrase each row starts with, -1 for none.
        Returns that for the longer phrases whose two shorter ones, without
        the first and without the last word, are both numbered, and the start
        and length of their intervals.
        """
        rest = phrase[self.rest]
        found = (self.front > 0) & (rest >= 0) & (phrase >= 0)
        new = found.copy()
        new[1:] &= ~found[:-1] | (self.front[1:] != self.front[:-1]) | (rest[1:] != rest[:-1])
        longer = np.where(found, np.cumsum(new) - 1, -1)
        starts = np.flatnonzero(new)
        return longer, starts, np.bincount(longer[found], minlength=len(starts))

    def words(self, rows: np.ndarray, length: int) -> list[np.ndarray]:
        """The first words of the given rows."""
        found = []
        for _ in range(length):
            found.append(self.front[rows])
            rows = self.rest[rows]
        return found


def _index_shard(sequences: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Index a shard's frequent words; count its pairs."""
    schema = pa.schema([("shard", pa.int64()), ("bwt", pa.binary()), ("ids", pa.binary())]
                       + [("first", pa.int64()), ("second", pa.int64()), ("start", pa.int32()), ("n", pa.int64())])
    if not sequences.num_rows or not vocabulary.num_rows:
        return schema.empty_table()
    sequence = np.frombuffer(sequences["words"][0].as_py(), "<i4")
    ids = np.sort(vocabulary["id"].to_numpy())
    symbols = np.zeros(sequence.max() + 1, dtype=np.int64)
    symbols[vocabulary["number"].to_numpy()] = np.searchsorted(ids, vocabulary["id"].to_numpy()) + 1
    words = symbols[sequence]
    # A word between two breaks is in no phrase, and one break is as good as many.
    inside = words > 0
    beside = np.roll(inside, 1) | np.roll(inside, -1)
    words = np.where(inside & beside, words, 0)
    words = words[(words > 0) | (np.roll(words, -1) > 0)]
    if not len(words):
        return schema.empty_table()
    index = PhraseIndex.of(np.concatenate([[0], words]))
    _, starts, counts = index.extend(index.single_words())
    first, second = index.words(starts, 2)
    n = len(starts)
    shard = sequences["shard"][0].as_py()
    head = {"shard": [shard], "bwt": [index.bwt.astype("<i4").tobytes()], "ids": [ids.astype("<i8").tobytes()]}
    pairs = {"shard": np.full(n, shard), "first": ids[first - 1], "second": ids[second - 1], "start": starts.astype(np.int32), "n": counts}
    return pa.concat_tables(
        pa.table({f.name: pa.array(part[f.name], f.type) if f.name in part else pa.nulls(size, f.type) for f in schema}, schema)
        for part, size in ((head, 1), (pairs, n))
    )


def _longer_phrases(indexes: pa.Table, pairs: pa.Table) -> pa.Table:
    """Count the phrases of three and more words made of the given pairs."""
    names = [f"w{i + 1}" for i in range(LONGEST)]
    schema = pa.schema([(name, pa.int64()) for name in [*names, "n"]])
    if not indexes.num_rows or not pairs.num_rows:
        return schema.empty_table()
    index = PhraseIndex(np.frombuffer(indexes["bwt"][0].as_py(), "<i4").astype(np.int64))
    ids = np.frombuffer(indexes["ids"][0].as_py(), "<i8")
    starts, sizes = pairs["start"].to_numpy(), pairs["n"].to_numpy()
    phrase = np.full(len(index.bwt), -1)
    rows = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    phrase[rows] = np.repeat(np.arange(len(starts)), sizes)
    tables = []
    for length in range(3, LONGEST + 1):
        phrase, starts, counts = index.extend(phrase)
        words = dict(zip(names, (ids[w - 1] for w in index.words(starts, length))))
        tables.append(pa.table([pa.array(words[n]) if n in words else pa.nulls(len(starts), pa.int64()) for n in names] + [pa.array(counts, pa.int64())], schema=schema))
    return pa.concat_tables(tables)


def frequent_phrases(
    documents: DataFrame, min_count: int = MIN_COUNT, shard_words: int = SHARD_WORDS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(phrases, vocabulary, totals)`` of documents with ``text`` and ``lang``.

    ``phrases`` has ``ids array<long>, n`` for every phrase of up to four words
    with at least ``min_count`` occurrences in its language, single words
    included; ``vocabulary`` has ``id, lang, word, n``; ``totals`` has ``lang,
    total``, all its words.
    """
    shards = stored(word_shards(documents, shard_words=shard_words), "word-shards", compression="zstd")
    entries = shards.where(F.col("word").isNotNull())
    totals = stored(entries.groupBy("lang").agg(F.sum("n").alias("total")), "language-totals")
    counted = entries.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counted.withColumn("id", F.monotonically_increasing_id()), "vocabulary")

    known = entries.join(vocabulary.drop("n"), ["lang", "word"]).select(F.col("shard").alias("at"), "number", "id")
    sequences = shards.where(F.col("words").isNotNull()).select("shard", "words")
    indexed = sequences.groupBy("shard").cogroup(known.groupBy("at"))
    indexes = stored(indexed.applyInArrow(_index_shard, INDEXES), "phrase-indexes", compression="zstd")
    release(shards)

    # A pair has at most one row a shard, so its window stays small.
    everywhere = F.sum("n").over(Window.partitionBy("first", "second"))
    in_shards = indexes.where(F.col("first").isNotNull()).select("shard", "first", "second", "start", "n")
    kept = in_shards.withColumn("total", everywhere).where(F.col("total") >= min_count)
    kept = stored(kept.withColumnRenamed("shard", "at"), "frequent-pairs", compression="zstd")
    pairs = kept.groupBy("first", "second").agg(F.max("total").alias("n"))
    heads = indexes.where(F.col("bwt").isNotNull()).select("shard", "bwt", "ids")
    grown = heads.groupBy("shard").cogroup(kept.select("at", "start", "n").groupBy("at"))
    words = [f"w{i + 1}" for i in range(LONGEST)]
    longer = (
        grown.applyInArrow(_longer_phrases, PHRASES).groupBy(*words).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )

    phrases = (
        vocabulary.select(F.array("id").alias("ids"), "n")
        .unionByName(pairs.select(F.array("first", "second").alias("ids"), "n"))
        .unionByName(longer.select(F.array_compact(F.array(*words)).alias("ids"), "n"))
    )
    phrases = stored(phrases, "phrases")
    release(indexes)
    release(kept)
    return phrases, vocabulary, totals


def _exact(count: Column | str) -> Column:
    """A count whose products keep all their digits."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``ids, a, l, r, score`` of all phrases of two and more words that no longer one covers.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the cut that
    scores lowest, the earliest of equal ones.
    """
    size = F.size("ids")
    candidates = phrases.where(size > 1).withColumnRenamed("n", "a")
    cuts = candidates.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, size))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("ids").alias(part), F.col("n").alias(count)), part)
    scored = cuts.withColumn("scaled", _exact("a") * SCORE_SCALE).withColumn("parts", _exact("l") + _exact("r"))
    lowest = F.min(F.struct(F.expr("scaled div parts").alias("score"), "k", "l", "r")).alias("cut")
    scores = scored.groupBy("ids", "a").agg(lowest)

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("ids", at, n)),
        )
    )
    around = candidates.where(size > 2).select(F.explode(inner).alias("ids"), F.col("a").alias("around"))
    around = around.groupBy("ids").agg(F.max("around").alias("around"))
    covered = _exact("around") * 100 >= _exact("a") * COVERED_PERCENT
    kept = scores.join(around, "ids", "left").where(~F.coalesce(covered, F.lit(False)))
    return kept.select("ids", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The best phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    They are ranked by score, then occurrences, then text; ``n`` counts all
    words of the language.
    """
    phrases, vocabulary, totals = frequent_phrases(documents, min_count, shard_words)
    scores = score_phrases(phrases)
    spelled = (
        scores.select("*", F.posexplode("ids").alias("at", "id"))
        .join(vocabulary.select("id", "lang", "word"), "id")
        .groupBy("ids", "a", "l", "r", "score", "lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    # The best of each part first, so no task ranks all phrases of a large language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = spelled.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for parts in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*parts).orderBy(*order)).cast("long")
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
