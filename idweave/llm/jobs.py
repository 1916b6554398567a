"""Ready-made corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm import collocations, fertility, latent_search, license_scan, mixing, near_duplicates, page_text, quality_model, secret_scan, sharding, token_files, warc
from idweave.llm.tables import stored
from idweave.storage import new_work_dir

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_EPOCHS = 1.5
MAX_EPOCHS = 2.0
# Documents below this probability of the top grade are rejected.
MIN_TOP_PROBABILITY = 0.6


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of 16 shards of near equal bytes, and its slot there."""
    slots = sharding.shard_slots(_table(spark, tables, "documents"), SHARDS)
    return slots.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    documents = _table(spark, tables, "documents")
    plan = stored(mixing.plan_mixture(documents, SOURCE_WEIGHTS, MIX_EPOCHS, MAX_EPOCHS), "mixture-plan")
    size = mixing.word_count(F.col("text"))
    return mixing.repetitions(documents, plan).select(
        "doc_id",
        size.alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (size * F.col("_copies")).alias("taken"),
    )


def _grades(labels: DataFrame) -> DataFrame:
    """Graded ratings: 0 poor, 1 good but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", grade.alias("grade"))


def grade_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality_model.train(documents, _grades(_table(spark, tables, "labels")))
    return quality_model.score(documents, model).select(
        "doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= MIN_TOP_PROBABILITY).alias("kept")
    )


def rate_fertility(spark: SparkSession, tables: str) -> DataFrame:
    """Base counts, tokenizer measures and verdict of every document."""
    measures = fertility.score_fertility(_table(spark, tables, "documents"), _vocabulary("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return measures.select(*first, "lang", "n_tokens", *fertility.BAND_WIDTHS)


def write_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each document's ids."""
    folder = new_work_dir(spark, "tokens")
    vocabulary = _vocabulary("byte_bpe_50k.json")
    files = token_files.write_token_files(_table(spark, tables, "documents").select("doc_id", "text"), vocabulary, folder)
    return token_files.read_token_files(spark, files)


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secret_scan.scan_secrets(_table(spark, tables, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def count(kind: str):
        return F.size(F.filter("matches", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(matches):
        return F.array_join(F.transform(matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(spans(F.filter("matches", lambda m: m["kind"].isin(base))), 256).alias("base_sha256"),
        spans("matches").alias("spans"),
    )


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, grades as good."""
    model = quality_model.train(documents, _grades(_table(spark, tables, "labels")))
    # Longer than every name there is, so no column of a document is replaced.
    grade, top = (max(documents.columns, key=len) + end for end in ("_grade", "_top"))
    graded = quality_model.score(documents, model, grade, top)
    return graded.where(F.col(top) >= MIN_TOP_PROBABILITY).select(*documents.columns)


def repeat_mixed_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents repeated as the mixture of their sources takes them."""
    return mixing.mix_sources(documents, SOURCE_WEIGHTS, MIX_EPOCHS, MAX_EPOCHS)


def place_in_shards(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard of 16 shards of near equal bytes."""
    return sharding.assign_shards(documents, SHARDS)


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates, named by its smallest document id."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, tables, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(documents)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, word for word or as paraphrases."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    return latent_search.find_leaks(documents, _table(spark, tables, "benchmark")).drop("id")


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    leaks = latent_search.find_leaks(documents, _table(spark, tables, "benchmark")).select(F.col("id").alias("_leak"))
    return documents.join(stored(leaks.distinct(), "leaks"), F.xxhash64("text") == F.col("_leak"), "left_anti")


def extract_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = page_text.extract_text(_table(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents, with matched share and place."""
    return license_scan.scan_licenses(_table(spark, tables, "documents"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's length and digest, and its record."""
    archives = warc.write_archives(_table(spark, tables, "pages"), new_work_dir(spark, "archives"))
    return warc.read_records(archives).withColumnRenamed("record_id", "page_id")


def mine_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in every language, with their counts and scores."""
    return collocations.mine_collocations(_table(spark, tables, "documents"))
