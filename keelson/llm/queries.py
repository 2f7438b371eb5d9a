"""The corpus jobs over a folder of tables, each with the columns its readers expect."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, compression_quality, decontaminate, language, near_duplicates, quality_rules, repeated_bytes, repeated_words, simhash, source_divergence, toxicity, web_archive, whitening
from keelson.session import work_dir

# A second late in the year 9999.
LAST_SECOND = 253_402_000_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's part of a split by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the bits of its failed rules, and two verdicts."""
    entries = quality_rules.ledger(_table(spark, data_dir, "documents"))
    base_failed = ~quality_rules.passes(quality_rules.BASE)
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures", base_failed.alias("base_failed"),
                          (~base_failed & quality_rules.passes(quality_rules.PROSE)).alias("kept"))


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list their captures by URL.

    Pages carry no capture time; their ids stand in for it, one second each.
    They start again at 1970 where the years would have more than four digits.
    """
    folder = f"{work_dir(spark, 'archives')}/pages"
    web_archive.write_archives(_table(spark, data_dir, "pages").withColumn("captured_at", F.timestamp_seconds(F.pmod("page_id", F.lit(LAST_SECOND)))), folder)
    return web_archive.merge_runs(web_archive.read_captures(spark, folder))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is never learned from."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", fold(5) == 0)
    model = language.learn_languages(documents.filter("not held_out"))
    return language.identify_languages(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere."""
    return (repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return (repeated_words.remove_repeated_words(_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = decontaminate.remove_benchmark_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("hit_items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the documents is never learned from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold(4) == 2)
    model = toxicity.learn_toxicity(documents.filter("not held_out"), _table(spark, data_dir, "labels"))
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= toxicity.REJECTED_FROM).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is never learned from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold(5) == 0)
    model = compression_quality.learn_quality(documents.filter("not held_out"), _table(spark, data_dir, "labels"))
    return (compression_quality.score_quality(documents, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= compression_quality.GOOD_FROM).cast("int").alias("predicted")))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    return bpe.token_digests(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file()).drop("text")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions of most variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each source differs from other sources and from its language."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group that it links to."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))
