"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes the documents that the one before it kept, written as Parquet,
and returns documents with the same columns; the last one returns token ids.
An empty table passes through all stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, decontaminate, near_duplicates, queries, repeated_bytes, toxicity
from keelson.session import work_dir


def _with_text(docs: DataFrame, change: Callable[..., DataFrame], text: str, *more: DataFrame) -> DataFrame:
    """Documents with the column ``text`` of an operator as their text, and a new n_chars where it differs.

    Other columns get new names on the way, so that the operator's results replace none.
    """
    aside = [name if name in ("doc_id", "text") else f"own_{name}" for name in docs.columns]
    changed = change(docs.toDF(*aside), *more)
    new: dict[str, Column] = {"text": F.col(text)}
    if "n_chars" in docs.columns:
        new["own_n_chars"] = F.when(F.col(text).eqNullSafe(F.col("text")), F.col("own_n_chars")).otherwise(F.length(text).cast("long"))
    return changed.withColumns(new).select(*aside).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    learned_from = docs.select("doc_id", "text").filter(queries.fold(4) != 2)
    model = toxicity.learn_toxicity(learned_from, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_of(spark, "text", model) < toxicity.REJECTED_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    dropped = near_duplicates.near_duplicate_groups(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long byte strings that stand in the corpus more than once out of every text."""
    return _with_text(docs, repeated_bytes.remove_repeated_bytes, "kept_text")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of every text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_text(docs, decontaminate.remove_benchmark_passages, "clean_text", benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids."""
    return bpe.encode(docs, queries.tokenizer_file()).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated bytes", cut_repeated_bytes),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
