"""From raw documents to token ids for training: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.llm import decontamination, ngram_join, quality, secrets, sentencepiece_chunks
from barwise.llm.frames import saved, table


def _counted(docs: DataFrame) -> DataFrame:
    """Keep the stored length in step with a changed text."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike."""
    return ngram_join.keep_one_of_each(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that hold little else."""
    return _counted(decontamination.remove_leaks(docs, table(spark, data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder in the place of each credential."""
    return _counted(secrets.redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document, with an end id."""
    return sentencepiece_chunks.encode(docs, sentencepiece_chunks.default_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scan", redact_secrets),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing and rereading the table between them."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
