"""From raw documents to packed training sequences.

Each stage takes what the one before kept: toxic documents go, copies and near copies are
reduced to one document each, secrets are masked, and the rest is tokenised and packed.
Every stage's result is written as Parquet in the shared folder and read back, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpersist.llm import exact_dedup, near_dedup, packing, queries, secret_scan, toxicity
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish
from rxpersist.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = queries.toxicity_model(spark, read_table(spark, data_dir, "documents"), data_dir)
    scored = toxicity.with_toxicity(docs, model, score_col="toxicity__")
    return scored.where(F.col("toxicity__") < queries.TOXIC_FROM).drop("toxicity__")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that are equal without white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8."""
    return near_dedup.drop_near_copies(docs, size=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with keys, tokens and passwords masked."""
    masked = secret_scan.redact(docs)
    if "n_chars" in masked.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of full length: ``sequence_id``, ``doc_ids``, ``n_tokens`` and ``ids``."""
    return packing.sequences(packing.pack_documents(docs, queries.tokenizer_path("word_bpe_49k.json"), with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, data_dir), scratch_path(spark, f"corpus-{name}"))
    return docs
