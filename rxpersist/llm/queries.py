"""The corpus operations with production settings, each as a job over a folder of tables.

Every job is a function of ``(spark, data_dir)`` and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpersist.llm import collocations, decontamination, exact_dedup, license_scan, merkle, near_dedup, neighbours, packing, passages, pieces, secret_scan, sharding, toxicity
from rxpersist.session import scratch_path
from rxpersist.sources.store import publish
from rxpersist.sources.tables import read_table

SHARDS = 24
TOXIC_FROM = 0.3


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents: document, license, notice, first word and containment."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays and the size of its group of equal texts."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in 24 shards of equal row counts along a Hilbert curve."""
    shards = sharding.curve_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 2,048: one row per piece with its place."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the known formats, a digest of their spans, and all spans."""
    found = secret_scan.with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.spans_text(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def held_out() -> Column:
    """Documents kept from training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """The model fitted on a bounded sample of the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).where(F.col("toxic").isin(0, 1))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents with merge dropout, each checked by decoding it."""
    return pieces.with_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without the 50-byte strings that earlier documents have."""
    return passages.removed(read_table(spark, data_dir, "documents")).drop("kept")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the hash tree of the corpus, and whether its proof holds.

    To show that the proofs notice changes, a seventh of the documents, by a checksum of the id, are checked
    as if ``n_chars`` had been raised by one.
    """
    docs = read_table(spark, data_dir, "documents")
    values = lambda n_chars: [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", merkle.row_hash(values(F.col("n_chars"))).alias("leaf"),
                         F.when(changed, merkle.row_hash(values(F.col("n_chars") + 1))).alias("received"))
    folded = merkle.fold(F.coalesce("received", "leaf"), F.col("path"))
    proofs = merkle.with_proofs(leaves, "doc_id", "lang").withColumn("folded_root", folded)
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in runs of ten words that a benchmark item has too, and which items."""
    index = publish(decontamination.build_index(read_table(spark, data_dir, "documents")), scratch_path(spark, "postings"))
    found = decontamination.overlap(index, decontamination.find(index, read_table(spark, data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases per language whose words most belong together, among those that occur 30 times or more."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
