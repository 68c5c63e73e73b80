"""The corpus jobs with their production parameters, each over whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm import alignment, decontamination, licenses, mixing, packing, pii, quality, simhash, substrings, topk, toxicity
from ticketscope.llm.labels import held_out


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    return mixing.mix_report(read(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of at most 2048 tokens."""
    packed = packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), words=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document with its offending spans; a fifth of the labels is held out."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.learn(docs, read(spark, tables_dir, "labels"), parts=5, part=0)
    found = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.arrays_zip("found.starts", "found.ends").alias("spans"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = read(spark, tables_dir, "documents").select("doc_id", pii.find_personal_data(F.col("text")).alias("found"))
    counts = [pii.count_kind(F.col("found"), kind).alias(f"n_{kind.name}") for kind in pii.BASE]
    base = F.filter("found", lambda s: s["kind_rank"] < len(pii.BASE))
    return found.select("doc_id", *counts, F.sha2(pii.written(base), 256).alias("base_sha256"), pii.written(F.col("found")).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    scored = quality.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), parts=3, part=1)
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = topk.whole_vectors(read(spark, tables_dir, "embeddings"))
    return topk.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document and the sentences that show them."""
    return licenses.scan_licences(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes that start earlier are gone."""
    found = substrings.remove_repeats(read(spark, tables_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer align on every document, with corpus-wide counts of their links."""
    return alignment.align_tokenizers(read(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, and the items."""
    found = decontamination.find_benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
