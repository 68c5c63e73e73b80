"""Prepare a document corpus for language-model training, stage by stage.

Toxic documents leave, one of each group of near duplicates stays, personal data
is masked, sources are mixed to their target sizes, and what remains is packed
into training sequences.  Every stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketscope.llm import jobs, mixing, packing, pii, simhash, toxicity
from ticketscope.sources.storage import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, trained on the folder's labels, lets pass."""
    model = toxicity.learn(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints nearly agree."""
    return simhash.keep_one_of_each(docs, words=3, bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with e-mail addresses, numbers and the like replaced by their kind."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, laid out in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_personal_data", mask_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), job_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
