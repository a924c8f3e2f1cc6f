"""The named text jobs as functions of a session and the folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import benchmark_leaks, byte_bpe, exact_copies, language_id, near_duplicates, personal_data, quality, samples, token_counts, toxicity, vector_search, web_archive
from reelhouse.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token and byte counts of every document, marking those of over 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), byte_bpe_file())


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with fingerprints of the ids and the text."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), byte_bpe_file())


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card, phone, bank and social security numbers of every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions that occur in documents, as they are or with other values."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = samples.fold("doc_id", 3) == 1
    labels = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = language_id.identify_languages(docs, labels, pieces)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _labels(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return _table(spark, folder, "labels").select("doc_id", F.col(kind).alias("label"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels to learn from: three quarters of them, the rest is held out."""
    return _labels(spark, folder, "quality").where(samples.fold("doc_id", 4) != 2)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    scored = quality.score_quality(_table(spark, folder, "documents"), quality_labels(spark, folder))
    return scored.select("doc_id", (samples.fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = samples.fold("doc_id", 5) == 0
    labels = _labels(spark, folder, "toxic").where(~held_out)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, with its number of links."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another one, blanks aside, and which copy stays."""
    return exact_copies.find_exact_copies(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read each record back through their index."""
    pages, archive = _table(spark, folder, "pages"), work_dir(spark, "web_archive")
    web_archive.write_archive(pages, archive)
    return web_archive.read_archive(pages, archive).drop("payload")
