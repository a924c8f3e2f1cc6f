"""From raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the documents that the one before has kept.  Between stages they are
written to the session's shared checkpoint folder and read again, so that a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import benchmark_leaks, byte_bpe, jobs, near_duplicates, personal_data, quality
from reelhouse.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, jobs.quality_labels(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    return benchmark_leaks.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return byte_bpe.encode_texts(docs, jobs.byte_bpe_file())


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask personal data", mask_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    base = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{base}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
