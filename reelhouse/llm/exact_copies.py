"""Exact copies of documents, blanks aside, found by content hash and proven byte by byte.

Documents are grouped by a 128-bit hash of their text without blanks.  A hash proves
nothing by itself, so the texts behind each one are compared in full; should two texts
share a hash, their documents are kept apart by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import work_dir

BLANKS = r"[\x20\x09-\x0D]+"


def find_exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """For every document the copy of it that stays, and how many copies there are.

    Texts are copies if they are equal without blanks, tabs and line breaks; a null text
    is an empty one.  Of the copies that with the longest original text stays, then that
    with the least id, a null id before all others.  Returns a row for every row given:
    the id, `keep_id`, `group_size`, `kept`, and `text_sha256` of the text without blanks.
    Rows that repeat id and text count each and share their values.

    A text that fills a large part of the table is reduced to one row in each task
    before it is sent on to be compared.  Ids, lengths and hashes are written to the
    session's shared checkpoint folder.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "exact_copies")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), (-F.length(text)).alias("shorter"), F.regexp_replace(text, BLANKS, "").alias("plain"))
    rows = rows.withColumn("hash", F.unhex(content_hash(F.col("plain"))))
    texts = rows.select("hash", "plain").distinct().groupBy("hash").agg(F.count("*").alias("texts"))
    shared = save(texts.where("texts > 1"), "shared_hashes")

    # Null unless texts share the hash, so the text itself is all but never stored.
    apart = F.when(F.col("texts").isNotNull(), F.col("plain")).alias("apart")
    known = save(rows.join(shared, "hash", "left").select("id", "shorter", "hash", apart, F.sha2("plain", 256).alias("sha256")), "known")
    first = F.struct("shorter", "id")
    groups = known.groupBy("hash", "apart").agg(F.count("*").alias("copies"), F.min(first).alias("first")).where("copies > 1")
    groups = save(groups.select(F.col("hash").alias("same_hash"), F.col("apart").alias("same_apart"), "copies", "first"), "groups")
    same = (F.col("hash") == F.col("same_hash")) & F.col("apart").eqNullSafe(F.col("same_apart"))
    alone = F.col("copies").isNull()
    return known.join(groups, same, "left").select(
        F.col("id").alias(id_column), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"), (alone | first.eqNullSafe(F.col("first"))).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
