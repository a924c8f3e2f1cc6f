"""Bounded, repeatable samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of the longest text that is used unless told otherwise; with the number of
# texts it bounds a sample's size.
LONGEST_TEXT = 20_000
# Parts that hashed ids fall into when a sample is drawn.
PART_BITS = 10


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int, id_column: str = "doc_id", text_column: str = "text", longest: int = LONGEST_TEXT
) -> list[tuple[str, object]]:
    """At most `per_label` pairs of text and label for each label value.

    `labels` holds an id and `label`.  Rows with a null label, no text or one of over
    `longest` characters are left out first.  Of the rest those with the least hashed ids
    are chosen, so the choice depends neither on the files nor on the partitions.  Of
    several texts with one id the least counts.  Fails if texts are labelled but all of
    them are too long.

    The hashed ids are counted by parts first.  Only rows of the parts that are needed to
    fill the sample are ranked, so no task gets all rows of a common label.
    """
    known = labels.where(F.col("label").isNotNull()).select(F.col(id_column).alias("_id"), "label")
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    usable = texts.where(F.length("text").between(1, longest))
    hashed = F.xxhash64("_id")
    candidates = known.join(usable.select("_id"), "_id").select("_id", "label", hashed.alias("_hash"), F.shiftright(hashed, 64 - PART_BITS).alias("_part"))
    candidates = candidates.distinct()
    counts = candidates.groupBy("label", "_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("label").orderBy("_part")) - F.col("n")
    needed = counts.withColumn("before", before).where(F.col("before") < per_label).select("label", "_part")
    order = Window.partitionBy("label").orderBy("_hash", "_id")
    ranked = candidates.join(needed, ["label", "_part"]).withColumn("_place", F.row_number().over(order))
    chosen = ranked.where(F.col("_place") <= per_label).select("_id", "label")
    # The chosen ids are at most `per_label` for each label, small enough to send to every task.
    rows = usable.join(F.broadcast(chosen), "_id").groupBy("_id", "label").agg(F.min("text").alias("text")).collect()
    if not rows and not known.join(texts.where(F.length("text") > longest), "_id").isEmpty():
        raise ValueError(f"every labelled text is longer than {longest} characters")
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r._id, str(r.label)))]
