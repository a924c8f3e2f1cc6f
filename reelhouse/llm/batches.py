"""Moving text between Spark and Python tasks in Arrow batches of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A batch is cut where its texts pass this many bytes, so that a task's working
# memory follows the longest single text and not the number of rows in a batch.
CHUNK_BYTES = 1_000_000


def row_key(id_column: str, text_column: str) -> Column:
    """Tells documents apart even where an id is null or stands for several texts."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column).cast("string")).alias("text"))


def kept_whole(docs: DataFrame) -> Column:
    """All columns of a table as one, so that none can clash with those added to it."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns))


def cut(batch: pa.RecordBatch, text_column: int, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about `chunk_bytes` of text each."""
    sizes = pc.binary_length(batch.column(text_column)).fill_null(0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > chunk_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    work: Callable[[list[str | None]], dict[str, pa.Array | list]],
    fields: str,
) -> DataFrame:
    """One output row per document: its id, then the columns `work` returns.

    `work` gets the texts of a slice and returns equally long columns named as in
    `fields` (a DDL string).  The id keeps its name and type.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    names = [f.strip().split(" ")[0] for f in fields.split(",")]
    id_type = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No work here makes reference cycles, and passes over all that a worker
        # remembers would cost more than the work itself.
        gc.disable()
        for batch in batches:
            for part in cut(batch, 1):
                made = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(made[n]) for n in names)], names=[id_column, *names]
                )

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, {fields}")


def filter_texts(docs: DataFrame, text_column: str, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The documents, with all their columns, for whose text `keep` says true.

    Rows are filtered where they are, without a shuffle or a join.
    """
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()
        for batch in batches:
            for part in cut(batch, at):
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
