"""Token counts that merge only those words that are not a token by themselves."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import map_texts
from reelhouse.llm.byte_bpe import ByteBpe


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Number of tokens of every whole text.

    Before the job starts, each vocabulary string is merged alone; those that come
    out as one token count as one wherever they are a whole pre-token, without any
    merging.  Only the remaining pre-tokens are merged.

    Returns the id, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than
    `limit` tokens).  A null text counts as an empty one: no bytes, no tokens.
    """
    bpe = ByteBpe(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((bpe, bpe.whole_tokens()))

    def work(texts: list[str | None]) -> dict:
        own, whole = shared.value
        pieces = [[*own.pieces(t or "")] for t in texts]
        rest = [[p for p in ps if p not in whole] for ps in pieces]
        ids_of = own.remember(chain.from_iterable(rest)).__getitem__
        n_tokens = [len(p) - len(r) + sum(map(len, map(ids_of, r))) for p, r in zip(pieces, rest)]
        n_bytes = [len((t or "").encode()) for t in texts]
        return {"n_bytes": n_bytes, "n_tokens": n_tokens}

    counted = map_texts(docs, id_column, text_column, work, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
