import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from reelhouse.llm import byte_bpe, jobs, token_counts

ODD = [
    None, "", " ", "a", "we'll  \n\n x", "<|endoftext|><|endoftext|>x <|endoftext|>", "é\U0001F600 İ \x00", "a" * 5000,
    "=" * 700 + " 12345 " * 40, "中文 text",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    mixed = ["".join(rng.choice("abé the<|> \n1=中") for _ in range(300)) for _ in range(60)]
    return ODD + mixed + ["".join(rng.choice("ainetso") for _ in range(200)) for _ in range(20)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.byte_bpe_file())


def documents(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_ids_and_decoded_text_equal_the_library(spark, texts, library):
    docs = documents(spark, texts)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for row in byte_bpe.encode_texts(docs, jobs.byte_bpe_file()).collect():
        assert row.ids == want[row.doc_id]
        assert row.decoded == (texts[row.doc_id] or "")
    for row in byte_bpe.encoding_digests(docs, jobs.byte_bpe_file()).collect():
        joined = ",".join(map(str, want[row.doc_id]))
        assert (row.n_tokens, row.ids_sha256) == (len(want[row.doc_id]), hashlib.sha256(joined.encode()).hexdigest())


def test_counts_equal_the_library(spark, texts, library):
    for row in token_counts.count_tokens(documents(spark, texts), jobs.byte_bpe_file(), limit=50).collect():
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 50)


def test_short_and_long_merges_agree():
    bpe = byte_bpe.ByteBpe(jobs.byte_bpe_file())
    for word in (" international", "aaaaaaa", "zzzxqj"):
        raw = [bpe.byte_ids[b] for b in word.encode()]
        assert bpe._merge_long(raw) == bpe.merge([word])[word]


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert byte_bpe.encode_texts(docs, jobs.byte_bpe_file()).count() == 0
    assert os.path.exists(jobs.byte_bpe_file())
