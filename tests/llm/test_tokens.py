"""Token ids against the public encoder, exact round trips, and counts by line."""

import base64
import hashlib
import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from loomstar.llm import byte_pairs, token_counts

ODD = [
    None, "", "a", "  a   b \n\n c \t\n", "x\x1cy \x1c z\x85 a​ 　 b", "it's 'S we'll   don't", "²³ ½ 12٣ x_y __",
    "a" * 5000, "ab" * 3000 + " " * 500 + "é" * 700, "<|endoftext|> 😀😀", " \n a  \n\n",
]


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    draw = random.Random(3)
    return ODD + ["".join(draw.choice("ab '\ns1.é  \tinorst") for _ in range(80)) for _ in range(300)]


def test_ids_and_round_trip(spark, encoding):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, None, 0)], "doc_id long, text string, token_ids int")
    vocabulary = byte_pairs.share_vocabulary(spark)
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row["token_ids"] == encoding.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_memory_of_encoding():
    # Made-up texts of 8 MB in one batch, as a task gets them.
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(2000)]
    column = pa.array([" ".join(draw.choices(words, k=700)) for _ in range(2000)])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE), "rb") as file:
        codec = byte_pairs.BytePairCodec(file.read())
    tracemalloc.start()
    try:
        assert sum(len(counts) for _, counts in codec.encode_column(column)) == len(column)
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()


def test_digests(spark, encoding):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in byte_pairs.token_digests(docs, byte_pairs.share_vocabulary(spark)).collect():
        ids = encoding.encode_ordinary(ODD[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((ODD[row["doc_id"]] or "").encode()).hexdigest()


def test_last_stage_decodes_its_tokens(spark, encoding):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in corpus_pipeline.encode_tokens(spark, docs, "").collect():
        text = ODD[row["doc_id"]] or ""
        assert row["token_ids"] == encoding.encode_ordinary(text) and row["n_tokens"] == len(row["token_ids"])
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_line_counts_add_up(spark, encoding):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    found = {}
    for row in token_counts.count_line_tokens(docs, byte_pairs.share_vocabulary(spark)).collect():
        found.setdefault(row["doc_id"], []).append(row)
    for i, text in enumerate(_texts()):
        lines = (text or "").encode().splitlines(keepends=True) if "\r" not in (text or "") else None
        assert sum(r["n_tokens"] for r in found.get(i, [])) == len(encoding.encode_ordinary(text or ""))
        assert sum(r["n_bytes"] for r in found.get(i, [])) == len((text or "").encode())
        assert lines is None or len(found.get(i, [])) == (text or "").count("\n") + bool(text and text[-1] != "\n")


def test_crossing_token_goes_to_larger_part():
    import numpy as np

    # Tokens of 3, 4 and 2 bytes over sections of 4, 1 and 4: the second token has 1, 1 and 2 bytes.
    assert token_counts.attribute_tokens(np.array([3, 7, 9]), np.array([4, 5, 9])).tolist() == [0, 2, 2]
    assert token_counts.attribute_tokens(np.array([2, 4]), np.array([3, 4])).tolist() == [0, 0]
