"""Byte-level encoding against the tiktoken library itself."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from crashlens.llm import byte_encoding as be
from crashlens.llm import queries
from crashlens.llm.patterns import EVERY_CHARACTER


@pytest.fixture(scope="module")
def library():
    with open(be.default_ranks(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=be.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts() -> list[str | None]:
    """Texts made up for the test: nulls, contractions, white space, scripts, very long pieces."""
    rng = random.Random(11)
    return [
        *[None, "", " ", "a", "I'm  here,\n\n we'll   see 's\u00a0'", "<|endoftext|> x<|endoftext|>", "x" * 3000, " " * 700, "é" * 501],
        "日本語テキスト 한국어 😀😀 ՙ \u0301x \x85\x1c \u2028",
        *["".join(rng.choices("ab' \n\tsl1é#", k=900)) for _ in range(20)],
        "a" * 2000 + " b" * 400 + "'re" * 300,
        *["the same text twice"] * 2,
    ]


def test_ids_and_bytes_equal_those_of_the_library_when_texts_are_cut(spark, library):
    rows = [(k, text, "x") for k, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = be.encode_documents(docs, chunk_chars=90, overlap=20)
    got = {r.doc_id: r for r in be.decode_documents(encoded).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        assert np.frombuffer(got[k].ids, be.IDS).tolist() == library.encode_ordinary(text or ""), text
        assert bytes(got[k].decoded) == (text or "").encode()


def test_every_character_is_split_as_the_library_does(library):
    encoder = be.byte_encoder(be.default_ranks())
    for part in itertools.batched(EVERY_CHARACTER + "\U00050000\U0010fffd", 20_000):
        text = "".join(f"a{c}1 {c}" for c in part)
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == library.encode_ordinary(text)


def test_repeated_rows_no_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "word " * 50)] * 3, "doc_id string, text string")
    assert be.encode_documents(docs, chunk_chars=30, overlap=8).groupBy("ids").count().first()["count"] == 3
    assert be.encode_documents(docs.limit(0)).count() == 0
    assert be.decode_documents(spark.createDataFrame([(1, None)], "k int, ids binary")).first().decoded is None


def test_digests_of_the_documents_table(spark, root, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/sf0.001/documents.parquet").collect()}
    found = queries.byte_encoded_documents(spark, f"{root}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        expected = len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == expected
