"""Token counts, encoding and record files against the tokenizers library itself."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashlens.llm import queries, token_records
from crashlens.llm.library_encoder import library_encoder
from crashlens.llm.merge_automaton import automaton, encode_documents, encode_pieces
from crashlens.llm.patterns import EVERY_CHARACTER
from crashlens.llm.token_counts import count_in_chunks, count_tokens
from crashlens.llm.token_records import frame, unframe, write_token_records
from crashlens.llm.vocabulary import default_vocabulary, encode_texts


def odd_texts() -> list[str | None]:
    """Texts made up for the test: nulls, special strings, scripts, long words, odd white space."""
    rng = random.Random(7)
    letters = "abcdeinthers 'éüß1#.\n"
    return [
        *[None, "", " \t\n", "a", "Hello, world's it's 12345 ###***&&&", "the " * 50, "x" * 3000, "é" * 501],
        "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
        "ΑΣ ΣΑΣ İstanbul ǅ é é ́x",
        "日本語テキスト 한국어 😀😀😀",
        "a b c\x1cd\x85e\x00f\x0bg",
        *["".join(rng.choices(letters, k=300)) for _ in range(40)],
        *["the same text"] * 3,
    ]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x") for k, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_the_automaton_encodes_and_decodes_as_the_library(docs, library):
    got = {r.doc_id: r for r in encode_documents(docs).collect()}
    for k, text in enumerate(odd_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].ids == ids, text
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does(library):
    path = default_vocabulary()
    by_automaton = functools.partial(encode_pieces, path=path, machine=automaton(path))
    for codes in itertools.batched(map(ord, EVERY_CHARACTER + "\U00050000\U0010fffd"), 20_000):
        # Inside a word, alone, and before marks that normalising reorders.
        text = " ".join(f"a{chr(c)}b {chr(c)} {chr(c)}\u0327" for c in codes)
        expected = library.encode(text, add_special_tokens=False).ids
        for encode in (library_encoder(path), by_automaton):
            assert encode_texts(pa.array([text]), path, encode)[0].tolist() == expected


def test_a_long_word_does_not_make_the_whole_text_one_chunk(library):
    class Watched:
        longest = 0

        def encode(self, text, add_special_tokens):
            self.longest = max(self.longest, len(text))
            return library.encode(text, add_special_tokens=add_special_tokens)

    text, watched = "ab" * 10_000 + " and so on" * 10_000, Watched()
    assert count_in_chunks(text, watched, 6_000, 200) == len(library.encode(text, add_special_tokens=False).ids)
    assert watched.longest < 40_000


def test_counts_agree_with_the_library_when_texts_are_chunked(docs, library):
    got = {r.doc_id: r for r in count_tokens(docs, chunk_chars=90, overlap=40).collect()}
    for k, text in enumerate(odd_texts()):
        assert got[k].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), text
        assert got[k].n_bytes == len((text or "").encode())


def test_overlaps_widen_over_a_word_longer_than_a_chunk(library):
    text = "some words first " + "abcde" * 400 + " and 'some more' words " * 30
    assert count_in_chunks(text, library, 100, 40) == len(library.encode(text, add_special_tokens=False).ids)


def test_records_come_back_in_order(docs, library, monkeypatch):
    monkeypatch.setattr(token_records, "BLOCK_BYTES", 2000)
    got = sorted(write_token_records(docs, end_id=2).read().collect())
    start = 0
    for k, text in enumerate(odd_texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[k].doc_id, got[k].start) == (k, start)
        assert np.frombuffer(got[k].ids, "<u4").tolist() == ids
        start += len(ids)


def test_the_index_finds_a_single_record(docs):
    row = write_token_records(docs, end_id=2).index.where("doc_id = 4").first()
    with open(row.file.removeprefix("file://"), "rb") as file:
        file.seek(row.offset)
        (payload,) = unframe(file.read(row.size))
    assert int.from_bytes(payload[:8], "little") == 4


def test_a_damaged_record_is_noticed():
    data = bytearray(frame(b"payload") + frame(b""))
    assert list(unframe(bytes(data))) == [b"payload", b""]
    data[14] ^= 1
    with pytest.raises(ValueError):
        list(unframe(bytes(data)))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(empty).count() == count_tokens(empty).count() == 0
    assert write_token_records(empty, end_id=2).read().count() == 0


def test_queries_over_the_documents_table(spark, sf001, library):
    texts = {r.doc_id: r.text for r in queries.documents(spark, sf001).collect()}
    digests = {r.doc_id: r for r in queries.encoded_documents(spark, sf001).collect()}
    counts = {r.doc_id: r for r in queries.token_counts(spark, sf001).collect()}
    records = {r.doc_id: r for r in queries.token_record_files(spark, sf001).collect()}
    assert texts.keys() == digests.keys() == counts.keys() == records.keys()
    start = 0
    for doc in sorted(texts):
        ids = library.encode(texts[doc], add_special_tokens=False).ids
        assert digests[doc].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (counts[doc].n_tokens, counts[doc].over_limit) == (len(ids), len(ids) > 2048)
        assert (records[doc].start, records[doc].n_tokens) == (start, len(ids) + 1)
        assert records[doc].ids_crc32 == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(ids) + 1
