"""Token counts and byte-pair encoding against the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from pricewise.llm import byte_pairs, token_counts
from pricewise.llm.words import read_whole, tokenizer_file

# Made up for the tests: odd white space, contractions, special strings, marks, emoji, long and empty texts.
TEXTS = [
    None, "", " ", "\n\n  \t", "The house's 3 rooms, they've SOLD!!", "  two  spaces \n\n new line  ",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|>", "été été straße İstanbul",
    "你好，世界 123½² ३", "tab\x1cseparated\x1fcontrol\x85next hard　wide em​zero",
    "\U0001f600\U0001f468‍\U0001f469 ok", "a" * 3000, "word " * 5000, "don't 'll 're''s I'M", "́ alone", "x y",
    "ababababababcabcabc" * 30, "zzzz" * 333 + "!" * 77,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, token_ids int")


def test_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = token_counts.count_tokens(docs, path, limit=100).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        text = TEXTS[r.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len(text.encode()), expected > 100), text[:40]


def test_encoding_equals_the_library_and_decodes(spark, docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.parse_ranks(read_whole(spark, path)))
    got = byte_pairs.round_trip_digests(docs, path).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        text = TEXTS[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids), text[:40]
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_real_texts_equal_the_libraries(spark, sf0001):
    import tiktoken
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    words, ranks = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = Tokenizer.from_file(words)
    for r in token_counts.count_tokens(docs, words).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.parse_ranks(read_whole(spark, ranks)))
    for r in byte_pairs.encode_documents(docs, ranks).collect():
        ids = coder.encode_ordinary(texts[r.doc_id])
        assert bytes(r.token_ids) == struct.pack(f"<{len(ids)}I", *ids)


def test_empty_table(spark, docs):
    none = docs.filter(F.lit(False))
    assert token_counts.count_tokens(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert byte_pairs.round_trip_digests(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_long_words_merge_as_short_ones_do(monkeypatch):
    import random
    import time

    from pricewise.llm import byte_pairs

    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_pairs.parse_ranks(f.read())
    rng = random.Random(2)
    # Made up: long words of few letters, so that equal pairs lie side by side, and of many.
    words = ["".join(rng.choices(letters, k=700)).encode() for letters in ("ab", "aab", "etaoinshr", "äöé") for _ in range(10)]
    long = [byte_pairs.fold_merges(w, ranks) for w in words]
    monkeypatch.setattr(byte_pairs, "LONG_WORD", 10**9)
    assert long == [byte_pairs.fold_merges(w, ranks) for w in words]
    start = time.perf_counter()
    found = byte_pairs.merge_long("".join(rng.choices("etaoinshrdlu", k=100_000)).encode(), ranks)
    assert len(found) > 1000 and time.perf_counter() - start < 10
