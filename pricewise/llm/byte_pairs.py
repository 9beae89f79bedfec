"""Byte-level byte-pair encoding of whole texts, and decoding.

Each text is cut by the tokenizer's split pattern. For every distinct word of
a task the ranked merges are folded once over its byte array; a document's
identifiers are its words' identifiers in a row. Decoding concatenates the
bytes of each identifier's piece.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.words import UNICODE_SPACE, read_whole

#: Contractions, letters, digits and symbols, each with one space before it at most, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words whose identifiers a task remembers; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 250_000
#: Bytes from which a word's merges are taken from a heap, in time that grows little faster than the word.
LONG_WORD = 256


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Piece to rank, from lines of a base64 piece and its rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines()) if piece}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Identifiers of ``word``: merge the adjacent pair of lowest rank until none has a rank.

    A pair found at several places is merged at all of them in one pass from
    the left. As every piece of a trained vocabulary encodes to itself, no
    merge can yield a pair of lower rank, so this equals merging one at a time.
    """
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return merge_long(word, ranks)
    rank, none = ranks.get, len(ranks) + 256
    pieces = [word[i : i + 1] for i in range(len(word))]
    pairs = [rank(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        if pairs.count(lowest) == 1:
            i = pairs.index(lowest)
            pieces[i] = merged = pieces[i] + pieces.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(merged + pieces[i + 1], none)
            if i:
                pairs[i - 1] = rank(pieces[i - 1] + merged, none)
            continue
        joined, i = [], 0
        while i < len(pieces):
            width = 2 if i < len(pairs) and pairs[i] == lowest else 1
            joined.append(b"".join(pieces[i : i + width]))
            i += width
        pieces = joined
        pairs = [rank(a + b, none) for a, b in zip(pieces, pieces[1:])]
    return [ranks[p] for p in pieces]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """What :func:`fold_merges` gives, one merge at a time: the pair of lowest rank, leftmost first, is always next in the heap."""
    n, rank = len(word), ranks.get
    pieces: list[bytes | None] = [word[i : i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        lowest, i = heappop(heap)
        j = after[i]
        if pieces[i] is None or j >= n or rank(pieces[i] + pieces[j]) != lowest:
            continue  # one side has been merged since
        pieces[i], pieces[j] = pieces[i] + pieces[j], None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(pieces[i] + pieces[k])) is not None:
                heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := rank(pieces[h] + pieces[i])) is not None:
            heappush(heap, (r, h))
    return [ranks[p] for p in pieces if p is not None]


class WordIds(dict):
    """Identifiers by word, as little-endian unsigned 32-bit integers in a row."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self.ranks, self.pieces = ranks, {}
        pattern = SPLIT_PATTERN.replace(r"^\s", f"^{UNICODE_SPACE}").replace(r"\s", f"[{UNICODE_SPACE}]")
        self.split = regex.compile(pattern.replace(r"\S", f"[^{UNICODE_SPACE}]")).findall

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.pieces.clear()
        found = self.split(word)
        for piece in found:
            if piece not in self.pieces:
                ids = fold_merges(piece.encode(), self.ranks)
                self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = packed = b"".join(map(self.pieces.__getitem__, found))
        return packed


def encoder(ranks: dict[bytes, int]):
    """A function from a text to its packed identifiers.

    White space ends every match of the split pattern but for one space before
    a word, so texts are first cut there and each distinct cut is split once.
    """
    ids = WordIds(ranks)
    space, other = f"[{UNICODE_SPACE}]", f"[^{UNICODE_SPACE}]"
    cuts = re.compile(f" ?{other}+|{space}+(?!{other})|{space}+").findall
    return lambda text: b"".join(map(ids.__getitem__, cuts(text)))


def decoder(ranks: dict[bytes, int]):
    """A function from packed identifiers to the bytes they stand for."""
    pieces = {rank: piece for piece, rank in ranks.items()}
    return lambda packed: b"".join(map(pieces.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def encode(text: Column, ranks_file: bytes) -> Column:
    """The identifiers of ``text`` as binary, four little-endian bytes each; null is encoded as empty."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_text = encoder(parse_ranks(ranks_file))
        for texts in batches:
            yield pd.Series([encode_text(t) if t else b"" for t in texts], dtype="object")

    return encoded(text)


def decode(ids: Column, ranks_file: bytes) -> Column:
    """The bytes of the text that :func:`encode` made ``ids`` from."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_ids = decoder(parse_ranks(ranks_file))
        for packed in batches:
            yield pd.Series([decode_ids(p) if p else b"" for p in packed], dtype="object")

    return decoded(ids)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with the columns token_ids (packed, see :func:`encode`) and n_tokens, replacing any of those names.

    Null and empty texts have no tokens; repeated rows are kept.
    """
    ranks_file = read_whole(docs.sparkSession, ranks_path)
    return docs.withColumn("token_ids", encode(F.col("text"), ranks_file)).withColumn(
        "n_tokens", (F.length("token_ids") / 4).cast("bigint"))


def decode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with the column text decoded from token_ids, replacing any of that name."""
    return docs.withColumn("text", decode(F.col("token_ids"), read_whole(docs.sparkSession, ranks_path)).cast("string"))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of each document's identifiers and of the bytes decoded from them.

    Both directions run in one pass, so identifiers never leave the task.
    """
    ranks_file = read_whole(docs.sparkSession, ranks_path)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = parse_ranks(ranks_file)
        encode_text, decode_ids = encoder(ranks), decoder(ranks)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode_text(text) if text else b""
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode_ids(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")
