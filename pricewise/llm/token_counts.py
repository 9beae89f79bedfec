"""Token counts of whole texts by byte-pair merging, without producing identifiers.

A text is cut at white space, which no token of the tokenizer crosses. The
merges of each distinct piece are counted once per task: its symbols form a
linked list, a heap yields the adjacent pair of lowest rank, and every merge
shortens the list by one, so the count is the symbols less the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.words import UNICODE_SPACE, read_whole

#: Distinct words whose counts a task remembers; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 1_000_000


class PairMerger:
    """Counts the tokens of pre-split pieces from a vocabulary and its ranked merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list, end: str = "") -> None:
        self.vocabulary, self.end = vocabulary, end
        self.rank_of: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank_of[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])

    def tokens(self, piece: str) -> int:
        """Tokens left when no adjacent pair of ``piece`` can be merged any more."""
        spelled = [*piece[:-1], piece[-1] + self.end] if piece else []
        symbols = [self.vocabulary[s] for s in spelled if s in self.vocabulary]
        n, rank_of, merged = len(symbols), self.rank_of.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i in range(n - 1) if (r := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if j >= n or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one side has been merged since
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (r := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(heap, r * n + i)
            h = before[i]
            if h >= 0 and (r := rank_of(symbols[h] << 32 | symbols[i])) is not None:
                heappush(heap, r * n + h)
        return n - merges


class WordCounts(dict):
    """Tokens by word, worked out when a word is first asked for."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        rules = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        model = spec["model"]
        self.merger = PairMerger(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.pieces: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.pieces.clear()
        n = len(self.special.findall(word))
        for part in self.special.split(word) if n else (word,):
            for piece, _ in self.split(self.normalize(part)) if part else ():
                if piece not in self.pieces:
                    self.pieces[piece] = self.merger.tokens(piece)
                n += self.pieces[piece]
        self[word] = n
        return n


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of ``text`` by a white-space-dropping byte-pair tokenizer given as JSON; null counts 0."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(tokenizer_json)
        words = re.compile(f"[^{UNICODE_SPACE}]+").findall
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, words(t))) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and whether it has more than ``limit`` tokens.

    Whole texts are counted, with no token added at their ends; a special
    token's string inside a text counts as that one token. Null and empty
    texts have 0 bytes and tokens; repeated rows are kept; other columns of
    ``docs`` are neither read nor returned.
    """
    spec = read_whole(docs.sparkSession, tokenizer_path).decode()
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), spec).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
