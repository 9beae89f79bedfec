"""Remove passages that occur more than once in a corpus.

Texts are cut into sentences, and every run of several consecutive sentences
is hashed: from each sentence on, the shortest run with enough words. Runs are
joined over all documents. The first occurrence, by document and place, stays;
the sentences of every other one go. Long sentences are cut further at words
that only their neighbours decide, so a passage is also found where it was
pasted into the middle of another sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.row_keys import ROW_KEY, keyed
from pricewise.llm.shingles import Shingler
from pricewise.llm.skew import join_groups
from pricewise.session import checkpoint_root

#: The fewest sentences and words of a run that counts as a passage.
SENTENCES, WORDS = 2, 25
#: A long sentence is cut before a word whose hash is the least among so many words on either side,
#: unless a sentence begins within the second number of words.
LEAST_OF, CLEAR_OF = 4, 6


def sentence_starts(data: bytes, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The numbers of the words that begin a sentence or a part of a long one, and the number of words.

    A sentence ends at a line feed, or at white space behind a full stop, question or exclamation mark.
    """
    n, letters = len(start), np.frombuffer(data, dtype=np.uint8)
    lines = np.concatenate(([0], np.cumsum(letters == ord("\n"))))
    begins = np.ones(n + 1, dtype=bool)
    begins[1:n] = np.isin(letters[end[:-1] - 1], list(b".!?")) | (lines[start[1:]] > lines[end[:-1]])
    most = np.iinfo(np.uint64).max
    around = np.lib.stride_tricks.sliding_window_view(np.pad(hashes, LEAST_OF, constant_values=most), 2 * LEAST_OF + 1)
    least = (hashes < around[:, :LEAST_OF].min(1)) & (hashes <= around[:, LEAST_OF:].min(1))
    seen = np.concatenate(([0], np.cumsum(begins)))
    place = np.arange(n)
    near = seen[np.minimum(place + CLEAR_OF, n) + 1] > seen[np.maximum(place - CLEAR_OF, 0)]
    begins[:n] |= least & ~near
    return np.flatnonzero(begins)


def runs(text: Column, sentences: int = SENTENCES, words: int = WORDS) -> Column:
    """The runs of ``text`` as arrays of hashes and of the bytes where they start and end. Null and short texts have none."""

    @F.pandas_udf("keys array<bigint>, first array<int>, last array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(1)
        for texts in batches:
            rows = []
            for text in texts:
                data = (text or "").encode("utf-8", "surrogatepass")
                start, end, hashes = shingle.words(data)
                if len(start) < words:
                    rows.append(([], [], []))
                    continue
                at = sentence_starts(data, start, end, hashes)
                stop = np.maximum(np.searchsorted(at, at + words), np.arange(len(at)) + sentences)
                whole = stop < len(at)
                first, after = at[whole], at[stop[whole]]
                keys = shingle.spans(hashes, first, after).view(np.int64)
                rows.append((keys, start[first].astype(np.int32), np.append(start, len(data))[after].astype(np.int32)))
            yield pd.DataFrame(rows, columns=["keys", "first", "last"])

    return found(text)


def without(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``, an array of structs of the bytes where they start and end."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        def one(text, first, last):
            if text is None or first is None:
                return text
            data, left, place = text.encode("utf-8", "surrogatepass"), [], 0
            for a, b in sorted(zip(first, last)):
                left.append(data[place:a])
                place = min(max(place, b), len(data))
            return b"".join([*left, data[place:]]).decode("utf-8", "ignore")

        return pd.Series([one(*row) for row in zip(texts, firsts, lasts)], dtype="object")

    return F.when(spans.isNull(), text).otherwise(cleaned(text, spans["first"], spans["last"]))


def repeated_spans(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """The array ``spans`` (first, last) of runs that occur earlier in the corpus, by ``doc`` and ``version``.

    ``docs`` has these two columns, which together stand for one text, and ``text``.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.filter(F.col("doc").isNotNull()).select("doc", "version", runs(F.col("text"), sentences, words).alias("r"))
    # A run's first and last byte share one number, as there are very many runs.
    place = F.shiftleft(F.col("s.first").cast("bigint"), 32) + F.col("s.last")
    spans = (found.select("doc", "version", F.explode(F.arrays_zip("r.keys", "r.first", "r.last")).alias("s"))
             .select(F.col("s.keys").alias("key"), "doc", "version", place.alias("place")).checkpoint())
    at = F.struct("doc", "version", "place")
    repeated = spans.groupBy("key").agg(F.min(at).alias("_kept"), F.count("*").alias("n")).filter("n > 1").checkpoint()
    later = join_groups(spans, repeated, "key", spans.count()).filter(at != F.col("_kept"))
    ends = lambda p: F.struct(F.shiftright(p, 32).cast("int").alias("first"), (p % 2**32).cast("int").alias("last"))
    return later.groupBy("doc", "version").agg(F.transform(F.collect_set("place"), ends).alias("spans"))


def remove_repeats(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; other columns and all rows stay.

    The array ``_spans``, which replaces a column of that name, tells what was cut, null where nothing was.
    The first document by ``key`` keeps a passage. Different texts under one key are documents of their own;
    rows equal in key and text are one, and cut alike. Null texts stay null. Rows without a key are left as they are.
    """
    version = F.xxhash64("text").alias("version")
    spans = repeated_spans(docs.select(F.col(key).alias("doc"), version, "text"), sentences, words)
    # The other columns travel inside one, so that no name can clash.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    joined = docs.select(F.col(key).alias("doc"), version, "text", row).join(spans, ["doc", "version"], "left")
    cleaned = without(F.col("text"), F.col("spans")).alias("text")
    return joined.select(*(cleaned if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "_spans"),
                         F.col("spans").alias("_spans"))


def cut_repeats(docs: DataFrame, sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """The rows of ``docs`` after :func:`remove_repeats`, with their own columns only.

    Rows of which nothing but white space is left go; texts that were blank
    before stay. A column n_chars is brought up to date where a text was cut.
    Every row counts as a document of its own, whether its id is repeated,
    null or neither; the first in the table keeps a passage.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cut = remove_repeats(keyed(docs).select(ROW_KEY, "text", row), sentences, words, ROW_KEY)
    was_cut = F.col("_spans").isNotNull()
    left = cut.filter(~was_cut | F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    columns = {c: F.col("text") if c == "text" else F.col("row")[c] for c in docs.columns}
    if "n_chars" in columns:
        counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(was_cut, counted).otherwise(columns["n_chars"])
    return left.select(*(value.alias(c) for c, value in columns.items()))
