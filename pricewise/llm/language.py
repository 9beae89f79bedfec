"""Language identification by compression.

For every language a zstandard dictionary holds raw text of it. A text is
compressed with each dictionary; the language that makes it smallest is the
answer, which counts as rejected where the runner-up is almost as small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.samples import held_out

#: Documents a language's dictionary is made from, and the pieces and their characters that each gives to it.
DOCUMENTS, PIECES, CHARACTERS = 100, 8, 250
UNKNOWN = "und"


def pieces(text: Column, doc_id: Column, count: int = PIECES, characters: int = CHARACTERS) -> Column:
    """``count`` pieces of ``text`` from places that a hash of its id chooses, or all of a text that is no longer than them together."""
    last = F.greatest(F.length(text) - characters, F.lit(0)) + 1
    chosen = F.transform(F.sequence(F.lit(1), F.lit(count)), lambda i: F.substr(
        text, (F.pmod(F.xxhash64(doc_id, i), last) + 1).cast("int"), F.lit(characters)))
    return F.when(F.length(text) <= count * characters, text).otherwise(F.array_join(chosen, "\n"))


def dictionaries(docs: DataFrame, documents: int = DOCUMENTS) -> dict[str, bytes]:
    """Raw text by language, from a bounded sample of the rows with a text and a lang, chosen by a hash of doc_id.

    Every place of a sampled text is as likely to give a piece, so a foreign licence or header at its start counts for little.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = (named.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .filter(F.col("_n") <= documents).drop("_n").distinct())
    texts = named.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "doc_id", pieces(F.col("text"), F.col("doc_id")).alias("part"))
    found: dict[str, list[str]] = {}
    for r in sorted(texts.collect()):
        found.setdefault(r.lang, []).append(r.part)
    return {lang: "\n".join(parts).encode("utf-8", "surrogatepass") for lang, parts in sorted(found.items())}


def identify(text: Column, known: dict[str, bytes], margin: float = 0.02, level: int = 3) -> Column:
    """A struct of lang, score (0 to 1) and rejected.

    Null texts, texts without a letter and all texts when no language is known
    are ``und`` with score 0. ``rejected`` tells that the second smallest size is within ``margin`` of the smallest.
    Equal sizes go to the language first by name.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard as z

        names, packers = list(known), []
        for raw in known.values():
            content = z.ZstdCompressionDict(raw, dict_type=z.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            packers.append(z.ZstdCompressor(level=level, dict_data=content, write_content_size=False).compress)
        for texts in batches:
            rows = []
            for text in texts:
                if not packers or not text or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                data = text.encode("utf-8", "surrogatepass")
                sizes = np.array([len(pack(data)) for pack in packers], dtype=float)
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min(initial=np.inf)
                rows.append((names[best], 1 / np.exp((sizes[best] - sizes) / 2).sum(), second < sizes[best] * (1 + margin)))
            yield pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    return identified(text)


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and rejected for every row of ``docs``, learned from those not held out.

    Repeated rows get the same answer; columns other than doc_id, text and lang are not read.
    """
    known = dictionaries(docs.filter(~held_out("doc_id", 5, 0)))
    found = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), identify(F.col("text"), known).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")
