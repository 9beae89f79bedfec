"""What counts as white space, a word and a tokenizer file."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
#: The characters with the Unicode property White_Space, as the body of a character class.
UNICODE_SPACE = "\t-\r \x85\xa0  -     　"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_whole(spark: SparkSession, path: str) -> bytes:
    """The bytes of one vocabulary file, from a local path or any store Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)
