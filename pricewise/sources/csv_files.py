"""Landing raw price-paid CSV files.

Files have a header line, then one record per line of 16 comma-separated
fields; a field may be double-quoted, a doubled quote inside quotes is one
quote, and an empty field (quoted or not) is null.

Every field is landed as text under the fixed 16-column layout (no schema
inference). The price rule is then applied by us, so a record is valid
exactly when it has 16 fields and its price is null or a whole number
(digits with an optional leading minus) inside the 32-bit range. The same
rules classify raw lines held in a table (:func:`classify_lines`), so the
records the reader keeps and the lines the quarantine lists never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import presets

# Files may sit at any depth under the landing folder; folder names carry no columns.
CSV_OPTIONS = {"quote": '"', "escape": '"', "header": "true", "encoding": "UTF-8", "recursiveFileLookup": "true"}
CORRUPT = "_corrupt_record"

_WHOLE_NUMBER = r"^-?[0-9]+$"


def price_from_text(text: Column) -> Column:
    """Whole-number text to int; anything else, or a value outside 32 bits, gives null."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))


def price_text_ok(text: Column) -> Column:
    """Null, or a whole number that fits in 32 bits."""
    return text.isNull() | price_from_text(text).isNotNull()


def _nulls_for_empty(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != F.lit(""), F.col(c)) for c in presets.RAW_COLUMNS})


def _require_every_field(df: DataFrame) -> DataFrame:
    # The CSV parser checks a record's field count only when every column is
    # requested; a query that needs fewer (a count, a projection) would let
    # short or long records through. A predicate over every field keeps them
    # all requested, whatever the query above it.
    every = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("")) for c in df.columns])
    return df.filter(F.length(every) >= F.lit(0))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path`` as 16 text fields plus the
    corrupt-record column, which is set when a record's field count is not 16.
    Lines of nothing but spaces are left out; :func:`blank_lines` reads those."""
    return landed_fields(spark.read, path)


def landed_fields(reader, path: str) -> DataFrame:
    """:func:`read_landed` for a batch or a streaming reader."""
    schema = T.StructType(list(presets.RAW_TEXT_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (reader.schema(schema).options(**CSV_OPTIONS)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .csv(path))
    return _nulls_for_empty(_require_every_field(df))


def valid_records(landed: DataFrame) -> DataFrame:
    """Landed records with 16 fields and a valid price, typed as the raw layout."""
    ok = F.col(CORRUPT).isNull() & price_text_ok(F.col("price"))
    return landed.filter(ok).withColumn("price", price_from_text(F.col("price"))).select(*presets.RAW_COLUMNS)


def record_lines(reader, path: str) -> DataFrame:
    """``file_name`` and ``line`` of every record, the text as it stands in the file.

    The CSV reader takes each line as one field (no quotes, a separator that
    text does not hold), so it still drops each file's header. A line that does hold
    the separator comes whole from the corrupt-record column.
    """
    df = (reader.schema(f"line STRING, {CORRUPT} STRING")
          .options(**CSV_OPTIONS | {"sep": "\u0001", "quote": ""})
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    return df.select(F.input_file_name().alias("file_name"), F.coalesce(F.col(CORRUPT), F.col("line")).alias("line"))


def blank_lines(reader, path: str) -> DataFrame:
    """``file_name`` and ``line`` of the lines of nothing but spaces and control characters.

    They are records of one field, but Spark's CSV reader skips them. A file's
    header is its first line that is not blank.
    """
    df = reader.option("recursiveFileLookup", "true").text(path)
    return df.filter(F.col("value").rlike(r"\A[\x00-\x20]+\z")).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines of records that the strict rules reject, with the reason."""
    return lines.withColumn("reason", rejection_reason(F.col("line"))).filter(F.col("reason").isNotNull())


def rejected_records(spark: SparkSession, path: str) -> DataFrame:
    """File, raw line and reason of every record under ``path`` that the strict rules reject."""
    return rejected_lines(record_lines(spark.read, path).unionByName(blank_lines(spark.read, path)))


def read_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """The valid records of the CSV files under ``path``, malformed ones dropped."""
    return valid_records(read_landed(spark, path))


def read_csv_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: missing trailing fields are null, extra fields ignored, a bad price null."""
    df = (spark.read.schema(presets.RAW_TEXT_SCHEMA).options(**CSV_OPTIONS)
          .option("mode", "PERMISSIVE").csv(path))
    first, *others = presets.RAW_COLUMNS
    blank = blank_lines(spark.read, path).select(
        F.col("line").alias(first), *[F.lit(None).cast("string").alias(c) for c in others])
    df = _nulls_for_empty(df.unionByName(blank))
    return df.withColumn("price", price_from_text(F.col("price"))).select(*presets.RAW_COLUMNS)


# Quoted chunks, doubled quotes included, removed before counting separators.
_QUOTED = r'"[^"]*"'


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: separators outside quotes, plus one."""
    bare = F.regexp_replace(line, _QUOTED, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + F.lit(1)


def line_price_text(line: Column) -> Column:
    """The second field of a CSV line, unquoted, with empty text as null."""
    schema = "a STRING, price STRING"
    parsed = F.from_csv(line, F.lit(schema), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    p = parsed.getField("price")
    return F.when(p != F.lit(""), p)


def rejection_reason(line: Column) -> Column:
    """Why the strict rules reject a record's line: 'field_count', 'price', or null for a valid one."""
    return (F.when(field_count(line) != F.lit(len(presets.RAW_COLUMNS)), F.lit("field_count"))
            .when(~price_text_ok(line_price_text(line)), F.lit("price")))


def classify_lines(lines: DataFrame, order_col: str = "line_no", file_col: str = "file_name",
                   line_col: str = "line") -> DataFrame:
    """Raw lines with ``kind``: 'header', 'empty', 'record' or 'rejected', and ``reason``.

    The first line of each file is its header; its position comes from a
    per-file minimum, a small aggregate joined back on the file name.
    """
    firsts = lines.groupBy(file_col).agg(F.min(order_col).alias("__first"))
    df = lines.join(firsts, file_col, "left")
    line = F.col(line_col)
    reason = rejection_reason(line)
    kind = (F.when(F.col(order_col) == F.col("__first"), F.lit("header"))
            .when(line == F.lit(""), F.lit("empty"))
            .when(reason.isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("record")))
    return df.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == F.lit("rejected"), reason)
    ).drop("__first")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The raw lines the strict reader rejects, with the reason."""
    c = classify_lines(lines)
    return c.filter(F.col("kind") == F.lit("rejected")).select("line_no", "file_name", "line", "reason")
