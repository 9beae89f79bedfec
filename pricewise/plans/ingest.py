"""Landing jobs: raw CSV files to the partitioned clean table, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import presets
from pricewise.operators.clean import clean_transfers, date_columns
from pricewise.plans.common import load
from pricewise.session import run_folder
from pricewise.sources import csv_files as CSV
from pricewise.sources.tables import current_folder, export_report, replace_table, write_partitioned

CLEAN_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "date_of_transfer" else f.dataType, True)
     for f in presets.RAW_SCHEMA.fields]
    + [T.StructField("year", T.IntegerType(), True), T.StructField("month", T.IntegerType(), True)]
)

PARTITION_KEYS = ("year", "property_type")


class IngestError(RuntimeError):
    """The written table does not hold the rows that were read."""


#: Folder names hold an empty property type and a null one alike; this column of the files tells them apart.
EMPTY_TYPE = "property_type_is_empty"


def with_empty_type(df: DataFrame) -> DataFrame:
    """Clean rows as they are written: with the mark of an empty property type."""
    return df.withColumn(EMPTY_TYPE, F.coalesce(F.col("property_type") == F.lit(""), F.lit(False)))


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The written clean table, with the declared types (no partition type inference)."""
    schema = T.StructType([*CLEAN_SCHEMA.fields, T.StructField(EMPTY_TYPE, T.BooleanType(), True)])
    df = spark.read.schema(schema).parquet(current_folder(spark, path))
    return df.withColumn("property_type", F.when(F.col(EMPTY_TYPE), F.lit("")).otherwise(F.col("property_type"))
                         ).select(*presets.CLEAN_COLUMNS)


def _write_checked(spark: SparkSession, clean: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the clean table in place of an earlier one at ``path`` once it holds as many rows as were written."""
    counts = []

    def write(folder: str) -> None:
        expected = write_partitioned(with_empty_type(clean), folder, PARTITION_KEYS)
        counts.append(read_back(spark, folder).count())
        if counts[0] != expected:
            raise IngestError(f"{folder}: holds {counts[0]} rows, {expected} were written")

    replace_table(spark, path, write)
    return read_back(spark, path), counts[0]


def ingest_strict(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Land CSV files with the strict rules into a table partitioned by year and type, replacing an earlier one.

    Valid records are cleaned and written; the raw lines of rejected ones go to
    ``quarantine_path`` when given. Returns the table as read back.
    """
    table, _ = _write_checked(spark, clean_transfers(CSV.read_csv_strict(spark, csv_path)), table_path)
    if quarantine_path:
        CSV.rejected_records(spark, csv_path).write.parquet(quarantine_path)
    return table


def ingest_permissive(spark: SparkSession, csv_path: str, table_path: str,
                      report_path: str | None = None) -> tuple[DataFrame, int]:
    """Land every record as the one-step script does: no trimming, bad fields null.

    Returns the table as read back and the number of rows loaded; with ``report_path``
    the count is also written there as a one-row CSV report.
    """
    df = date_columns(CSV.read_csv_permissive(spark, csv_path)).select(*presets.CLEAN_COLUMNS)
    table, loaded = _write_checked(spark, df, table_path)
    if report_path:
        export_report(spark.createDataFrame([(table_path, loaded)], "table string, rows_loaded long"), report_path)
    return table, loaded


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the strict reader rejects, with the reason, written to a quarantine table."""
    out = CSV.malformed_lines(load(spark, data_dir, "transfer_lines"))
    path = f"{run_folder(spark, 'quarantine')}/malformed_lines"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
