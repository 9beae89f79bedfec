"""Ingest CSV files as they land in a folder, with the strict landing rules.

Two streaming queries read the folder: one appends the clean rows to the
table partitioned by year and property type, the other appends the raw
lines of rejected records to a quarantine. Both write through Spark's file sink, whose
checkpoint and metadata log make every file's rows appear exactly once, so a
stop and restart at any point neither loses nor repeats a file; a file
already processed is never read again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewise.operators.clean import clean_transfers
from pricewise.plans.ingest import with_empty_type
from pricewise.sources import csv_files as CSV


def start_csv_ingest(spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str,
                     checkpoint_dir: str, available_now: bool = False, processing_time: str = "1 minute",
                     max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the clean-table and quarantine queries; returns both handles.

    ``max_files_per_trigger`` bounds the files of one micro-batch, so a burst
    of landed files is taken in several batches rather than one.
    """
    def reader():
        files = spark.readStream
        return files.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else files

    clean = with_empty_type(clean_transfers(CSV.valid_records(CSV.landed_fields(reader(), landing_dir))))
    rejected = CSV.rejected_lines(
        CSV.record_lines(reader(), landing_dir).unionByName(CSV.blank_lines(reader(), landing_dir)))

    def sink(df, path, name, partition=()):
        w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation",
                                                                         f"{checkpoint_dir}/{name}")
        if partition:
            w = w.partitionBy(*partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.start(path)

    return (sink(clean, table_path, "clean", ("year", "property_type")),
            sink(rejected, quarantine_path, "quarantine"))


def run_available(spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str,
                  checkpoint_dir: str) -> None:
    """Process every file that has landed so far, then stop."""
    for q in start_csv_ingest(spark, landing_dir, table_path, quarantine_path, checkpoint_dir, available_now=True):
        q.awaitTermination()
