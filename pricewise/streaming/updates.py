"""Apply the monthly change feed as a stream to the current-sales table.

Each micro-batch of feed records is appended to the sales table, whose readers
take the latest record of each sale by (published_at, line_no). A batch that is
replayed after a crash, or a month delivered twice, has no further effect, and
one that comes late never undoes a newer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewise.plans.changes import merge_into_table, start_sales_table


def start_update_stream(spark: SparkSession, feed_dir: str, feed_schema, table_root: str, checkpoint_dir: str,
                        current: DataFrame | None = None, available_now: bool = False,
                        max_files_per_trigger: int | None = 1,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Start merging feed files from ``feed_dir`` into the table at ``table_root``.

    ``current`` seeds the table when there is none yet.
    """
    if current is not None:
        start_sales_table(spark, table_root, current)
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_dir)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_into_table(spark, table_root, batch)

    w = feed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
