"""Flag sales at an unusual price as the monthly change files arrive.

Each micro-batch is added to the sales table, its new sales are compared with
those published earlier, and the unusual ones are appended to a table of alerts.
All three steps can be repeated: a batch that is replayed after a crash, or a
month delivered twice, gives the same alerts, and readers see each once. Months
are expected in order; one that comes late is not compared with the months after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise.operators.alerts import unusual_sales
from pricewise.operators.clean import clean_transfers, filter_valid_prices
from pricewise.plans.changes import MONTH, change_records, first_sales, merge_into_table, start_sales_table
from pricewise.plans.modelling import new_sales
from pricewise.session import path_exists
from pricewise.sources.tables import append_rows

ALERT_SCHEMA = ("line_no bigint, transaction_id string, published_at timestamp, price int, peers bigint, typical_price double, "
                f"{MONTH} int")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts written to ``path`` so far, one for each record of the feed: that with the fewest peers, which is the first."""
    found = spark.read.schema(ALERT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ALERT_SCHEMA)
    first = F.min(F.struct("peers", "typical_price", "transaction_id", "published_at", "price")).alias("first")
    return found.groupBy("line_no").agg(first).select(
        "line_no", *(f"first.{c}" for c in ("transaction_id", "published_at", "price", "peers", "typical_price")))


def start_alert_stream(spark: SparkSession, feed_dir: str, feed_schema, table_root: str, alerts: str, checkpoint_dir: str,
                       current: DataFrame | None = None, at_least: int = 5, factor: float = 3.0,
                       available_now: bool = False, max_files_per_trigger: int = 12) -> StreamingQuery:
    """Start comparing the feed files of ``feed_dir`` as they arrive, and writing alerts to the table ``alerts``.

    ``current`` seeds the sales table at ``table_root`` when there is none yet.
    A backlog is read ``max_files_per_trigger`` files at a time. That changes no
    alert, as a sale's peers are those published before it in any case.
    """
    if current is not None:
        start_sales_table(spark, table_root, current)
    feed = spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_dir)

    def compare(batch: DataFrame, epoch_id: int) -> None:
        merge_into_table(spark, table_root, batch)
        first = filter_valid_prices(clean_transfers(first_sales(spark, table_root))).filter("date_of_transfer is not null")
        columns = ["property_type", "district", "date_of_transfer", "price", "published_at"]
        known = first.withColumn("published_at", F.lit(None).cast("timestamp")).select(*columns).unionByName(
            filter_valid_prices(new_sales(change_records(spark, table_root))).select(*columns))
        found = unusual_sales(filter_valid_prices(new_sales(batch)), known, at_least, factor)
        month = F.year("published_at") * 100 + F.month("published_at")
        append_rows(found.withColumn(MONTH, month), alerts, MONTH)

    w = feed.writeStream.foreachBatch(compare).option("checkpointLocation", checkpoint_dir)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
