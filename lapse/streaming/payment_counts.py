"""Running per-user payment counts maintained from payment records arriving as a stream.

Records may arrive late and more than once. Each ``seq`` counts once: a streaming
``dropDuplicates`` keeps the seen record numbers in the state store (no watermark, so no
record is ever dropped for lateness), and a streaming aggregation keeps the running counts
per user. Every micro-batch emits the users whose counts changed, with their full running
values, and these replace the users' earlier rows in the result table. A micro-batch that is
replayed after a failure is already there or written anew; the checkpoint folder records progress
and state, so a restarted query neither loses nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapse.functions.dates import parse_int_date
from lapse.sources.schemas import PAYMENTS
from lapse.streaming.change_table import ChangeTable

KEY = "msno"

COUNTS = ("msno string, trans_all_time long, trans_cancel_time long, is_auto_renew_count long, "
          "last_transaction_date date")

# Each batch opens and commits every partition of the state, however little it brings, so small files
# are taken in together, up to this size.
BATCH_BYTES = 1 << 30

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Rows read as a stream from the Parquet files arriving in ``folder``, in batches of whole files
    that hold at most ``batch_bytes`` together (a larger file is a batch of its own)."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def payment_stream(spark: SparkSession, folder: str, glob: str | None = None,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Payment records read as a stream from the files arriving in ``folder``."""
    return file_stream(spark, folder, PAYMENTS, glob, batch_bytes)


def running_counts(records: DataFrame) -> DataFrame:
    """Per user: counted records (non-NULL ``is_cancel``), cancellations, auto-renew records
    and the latest event date, each record counted once."""
    once = records.dropDuplicates(["seq"])
    return once.groupBy(KEY).agg(
        F.count("is_cancel").alias("trans_all_time"),
        F.count_if(F.col("is_cancel") == 1).alias("trans_cancel_time"),
        F.count_if(F.col("is_auto_renew") == 1).alias("is_auto_renew_count"),
        F.max(parse_int_date("transaction_date")).alias("last_transaction_date"))


def keep_current(rows: DataFrame, table: ChangeTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the query that brings the changed rows of a running aggregate into ``table``;
    ``checkpoint`` holds its progress.

    The state store is RocksDB unless the session names another provider, so state lives on
    executor disks rather than in memory.
    """
    spark = rows.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def counts_table(spark: SparkSession, folder: str) -> ChangeTable:
    return ChangeTable(spark, folder, COUNTS, [KEY])


def start_running_counts(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the query that keeps the counts in the folder ``table`` up to date."""
    return keep_current(running_counts(records), counts_table(spark, table), checkpoint, available_now)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows; none where no record has arrived yet."""
    return counts_table(spark, table).read()
