"""Streaming count of inbox messages per type and arrival hour.

Redelivered copies are dropped by a streaming de-duplication on
``message_seq`` (kept in the state store, so a copy arriving much later is
still recognised), and the distinct messages are counted per message type and
whole clock hour of ``received_at``. No watermark is used: a late message
still updates its hour. The running counts are merged into a table by
``foreachBatch``; a replayed batch writes the same counts again, so restarts
never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lcdesk.operators.keyed import upsert
from lcdesk.sources.tables import commit_table, read_table, warehouse_root
from lcdesk.streaming.sources import state_generation, stream_checkpoint, stream_id, stream_input

COUNTS = StructType(
    [
        StructField("msg_type", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("messages", LongType()),
    ]
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (on local disk, spilled and checkpointed) unless configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Streaming (or batch) distinct messages per type and hour of arrival."""
    distinct = messages.select("message_seq", "msg_type", "received_at").dropDuplicates(["message_seq"])
    return (
        distinct.groupBy("msg_type", F.window("received_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("msg_type", F.col("w.start").alias("window_start"), "messages")
    )


def run_inbox_hourly_counts(
    spark: SparkSession,
    root: str,
    state_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available inbox file, then return the hourly counts table.

    The counts table and the stream's checkpoint live together in ``state_root``.
    """
    use_rocksdb_state(spark)
    state = state_root or f"{warehouse_root(spark)}/streams/inbox_hourly_counts/{stream_id(root)}"
    state = state_generation(spark, root, ["edi_messages"], state)
    table_path = f"{state}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        current = read_table(spark, table_path, COUNTS)
        merged = batch if current is None else upsert(current, batch, ["msg_type", "window_start"])
        commit_table(merged, table_path)

    query = (
        hourly_counts(stream_input(spark, root, "edi_messages", max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", stream_checkpoint(state, "counts"))
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = read_table(spark, table_path, COUNTS)
    return result if result is not None else spark.createDataFrame([], COUNTS)
