"""Which messages a stream has read, as ranges of offsets.

A topic may deliver a message again, at any time. Remembering every message key would grow
with the topic, so what was read is kept as ranges of consecutive offsets: a topic without
gaps needs one row for every 65,536 messages, and each gap adds one. Rows are never dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.sources.stores import StoredTables

#: Offsets are handled in blocks of two to this power, so that a busy partition is spread over tasks.
BLOCK_BITS = 16

_RANGES = "msg_partition int, block long, lo long, hi long"


class SeenMessages:
    """The ranges read so far, stored under ``root`` after each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = StoredTables(spark, root)

    def ranges(self, before: int | None = None) -> DataFrame:
        """Ranges ``[lo, hi]`` of the offsets read, as of the last batch, or the last one before ``before``."""
        path = self.files.last_batch("seen", before)
        return self.spark.read.schema(_RANGES).parquet(path) if path else self.spark.createDataFrame([], _RANGES)

    def new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a micro-batch that no earlier one had, one row each.

        A retried batch gets the same messages again. The rows are persisted; the caller
        releases them.
        """
        incoming = batch.select("*", F.shiftright("msg_offset", BLOCK_BITS).alias("block"), F.col("msg_offset").alias("lo"), F.col("msg_offset").alias("hi"), F.lit(True).alias("incoming"))
        rows = incoming.unionByName(self.ranges(batch_id).withColumn("incoming", F.lit(False)), allowMissingColumns=True)
        # Ranges come before messages of the same offset, and a message before its copies.
        order = Window.partitionBy("msg_partition", "block").orderBy("lo", "incoming")
        reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("reached", reached).persist()
        begins = F.coalesce(F.col("lo") > F.col("reached") + 1, F.lit(True)).cast("long")
        merged = (
            rows.select("msg_partition", "block", "lo", "hi", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("range"))
            .groupBy("msg_partition", "block", "range").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("range")
        )
        self.files.write_once(merged, f"{self.files.root}/seen/batch_id={batch_id}")
        self._rows = rows
        return rows.where(F.col("incoming") & F.coalesce(F.col("lo") > F.col("reached"), F.lit(True))).select(*batch.columns)

    def release(self) -> None:
        self._rows.unpersist()
