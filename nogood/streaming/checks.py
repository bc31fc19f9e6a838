"""Rule checks over tables that arrive as a stream.

All three jobs are Structured Streaming queries with a checkpoint: stopped
and restarted on the same checkpoint they neither lose nor repeat output.

* :func:`start_row_quarantine` is stateless. Each micro-batch writes its
  clean and quarantined rows into folders named after the batch id, with
  overwrite, so a batch replayed after a failure replaces its own output. The
  arriving rows are read once for each of the two, and never held in memory.
* :func:`start_pair_check` joins each micro-batch with all rows before it on the
  rule's key. Those are kept as a table, not in the executors' memory, so a row
  that arrives months late is still paired with everything before it; a repeated
  row id is dropped at its second arrival. Each pair is written once, by the batch
  that brings its second row; a replayed batch replaces its rows and pairs.
* :func:`start_weekly_counts` counts rows per event week, dropping rows that
  arrive more than the allowed delay after their week. Each micro-batch writes
  two numbers per week, which add up to the week's counts, so nothing is kept
  between batches and no watermark is needed. One would follow the latest week
  seen, so a single row dated far ahead would make all others late.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_row_quarantine(stream: DataFrame, violates: Column, clean_path: str,
                         quarantine_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Route each arriving row to the quarantine sink (``violates`` true) or
    to the clean sink."""
    flagged = stream.withColumn("__violates", F.coalesce(violates, F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        for path, keep in ((quarantine_path, F.col("__violates")), (clean_path, ~F.col("__violates"))):
            batch.where(keep).drop("__violates").write.mode("overwrite").parquet(
                os.path.join(path, f"{BATCH_COLUMN}={batch_id}")
            )

    writer = flagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_pair_check(stream: DataFrame, keys: list[str], row_id: str, arrival: str,
                     sink: str, history: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pairs of different row ids with equal non-NULL ``keys``, each written
    once as ``earlier_<row_id>, later_<row_id>, keys...``.

    ``earlier`` is the row that arrived first: smaller ``arrival``, ties by
    smaller id. ``history`` is the folder of the rows seen so far.
    """
    rows = stream.select(row_id, arrival, *keys)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        def seen() -> DataFrame:
            return batch.sparkSession.read.parquet(history).where(F.col(BATCH_COLUMN) <= batch_id)

        new = batch.dropDuplicates([row_id])
        if batch_id:
            new = new.join(seen().where(F.col(BATCH_COLUMN) < batch_id), row_id, "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(history, f"{BATCH_COLUMN}={batch_id}"))
        one, other = F.struct(arrival, row_id).alias("one"), F.struct(arrival, row_id).alias("other")
        arrived = seen().where(F.col(BATCH_COLUMN) == batch_id).select(*keys, one)
        pairs = arrived.join(seen().select(*keys, other, (F.col(BATCH_COLUMN) < batch_id).alias("known")), keys)
        pairs.where("known or other < one").select(
            F.least("one", "other")[row_id].alias(f"earlier_{row_id}"),
            F.greatest("one", "other")[row_id].alias(f"later_{row_id}"),
            *keys,
        ).write.mode("overwrite").parquet(os.path.join(sink, f"{BATCH_COLUMN}={batch_id}"))

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_weekly_counts(stream: DataFrame, week: str, arrival: str, violates: Column,
                        max_delay_days: int, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per event week: ``rows`` counted and ``violating`` rows among them.

    A row counts only if it arrives at most ``max_delay_days`` after its week
    starts. Every batch writes the counts of its own rows;
    :func:`latest_weekly_counts` adds them up.
    """
    on_time = F.col(arrival) <= F.col(week).cast("timestamp_ntz") + F.expr(f"INTERVAL {max_delay_days} DAYS")
    counted = stream.where(on_time).select(week, F.coalesce(violates, F.lit(False)).alias("__violates"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(week).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("__violates").alias("violating")
        ).write.mode("overwrite").parquet(os.path.join(sink, f"{BATCH_COLUMN}={batch_id}"))

    writer = counted.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_weekly_counts(spark: SparkSession, sink: str, week: str) -> DataFrame:
    """``rows, violating`` of each week, over all batches so far."""
    return spark.read.parquet(sink).groupBy(week).agg(F.sum("rows").alias("rows"), F.sum("violating").alias("violating"))
