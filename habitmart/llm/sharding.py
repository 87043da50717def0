"""Contiguous shards of nearly equal byte size.

Rows are put in one global order.  Every partition keeps running totals of its own rows; the
partitions' totals, one row each, are summed up to where each partition starts.  A row whose
middle byte lies in the k-th of ``shards`` equal parts of all bytes goes to shard k, so a
shard is a run of neighbours and misses the equal share by at most one row's size.

Defined results: a null order value comes first; rows that tie in all order columns keep an
arbitrary order among themselves; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.tables import written


def shard_by_bytes(frame: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    ``size`` is a column of positive whole numbers.  Pass only the columns that are needed
    later: the rows are dealt out by ``order`` and written once.  Ties are dealt out evenly,
    so many rows with one key don't meet in one task.
    """
    names = frame.columns
    column = names.index(size)
    dealt = (
        frame.withColumn("_tie", F.monotonically_increasing_id() % 1009)
        .repartitionByRange(*order, "_tie")
        .sortWithinPartitions(*order, "_tie")
        .drop("_tie")
    )
    schema = T.StructType([*frame.schema, *(T.StructField(c, T.LongType()) for c in ("_part", "_row", "_end"))])

    def running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, end = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            if len(batch):
                ends = np.cumsum(batch.column(column).to_numpy(), dtype=np.int64) + end
                rows = np.arange(row, row + len(batch))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (np.full(len(batch), part), rows, ends))], names=schema.names)
                row, end = row + len(batch), int(ends[-1])

    rows = written(dealt.mapInArrow(running_totals, schema), "shards")

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    starts = (  # a row for each partition, not for each document
        rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.max("_end").alias("bytes"))
        .select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows_before"),
                F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
                F.sum("bytes").over(every).alias("_bytes"))
    )
    middle = 2 * (F.col("_bytes_before") + F.col("_end")) - F.col(size)
    placed = (
        rows.join(F.broadcast(starts), "_part")
        .withColumn("shard", F.floor(middle * shards / (2 * F.col("_bytes"))).cast("int"))
        .withColumn("_place", F.col("_rows_before") + F.col("_row"))
    )
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))  # a row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        *names, "shard", (F.col("_place") - F.col("_first")).alias("slot"))
