"""Helpers that several operators share: written intermediate tables and Arrow columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from habitmart.plans.workspace import run_folder

#: Bytes of an Arrow batch that are worked on at a time.
PIECE_BYTES = 4 << 20


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame``, written to the session's shared folder and read again.

    What follows starts from files that every executor reaches, so a lost executor costs no
    recomputation, and values that depend on partitions stay the same in later jobs.
    """
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_arrow_columns(
    frame: DataFrame,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """``frame`` with the columns that ``compute`` makes of each Arrow batch.

    A column of ``frame`` whose name equals a new one's (letter case aside) is replaced.  A
    large batch is handed on in pieces, so long texts don't fill the worker's memory.
    """
    new = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(frame.schema) if f.name.lower() not in new]
    schema = T.StructType([frame.schema[i] for i in kept] + fields)
    names = schema.names

    def run(batches):
        for batch in batches:
            rows = max(1, len(batch) * PIECE_BYTES // max(PIECE_BYTES, batch.nbytes))
            for piece in (batch.slice(at, rows) for at in range(0, len(batch), rows)):
                yield pa.RecordBatch.from_arrays([piece.column(i) for i in kept] + compute(piece), names=names)

    return frame.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts; a null text is the empty text."""
    return [x or "" for x in column.to_pylist()]
