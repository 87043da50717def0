"""Where jobs keep their output when the caller names no folder.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (every
executor can reach it), in a fresh sub-folder per run.  Nothing machine-local is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of ``purpose`` under the shared folder."""
    return f"{shared_folder(spark)}/habitmart/{purpose}-{uuid.uuid4().hex[:12]}"
