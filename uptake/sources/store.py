"""Where the jobs keep their stored tables: a folder per input dataset under the shared folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from .sinks import shared_folder


def store_root(spark: SparkSession, source_dir: str) -> str:
    """``<spark.checkpoint.dir>/uptake/<digest of the input folder>``.

    Each input dataset gets its own stored catalogs, snapshots, registries and
    stream checkpoints, so rerunning a job on the same inputs is idempotent and
    jobs on different inputs never mix state.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "uptake", digest)


def table_location(spark: SparkSession, source_dir: str, name: str) -> str:
    return os.path.join(store_root(spark, source_dir), name)
