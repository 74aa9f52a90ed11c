"""Session-level helpers: where jobs keep checkpoints and the tables they write.

Everything a job writes lives under one shared root taken from the session's
``spark.checkpoint.dir`` setting (the folder a cluster names for reliable
checkpoints). A caller may pass an explicit root instead. When the setting is
absent (local runs and tests) the caller must set it first; jobs never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` first, then the SparkContext's checkpoint
    directory. Registers the folder with the SparkContext so that
    ``DataFrame.checkpoint()`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir adds a per-application subfolder; its parent is the root.
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession, source: str | None = None) -> str:
    """Folder for the tables the named jobs write.

    Jobs fed from different source folders get different lakes, so runs over
    different inputs never replace each other's tables.
    """
    base = f"{checkpoint_root(spark)}/quarry-lake"
    if source is None:
        return base
    place = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def table_path(spark: SparkSession, source: str, layer: str, name: str) -> str:
    """Folder of table ``layer.name`` in the lake of ``source``; each build is a subfolder."""
    return f"{lake_root(spark, source)}/{layer}/{name}"


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run (stream checkpoints, staged writes)."""
    return f"{checkpoint_root(spark)}/quarry-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a result must be computed exactly once (fetched responses,
    range-partitioned key assignment) or where a job overwrites a table it
    reads from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it as read from compressed Parquet files in the shared folder.

    For wide results such as response bodies. A later step reads only the columns it uses, and
    the planner knows the size of the result.
    """
    path = fresh_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
