"""Sinks and table operations: landing, replacement, DDL.

A table is replaced by writing a new build beside the old one and pointing
its name at it; nothing written earlier is changed or removed. Keyed tables
that grow batch by batch are in ``quarry.operators.merge``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import checkpoint_root

FORMATS = ("json", "parquet")


def check_format(fmt: str) -> str:
    """Validate a landing format before anything is written."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return fmt


def overwrite_table(df: DataFrame, path: str, name: str | None = None,
                    fmt: str = "parquet", files: int | None = None) -> DataFrame:
    """Build the table anew (rows and schema), point ``name`` at the new build and return it.

    Every build gets its own folder under ``path``. Results that were read
    from an earlier build stay readable, and a stop inside the write leaves
    the earlier build in place, because the name moves only once all files
    are written. It moves in one step unless the columns have changed. To
    change several tables together, see ``quarry.operators.publish``.

    ``files`` fixes the number of output files. The rows are shuffled into
    that many partitions right before the write, so the upstream plan keeps
    its parallelism (a ``coalesce`` would pull it into the same few tasks).
    """
    check_format(fmt)
    spark = df.sparkSession
    build = f"{path}/build-{uuid.uuid4().hex[:12]}"
    out = df.repartition(files) if files else df
    out.write.format(fmt).save(build)
    if name is not None:
        name_build(spark, name, build, fmt)
    return spark.read.format(fmt).load(build)


def name_build(spark: SparkSession, name: str, build: str, fmt: str) -> None:
    """Let catalog table ``name`` stand for the files of ``build``.

    A table with the same columns and format gets the new location, so its
    name is never missing. Otherwise it is dropped and created.
    """
    if spark.catalog.tableExists(name):
        columns = spark.read.format(fmt).load(build).dtypes
        provider = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first()
        if spark.table(name).dtypes == columns and provider and provider["data_type"].lower() == fmt:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{build}'")
            return
    rebuild_layer(spark, [name])
    spark.catalog.createTable(name, path=build, source=fmt)


def land_as_format(df: DataFrame, path: str, fmt: str) -> None:
    """Write a batch to the new folder ``path`` as Parquet or JSON; an unknown format writes nothing."""
    check_format(fmt)
    df.write.format(fmt).save(path)


def read_landed_format(spark: SparkSession, path: str, fmt: str,
                       schema: StructType | str) -> DataFrame:
    """Read a landing written by ``land_as_format`` under its declared schema."""
    check_format(fmt)
    return spark.read.schema(schema).format(fmt).load(path)


def land_json_snapshots(df: DataFrame, path: str, batch_col: str) -> None:
    """Append payloads as JSON lines under ``batch_col=<value>``; earlier batches stay.

    Null fields are written as null rather than omitted, so a page's null
    ``next`` survives the round trip.
    """
    df.write.mode("append").partitionBy(batch_col).option("ignoreNullFields", "false").json(path)


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create the namespace of ``layer_domain.table`` if missing.

    Its folder lives under the session's shared checkpoint folder, not in
    the process's working directory.
    """
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        location = f"{checkpoint_root(spark)}/quarry-catalog/{namespace}.db"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")


def rebuild_layer(spark: SparkSession, tables: Sequence[str]) -> None:
    """Create the namespaces and drop the named tables, so a rebuild can repeat."""
    for t in tables:
        ensure_namespace(spark, t)
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def describe_columns(df: DataFrame) -> DataFrame:
    """Columns of a table with 1-based position and simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position INT, col_name STRING, data_type STRING")
