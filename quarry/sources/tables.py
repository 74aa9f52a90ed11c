"""Scans of landed datasets and layered tables.

Raw landings are either columnar files written by the collectors or JSON
documents (one object per file, one array per page, or indented documents).
All scans are lazy DataFrames, so Catalyst pushes filters and column
selections into the file scan; callers that know the shape pass a schema to
skip the inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landed(spark: SparkSession, folder: str, name: str,
                schema: StructType | str | None = None) -> DataFrame:
    """Read landed dataset ``name`` (``<folder>/<name>.parquet``).

    With ``schema`` the declared shape is applied instead of the stored one:
    fields are matched by name, missing ones read as null and extra ones are
    pruned from the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_glob(folder: str, name: str) -> str:
    """Path pattern of a landed dataset, usable by batch and streaming readers."""
    # A one-letter class turns the file into a pattern, which the streaming
    # file source accepts where it rejects a plain file path.
    stem = f"{name}.parque"
    return f"{folder.rstrip('/')}/{stem}[t]"


def scan_json_objects(spark: SparkSession, path: str,
                      schema: StructType | str | None = None) -> DataFrame:
    """Directory of JSON-lines files, one object per line, under one schema.

    Absent fields read as null; batches with different fields union by name
    because the inferred (or declared) schema covers them all.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_arrays(spark: SparkSession, path: str,
                     schema: StructType | str | None = None) -> DataFrame:
    """Files whose lines are top-level JSON arrays: one row per element.

    An empty array contributes no rows. Pass ``schema`` when every file may be
    empty, since inference then finds no columns.
    """
    return scan_json_objects(spark, path, schema)


def scan_json_multiline(spark: SparkSession, path: str,
                        schema: StructType | str | None = None) -> DataFrame:
    """Each file is one (possibly indented) JSON document or array."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a layered table by catalog name (``layer_domain.table``)."""
    return spark.table(name)


def sql_over_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Name a scan as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
