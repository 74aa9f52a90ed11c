"""Sets of tables that readers see change together.

The tables of a set are stored in parts (folders of Parquet files) that are never changed. A
version lists the parts of each table, as one row in the set's list of versions. Publishing
adds that row in one small file. Until it is there, readers get the version before, so a stop at
any point leaves them all old tables or all new ones. Earlier versions stay readable by number.

A set has one publisher at a time. A draft that is based on a version which is no longer the
newest is refused.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.merge import table_exists

VERSIONS = "version INT, published_at TIMESTAMP, parts MAP<STRING, ARRAY<STRING>>"


class Edition(NamedTuple):
    """One version of a set: its number and the parts of each table. Take all tables from one edition."""

    root: str
    version: int
    parts: dict[str, list[str]]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(*[f"{self.root}/{part}" for part in self.parts[name]])


def editions(spark: SparkSession, root: str) -> list[Edition]:
    """All published versions of the set in folder ``root``, oldest first."""
    if not table_exists(spark, f"{root}/versions"):
        return []
    rows = spark.read.schema(VERSIONS).parquet(f"{root}/versions").orderBy("version").collect()
    return [Edition(root, r.version, {name: list(parts) for name, parts in r.parts.items()}) for r in rows]


def current_edition(spark: SparkSession, root: str) -> Edition | None:
    """The newest version, or none before the first publication."""
    return (editions(spark, root) or [None])[-1]


class Draft:
    """The next version of a set while its tables are written; readers see none of it before ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.base = current_edition(spark, root)
        self.parts = dict(self.base.parts) if self.base else {}

    def _store(self, name: str, rows: DataFrame) -> str:
        part = f"{name}/part-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{part}")
        return part

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Build a table anew and return it as stored."""
        self.parts[name] = [self._store(name, rows)]
        return self.table(name)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table without touching those it has, and return the whole table."""
        part = self._store(name, rows)
        if name not in self.parts or not self.spark.read.parquet(f"{self.root}/{part}").isEmpty():
            self.parts[name] = [*self.parts.get(name, []), part]
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return Edition(self.root, 0, self.parts).table(self.spark, name)

    def publish(self) -> Edition:
        """Show the draft to readers as the next version. Without any change the current one stays."""
        newest = current_edition(self.spark, self.root)
        if (newest and newest.version) != (self.base and self.base.version):
            raise RuntimeError(f"version {newest.version} of {self.root} was published after this draft was begun")
        if newest and newest.parts == self.parts:
            return newest
        version = newest.version + 1 if newest else 1
        row = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).alias("version"), F.current_timestamp().alias("published_at"),
            F.from_json(F.lit(json.dumps(self.parts)), "MAP<STRING, ARRAY<STRING>>").alias("parts"))
        row.write.mode("append").parquet(f"{self.root}/versions")
        return Edition(self.root, version, self.parts)
