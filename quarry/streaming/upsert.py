"""Stream helpers: landed datasets as file streams, catch-up and continuous runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.tables import landed_glob

_STATE = "spark.sql.streaming.stateStore"
#: State that grows with all rows ever seen lies on the executors' disks, with a fixed share of memory for all of it.
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def landed_stream(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed dataset ``name`` as a file stream of Parquet files."""
    pattern = landed_glob(folder, name)
    schema = schema or spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state as ``DISK_STATE`` says, where the session sets nothing else.

    A stream that goes on from a checkpoint keeps the kind of state store it began with.
    """
    unset = [key for key in DISK_STATE if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, DISK_STATE[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    with state_on_disk(SparkSession.active()):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_continuously(writer, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
    """Start a long-running query that processes new files every ``interval``.

    Returns the running query; stopping it and starting again with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    with state_on_disk(SparkSession.active()):
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
