"""Streaming jobs: landed data read as file streams, results kept current.

Each ``*_stream`` function wires a streaming DataFrame to its sink and runs
it until it has caught up with the available input; calling it again with the
same checkpoint resumes after the last committed batch (for an always-on
deployment the same writers can be started with
``quarry.streaming.upsert.run_continuously``). The ``stream_*`` jobs run one
such pass over a landing into a fresh run folder and return the resulting
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import instant, utc_minute
from quarry.functions.payloads import whole_number
from quarry.plans import feeds, weather
from quarry.plans.creatures import latest_entities
from quarry.plans.race import TELEMETRY_COLUMNS
from quarry.session import fresh_run_dir
from quarry.operators.merge import current_rows, merge_batch
from quarry.streaming.upsert import landed_stream, run_until_caught_up

MINUTE_KEYS = ("session_key", "driver_number", "minute")
REQUEST_KEYS = ("dimension", "landed_month", "url")


# ---------------------------------------------------------------- weather

def weather_silver_stream(docs: DataFrame, silver_path: str, quarantine_path: str,
                          checkpoint: str) -> None:
    """Append flattened forecast documents to silver and error documents to quarantine.

    Two queries read the same stream, each with its own checkpoint; the file
    sink commits every batch exactly once, so restarts neither lose nor
    repeat a document's rows.
    """
    silver = weather.flatten_history(docs)
    errors = weather.error_documents(docs)
    run_until_caught_up(silver.writeStream.format("parquet").option("path", silver_path),
                        f"{checkpoint}/silver")
    run_until_caught_up(errors.writeStream.format("parquet").option("path", quarantine_path),
                        f"{checkpoint}/quarantine")


def stream_weather_silver(spark: SparkSession, source: str) -> DataFrame:
    """One streaming pass over the landed documents; returns the silver table."""
    run = fresh_run_dir(spark, "weather-silver")
    docs = landed_stream(spark, source, "forecast_docs", weather.DOC_SCHEMA)
    weather_silver_stream(docs, f"{run}/silver", f"{run}/quarantine", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/silver")


# ---------------------------------------------------------------- telemetry

def telemetry_dedup_stream(telemetry: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Append each distinct telemetry row once, however late its copies arrive.

    Deduplication state (every row seen) lives in the checkpoint; no
    watermark is set, because a late row must never be dropped.
    """
    distinct = telemetry.select(*TELEMETRY_COLUMNS).dropDuplicates()
    run_until_caught_up(distinct.writeStream.format("parquet").option("path", silver_path), checkpoint)


def stream_telemetry_dedup(spark: SparkSession, source: str) -> DataFrame:
    """One streaming pass of telemetry deduplication; returns the silver table."""
    run = fresh_run_dir(spark, "telemetry-dedup")
    telemetry_dedup_stream(landed_stream(spark, source, "car_telemetry"), f"{run}/silver",
                           f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/silver")


def minute_stats_stream(telemetry: DataFrame, target: str, checkpoint: str) -> None:
    """Per-minute samples, top speed and braking share per session and driver.

    The stream's state holds the distinct samples of each UTC minute as one entry, so late
    copies count once and late samples are added. Every batch emits the minutes it changed and
    adds their new values to ``target``, where the latest batch of a minute counts
    (``minute_stats``).
    """
    sample = F.struct(*[c for c in TELEMETRY_COLUMNS if c not in MINUTE_KEYS])
    rows = telemetry.withColumn("minute", utc_minute(instant(F.col("date")))).where(F.col("minute").isNotNull())
    minutes = rows.groupBy(*MINUTE_KEYS).agg(F.collect_set(sample).alias("distinct"))
    samples = F.size("distinct").cast("bigint")
    braking = F.size(F.filter("distinct", lambda s: s["brake"] > 0))
    stats = minutes.select(*MINUTE_KEYS, samples.alias("samples"), F.array_max("distinct.speed").alias("max_speed"),
                           (braking / samples).alias("brake_share"))

    writer = stats.writeStream.outputMode("update") \
        .foreachBatch(lambda batch, number: merge_batch(target, batch, number))
    run_until_caught_up(writer, checkpoint)


def minute_stats(spark: SparkSession, target: str) -> DataFrame:
    """The statistics ``minute_stats_stream`` has stored so far."""
    return current_rows(spark, target, MINUTE_KEYS)


def stream_telemetry_minute_stats(spark: SparkSession, source: str) -> DataFrame:
    """One streaming pass of per-minute telemetry statistics."""
    run = fresh_run_dir(spark, "telemetry-minutes")
    minute_stats_stream(landed_stream(spark, source, "car_telemetry"), f"{run}/stats", f"{run}/checkpoint")
    return minute_stats(spark, f"{run}/stats")


# ---------------------------------------------------------------- load log

def load_log_monitor_stream(logs: DataFrame, per_url: str, published: str, checkpoint: str) -> None:
    """Running requests, lines and logged rows per dataset and month.

    The stream keeps per-(dimension, month, url) line counts and row sums in
    its state. Each batch adds its changed requests to ``per_url`` and then
    publishes the counts of the months they touch, taken from that table, so
    distinct requests stay exact without a distinct-count state.
    """
    typed = logs.select("dimension", F.substring("created", 1, 7).alias("landed_month"), "url",
                        whole_number(F.col("total_rows")).alias("rows"))
    per_request = typed.groupBy(*REQUEST_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("rows").alias("logged_rows"))

    def publish(batch: DataFrame, number: int) -> None:
        merge_batch(per_url, batch, number)
        months = batch.select(F.col("landed_month").alias("_month")).distinct()
        stored = current_rows(batch.sparkSession, per_url, REQUEST_KEYS)
        touched = stored.join(months, stored["landed_month"].eqNullSafe(months["_month"]), "left_semi")
        counts = touched.groupBy("dimension", "landed_month").agg(
            F.count("url").alias("requests"), F.sum("lines").alias("lines"),
            F.sum("logged_rows").alias("logged_rows"))
        merge_batch(published, counts, number)

    run_until_caught_up(per_request.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def load_log_counts(spark: SparkSession, published: str) -> DataFrame:
    """The counts ``load_log_monitor_stream`` published last per dataset and month."""
    return current_rows(spark, published, ["dimension", "landed_month"])


def stream_load_log_monitor(spark: SparkSession, source: str) -> DataFrame:
    """One streaming pass of the load-log monitor; returns the published counts."""
    run = fresh_run_dir(spark, "load-log-monitor")
    load_log_monitor_stream(landed_stream(spark, source, "load_logs"), f"{run}/per_url",
                            f"{run}/published", f"{run}/checkpoint")
    return load_log_counts(spark, f"{run}/published")


# ---------------------------------------------------------------- entities

def creature_latest_stream(pages: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert each batch's newest entry per name into the entity table.

    Read it with ``stored_entities``: a late page older than the stored entry changes nothing.
    """
    writer = pages.writeStream.foreachBatch(
        lambda batch, number: merge_batch(target, latest_entities(batch), number))
    run_until_caught_up(writer, checkpoint)


def stored_entities(spark: SparkSession, target: str) -> DataFrame:
    """The newest entry per name among all merged batches."""
    return current_rows(spark, target, ["name"], ["ingestion_date", "url"])


def stream_creature_latest(spark: SparkSession, source: str) -> DataFrame:
    """One streaming pass of the entity-table upsert."""
    run = fresh_run_dir(spark, "creature-latest")
    creature_latest_stream(landed_stream(spark, source, "creature_pages"), f"{run}/entities",
                           f"{run}/checkpoint")
    return stored_entities(spark, f"{run}/entities")


# ---------------------------------------------------------------- feeds

def feed_items_stream(pages: DataFrame, target: str, checkpoint: str) -> None:
    """Merge every batch's feed items into ``target``; read it with ``stored_feed_items``."""
    writer = pages.writeStream.foreachBatch(
        lambda batch, number: merge_batch(target, feeds.newest_items(batch), number))
    run_until_caught_up(writer, checkpoint)


def stored_feed_items(spark: SparkSession, target: str) -> DataFrame:
    """One row per (feed, item id) from the newest fetch; late pages never win."""
    newest = current_rows(spark, target, ["feed", "item_id"], ["fetched_at", "fetch_id"])
    return newest.select("feed", "item_id", "title", "published_at", "updated_at", "fetch_id")


def stream_feed_items(spark: SparkSession, source: str) -> DataFrame:
    """One streaming pass of the current feed-item table."""
    run = fresh_run_dir(spark, "feed-items")
    feed_items_stream(landed_stream(spark, source, "feed_pages"), f"{run}/items", f"{run}/checkpoint")
    return stored_feed_items(spark, f"{run}/items")


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the landed tables that state what a completed
# streaming pass leaves in its table.

MINUTE_STATS_SQL = """
SELECT session_key, driver_number, minute, count(*) AS samples, max(speed) AS max_speed,
  avg(CASE WHEN brake > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS brake_share
FROM (SELECT *, date_trunc('minute', TRY_CAST(date AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS minute
      FROM (SELECT DISTINCT date, session_key, meeting_key, driver_number, n_gear, rpm, speed, throttle,
              brake, drs FROM car_telemetry))
WHERE minute IS NOT NULL GROUP BY session_key, driver_number, minute
"""

LOAD_LOG_MONITOR_SQL = """
SELECT dimension, substr(created, 1, 7) AS landed_month, count(DISTINCT url) AS requests, count(*) AS lines,
  sum(CASE WHEN regexp_matches(total_rows, '^[+-]?[0-9]+$') THEN TRY_CAST(total_rows AS BIGINT) END) AS logged_rows
FROM load_logs GROUP BY 1, 2
"""
