"""Audit of all landed sources: what arrived, what failed and which months are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_created
from quarry.sources.tables import read_landed


def _records(rows: DataFrame, name: str, time: Column, failed: Column) -> DataFrame:
    return rows.select(F.lit(name).alias("source"), time.alias("time"), failed.alias("failed"))


def monthly_audit(records: DataFrame) -> DataFrame:
    """Landed and failed records per source and calendar month, months without a run included.

    ``records`` holds source, time and failed. Records without a time are
    counted in a null month.
    """
    counts = records.groupBy("source", F.date_format("time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("failed").alias("failed"), F.max("time").alias("last_landed"))
    first = F.to_date(F.concat(F.min("month"), F.lit("-01")))
    last = F.to_date(F.concat(F.max("month"), F.lit("-01")))
    spans = counts.groupBy("source").agg(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")).alias("all"))
    months = spans.select("source", F.explode("all").alias("m")).select("source", F.date_format("m", "yyyy-MM").alias("month"))
    full = months.join(counts, ["source", "month"], "left").fillna(0, ["records", "failed"])
    return full.unionByName(counts.where("month IS NULL"))


def landing_monthly_audit(spark: SparkSession, source: str) -> DataFrame:
    """Monthly audit of the weather, entity, feed and wiki landings."""
    never, rejected = F.lit(False), ~F.col("status").eqNullSafe(200)
    parts = [
        ("forecast_docs", F.col("fetched_at"), F.col("error").isNotNull()),
        ("creature_pages", parse_created(F.col("ingestion_date")), never),
        ("creature_details", parse_created(F.col("date_ingestion")), never),
        ("feed_pages", F.col("fetched_at"), rejected),
        ("wiki_pages", F.col("fetched_at"), rejected)]
    records = None
    for name, time, failed in parts:
        rows = _records(read_landed(spark, source, name), name, time.cast("timestamp_ntz"), failed)
        records = rows if records is None else records.unionByName(rows)
    return monthly_audit(records)


MONTHLY_AUDIT_SQL = """
WITH records AS (
  SELECT 'forecast_docs' AS source, fetched_at AS time, error IS NOT NULL AS failed FROM forecast_docs
  UNION ALL SELECT 'creature_pages', TRY_CAST(ingestion_date AS TIMESTAMP), false FROM creature_pages
  UNION ALL SELECT 'creature_details', TRY_CAST(date_ingestion AS TIMESTAMP), false FROM creature_details
  UNION ALL SELECT 'feed_pages', fetched_at, status IS DISTINCT FROM 200 FROM feed_pages
  UNION ALL SELECT 'wiki_pages', fetched_at, status IS DISTINCT FROM 200 FROM wiki_pages),
counts AS (
  SELECT source, date_trunc('month', time) AS m, count(*) AS records, count(*) FILTER (failed) AS failed,
    max(time) AS last_landed FROM records GROUP BY 1, 2),
months AS (
  SELECT source, unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m
  FROM counts GROUP BY source
  UNION ALL SELECT source, NULL FROM counts WHERE m IS NULL)
SELECT months.source, strftime(months.m, '%Y-%m') AS month, coalesce(records, 0) AS records,
  coalesce(failed, 0) AS failed, last_landed
FROM months LEFT JOIN counts ON counts.source = months.source AND counts.m IS NOT DISTINCT FROM months.m
"""
