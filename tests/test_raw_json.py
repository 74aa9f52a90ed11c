"""Raw JSON landings: documents landed as JSON lines give the same silver and bronze tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.sinks import land_json_snapshots
from quarry.plans import creatures, weather
from quarry.session import fresh_run_dir
from tests.oracle import assert_same, duck


def test_weather_silver_from_json_landing(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "forecast_docs.parquet"))
    landing = fresh_run_dir(spark, "weather-json")
    land_json_snapshots(docs.withColumn("batch", F.date_format("fetched_at", "yyyyMM")), landing, "batch")
    silver = weather.silver_from_json(spark, landing, fresh_run_dir(spark, "silver"), name=None)
    assert_same(silver, duck(sf01), weather.FLAT_HISTORY_SQL)


def test_bronze_from_json_landing_of_all_runs(spark, sf01):
    pages = spark.read.parquet(os.path.join(sf01, "creature_pages.parquet"))
    landing = fresh_run_dir(spark, "pages-json")
    land_json_snapshots(pages.drop("page_path").withColumn("batch", F.substring("ingestion_date", 1, 7)),
                        landing, "batch")
    bronze = creatures.bronze_from_json(spark, landing, fresh_run_dir(spark, "bronze"), name=None)
    assert_same(bronze, duck(sf01), creatures.LATEST_ENTITIES_SQL)
    assert bronze.select(F.input_file_name()).distinct().count() == 1
