"""Weather history: landed API documents to a flat hourly table and a star schema.

Raw data: ``forecast_docs``, one landed history document per row (location,
forecast days with nested hours, or an API error instead). The silver job
flattens documents into one row per document, day and hour; the gold jobs
build the place and moon dimensions with repeatable surrogate keys and a
distinct fact table that holds those keys. Audits report error documents,
days without 24 hours and repeated fetches, and the planner derives the next
run's requests from the known cities.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import lookback_date
from quarry.functions.urls import form_encode
from quarry.operators.dedupe import dedupe_rows, distinct_tuples, latest_per_key
from quarry.operators.keys import surrogate_keys
from quarry.operators.lookup import lookup_key
from quarry.operators.partitioning import spread
from quarry.operators.nested import (dedupe_column_names, drop_columns, explode_outer_chain,
                                     flatten_structs, select_except)
from quarry.operators.sinks import describe_columns, land_json_snapshots, overwrite_table
from quarry.session import table_path
from quarry.sources.fetch import fetch_with_retry, final_attempts
from quarry.sources.tables import read_landed, scan_json_multiline, scan_json_objects

_CONDITION = "STRUCT<text: STRING, icon: STRING, code: BIGINT>"

# Declared shape of a landed history document; fields the API adds later are
# pruned from the scan, fields it drops read as null.
DOC_SCHEMA = (
    "doc_id BIGINT, source_file STRING, fetched_at TIMESTAMP_NTZ, "
    "location STRUCT<name: STRING, region: STRING, country: STRING, lat: DOUBLE, lon: DOUBLE, "
    "tz_id: STRING, localtime_epoch: BIGINT, localtime: STRING>, "
    "forecast STRUCT<forecastday: ARRAY<STRUCT<date: STRING, date_epoch: BIGINT, "
    "day: STRUCT<maxtemp_c: DOUBLE, mintemp_c: DOUBLE, avgtemp_c: DOUBLE, maxwind_kph: DOUBLE, "
    "totalprecip_mm: DOUBLE, avghumidity: BIGINT, daily_chance_of_rain: BIGINT, "
    f"condition: {_CONDITION}, uv: DOUBLE>, "
    "astro: STRUCT<sunrise: STRING, sunset: STRING, moonrise: STRING, moonset: STRING, "
    "moon_phase: STRING, moon_illumination: BIGINT>, "
    "hour: ARRAY<STRUCT<time_epoch: BIGINT, time: STRING, temp_c: DOUBLE, is_day: BIGINT, "
    f"condition: {_CONDITION}, wind_kph: DOUBLE, wind_dir: STRING, pressure_mb: DOUBLE, "
    "precip_mm: DOUBLE, humidity: BIGINT, cloud: BIGINT, feelslike_c: DOUBLE, "
    "chance_of_rain: BIGINT, uv: DOUBLE>>>>>, "
    "error STRUCT<code: BIGINT, message: STRING>")

PLACE_ATTRS = {"country": "country", "name": "city_name", "region": "region", "tz_id": "macro_region"}
MOON_ATTRS = ("moon_illumination", "moon_phase", "moonrise", "moonset", "sunrise", "sunset")
# Legacy gold joins use fewer columns than define each dimension; kept as a variant.
PLACE_PARTIAL_JOIN = {"country": "country", "name": "city_name"}
MOON_PARTIAL_JOIN = ("moon_phase", "moonrise", "moonset", "sunrise", "sunset")

SILVER_TABLE = "silver_weather.history"
PLACE_TABLE = "gold_weather.dim_country_region"
MOON_TABLE = "gold_weather.dim_moon_details"
FACT_TABLE = "gold_weather.fact_history"

LOOKBACK_DAYS = 14
DEFAULT_RUN_DATE = dt.date(2025, 1, 1)
DEFAULT_BASE = "https://api.weather.example/v1/history.json?"


# ---------------------------------------------------------------- transforms

def forecast_documents(docs: DataFrame) -> DataFrame:
    """Documents that carry a forecast (no API error)."""
    return docs.where(F.col("error").isNull())


def error_documents(docs: DataFrame) -> DataFrame:
    """Quarantine: documents that carry an API error instead of a forecast."""
    return docs.where(F.col("error").isNotNull()).select(
        "doc_id", "source_file", "fetched_at",
        F.col("error.code").alias("error_code"), F.col("error.message").alias("error_message"))


def flatten_history(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document, forecast day and hour, after the document columns in ``keep``.

    Documents without days, and days without hours, keep one row with nulls
    in the missing levels. Both ``condition`` structs are dropped; the hourly
    ``uv`` becomes ``uv_duplicated`` because the daily one comes first.
    Documents are spread over the cluster's cores before exploding when the
    landing arrives in fewer splits.
    """
    rows = explode_outer_chain(spread(forecast_documents(docs)),
                               [("forecast.forecastday", "_day"), ("_day.hour", "_hour")])
    flat = flatten_structs(rows, [*keep, "_day.astro.*", "_day.date", "_day.date_epoch", "_day.day.*",
                                  "_hour.*", "location.*"])
    return dedupe_column_names(drop_columns(flat, "condition"))


def place_tuples(docs: DataFrame) -> DataFrame:
    """Distinct location tuples.

    Every document with a forecast has at least one silver row, so the places
    come from the documents and their days and hours are not read.
    """
    places = forecast_documents(docs).select(*[F.col(f"location.{s}").alias(d) for s, d in PLACE_ATTRS.items()])
    return distinct_tuples(places, *PLACE_ATTRS.values())


def place_dimension(docs: DataFrame) -> DataFrame:
    """Distinct location tuples with ids 1..n in attribute order, nulls first."""
    return surrogate_keys(place_tuples(docs), list(PLACE_ATTRS.values()), key="id")


def moon_tuples(docs: DataFrame) -> DataFrame:
    """Distinct astro tuples.

    They are read from the forecast days; a document without days gives the
    tuple of nulls that its silver row holds.
    """
    days = forecast_documents(docs).select(F.explode_outer("forecast.forecastday.astro").alias("a"))
    moons = days.select(*[F.col(f"a.{c}").alias(c) for c in MOON_ATTRS]) \
        .withColumn("moon_illumination", F.col("moon_illumination").cast("int"))
    return distinct_tuples(moons, *MOON_ATTRS)


def moon_dimension(docs: DataFrame) -> DataFrame:
    """Distinct astro tuples with ids 1..n in attribute order, nulls first."""
    return surrogate_keys(moon_tuples(docs), list(MOON_ATTRS), key="id_moon")


def weather_fact(silver: DataFrame, place: DataFrame, moon: DataFrame,
                 partial_key: bool = False) -> DataFrame:
    """Distinct silver rows without dimension attributes, holding both keys.

    Equality is plain, so a null attribute leaves its key null. With
    ``partial_key`` the lookups use the legacy, shorter join
    columns and a row may match several dimension rows.
    """
    place_on = PLACE_PARTIAL_JOIN if partial_key else PLACE_ATTRS
    moon_on = MOON_PARTIAL_JOIN if partial_key else MOON_ATTRS
    fact = lookup_key(silver, place, place_on, "id", alias="id_country_region")
    fact = lookup_key(fact, moon, {c: c for c in moon_on}, "id_moon")
    return dedupe_rows(select_except(fact, *MOON_ATTRS, *PLACE_ATTRS))


def hour_gaps(docs: DataFrame) -> DataFrame:
    """Forecast days whose hour list is null or does not hold 24 elements."""
    days = forecast_documents(docs).select("doc_id", F.explode("forecast.forecastday").alias("d"))
    hours = F.when(F.col("d.hour").isNotNull(), F.size("d.hour")).cast("int")
    return days.select("doc_id", F.col("d.date").alias("date"), hours.alias("hours")) \
        .where(F.col("hours").isNull() | (F.col("hours") != 24))


def repeat_fetches(docs: DataFrame) -> DataFrame:
    """(city, date) pairs that occur in more than one document."""
    days = forecast_documents(docs).select(
        F.col("location.name").alias("city"), "doc_id", "fetched_at",
        F.explode("forecast.forecastday.date").alias("date"))
    agg = days.groupBy("city", "date").agg(
        F.countDistinct("doc_id").alias("documents"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    return agg.where(F.col("documents") > 1)


def monthly_climate(docs: DataFrame) -> DataFrame:
    """Climate figures per place and month, every landed date of a place counted once.

    A date landed several times counts in its newest document (then the
    greatest ``doc_id``, then its first place in the day list).
    """
    days = forecast_documents(docs).select(
        *[F.col(f"location.{s}").alias(d) for s, d in PLACE_ATTRS.items()], "fetched_at", "doc_id",
        F.posexplode("forecast.forecastday").alias("_pos", "_d"))
    figures = ("avgtemp_c", "mintemp_c", "maxtemp_c", "totalprecip_mm")
    days = days.select(*PLACE_ATTRS.values(), "fetched_at", "doc_id", "_pos", F.col("_d.date").alias("date"),
                       *[F.col(f"_d.day.{c}").alias(c) for c in figures]).where("date IS NOT NULL")
    once = latest_per_key(days, [*PLACE_ATTRS.values(), "date"], ["fetched_at", "doc_id", -F.col("_pos")])
    return once.groupBy(*PLACE_ATTRS.values(), F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("avgtemp_c").alias("avg_temp_c"),
        F.min("mintemp_c").alias("min_temp_c"), F.max("maxtemp_c").alias("max_temp_c"),
        F.sum("totalprecip_mm").alias("precip_mm"), F.count_if(F.col("totalprecip_mm") > 0).alias("wet_days"))


def request_plan(docs: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE,
                 base: str = DEFAULT_BASE, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One history request per known city for ``run_date - lookback_days``.

    The API key is not part of the URL; the fetcher sends it as a separate
    request parameter, so URLs can be logged safely.
    """
    cities = docs.select(F.col("location.name").alias("city")).where("city IS NOT NULL").distinct()
    day = lookback_date(F.lit(run_date), lookback_days)
    return cities.select("city", day.alias("request_date"), request_url(F.col("city"), day, base).alias("url"))


def request_url(city: Column, day: Column, base: str) -> Column:
    """History request for a city and a day (yyyy-MM-dd)."""
    return F.concat(F.lit(base + "q="), form_encode(city), F.lit("&dt="), day)


def backfill_plan(docs: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Requests for the days between a city's first and last landed day that are missing or incomplete.

    A day is complete if one of the city's documents has it with 24 hours, so repeated fetches
    never add a request. Days whose date is no calendar date are ignored.
    """
    days = forecast_documents(docs).where("location.name IS NOT NULL").select(
        F.col("location.name").alias("city"), F.explode("forecast.forecastday").alias("d"))
    text = F.col("d.date")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    landed = days.select("city", day.alias("day"), F.coalesce(F.size("d.hour") == 24, F.lit(False)).alias("whole")) \
        .where("day IS NOT NULL").groupBy("city", "day").agg(F.bool_or("whole").alias("whole"))
    spans = landed.groupBy("city").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    due = spans.select("city", F.explode("days").alias("day")).join(landed, ["city", "day"], "left") \
        .where("whole IS NULL OR NOT whole")
    date = F.date_format("day", "yyyy-MM-dd")
    return due.select("city", date.alias("request_date"),
                      F.when(F.col("whole").isNull(), "missing").otherwise("incomplete").alias("reason"),
                      request_url(F.col("city"), date, base).alias("url"))


# ---------------------------------------------------------------- jobs

def _docs(spark: SparkSession, source: str) -> DataFrame:
    return read_landed(spark, source, "forecast_docs", DOC_SCHEMA)


def weather_history_silver(spark: SparkSession, source: str) -> DataFrame:
    """Replace the silver hourly table with the flattened documents."""
    path = table_path(spark, source, "silver", "weather_history")
    return overwrite_table(flatten_history(_docs(spark, source)), path, SILVER_TABLE)


def silver_from_json(spark: SparkSession, landing: str, path: str, name: str | None = SILVER_TABLE) -> DataFrame:
    """Replace the silver table from a JSON landing of history documents.

    The landing holds one document per line (as ``collect_history`` writes
    it, or any JSON-lines export); it is read under the declared document
    schema, so no inference pass runs and unknown fields are pruned.
    """
    docs = scan_json_objects(spark, landing, DOC_SCHEMA)
    return overwrite_table(flatten_history(docs), path, name)


def silver_from_files(spark: SparkSession, landing: str, path: str, name: str | None = SILVER_TABLE) -> DataFrame:
    """Replace the silver table from raw files that each hold one JSON value, indented or not.

    The value is a history document or an array of them. Rows also carry the
    ``doc_id`` and ``source_file`` of their document. A file is read whole by
    one task, so landings should keep files well below an executor's memory.
    """
    docs = scan_json_multiline(spark, landing, DOC_SCHEMA)
    return overwrite_table(flatten_history(docs, keep=("doc_id", "source_file")), path, name)


def weather_silver_columns(spark: SparkSession, source: str) -> DataFrame:
    """Schema check of the silver table: position, name and type per column.

    The columns follow from the flattening alone, so no table is written.
    """
    return describe_columns(flatten_history(_docs(spark, source)))


def build_gold(spark: SparkSession, source: str, partial_key: bool = False) -> dict[str, DataFrame]:
    """Build the gold layer anew: both dimensions, then the fact that holds their keys.

    The fact flattens the documents on its way to the joins; the silver table
    is not needed and not written. Returns the stored tables by role.
    """
    docs = _docs(spark, source)
    fact_name = FACT_TABLE + ("_partial_key" if partial_key else "")

    def build(rows: DataFrame, name: str) -> DataFrame:
        return overwrite_table(rows, table_path(spark, source, "gold", name.split(".")[1]), name)

    place = build(place_dimension(docs), PLACE_TABLE)
    moon = build(moon_dimension(docs), MOON_TABLE)
    fact = build(weather_fact(flatten_history(docs), place, moon, partial_key), fact_name)
    return {"place": place, "moon": moon, "fact": fact}


def weather_dim_place(spark: SparkSession, source: str) -> DataFrame:
    """Place dimension with repeatable surrogate keys (table recreated)."""
    path = table_path(spark, source, "gold", PLACE_TABLE.split(".")[1])
    return overwrite_table(place_dimension(_docs(spark, source)), path, PLACE_TABLE)


def weather_dim_moon(spark: SparkSession, source: str) -> DataFrame:
    """Moon and sun dimension with repeatable surrogate keys (table recreated)."""
    path = table_path(spark, source, "gold", MOON_TABLE.split(".")[1])
    return overwrite_table(moon_dimension(_docs(spark, source)), path, MOON_TABLE)


def weather_fact_history(spark: SparkSession, source: str) -> DataFrame:
    """Gold fact holding place and moon keys; rebuilds all three gold tables."""
    return build_gold(spark, source)["fact"]


def weather_fact_partial_key(spark: SparkSession, source: str) -> DataFrame:
    """The fact joined on the legacy partial keys (rows may multiply)."""
    return build_gold(spark, source, partial_key=True)["fact"]


def weather_error_docs(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine report of documents carrying an API error."""
    return error_documents(_docs(spark, source))


def weather_hour_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Forecast days that do not hold exactly 24 hours."""
    return hour_gaps(_docs(spark, source))


def weather_repeat_fetches(spark: SparkSession, source: str) -> DataFrame:
    """Cities and dates fetched more than once."""
    return repeat_fetches(_docs(spark, source))


def weather_monthly_climate(spark: SparkSession, source: str) -> DataFrame:
    """Monthly climate per place over all landed days."""
    return monthly_climate(_docs(spark, source))


def weather_request_plan(spark: SparkSession, source: str) -> DataFrame:
    """Next run's history requests, one per known city."""
    return request_plan(_docs(spark, source))


def weather_backfill_plan(spark: SparkSession, source: str) -> DataFrame:
    """Requests for the days that the daily collection missed or got incomplete."""
    return backfill_plan(_docs(spark, source))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over ``forecast_docs`` that state what the jobs return.

_HOUR_FIELDS = ("time_epoch", "time", "temp_c", "is_day", "wind_kph", "wind_dir", "pressure_mb",
                "precip_mm", "humidity", "cloud", "feelslike_c", "chance_of_rain")
_DAY_FIELDS = ("maxtemp_c", "mintemp_c", "avgtemp_c", "maxwind_kph", "totalprecip_mm",
               "avghumidity", "daily_chance_of_rain")
_LOCATION_FIELDS = ("name", "region", "country", "lat", "lon", "tz_id", "localtime_epoch", "localtime")
_ASTRO_FIELDS = ("sunrise", "sunset", "moonrise", "moonset", "moon_phase", "moon_illumination")

FLAT_HISTORY_SQL = "SELECT " + ", ".join(
    [f"fd.astro.{c} AS {c}" for c in _ASTRO_FIELDS]
    + ["fd.date AS date", "fd.date_epoch AS date_epoch"]
    + [f"fd.day.{c} AS {c}" for c in _DAY_FIELDS] + ["fd.day.uv AS uv"]
    + [f"h.{c} AS {c}" for c in _HOUR_FIELDS] + ["h.uv AS uv_duplicated"]
    + [f"location.{c} AS {c}" for c in _LOCATION_FIELDS]) + """
FROM (SELECT location, fd, unnest(CASE WHEN len(fd.hour) > 0 THEN fd.hour ELSE [NULL] END) AS h
      FROM (SELECT location, unnest(CASE WHEN len(forecast.forecastday) > 0 THEN forecast.forecastday
                                         ELSE [NULL] END) AS fd
            FROM forecast_docs WHERE error IS NULL))
"""

PLACE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY country NULLS FIRST, city_name NULLS FIRST, region NULLS FIRST,
                                   macro_region NULLS FIRST) AS id, *
FROM (SELECT DISTINCT country, name AS city_name, region, tz_id AS macro_region FROM ({FLAT_HISTORY_SQL}))
"""

MOON_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY moon_illumination NULLS FIRST, moon_phase NULLS FIRST,
    moonrise NULLS FIRST, moonset NULLS FIRST, sunrise NULLS FIRST, sunset NULLS FIRST) AS id_moon, *
FROM (SELECT DISTINCT CAST(moon_illumination AS INT) AS moon_illumination, moon_phase, moonrise, moonset,
      sunrise, sunset FROM ({FLAT_HISTORY_SQL}))
"""

_FACT_COLUMNS = ", ".join(["s.date", "s.date_epoch", *[f"s.{c}" for c in _DAY_FIELDS], "s.uv",
                           *[f"s.{c}" for c in _HOUR_FIELDS], "s.uv_duplicated", "s.lat", "s.lon",
                           "s.localtime_epoch", "s.localtime"])


def _fact_sql(place_on: str, moon_on: str) -> str:
    return f"""
WITH s AS ({FLAT_HISTORY_SQL}), p AS ({PLACE_DIMENSION_SQL}), m AS ({MOON_DIMENSION_SQL})
SELECT DISTINCT {_FACT_COLUMNS}, p.id AS id_country_region, m.id_moon
FROM s LEFT JOIN p ON {place_on} LEFT JOIN m ON {moon_on}
"""


WEATHER_FACT_SQL = _fact_sql(
    "p.country = s.country AND p.city_name = s.name AND p.region = s.region AND p.macro_region = s.tz_id",
    " AND ".join(f"m.{c} = s.{c}" for c in MOON_ATTRS))

WEATHER_FACT_PARTIAL_KEY_SQL = _fact_sql(
    "p.country = s.country AND p.city_name = s.name",
    " AND ".join(f"m.{c} = s.{c}" for c in MOON_PARTIAL_JOIN))

ERROR_DOCUMENTS_SQL = """
SELECT doc_id, source_file, fetched_at, error.code AS error_code, error.message AS error_message
FROM forecast_docs WHERE error IS NOT NULL
"""

HOUR_GAPS_SQL = """
SELECT doc_id, fd.date AS date, CAST(len(fd.hour) AS INT) AS hours
FROM (SELECT doc_id, unnest(forecast.forecastday) AS fd FROM forecast_docs WHERE error IS NULL)
WHERE fd.hour IS NULL OR len(fd.hour) <> 24
"""

REPEAT_FETCHES_SQL = """
SELECT location.name AS city, fd.date AS date, count(DISTINCT doc_id) AS documents,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (SELECT doc_id, fetched_at, location, unnest(forecast.forecastday) AS fd
      FROM forecast_docs WHERE error IS NULL)
GROUP BY 1, 2 HAVING count(DISTINCT doc_id) > 1
"""

BACKFILL_PLAN_SQL = f"""
WITH days AS (
  SELECT city, CAST(fd.date AS DATE) AS day, bool_or(coalesce(len(fd.hour) = 24, false)) AS whole
  FROM (SELECT location.name AS city, unnest(forecast.forecastday) AS fd FROM forecast_docs
        WHERE error IS NULL AND location.name IS NOT NULL)
  WHERE regexp_matches(fd.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(fd.date AS DATE) IS NOT NULL
  GROUP BY 1, 2),
due AS (
  SELECT city, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY city)
SELECT due.city, strftime(due.day, '%Y-%m-%d') AS request_date,
  CASE WHEN days.city IS NULL THEN 'missing' ELSE 'incomplete' END AS reason,
  '{DEFAULT_BASE}q=' || replace(replace(url_encode(due.city), '%20', '+'), '%2A', '*')
    || '&dt=' || strftime(due.day, '%Y-%m-%d') AS url
FROM due LEFT JOIN days ON days.city = due.city AND days.day = due.day
WHERE days.whole IS NULL OR NOT days.whole
"""

MONTHLY_CLIMATE_SQL = """
WITH days AS (
  SELECT location, fetched_at, doc_id, unnest(forecast.forecastday) AS fd,
         generate_subscripts(forecast.forecastday, 1) AS pos
  FROM forecast_docs WHERE error IS NULL),
once AS (
  SELECT *, row_number() OVER (
    PARTITION BY location.country, location.name, location.region, location.tz_id, fd.date
    ORDER BY fetched_at DESC NULLS LAST, doc_id DESC NULLS LAST, pos) AS rn
  FROM days WHERE fd.date IS NOT NULL)
SELECT location.country AS country, location.name AS city_name, location.region AS region,
  location.tz_id AS macro_region, substr(fd.date, 1, 7) AS month, count(*) AS days,
  avg(fd.day.avgtemp_c) AS avg_temp_c, min(fd.day.mintemp_c) AS min_temp_c, max(fd.day.maxtemp_c) AS max_temp_c,
  sum(fd.day.totalprecip_mm) AS precip_mm, count(*) FILTER (fd.day.totalprecip_mm > 0) AS wet_days
FROM once WHERE rn = 1 GROUP BY 1, 2, 3, 4, 5
"""


# ---------------------------------------------------------------- collection

DOC_FIELDS = DOC_SCHEMA.split("location ", 1)[1]
LANDED_DOC_SCHEMA = f"source_file STRING, fetched_at TIMESTAMP_NTZ, location {DOC_FIELDS}, batch STRING"


def collect_history(plan: DataFrame, fetcher, run_ts: dt.datetime, landing: str) -> DataFrame:
    """Fetch the planned history requests with retries and land each response document.

    Every final response whose body is a JSON object lands, API errors
    included: an error document carries its ``error`` struct and is set
    aside later by the silver job (``error_documents``). Transport failures
    have no body and land nothing. Pacing and the API key belong to the
    fetcher (see ``quarry.sources.fetch.http_fetcher``), so neither reaches
    the URL or the landing. Documents land as JSON lines under
    ``batch=<run stamp>`` with the source file label ``<city>_<stamp>.json``;
    returns them read back.
    """
    spark = plan.sparkSession
    stamp = run_ts.strftime("%Y%m%d_%H%M%S_%f")
    outcome = final_attempts(fetch_with_retry(plan.select("city", "url"), fetcher), ("city", "url"))
    ok = outcome.where(F.json_object_keys("body").isNotNull())
    docs = ok.select(F.concat("city", F.lit(f"_{stamp}.json")).alias("source_file"),
                     F.lit(run_ts).cast("timestamp_ntz").alias("fetched_at"),
                     F.from_json("body", f"location {DOC_FIELDS}").alias("d"))
    landed = docs.select("source_file", "fetched_at", "d.*", F.lit(stamp).alias("batch"))
    land_json_snapshots(landed, landing, "batch")
    return spark.read.schema(LANDED_DOC_SCHEMA).json(landing).where(F.col("batch") == stamp)
