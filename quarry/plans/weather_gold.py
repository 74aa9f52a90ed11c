"""The gold weather star as a published set of tables: build it, extend it, compare builds, query it.

``weather`` derives the place and moon dimensions and the fact from documents. Here the three
tables live in one folder and change together (``quarry.operators.publish``). New documents are
added without touching what is stored: known places and moons keep their keys, new ones get the
next numbers, and the fact grows by the hourly rows it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.compare import compare_tables
from quarry.operators.dedupe import distinct_tuples
from quarry.operators.keys import extend_keys, surrogate_keys
from quarry.operators.publish import Draft, Edition, current_edition, editions
from quarry.plans import weather
from quarry.session import fresh_run_dir
from quarry.sources.tables import read_landed

PLACE, MOON, FACT = "dim_weather_country_region", "dim_weather_moon_details", "fact_weather_history"
PLACE_KEY, MOON_KEY = list(weather.PLACE_ATTRS.values()), list(weather.MOON_ATTRS)
DEFAULT_SPLIT = "2024-07-01 00:00:00"


def publish_star(spark: SparkSession, root: str, docs: DataFrame) -> Edition:
    """Build the three gold tables from ``docs`` and publish them together as the next version."""
    draft = Draft(spark, root)
    place = draft.replace(PLACE, weather.place_dimension(docs))
    moon = draft.replace(MOON, weather.moon_dimension(docs))
    draft.replace(FACT, weather.weather_fact(weather.flatten_history(docs), place, moon))
    return draft.publish()


def extend_star(spark: SparkSession, root: str, docs: DataFrame) -> Edition:
    """Add ``docs`` to the published star as its next version; documents that it already holds change nothing.

    New hourly rows are compared only with stored ones of the same span of dates. Those filters
    reach the Parquet scan, so the work follows the batch, not the size of the fact.
    """
    draft = Draft(spark, root)
    if draft.base is None:
        return publish_star(spark, root, docs)
    place = draft.add(PLACE, extend_keys(draft.table(PLACE), weather.place_tuples(docs), PLACE_KEY, "id"))
    moon = draft.add(MOON, extend_keys(draft.table(MOON), weather.moon_tuples(docs), MOON_KEY, "id_moon"))
    rows = weather.weather_fact(weather.flatten_history(docs), place, moon)
    first, last = weather.forecast_documents(docs).select(F.explode("forecast.forecastday.date").alias("date")) \
        .agg(F.min("date"), F.max("date")).first()
    near = F.col("date").isNull() if first is None else F.col("date").isNull() | F.col("date").between(first, last)
    draft.add(FACT, rows.subtract(draft.table(FACT).where(near).select(*rows.columns)))
    return draft.publish()


def draft_star_of_silver(draft: Draft, silver: DataFrame) -> None:
    """Build the three gold tables of ``draft`` from the rows of the silver table."""
    places = silver.select(*[F.col(s).alias(d) for s, d in weather.PLACE_ATTRS.items()])
    moons = silver.select(*MOON_KEY).withColumn("moon_illumination", F.col("moon_illumination").cast("int"))
    place = draft.replace(PLACE, surrogate_keys(distinct_tuples(places, *PLACE_KEY), PLACE_KEY, "id"))
    moon = draft.replace(MOON, surrogate_keys(distinct_tuples(moons, *MOON_KEY), MOON_KEY, "id_moon"))
    draft.replace(FACT, weather.weather_fact(silver, place, moon))


def publish_star_of_silver(spark: SparkSession, root: str, silver: DataFrame) -> Edition:
    """Build the three gold tables from the rows of the silver table and publish them together."""
    draft = Draft(spark, root)
    draft_star_of_silver(draft, silver)
    return draft.publish()


def compare_editions(spark: SparkSession, first: Edition, second: Edition) -> DataFrame:
    """Per table the row counts of two versions and the rows that only one of them has."""
    parts = [compare_tables(first.table(spark, t), second.table(spark, t)).select(F.lit(t).alias("table_name"), "*")
             for t in first.parts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def night_sky(fact: DataFrame, place: DataFrame, moon: DataFrame) -> DataFrame:
    """Cloud, temperature and rain of the night hours per place and moon phase.

    The fact is summed per key pair before the dimensions are joined, so the joins see few rows.
    """
    nights = fact.where(F.col("is_day") == 0).groupBy("id_country_region", "id_moon").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{p}_{c}") for c in ("cloud", "temp_c", "precip_mm")
                                        for p, f in (("sum", F.sum), ("count", F.count))])
    named = nights.join(moon.select("id_moon", "moon_phase"), "id_moon", "left")
    figures = named.groupBy("id_country_region", "moon_phase").agg(
        F.sum("n").alias("night_hours"), *[F.sum(f"{p}_{c}").alias(f"{p}_{c}") for c in ("cloud", "temp_c", "precip_mm")
                                           for p in ("sum", "count")])
    places = place.select(F.col("id").alias("id_country_region"), "country", "city_name", "region")
    return figures.join(places, "id_country_region", "left").select(
        "id_country_region", "country", "city_name", "region", "moon_phase", "night_hours",
        F.try_divide("sum_cloud", "count_cloud").alias("avg_cloud"),
        F.try_divide("sum_temp_c", "count_temp_c").alias("avg_temp_c"), F.col("sum_precip_mm").alias("precip_mm"))


# ---------------------------------------------------------------- jobs

def _docs(spark: SparkSession, source: str) -> DataFrame:
    return read_landed(spark, source, "forecast_docs", weather.DOC_SCHEMA)


def weather_star_extend(spark: SparkSession, source: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Build the star from the documents fetched before ``split``, add the later ones, and return the whole fact."""
    root, docs = fresh_run_dir(spark, "weather-star"), _docs(spark, source)
    early = F.col("fetched_at") < F.lit(split).cast("timestamp_ntz")
    publish_star(spark, root, docs.where(early))
    return extend_star(spark, root, docs.where(~early)).table(spark, FACT)


def weather_gold_publish(spark: SparkSession, source: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Publish the star of the documents before ``split``, then that of all, and count the tables of both versions."""
    root, docs = fresh_run_dir(spark, "weather-gold"), _docs(spark, source)
    publish_star(spark, root, docs.where(F.col("fetched_at") < F.lit(split).cast("timestamp_ntz")))
    publish_star(spark, root, docs)
    newest = current_edition(spark, root).version
    counts = [(e.version, name, e.table(spark, name).count(), e.version == newest)
              for e in editions(spark, root) for name in (PLACE, MOON, FACT)]
    return spark.createDataFrame(counts, "version INT, table_name STRING, rows BIGINT, is_current BOOLEAN")


def weather_star_rebuild_stable(spark: SparkSession, source: str) -> DataFrame:
    """Build the star twice, the second time from rows in another order and other files, and compare the stored tables."""
    root = fresh_run_dir(spark, "weather-rebuild")
    weather.flatten_history(_docs(spark, source)).write.parquet(f"{root}/silver-1")
    silver = spark.read.parquet(f"{root}/silver-1")
    order = F.xxhash64(F.lit(7), *silver.columns)
    silver.repartition(order).sortWithinPartitions(order).write.parquet(f"{root}/silver-2")
    built = [publish_star_of_silver(spark, f"{root}/gold", spark.read.parquet(f"{root}/silver-{n}")) for n in (1, 2)]
    return compare_editions(spark, *built)


def weather_night_sky(spark: SparkSession, source: str) -> DataFrame:
    """Publish the star and ask it for clear nights."""
    gold = publish_star(spark, fresh_run_dir(spark, "weather-gold"), _docs(spark, source))
    return night_sky(*(gold.table(spark, t) for t in (FACT, PLACE, MOON)))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over ``forecast_docs`` that state what the jobs return.

def _only(sql: str, condition: str) -> str:
    """The statement over some of the documents."""
    return sql.replace("FROM forecast_docs", f"FROM (SELECT * FROM forecast_docs WHERE {condition}) AS forecast_docs")


_EARLY = f"fetched_at < TIMESTAMP '{DEFAULT_SPLIT}'"


def _extended(dimension: str, key: str, attributes: list[str]) -> str:
    """Keys of the early documents, then new tuples numbered after them."""
    order = ", ".join(f"{a} NULLS FIRST" for a in attributes)
    return f"""
SELECT * FROM ({_only(dimension, _EARLY)})
UNION ALL
SELECT (SELECT count(*) FROM ({_only(dimension, _EARLY)})) + row_number() OVER (ORDER BY {order}), *
FROM (SELECT * EXCLUDE ({key}) FROM ({dimension}) EXCEPT SELECT * EXCLUDE ({key}) FROM ({_only(dimension, _EARLY)}))
"""


STAR_EXTEND_SQL = weather.WEATHER_FACT_SQL \
    .replace(weather.PLACE_DIMENSION_SQL, _extended(weather.PLACE_DIMENSION_SQL, "id", PLACE_KEY)) \
    .replace(weather.MOON_DIMENSION_SQL, _extended(weather.MOON_DIMENSION_SQL, "id_moon", MOON_KEY))

_TABLES = {PLACE: weather.PLACE_DIMENSION_SQL, MOON: weather.MOON_DIMENSION_SQL, FACT: weather.WEATHER_FACT_SQL}

GOLD_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT {version} AS version, '{name}' AS table_name, (SELECT count(*) FROM ({_only(sql, which)})) AS rows, {version == 2} AS is_current"
    for version, which in ((1, _EARLY), (2, "true")) for name, sql in _TABLES.items())

REBUILD_STABLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_first, count(*) AS rows_second, 0 AS only_first, 0 AS only_second FROM ({sql})"
    for name, sql in _TABLES.items())

NIGHT_SKY_SQL = f"""
SELECT f.id_country_region, any_value(p.country) AS country, any_value(p.city_name) AS city_name, any_value(p.region) AS region,
  m.moon_phase, count(*) AS night_hours, avg(f.cloud) AS avg_cloud, avg(f.temp_c) AS avg_temp_c, sum(f.precip_mm) AS precip_mm
FROM ({weather.WEATHER_FACT_SQL}) f LEFT JOIN ({weather.PLACE_DIMENSION_SQL}) p ON p.id = f.id_country_region
LEFT JOIN ({weather.MOON_DIMENSION_SQL}) m ON m.id_moon = f.id_moon
WHERE f.is_day = 0 GROUP BY f.id_country_region, m.moon_phase
"""
