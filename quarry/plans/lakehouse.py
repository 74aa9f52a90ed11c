"""Refresh of the whole lakehouse: every bronze, silver and gold table built anew and published together.

Each layer reads what the same run has stored in the layer below, so the tables always fit each
other. Readers keep the version before until all tables are there (``quarry.operators.publish``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedupe import dedupe_rows
from quarry.operators.publish import Draft, Edition
from quarry.plans import creatures, feeds, race, race_season, weather, weather_gold, wiki
from quarry.session import table_path
from quarry.sources.tables import read_landed

LAYERS = {
    "bronze": ("creatures", "creature_details"),
    "silver": ("weather_history", "car_data", "drivers", "meetings", "sessions", "feed_items", "characters"),
    "gold": (weather_gold.PLACE, weather_gold.MOON, weather_gold.FACT, "driver_sessions"),
}


def refresh(spark: SparkSession, source: str, root: str) -> Edition:
    """Build all tables from the landings in ``source`` and publish them as the next version of the set in ``root``."""
    def landed(name: str) -> DataFrame:
        return read_landed(spark, source, name)

    draft = Draft(spark, root)
    draft.replace("creatures", creatures.latest_entities(landed("creature_pages")))
    draft.replace("creature_details", creatures.detail_summary(creatures.current_details(landed("creature_details"))))

    history = draft.replace("weather_history", weather.flatten_history(
        read_landed(spark, source, "forecast_docs", weather.DOC_SCHEMA)))
    telemetry = draft.replace("car_data", race.telemetry_silver(landed("car_telemetry")))
    drivers, meetings, sessions = (draft.replace(name, dedupe_rows(landed(f"race_{name}")))
                                   for name in ("drivers", "meetings", "sessions"))
    draft.replace("feed_items", feeds.newest_items(landed("feed_pages")).drop("fetched_at"))
    draft.replace("characters", wiki.character_core(wiki.parsed_pages(landed("wiki_pages"))))

    weather_gold.draft_star_of_silver(draft, history)
    draft.replace("driver_sessions", race_season.driver_sessions(meetings, sessions, drivers, telemetry, copies=False))
    return draft.publish()


def table_sizes(spark: SparkSession, edition: Edition) -> DataFrame:
    """Layer, name and number of stored rows of every table of ``edition``."""
    sizes = None
    for layer, names in LAYERS.items():
        for name in names:
            size = edition.table(spark, name).agg(F.count(F.lit(1)).alias("rows")) \
                .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
            sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


# ---------------------------------------------------------------- jobs

def lakehouse_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Refresh every table of the lakehouse and report what each holds."""
    return table_sizes(spark, refresh(spark, source, table_path(spark, source, "published", "lakehouse")))


# ---------------------------------------------------------------- expected-result SQL

#: DuckDB statement for all tables but ``characters``, whose pages SQL cannot parse.
TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS rows FROM ({rows})"
    for layer, name, rows in (
        ("bronze", "creatures", creatures.LATEST_ENTITIES_SQL),
        ("bronze", "creature_details", creatures.CURRENT_DETAILS_SQL),
        ("silver", "weather_history", weather.FLAT_HISTORY_SQL),
        ("silver", "car_data", race.TELEMETRY_SILVER_SQL),
        ("silver", "drivers", "SELECT DISTINCT * FROM race_drivers"),
        ("silver", "meetings", "SELECT DISTINCT * FROM race_meetings"),
        ("silver", "sessions", "SELECT DISTINCT * FROM race_sessions"),
        ("silver", "feed_items", feeds.NEWEST_ITEMS_SQL),
        ("gold", weather_gold.PLACE, weather.PLACE_DIMENSION_SQL),
        ("gold", weather_gold.MOON, weather.MOON_DIMENSION_SQL),
        ("gold", weather_gold.FACT, weather.WEATHER_FACT_SQL),
        ("gold", "driver_sessions", race_season.DRIVER_SESSIONS_SQL)))
