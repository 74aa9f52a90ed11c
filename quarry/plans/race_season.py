"""Season tables of the race data: driving figures per driver and session, and duels of team-mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import instant, utc_wallclock
from quarry.operators.sequences import chunk_changes, join_chunks
from quarry.operators.sinks import overwrite_table
from quarry.plans.race import SESSION_ROSTER_SQL, TELEMETRY_COLUMNS, TELEMETRY_SILVER_SQL, session_roster
from quarry.session import table_path
from quarry.sources.tables import read_landed

DRIVER_SESSIONS_TABLE = "gold_race.driver_sessions"
PAIR = ["session_key", "driver_number"]
CHUNK_SECONDS = 60


def driving_figures(telemetry: DataFrame, chunk_seconds: int = CHUNK_SECONDS, copies: bool = True) -> DataFrame:
    """Samples, speeds, time span and gear changes per driver and session, from the distinct samples.

    One shuffle deals the samples by driver, session and minute. Copies are dropped, minutes
    ordered and summarised where they then lie, so a driver with a third of all samples is spread
    over as many tasks as there are minutes. Without ``copies`` in the telemetry, as in its silver
    table, only the columns that the figures need are shuffled, and no rows are compared.
    """
    rows = telemetry.select(*TELEMETRY_COLUMNS).withColumn("_t", instant(F.col("date")))
    rows = rows.withColumn("_chunk", F.floor(F.unix_micros("_t") / F.lit(chunk_seconds * 1_000_000)))
    if copies:
        rows = rows.repartition(*PAIR, "_chunk").distinct()
    else:
        rows = rows.select(*PAIR, "_chunk", "_t", "n_gear", "speed")
    chunks = chunk_changes(rows, PAIR, "_chunk", ["_t", "n_gear"], "n_gear", samples=F.count(F.lit(1)),
                           top=F.max("speed"), total=F.sum("speed"), speeds=F.count("speed"), begin=F.min("_t"), end=F.max("_t"))
    return join_chunks(chunks, PAIR, "_chunk").groupBy(*PAIR).agg(
        F.sum("samples").alias("samples"), F.max("top").alias("max_speed"),
        F.try_divide(F.sum("total").cast("double"), F.sum("speeds")).alias("mean_speed"),
        utc_wallclock(F.min("begin")).alias("first_sample"), utc_wallclock(F.max("end")).alias("last_sample"),
        F.coalesce(F.sum("changes"), F.lit(0)).cast("bigint").alias("gear_changes"))


def driver_sessions(meetings: DataFrame, sessions: DataFrame, drivers: DataFrame, telemetry: DataFrame,
                    copies: bool = True) -> DataFrame:
    """One row per driver and session of the roster or the telemetry, with names, team and driving figures.

    Where landed copies of a record disagree, each column takes its greatest value. ``copies``
    says whether the telemetry may hold equal rows.
    """
    races = sessions.where("session_key IS NOT NULL").groupBy("session_key").agg(
        F.max("session_name").alias("session_name"), F.max("meeting_key").alias("_meeting"))
    names = meetings.groupBy(F.col("meeting_key").alias("_meeting")).agg(F.max("meeting_name").alias("meeting_name"))
    roster = session_roster(drivers).select(*PAIR, "name_acronym", "team_name")
    pairs = roster.join(driving_figures(telemetry, copies=copies), PAIR, "full")
    return pairs.join(races.join(names, "_meeting", "left"), "session_key", "left").select(
        *PAIR, "meeting_name", "session_name", "name_acronym", "team_name",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"), "max_speed", "mean_speed", "first_sample",
        "last_sample", "gear_changes")


def team_duels(gold: DataFrame) -> DataFrame:
    """Per pair of team-mates how often each had the higher top speed in their common sessions, and the mean gap."""
    drove = gold.where("samples > 0 AND team_name IS NOT NULL").select(
        "session_key", F.trim("team_name").alias("team_name"), "driver_number", "max_speed")
    a = drove.withColumnsRenamed({"driver_number": "driver_a", "max_speed": "speed_a"})
    b = drove.withColumnsRenamed({"driver_number": "driver_b", "max_speed": "speed_b"})
    duels = a.join(b, ["session_key", "team_name"]).where("driver_a < driver_b")
    return duels.groupBy("team_name", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("speed_a") > F.col("speed_b")).alias("wins_a"),
        F.count_if(F.col("speed_b") > F.col("speed_a")).alias("wins_b"),
        F.avg(F.col("speed_a") - F.col("speed_b")).alias("mean_gap"))


# ---------------------------------------------------------------- jobs

def race_driver_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Replace the season's gold table of drivers and sessions."""
    tables = [read_landed(spark, source, t) for t in ("race_meetings", "race_sessions", "race_drivers", "car_telemetry")]
    return overwrite_table(driver_sessions(*tables), table_path(spark, source, "gold", "driver_sessions"), DRIVER_SESSIONS_TABLE)


def race_team_duels(spark: SparkSession, source: str) -> DataFrame:
    """Season duels between team-mates, from the gold table."""
    return team_duels(race_driver_sessions(spark, source))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the landed tables that state what the jobs return.

DRIVER_SESSIONS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}[T ]') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS t
           FROM ({TELEMETRY_SILVER_SQL})),
steps AS (SELECT *, t IS NOT NULL AND n_gear <> lag(n_gear) OVER (PARTITION BY session_key, driver_number, t IS NULL
                                                                  ORDER BY t, n_gear) AS changed FROM r),
figures AS (SELECT session_key, driver_number, count(*) AS samples, max(speed) AS max_speed, avg(speed) AS mean_speed,
              min(t) AT TIME ZONE 'UTC' AS first_sample, max(t) AT TIME ZONE 'UTC' AS last_sample,
              count(*) FILTER (changed) AS gear_changes
            FROM steps GROUP BY 1, 2),
races AS (SELECT session_key, max(session_name) AS session_name, max(meeting_key) AS meeting_key FROM race_sessions GROUP BY 1),
names AS (SELECT meeting_key, max(meeting_name) AS meeting_name FROM race_meetings GROUP BY 1),
pairs AS (SELECT coalesce(p.session_key, f.session_key) AS session_key, coalesce(p.driver_number, f.driver_number) AS driver_number,
            p.name_acronym, p.team_name, f.* EXCLUDE (session_key, driver_number)
          FROM ({SESSION_ROSTER_SQL}) p FULL JOIN figures f ON f.session_key = p.session_key AND f.driver_number = p.driver_number)
SELECT p.session_key, p.driver_number, n.meeting_name, s.session_name, p.name_acronym, p.team_name,
  coalesce(p.samples, 0) AS samples, p.max_speed, p.mean_speed, p.first_sample, p.last_sample, p.gear_changes
FROM pairs p LEFT JOIN races s ON s.session_key = p.session_key LEFT JOIN names n ON n.meeting_key = s.meeting_key
"""

TEAM_DUELS_SQL = f"""
WITH d AS (SELECT session_key, trim(team_name, ' ') AS team_name, driver_number, max_speed FROM ({DRIVER_SESSIONS_SQL})
           WHERE samples > 0 AND team_name IS NOT NULL)
SELECT a.team_name, a.driver_number AS driver_a, b.driver_number AS driver_b, count(*) AS sessions,
  count(*) FILTER (a.max_speed > b.max_speed) AS wins_a, count(*) FILTER (b.max_speed > a.max_speed) AS wins_b,
  avg(a.max_speed - b.max_speed) AS mean_gap
FROM d a JOIN d b ON a.session_key = b.session_key AND a.team_name = b.team_name AND a.driver_number < b.driver_number
GROUP BY 1, 2, 3
"""
