"""Race data: key-driven fan-out collection, load log, fetch audit and telemetry silver.

Raw data: ``race_meetings``, ``race_sessions``, ``race_drivers`` (season
records landed as monthly array files, so records repeat), ``car_telemetry``
(car samples landed per driver, session and gear request; the largest
table), ``load_logs`` (one line per landed request) and ``fetch_attempts``
(one row per HTTP attempt). Jobs derive child requests and the sharded
telemetry grid, find what still needs fetching, type and reconcile the load
log, decide retries, promote the raw datasets to deduplicated silver tables
and analyse the telemetry.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.functions.dates import instant, parse_created
from quarry.functions.payloads import payload_length, whole_number
from quarry.functions.urls import query_param
from quarry.operators.dedupe import dedupe_rows, distinct_keys, latest_per_key
from quarry.operators.grid import key_product, with_shards
from quarry.operators.landing import land_payloads, newest_payloads
from quarry.operators.merge import current_rows, merge_batch
from quarry.operators.sinks import overwrite_table
from quarry.session import fresh_run_dir, materialize, stored, table_path
from quarry.sources.fetch import accepted, attempt_log, fetch_with_retry, final_attempts
from quarry.sources.tables import read_landed, scan_json_arrays

DEFAULT_BASE = "https://racedata.example.com/v1/"
GEARS = (0, 8)
MAX_ATTEMPTS = 5
PREVIEW_ROWS = 10
RAW_DATASETS = ("car_telemetry", "race_drivers", "race_meetings", "race_sessions")
TELEMETRY_COLUMNS = ("date", "session_key", "meeting_key", "driver_number", "n_gear", "rpm",
                     "speed", "throttle", "brake", "drs")
LOG_KEYS = ("dimension", "url", "landed_month")


def _s(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


# ---------------------------------------------------------------- requests

def child_requests(meetings: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Session and driver requests, one each per distinct meeting key."""
    keys = distinct_keys(meetings, "meeting_key")
    dims = F.explode(F.array(
        F.struct(F.lit("sessions").alias("dimension"), F.lit("sessions?meeting_key=").alias("p"),
                 F.lit("mkey").alias("l")),
        F.struct(F.lit("drivers").alias("dimension"), F.lit("drivers?meeting_key=").alias("p"),
                 F.lit("_mkey").alias("l"))))
    return keys.select("meeting_key", dims.alias("d")).select(
        F.col("d.dimension").alias("dimension"), "meeting_key",
        F.concat(F.lit(base), F.col("d.p"), _s("meeting_key")).alias("url"),
        F.concat(F.col("d.l"), _s("meeting_key")).alias("file_label"))


def request_grid(drivers: DataFrame, sessions: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Every distinct driver x every distinct session x gears 0-8, with URL and file label."""
    d = distinct_keys(drivers, "driver_number")
    s = with_shards(distinct_keys(sessions, "session_key"), "n_gear", *GEARS)
    grid = key_product(s, d)
    url = F.concat(F.lit(base + "car_data?driver_number="), _s("driver_number"),
                   F.lit("&session_key="), _s("session_key"), F.lit("&n_gear="), _s("n_gear"))
    label = F.concat(F.lit("_skey"), _s("session_key"), F.lit("_dn"), _s("driver_number"),
                     F.lit("_ng"), _s("n_gear"))
    return grid.select("driver_number", "session_key", F.col("n_gear").cast("int").alias("n_gear"),
                       url.alias("url"), label.alias("file_label"))


def pending_requests(grid: DataFrame, logs: DataFrame, month: str | None) -> DataFrame:
    """Grid requests with no car_data landing logged in ``month`` (exact text match); all of them without a month."""
    if month is None:
        return grid
    landed = logs.where((F.col("dimension") == "car_data") & F.col("created").startswith(month)) \
        .select("url").distinct()
    return grid.join(landed, "url", "left_anti").select(*grid.columns)


def created_month(created: Column) -> Column:
    """Month (yyyy-MM) of a log line's time; null where that does not parse."""
    return F.date_format(parse_created(created), dates.MONTH)


def latest_log_month(logs: DataFrame) -> str | None:
    """Month of the newest car_data landing line (the collector's current month), null without a readable time."""
    return logs.where(F.col("dimension") == "car_data").agg(F.max(created_month(F.col("created")))).first()[0]


# ---------------------------------------------------------------- rosters

def session_roster(drivers: DataFrame) -> DataFrame:
    """Distinct driver entries per session, greatest value per column, with copy count."""
    return drivers.groupBy("session_key", "driver_number").agg(
        F.max("meeting_key").alias("meeting_key"), F.max("team_name").alias("team_name"),
        F.max("name_acronym").alias("name_acronym"), F.count(F.lit(1)).alias("copies"))


def missing_telemetry(drivers: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Roster pairs with no landed telemetry sample.

    Telemetry is reduced to its distinct (session, driver) pairs with a
    map-side partial aggregate before the anti-join.
    """
    roster = drivers.groupBy("session_key", "driver_number").agg(F.max("meeting_key").alias("meeting_key"))
    landed = telemetry.select("session_key", "driver_number").distinct()
    return roster.join(landed, ["session_key", "driver_number"], "left_anti")


# ---------------------------------------------------------------- load log

def typed_load_log(logs: DataFrame) -> DataFrame:
    """Newest landing line per (dimension, url, month), typed.

    Ties on ``created`` go to the greater row count, then the greater path;
    doubled lines count once.
    """
    typed = logs.select(
        "project", "dimension", "url", "path", parse_created(F.col("created")).alias("created"),
        whole_number(F.col("total_rows")).alias("total_rows"))
    typed = typed.withColumn("landed_month", F.date_format("created", dates.MONTH))
    return latest_per_key(typed, ["dimension", "url", "landed_month"],
                          ["created", "total_rows", "path"],
                          columns=["project", "dimension", "url", "path", "created", "total_rows",
                                   "landed_month"])


def load_log_json(typed: DataFrame) -> DataFrame:
    """Each typed log line as compact JSON, null fields written as null."""
    line = F.to_json(F.struct(
        "project", "dimension", "url", "path",
        F.date_format("created", dates.CREATED).alias("created"), "total_rows"),
        {"ignoreNullFields": "false"})
    return typed.select("dimension", "url", "landed_month", line.alias("line"))


def load_reconcile(typed: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Logged telemetry row counts against distinct samples held per request."""
    logged = latest_per_key(typed.where(F.col("dimension") == "car_data"), ["url"], ["created"],
                            columns=["url", "total_rows"])
    keyed = logged.select(
        "url",
        *[whole_number(query_param(F.col("url"), k)).alias(k)
          for k in ("driver_number", "session_key", "n_gear")],
        F.col("total_rows").alias("logged_rows"))
    held = dedupe_rows(telemetry.select(*TELEMETRY_COLUMNS)) \
        .groupBy("driver_number", "session_key", "n_gear").agg(F.count(F.lit(1)).alias("held"))
    out = keyed.join(held, ["driver_number", "session_key", "n_gear"], "left")
    return out.select("url", "driver_number", "session_key", "n_gear", "logged_rows",
                      F.coalesce("held", F.lit(0)).alias("held"),
                      (F.col("logged_rows") == F.coalesce("held", F.lit(0))).alias("matches"))


# ---------------------------------------------------------------- fetch audit

def _final_attempts(attempts: DataFrame) -> DataFrame:
    final = F.max(F.struct("started_at", "attempt_id", "dataset", "status"))
    return attempts.groupBy("run_id", "request_url").agg(
        final.alias("_f"), F.count(F.lit(1)).alias("attempts"), F.max("attempt").alias("_max_attempt"),
        F.min("started_at").alias("first_started_at"), F.max("started_at").alias("last_started_at"))


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per run and request: attempts, final status and whether the payload is accepted."""
    g = _final_attempts(attempts)
    status = F.col("_f.status")
    return g.select("run_id", "request_url", F.col("_f.dataset").alias("dataset"), "attempts",
                    status.alias("final_status"), F.coalesce(status == 200, F.lit(False)).alias("accepted"),
                    "first_started_at", "last_started_at")


def rejected_responses(attempts: DataFrame) -> DataFrame:
    """Every attempt whose status is not exactly 200, with its kind."""
    st = F.col("status")
    kind = (F.when(st.isNull(), "transport").when(st.between(400, 499), "client")
            .when(st.between(500, 599), "server").otherwise("other"))
    return attempts.where(st.isNull() | (st != 200)).select(
        "attempt_id", "run_id", "request_url", "attempt", "status", "error", kind.alias("kind"))


def retryable(status: Column) -> Column:
    """Transport errors, 429 and 5xx are worth another attempt."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def retry_plan(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Requests whose last attempt failed retryably and that have attempts left."""
    g = _final_attempts(attempts)
    todo = g.where(retryable(F.col("_f.status")) & (F.col("_max_attempt") < max_attempts))
    return todo.select("run_id", "request_url", (F.col("_max_attempt") + 1).cast("int").alias("next_attempt"))


def landing_labels(attempts: DataFrame) -> DataFrame:
    """Batch and period labels of each attempt, in the landing formats."""
    t = F.col("started_at")
    return attempts.select(
        "attempt_id", F.date_format(t, dates.MONTH).alias("month"),
        F.date_format(t, dates.CREATED).alias("created"),
        F.date_format(t, dates.STAMP_US).alias("stamp_us"),
        F.date_format(t, dates.STAMP_DOT).alias("stamp_dot"),
        F.date_format(t, dates.STAMP_DASH).alias("stamp_dash"))


# ---------------------------------------------------------------- telemetry

def telemetry_silver(telemetry: DataFrame) -> DataFrame:
    """Distinct samples over all ten columns; a null equals a null."""
    return dedupe_rows(telemetry.select(*TELEMETRY_COLUMNS))


def out_of_session(telemetry: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct samples outside every known window of their session, with the reason.

    The window test is an equi-join on session_key with a range condition,
    written as an anti-join so that no sample is paired with more than its
    own session's windows.
    """
    rows = telemetry_silver(telemetry).withColumn("_t", instant(F.col("date")))
    windows = sessions.select(F.col("session_key").alias("_sk"),
                              instant(F.col("date_start")).alias("_start"),
                              instant(F.col("date_end")).alias("_end"))
    inside = ((rows["session_key"] == windows["_sk"])
              & (rows["_t"] >= windows["_start"]) & (rows["_t"] <= windows["_end"]))
    outside = rows.join(windows, inside, "left_anti")
    known = sessions.select(F.col("session_key").alias("_known")).distinct()
    tagged = outside.join(known, outside["session_key"] == known["_known"], "left")
    reason = (F.when(F.col("_t").isNull(), "bad_date").when(F.col("_known").isNull(), "no_session")
              .otherwise("outside"))
    return tagged.select(*TELEMETRY_COLUMNS, reason.alias("reason"))


def speed_quantiles(telemetry: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Sample count and approximate median / 95th percentile speed per session and driver.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation combines map-side and no group is sorted in one task. An
    accuracy of 1000 bounds the rank error at 0.1 % of the group's samples.
    """
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    agg = telemetry_silver(telemetry).groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    return agg.select("session_key", "driver_number", "samples",
                      F.col("_q")[0].alias("speed_p50"), F.col("_q")[1].alias("speed_p95"))


# ---------------------------------------------------------------- jobs

def _read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_landed(spark, source, name)


def race_child_requests(spark: SparkSession, source: str) -> DataFrame:
    """Session and driver requests derived from landed meetings."""
    return child_requests(_read(spark, source, "race_meetings"))


def race_request_grid(spark: SparkSession, source: str) -> DataFrame:
    """The sharded telemetry request grid."""
    return request_grid(_read(spark, source, "race_drivers"), _read(spark, source, "race_sessions"))


def race_pending_requests(spark: SparkSession, source: str, month: str | None = None) -> DataFrame:
    """Grid requests not landed in ``month`` (default: the newest month in the log)."""
    logs = _read(spark, source, "load_logs")
    month = month or latest_log_month(logs)
    grid = request_grid(_read(spark, source, "race_drivers"), _read(spark, source, "race_sessions"))
    return pending_requests(grid, logs, month)


def race_session_roster(spark: SparkSession, source: str) -> DataFrame:
    """Distinct driver entries per session with latest known team."""
    return session_roster(_read(spark, source, "race_drivers"))


def race_missing_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Roster entries without landed telemetry."""
    return missing_telemetry(_read(spark, source, "race_drivers"), _read(spark, source, "car_telemetry"))


def race_telemetry_silver(spark: SparkSession, source: str) -> DataFrame:
    """Replace the silver telemetry table with the distinct raw samples."""
    path = table_path(spark, source, "silver", "car_telemetry")
    return overwrite_table(telemetry_silver(_read(spark, source, "car_telemetry")), path, "silver_race.car_telemetry")


def race_telemetry_preview(spark: SparkSession, source: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A few rows of what the silver telemetry table holds for the current landing."""
    return telemetry_silver(_read(spark, source, "car_telemetry")).limit(n)


def promote_silver(spark: SparkSession, source: str, datasets=RAW_DATASETS) -> DataFrame:
    """Replace one silver table per raw dataset with its distinct rows.

    Each dataset is scanned whole; a dataset that fails is reported with null
    counts and does not stop the others.
    """
    report = []
    for name in datasets:
        try:
            raw = _read(spark, source, name)
            silver = overwrite_table(dedupe_rows(raw), table_path(spark, source, "silver", name), f"silver_race.{name}")
            report.append((name, raw.count(), silver.count()))
        except Exception:  # a failing dataset must not stop the others
            logging.getLogger(__name__).exception("promotion of %s failed", name)
            report.append((name, None, None))
    return spark.createDataFrame(report, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


def race_promote_silver(spark: SparkSession, source: str) -> DataFrame:
    """Promote the four raw race datasets to deduplicated silver tables."""
    return promote_silver(spark, source)


def merge_load_log(path: str, logs: DataFrame, number: int) -> None:
    """Merge raw log lines into the typed load log as run ``number``.

    The newest line per request and month replaces that request's entry of
    that month; other requests and months keep theirs.
    """
    merge_batch(path, typed_load_log(logs), number)


def race_load_log_typed(spark: SparkSession, source: str) -> DataFrame:
    """Typed load log, newest line per request and month.

    The whole log is merged first, then the newest month once more, as a
    rerun of its collection does: only that month's requests are replaced.
    Lines without a readable time belong to no month that could be rerun.
    """
    logs = _read(spark, source, "load_logs")
    path = fresh_run_dir(spark, "load-log")
    merge_load_log(path, logs, 0)
    merge_load_log(path, logs.where(created_month(F.col("created")) == F.lit(latest_log_month(logs))), 1)
    return current_rows(spark, path, LOG_KEYS)


def race_load_log_json(spark: SparkSession, source: str) -> DataFrame:
    """The typed load log as JSON lines."""
    return load_log_json(typed_load_log(_read(spark, source, "load_logs")))


def race_load_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Logged telemetry counts against held distinct samples."""
    typed = typed_load_log(_read(spark, source, "load_logs"))
    return load_reconcile(typed, _read(spark, source, "car_telemetry"))


def race_fetch_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Outcome of every request per run."""
    return fetch_outcomes(_read(spark, source, "fetch_attempts"))


def race_rejected_responses(spark: SparkSession, source: str) -> DataFrame:
    """Every response not accepted for landing."""
    return rejected_responses(_read(spark, source, "fetch_attempts"))


def race_retry_plan(spark: SparkSession, source: str) -> DataFrame:
    """Next round of the bounded retry loop."""
    return retry_plan(_read(spark, source, "fetch_attempts"))


def race_landing_labels(spark: SparkSession, source: str) -> DataFrame:
    """Landing labels of every fetch attempt."""
    return landing_labels(_read(spark, source, "fetch_attempts"))


def race_telemetry_out_of_session(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine of samples outside their session's windows."""
    return out_of_session(_read(spark, source, "car_telemetry"), _read(spark, source, "race_sessions"))


RECORD_KEYS = {"race_meetings": ("meeting_key",), "race_sessions": ("session_key",),
               "race_drivers": ("session_key", "driver_number")}


def record_conflicts(rows: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Columns in which landed copies of one record disagree, null counting as a value.

    All columns are compared in one aggregation per record. Rows without a
    complete key name no record and are left out.
    """
    others = [c for c in rows.columns if c not in keys]
    found = rows.dropna(subset=list(keys)).groupBy(*keys).agg(*[
        F.struct(F.lit(c).alias("column_name"), F.array_sort(F.collect_set(F.col(c).cast("string"))).alias("variants"),
                 F.bool_or(F.col(c).isNull()).alias("has_null")).alias(f"_{i}") for i, c in enumerate(others)])
    compared = found.select(F.concat_ws("/", *keys).alias("record_key"),
                            F.explode(F.array(*[f"_{i}" for i in range(len(others))])).alias("c"))
    return compared.where(F.size("c.variants") + F.col("c.has_null").cast("int") > 1) \
        .select(F.lit(table).alias("table_name"), "record_key", "c.*")


def race_record_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Meetings, sessions and driver entries whose landed copies disagree, column by column."""
    parts = [record_conflicts(_read(spark, source, t), t, keys) for t, keys in RECORD_KEYS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def race_speed_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate speed quantiles per session and driver."""
    return speed_quantiles(_read(spark, source, "car_telemetry"))


# ---------------------------------------------------------------- gear model

GEAR_FEATURES = ("speed", "rpm", "throttle", "brake", "drs")
HOLDOUT_EVERY = 5
FIT_ROWS = 5_000_000


def gear_classifier(telemetry: DataFrame, holdout_every: int = HOLDOUT_EVERY,
                    seed: int = 7, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Predict the gear of held-out sessions' samples from speed, rpm and throttle.

    Distinct complete samples of sessions whose key is not divisible by
    ``holdout_every`` train a random forest (Spark MLlib, trained in
    parallel over the partitions); the other sessions are scored. Besides
    the raw readings the model sees speed per 1000 rpm, which is close to
    constant within a gear. Ten trees of depth ten reach the accuracy of
    larger forests here while each level's split statistics stay within
    MLlib's per-iteration memory budget, even on a small driver.

    The distinct samples are staged once, as the fit passes over them many
    times. It learns from about ``fit_rows`` of them, picked by hash where
    there are more; every held-out sample is scored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = telemetry_silver(telemetry).dropna(subset=list(TELEMETRY_COLUMNS))
    ratio = F.when(F.col("rpm") > 0, F.col("speed") * 1000.0 / F.col("rpm")).otherwise(F.lit(-1.0))
    rows = rows.withColumn("_ratio", ratio).withColumn("_label", F.col("n_gear").cast("double"))
    rows = materialize(rows)
    held = (F.col("session_key") % holdout_every) == 0
    train, test = rows.where(~held), rows.where(held)
    share = fit_rows / max(train.count(), 1)
    if share < 1:
        train = train.where(F.pmod(F.xxhash64(*TELEMETRY_COLUMNS), F.lit(1_000_000)) < int(share * 1_000_000))
    assembler = VectorAssembler(inputCols=[*GEAR_FEATURES, "_ratio"], outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                    numTrees=10, maxDepth=10, seed=seed)
    model = Pipeline(stages=[assembler, forest]).fit(train)
    scored = model.transform(test)
    return scored.select("date", "session_key", "driver_number", "n_gear",
                         F.col("_pred").cast("bigint").alias("predicted_gear"))


def race_gear_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Gear predictions for held-out sessions."""
    return gear_classifier(_read(spark, source, "car_telemetry"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the landed tables that state what the jobs return.

CHILD_REQUESTS_SQL = f"""
WITH k AS (SELECT DISTINCT meeting_key FROM race_meetings WHERE meeting_key IS NOT NULL)
SELECT 'sessions' AS dimension, meeting_key, '{DEFAULT_BASE}sessions?meeting_key=' || meeting_key AS url,
       'mkey' || meeting_key AS file_label FROM k
UNION ALL
SELECT 'drivers', meeting_key, '{DEFAULT_BASE}drivers?meeting_key=' || meeting_key, '_mkey' || meeting_key FROM k
"""

REQUEST_GRID_SQL = f"""
SELECT d.driver_number, s.session_key, CAST(g.range AS INT) AS n_gear,
  '{DEFAULT_BASE}car_data?driver_number=' || d.driver_number || '&session_key=' || s.session_key
    || '&n_gear=' || g.range AS url,
  '_skey' || s.session_key || '_dn' || d.driver_number || '_ng' || g.range AS file_label
FROM (SELECT DISTINCT driver_number FROM race_drivers WHERE driver_number IS NOT NULL) d,
     (SELECT DISTINCT session_key FROM race_sessions WHERE session_key IS NOT NULL) s,
     range(0, 9) g
"""

PENDING_REQUESTS_SQL = f"""
SELECT * FROM ({REQUEST_GRID_SQL}) WHERE url NOT IN (
  SELECT url FROM load_logs WHERE dimension = 'car_data' AND url IS NOT NULL
    AND starts_with(created, (SELECT strftime(max(TRY_CAST(created AS TIMESTAMP)), '%Y-%m') FROM load_logs
      WHERE dimension = 'car_data' AND regexp_matches(created, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$'))))
"""

SESSION_ROSTER_SQL = """
SELECT session_key, driver_number, max(meeting_key) AS meeting_key, max(team_name) AS team_name,
  max(name_acronym) AS name_acronym, count(*) AS copies
FROM race_drivers GROUP BY session_key, driver_number
"""

MISSING_TELEMETRY_SQL = """
SELECT session_key, driver_number, max(meeting_key) AS meeting_key FROM race_drivers r
WHERE NOT EXISTS (SELECT 1 FROM car_telemetry t
                  WHERE t.session_key = r.session_key AND t.driver_number = r.driver_number)
GROUP BY session_key, driver_number
"""

TELEMETRY_SILVER_SQL = "SELECT DISTINCT " + ", ".join(TELEMETRY_COLUMNS) + " FROM car_telemetry"

OUT_OF_SESSION_SQL = f"""
WITH r AS (SELECT *, TRY_CAST(date AS TIMESTAMPTZ) AS t FROM ({TELEMETRY_SILVER_SQL}))
SELECT {", ".join(TELEMETRY_COLUMNS)},
  CASE WHEN t IS NULL THEN 'bad_date'
       WHEN session_key NOT IN (SELECT session_key FROM race_sessions WHERE session_key IS NOT NULL)
         THEN 'no_session' ELSE 'outside' END AS reason
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM race_sessions s WHERE s.session_key = r.session_key
    AND TRY_CAST(s.date_start AS TIMESTAMPTZ) <= r.t AND r.t <= TRY_CAST(s.date_end AS TIMESTAMPTZ))
"""

_TYPED_LOG_SQL = """
SELECT project, dimension, url, path, created, total_rows, strftime(created, '%Y-%m') AS landed_month
FROM (SELECT project, dimension, url, path,
        CASE WHEN regexp_matches(created, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
             THEN TRY_CAST(created AS TIMESTAMP) END AS created,
        CASE WHEN regexp_matches(total_rows, '^[+-]?[0-9]+$') THEN TRY_CAST(total_rows AS BIGINT) END AS total_rows
      FROM load_logs)
"""

TYPED_LOAD_LOG_SQL = f"""
SELECT project, dimension, url, path, created, total_rows, landed_month FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, url, landed_month
    ORDER BY created DESC NULLS LAST, total_rows DESC NULLS LAST, path DESC NULLS LAST,
             project DESC NULLS LAST) AS rn
  FROM ({_TYPED_LOG_SQL})) WHERE rn = 1
"""

LOAD_RECONCILE_SQL = f"""
WITH logged AS (
  SELECT url, total_rows AS logged_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY created DESC NULLS LAST,
                                 total_rows DESC NULLS LAST) AS rn
    FROM ({TYPED_LOAD_LOG_SQL}) WHERE dimension = 'car_data') WHERE rn = 1),
keyed AS (
  SELECT url, TRY_CAST(regexp_extract(url, '[?&]driver_number=([^&#]*)', 1) AS BIGINT) AS driver_number,
    TRY_CAST(regexp_extract(url, '[?&]session_key=([^&#]*)', 1) AS BIGINT) AS session_key,
    TRY_CAST(regexp_extract(url, '[?&]n_gear=([^&#]*)', 1) AS BIGINT) AS n_gear, logged_rows FROM logged),
held AS (SELECT driver_number, session_key, n_gear, count(*) AS held FROM ({TELEMETRY_SILVER_SQL})
         GROUP BY ALL)
SELECT k.url, k.driver_number, k.session_key, k.n_gear, k.logged_rows, coalesce(h.held, 0) AS held,
  k.logged_rows = coalesce(h.held, 0) AS matches
FROM keyed k LEFT JOIN held h ON h.driver_number = k.driver_number AND h.session_key = k.session_key
  AND h.n_gear = k.n_gear
"""

_FINAL_ATTEMPTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, request_url ORDER BY started_at DESC, attempt_id DESC) AS rn,
    count(*) OVER (PARTITION BY run_id, request_url) AS n,
    max(attempt) OVER (PARTITION BY run_id, request_url) AS max_attempt,
    min(started_at) OVER (PARTITION BY run_id, request_url) AS first_started_at,
    max(started_at) OVER (PARTITION BY run_id, request_url) AS last_started_at
  FROM fetch_attempts) WHERE rn = 1
"""

FETCH_OUTCOMES_SQL = f"""
SELECT run_id, request_url, dataset, n AS attempts, status AS final_status,
  coalesce(status = 200, false) AS accepted, first_started_at, last_started_at
FROM ({_FINAL_ATTEMPTS_SQL})
"""

REJECTED_RESPONSES_SQL = """
SELECT attempt_id, run_id, request_url, attempt, status, error,
  CASE WHEN status IS NULL THEN 'transport' WHEN status BETWEEN 400 AND 499 THEN 'client'
       WHEN status BETWEEN 500 AND 599 THEN 'server' ELSE 'other' END AS kind
FROM fetch_attempts WHERE status IS NULL OR status <> 200
"""

RETRY_PLAN_SQL = f"""
SELECT run_id, request_url, CAST(max_attempt + 1 AS INT) AS next_attempt FROM ({_FINAL_ATTEMPTS_SQL})
WHERE (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599) AND max_attempt < {MAX_ATTEMPTS}
"""

LANDING_LABELS_SQL = """
SELECT attempt_id, strftime(started_at, '%Y-%m') AS month, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS created,
  strftime(started_at, '%Y%m%d_%H%M%S_%f') AS stamp_us, strftime(started_at, '%Y%m%d_%H%M%S.%f') AS stamp_dot,
  strftime(started_at, '%Y-%m-%d_%H-%M-%S-%f') AS stamp_dash
FROM fetch_attempts
"""


# ---------------------------------------------------------------- collection

PROJECT = "race"


def export_raw_arrays(spark: SparkSession, raw_path: str, json_root: str) -> None:
    """Write every landed payload as one JSON array per line under the new folder ``json_root``.

    This is the raw layout the silver promotion scans (``promote_json``):
    one line per request and month, partitioned by month.
    """
    raw = newest_payloads(spark, raw_path, LOG_KEYS)
    lines = raw.select(F.regexp_replace("body", r"[\r\n]+", " ").alias("value"), "dimension", "landed_month")
    lines.write.partitionBy("dimension", "landed_month").text(json_root)


def promote_json(spark: SparkSession, json_root: str, silver_root: str,
                 schemas: dict[str, str]) -> DataFrame:
    """Promote raw JSON array landings to silver: scan whole, drop exact copies, replace.

    ``schemas`` maps each dataset (the ``dimension`` folder) to its record
    schema, so a landing of only empty arrays still has columns. A dataset
    that fails is reported with null counts and does not stop the others.
    """
    report = []
    for name, schema in schemas.items():
        try:
            raw = scan_json_arrays(spark, f"{json_root}/dimension={name}", schema)
            silver = overwrite_table(dedupe_rows(raw.drop("landed_month")), f"{silver_root}/{name}")
            report.append((name, raw.count(), silver.count()))
        except Exception:  # a failing dataset must not stop the others
            logging.getLogger(__name__).exception("promotion of %s failed", name)
            report.append((name, None, None))
    return spark.createDataFrame(report, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


def run_number(run_ts) -> int:
    """Number of a collection run, rising with its start time."""
    return int(run_ts.strftime("%Y%m%d%H%M%S"))


def land_responses(responses: DataFrame, dimension: str, run_ts,
                   raw_path: str, log_path: str) -> None:
    """Land accepted payloads, one per dataset, request and month, and log each landing.

    A rerun in the same month replaces that request's payload and log line;
    the month's other requests stay; a new month adds a copy. ``responses`` are read
    twice, so they must be stored already, as those of ``fetch_with_retry`` are.
    """
    month = run_ts.strftime("%Y-%m")
    ok = responses.where(accepted(F.col("status"))).select(
        F.lit(dimension).alias("dimension"), "url", "file_label", "body", F.lit(month).alias("landed_month"))
    land_payloads(raw_path, ok, run_number(run_ts))
    log = ok.select(
        F.lit(PROJECT).alias("project"), "dimension", "url",
        F.concat(F.lit(f"/landing/{PROJECT}/{dimension}/{dimension}"), "file_label", F.lit(f"_{month}.json"))
        .alias("path"),
        F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).alias("created"),
        payload_length(F.col("body")).cast("string").alias("total_rows"), "landed_month")
    merge_batch(log_path, log, run_number(run_ts))


def landed_records(spark: SparkSession, raw_path: str, dimension: str, fields: str) -> DataFrame:
    """Records of a landed dataset: array payloads exploded under a narrow schema."""
    raw = newest_payloads(spark, raw_path, LOG_KEYS, f"dimension = '{dimension}'")
    return raw.select(F.explode(F.from_json("body", f"array<struct<{fields}>>")).alias("r")).select("r.*")


def record_attempts(attempts_path: str | None, log: DataFrame, run_ts,
                    dataset: str) -> None:
    """Keep every HTTP attempt of a run in the attempt audit table (keyed, so reruns replace)."""
    if attempts_path is None:
        return
    run_id = int(run_ts.strftime("%Y%m"))
    merge_batch(attempts_path, attempt_log(log, run_id, dataset), run_number(run_ts))


def recorded_attempts(spark: SparkSession, attempts_path: str) -> DataFrame:
    """The attempt audit table written by ``record_attempts``."""
    return current_rows(spark, attempts_path, ["attempt_id", "run_id"])


def fanout_collect(spark: SparkSession, fetcher, run_ts, raw_path: str, log_path: str,
                   attempts_path: str | None = None, base: str = DEFAULT_BASE,
                   max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Meetings, then sessions and drivers per meeting, then the telemetry grid.

    Each level's requests come from the payloads landed by the level above,
    read back from the raw table (never collected to the driver); every
    level is fetched with bounded retries, landed per request and month and
    logged, and every attempt is kept in ``attempts_path`` for the fetch
    audits (``fetch_outcomes``, ``retry_plan``). Returns the load log written
    by this run.
    """
    def level(requests: DataFrame, dimension: str) -> None:
        log = fetch_with_retry(requests, fetcher, max_attempts)
        record_attempts(attempts_path, log, run_ts, dimension)
        land_responses(final_attempts(log, ("url", "file_label")), dimension, run_ts, raw_path, log_path)

    root = spark.range(1).select(F.lit(base + "meetings").alias("url"), F.lit("").alias("file_label"))
    level(root, "meetings")
    # Each level's requests are stored, because several fetches use them.
    meetings = landed_records(spark, raw_path, "meetings", "meeting_key BIGINT")
    children = stored(child_requests(meetings, base))
    for dimension in ("sessions", "drivers"):
        level(children.where(F.col("dimension") == dimension).select("url", "file_label"), dimension)
    sessions = landed_records(spark, raw_path, "sessions", "session_key BIGINT")
    drivers = landed_records(spark, raw_path, "drivers", "driver_number BIGINT")
    level(stored(request_grid(drivers, sessions, base).select("url", "file_label")), "car_data")
    month = run_ts.strftime("%Y-%m")
    return current_rows(spark, log_path, LOG_KEYS).where(F.col("landed_month") == month)


def daily_ingest(spark: SparkSession, drivers: DataFrame, sessions: DataFrame, logs: DataFrame,
                 fetcher, run_ts, raw_path: str, log_path: str, silver_path: str,
                 attempts_path: str | None = None, base: str = DEFAULT_BASE,
                 max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One month of telemetry collection: pending grid, fetch with retries, land, log, promote.

    Pending requests are the grid minus what ``logs`` shows as landed this
    month, so a stopped run resumes where it left off. The landed telemetry
    of all months is then promoted to a deduplicated silver table. Returns
    one report row per step.
    """
    month = run_ts.strftime("%Y-%m")
    pending = stored(pending_requests(request_grid(drivers, sessions, base), logs, month))
    attempts = fetch_with_retry(pending.select("url", "file_label"), fetcher, max_attempts)
    record_attempts(attempts_path, attempts, run_ts, "car_data")
    outcome = final_attempts(attempts, ("url", "file_label"))
    land_responses(outcome, "car_data", run_ts, raw_path, log_path)
    records = landed_records(spark, raw_path, "car_data",
                             ", ".join(f"{c} {'STRING' if c == 'date' else 'BIGINT'}" for c in TELEMETRY_COLUMNS))
    silver = overwrite_table(telemetry_silver(records), silver_path)
    report = [("pending", pending.count()), ("accepted", outcome.where(accepted(F.col("status"))).count()),
              ("failed", outcome.where(~accepted(F.col("status"))).count()),
              ("silver_rows", silver.count())]
    if attempts_path is not None:
        audit = recorded_attempts(spark, attempts_path)
        report.append(("retry_next_round", retry_plan(audit, max_attempts).count()))
    return spark.createDataFrame(report, "step STRING, value BIGINT")
