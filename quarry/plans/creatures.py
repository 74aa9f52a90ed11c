"""Entity list and detail collection: paged list snapshots to current tables.

Raw data: ``creature_pages`` (one landed page of the offset-paged list
endpoint per row, ``results`` holding name/url entries) and
``creature_details`` (one landed detail document per fetch). Every run adds
snapshots, so the jobs here reduce history to current state (newest entry per
name, newest document per id), derive request lists for the next collection
step, and audit runs and changes between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.payloads import whole_number
from quarry.functions.text import slug_to_title, url_last_segment
from quarry.functions.urls import query_param
from quarry.operators.dedupe import count_rows, latest_per_key
from quarry.operators.sinks import land_json_snapshots, overwrite_table
from quarry.operators.merge import BATCH, compact, merge_batch
from quarry.session import fresh_run_dir, table_path
from quarry.sources.fetch import accepted, fetch_with_retry, final_attempts
from quarry.sources.paging import paginate_offset
from quarry.sources.tables import read_landed, scan_json_objects, scan_table, sql_over_view

BRONZE_TABLE = "bronze_creatures.entities"
CATALOG_TABLE = "gold_creatures.catalog"

# Newest list entry per name; entries of the same time are told apart by their url.
NEWEST_ENTRIES_QUERY = """
SELECT newest.ingestion_date, name, newest.url
FROM (SELECT entry.name, max(struct(ingestion_date, entry.url)) AS newest
      FROM landed_creature_pages LATERAL VIEW explode(results) AS entry
      GROUP BY entry.name)
"""
LIST_PAGE_SIZE = 100


# ---------------------------------------------------------------- transforms

def list_entries(pages: DataFrame) -> DataFrame:
    """One row per ``results`` entry of every page: ingestion_date, name, url.

    Pages with an empty or null ``results`` give nothing.
    """
    return (pages.select("ingestion_date", F.explode("results").alias("e"))
            .select("ingestion_date", F.col("e.name").alias("name"), F.col("e.url").alias("url")))


def latest_entities(pages: DataFrame) -> DataFrame:
    """Newest entry per name over all snapshots; ties go to the greatest url.

    A name missing from later snapshots keeps its last entry, and copies of a
    page change nothing.
    """
    return latest_per_key(list_entries(pages), ["name"], ["ingestion_date", "url"],
                          columns=["ingestion_date", "name", "url"])


def detail_requests(latest: DataFrame) -> DataFrame:
    """Distinct non-null detail URLs of the current entity table."""
    return latest.select("url").where(F.col("url").isNotNull()).distinct()


def pending_details(requests: DataFrame, details: DataFrame) -> DataFrame:
    """Requests whose URL id segment matches no landed detail id (as decimal text)."""
    seg = url_last_segment(F.col("url"))
    landed = details.select(F.col("id").cast("string").alias("_seg")).where("_seg IS NOT NULL").distinct()
    tagged = requests.select("url", seg.alias("_seg"))
    pending = tagged.join(landed, "_seg", "left_anti")
    return pending.select("url", whole_number(F.col("_seg")).alias("entity_id"))


def current_details(details: DataFrame) -> DataFrame:
    """Newest detail document per id (greatest date_ingestion), taken whole."""
    return latest_per_key(details, ["id"], ["date_ingestion"])


def detail_summary(details: DataFrame) -> DataFrame:
    """The columns kept in the current detail table."""
    return details.select(
        "id", "name", "base_experience", "height", "weight", "is_default", "order",
        F.col("species.name").alias("species_name"),
        F.transform(F.array_sort("types"), lambda t: t["type"]["name"]).alias("type_names"),
        "date_ingestion")


def entity_types(details: DataFrame) -> DataFrame:
    """One row per type slot of each current detail document."""
    cur = current_details(details.select("id", "date_ingestion", "types"))
    return (cur.select("id", F.explode("types").alias("t"))
            .select("id", F.col("t.slot").alias("slot"),
                    F.col("t.type.name").alias("type_name"), F.col("t.type.url").alias("type_url")))


STAT_NAMES = ("hp", "attack", "defense", "special_attack", "special_defense", "speed")


def stats_wide(details: DataFrame) -> DataFrame:
    """Base statistics of the current documents, one column per statistic.

    A statistic's column holds the base_stat of the last list element whose
    name (with '-' read as '_') equals it; the lookup runs on the array inside
    each row, with no shuffle or pivot.
    """
    return stats_of(current_details(details.select("id", "date_ingestion", "stats")))


def stats_of(newest: DataFrame, *keep: str | Column) -> DataFrame:
    """The id, the columns in ``keep``, one column per statistic and their total, for each document."""
    def stat(name: str):
        hits = F.filter("stats", lambda s: F.regexp_replace(s["stat"]["name"], "-", "_") == name)
        return F.try_element_at(hits, F.lit(-1))["base_stat"].alias(name)

    wide = newest.select("id", *keep, *[stat(n) for n in STAT_NAMES])
    total = sum((F.col(n) for n in STAT_NAMES[1:]), F.col(STAT_NAMES[0]))
    return wide.withColumn("total", total)


def type_profile(details: DataFrame) -> DataFrame:
    """Number, mean statistics and strongest members of each type, from the newest documents.

    Only the strongest are gathered by name: the greatest total of each type is found first.
    """
    newest = current_details(details.select("id", "date_ingestion", "name", "types", "stats"))
    members = stats_of(newest, "name", F.array_distinct(F.transform("types", lambda t: t["type"]["name"])).alias("types"))
    rows = members.withColumn("type_name", F.explode("types")).where("type_name IS NOT NULL")
    figures = rows.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("creatures"), *[F.avg(n).alias(f"avg_{n}") for n in STAT_NAMES], F.max("total").alias("max_total"))
    best = figures.select(F.col("type_name").alias("_type"), F.col("max_total").alias("_total"))
    strongest = rows.join(best, (F.col("type_name") == F.col("_type")) & (F.col("total") == F.col("_total"))) \
        .groupBy("type_name").agg(F.sort_array(F.collect_list("name")).alias("strongest"))
    return figures.join(strongest, "type_name", "left") \
        .withColumn("strongest", F.coalesce("strongest", F.array().cast("array<string>")))


def name_titles(pages: DataFrame) -> DataFrame:
    """Distinct entity names with display titles."""
    names = list_entries(pages).select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", slug_to_title(F.col("name")).alias("title"))


def _month(col: str) -> F.Column:
    return F.substring(F.col(col), 1, 7)


def distinct_names_per_month(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct names per ingestion month (HyperLogLog++)."""
    entries = list_entries(pages).withColumn("month", _month("ingestion_date"))
    return entries.groupBy("month").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_names"))


def monthly_changes(pages: DataFrame) -> DataFrame:
    """Names added or removed between consecutive months present in the pages.

    Month pairs are one row per month, so joining names to them is cheap; the
    name sets themselves are compared with distributed anti-joins.
    """
    months = pages.select(_month("ingestion_date").alias("month")).distinct()
    pairs = months.select("month", F.lag("month").over(Window.orderBy("month")).alias("prev")) \
        .where(F.col("prev").isNotNull())
    names = (list_entries(pages).where(F.col("name").isNotNull())
             .select(_month("ingestion_date").alias("month"), "name").distinct())
    cur = names.join(F.broadcast(pairs), "month")
    prev_names = names.select(F.col("month").alias("prev"), "name")
    added = cur.join(prev_names, ["prev", "name"], "left_anti") \
        .select("month", "name", F.lit("added").alias("change"))
    prior = prev_names.join(F.broadcast(pairs), "prev")
    removed = prior.join(names, ["month", "name"], "left_anti") \
        .select("month", "name", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def run_completeness(pages: DataFrame, page_size: int = LIST_PAGE_SIZE) -> DataFrame:
    """Per ingestion month: did paging reach the end with no gap in offsets?"""
    distinct = pages.dropDuplicates()
    prev_offset = whole_number(query_param(F.col("previous"), "offset"))
    prev_limit = whole_number(query_param(F.col("previous"), "limit"))
    offset = F.when(F.col("previous").isNull(), F.lit(0)).otherwise(prev_offset + prev_limit)
    tagged = distinct.select(_month("ingestion_date").alias("month"), "page_path", "count", "next",
                             offset.alias("offset"))
    agg = tagged.groupBy("month").agg(
        F.countDistinct("page_path").alias("pages"),
        F.max("count").alias("listed_total"),
        F.max("offset").alias("last_offset"),
        F.bool_or(F.col("next").isNull()).alias("reached_end"),
        F.countDistinct(F.when(F.col("offset") % page_size == 0, F.col("offset"))).alias("_steps"))
    complete = (F.col("reached_end")
                & (F.col("_steps") == F.floor(F.col("last_offset") / page_size) + 1))
    return agg.select("month", "pages", "listed_total", "last_offset", "reached_end",
                      F.coalesce(complete, F.lit(False)).alias("complete"))


VERSION_CHUNK_CHARS = 13  # 'yyyy-MM-dd HH': rows of one id are ordered within hour chunks


def detail_versions(details: DataFrame, chunk_chars: int = VERSION_CHUNK_CHARS) -> DataFrame:
    """Change history per id: consecutive equal documents form one version.

    Distinct rows are ordered by date_ingestion; a row whose content (every
    column but date_ingestion, nulls equal) differs from the previous row's
    opens a version, which closes when the next one opens.

    The ordering is split so that no id is ordered in a single task: rows
    are windowed per (id, chunk), a chunk being a prefix of date_ingestion
    (an hour by default), and the first row of each chunk takes its
    predecessor from a per-(id, chunk) summary of last rows, which holds one
    row per chunk. Version ends are stitched across chunks the same way.
    """
    content_cols = [c for c in details.columns if c != "date_ingestion"]
    order = ["date_ingestion", "_content"]
    rows = (details.dropDuplicates()
            .withColumn("_content", F.struct(*content_cols))
            .withColumn("_chunk", F.substring("date_ingestion", 1, chunk_chars)))
    in_chunk = Window.partitionBy("id", "_chunk").orderBy(*order)
    by_chunk = Window.partitionBy("id").orderBy("_chunk")

    rows = rows.withColumn("_prev", F.lag("_content").over(in_chunk))
    last = rows.groupBy("id", "_chunk").agg(F.max(F.struct(*order)).alias("_last"))
    last = last.select("id", "_chunk", F.lag("_last._content").over(by_chunk).alias("_prev_chunk"))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_chunk"))
    starts = rows.join(last, ["id", "_chunk"]) \
        .where(prev.isNull() | ~prev.eqNullSafe(F.col("_content")))

    starts = starts.withColumn("_next", F.lead("date_ingestion").over(in_chunk))
    first = starts.groupBy("id", "_chunk").agg(F.min(F.struct(*order)).alias("_first"))
    first = first.select("id", "_chunk", F.lead("_first.date_ingestion").over(by_chunk).alias("_next_chunk"))
    ends = starts.join(first, ["id", "_chunk"]).withColumn("_to", F.coalesce("_next", "_next_chunk"))
    return ends.select(
        "id", F.col("date_ingestion").alias("valid_from"), F.col("_to").alias("valid_to"),
        F.col("_to").isNull().alias("is_current"), "name", "base_experience",
        F.col("species.name").alias("species_name"))


# ---------------------------------------------------------------- jobs

def _pages(spark: SparkSession, source: str) -> DataFrame:
    return read_landed(spark, source, "creature_pages")


def _details(spark: SparkSession, source: str) -> DataFrame:
    return read_landed(spark, source, "creature_details")


def creature_latest_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Replace the bronze entity table with the newest entry per name (one file)."""
    path = table_path(spark, source, "bronze", "creature_entities")
    return overwrite_table(latest_entities(_pages(spark, source)), path, BRONZE_TABLE, files=1)


def bronze_from_json(spark: SparkSession, landing: str, path: str, name: str | None = BRONZE_TABLE) -> DataFrame:
    """Replace the bronze entity table from a JSON landing of list pages of all runs."""
    pages = scan_json_objects(spark, landing, LIST_PAGE_SCHEMA)
    return overwrite_table(latest_entities(pages), path, name, files=1)


def creature_detail_requests(spark: SparkSession, source: str) -> DataFrame:
    """Request list for detail collection: distinct URLs of current entities."""
    return detail_requests(latest_entities(_pages(spark, source)))


def creature_detail_pending(spark: SparkSession, source: str) -> DataFrame:
    """Restart list: current entity URLs with no landed detail document yet."""
    requests = detail_requests(latest_entities(_pages(spark, source)))
    return pending_details(requests, _details(spark, source))


def creature_details_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of landed detail records, repeats and copies included."""
    return count_rows(_details(spark, source))


def ingestion_quarters(details: DataFrame) -> list[Column]:
    """One filter per calendar quarter of ``date_ingestion``, together covering every row once.

    The filters are plain text ranges, which reach the file scan. Texts
    before the first or after the last quarter belong to its batch, and rows
    without a date form a batch of their own.
    """
    when = F.col("date_ingestion")
    quarter = F.concat(F.substring(when, 1, 5), F.lpad((F.ceil(F.substring(when, 6, 2).try_cast("int") / 3) * 3 - 2)
                                                       .cast("string"), 2, "0"))
    starts = [r[0] for r in details.select(quarter.alias("q")).where("q IS NOT NULL").distinct().orderBy("q").collect()]
    edges = [None, *starts[1:], None]
    ranges = [(F.lit(True) if lo is None else when >= lo) & (F.lit(True) if hi is None else when < hi)
              for lo, hi in zip(edges, edges[1:])]
    return [when.isNotNull() & r for r in ranges] + [when.isNull()]


def creature_details_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Merge detail batches (one per ingestion quarter, newest first) into a new current table.

    The newest document of an id wins whatever the order of the batches.
    Each run builds its table in a fresh folder, so the result depends only
    on the landed documents.
    """
    details = detail_summary(_details(spark, source))
    run = fresh_run_dir(spark, "creature-details-current")
    for number, in_batch in enumerate(reversed(ingestion_quarters(details))):
        merge_batch(f"{run}/batches", details.where(in_batch), number)
    compact(spark, f"{run}/batches", f"{run}/current", ["id"], ["date_ingestion"])
    return spark.read.parquet(f"{run}/current").select(*details.columns)


def build_catalog(spark: SparkSession, pages: DataFrame, details: DataFrame,
                  bronze_path: str, catalog_path: str) -> DataFrame:
    """Entity catalogue: the newest entry per name with its newest detail document.

    The page scan is named and reduced in SQL, the result becomes the bronze
    table, and the catalogue is built from that table by its name. An entry
    meets the document whose id is the last segment of its url; entries
    without a document keep nulls and are the requests still to be made.
    """
    latest = sql_over_view(pages, "landed_creature_pages", NEWEST_ENTRIES_QUERY)
    overwrite_table(latest, bronze_path, BRONZE_TABLE, files=1)
    entries = scan_table(spark, BRONZE_TABLE).withColumn("_id", url_last_segment(F.col("url")))
    documents = current_details(detail_summary(details)).select(
        F.col("id").cast("string").alias("_id"), "id", "species_name", "type_names", "base_experience",
        "height", "weight", F.col("date_ingestion").alias("detail_at"))
    catalog = entries.join(documents, "_id", "left").withColumnRenamed("ingestion_date", "listed_at")
    return overwrite_table(catalog.select(
        "name", "url", "listed_at", "id", "species_name", "type_names", "base_experience", "height",
        "weight", "detail_at"), catalog_path, CATALOG_TABLE)


def creature_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue of all listed entities with the details landed so far."""
    return build_catalog(spark, _pages(spark, source), _details(spark, source),
                         table_path(spark, source, "bronze", "creature_entities"),
                         table_path(spark, source, "gold", "creature_catalog"))


def creature_types(spark: SparkSession, source: str) -> DataFrame:
    """Type slots of the current detail documents."""
    return entity_types(_details(spark, source))


def creature_stats_wide(spark: SparkSession, source: str) -> DataFrame:
    """Base statistics of the current detail documents as columns."""
    return stats_wide(_details(spark, source))


def creature_type_profile(spark: SparkSession, source: str) -> DataFrame:
    """How many creatures each type has, how strong they are, and the strongest of them."""
    return type_profile(_details(spark, source))


def creature_name_titles(spark: SparkSession, source: str) -> DataFrame:
    """Display titles of every listed entity name."""
    return name_titles(_pages(spark, source))


def creature_distinct_names_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct names listed per ingestion month."""
    return distinct_names_per_month(_pages(spark, source))


def creature_monthly_changes(spark: SparkSession, source: str) -> DataFrame:
    """Names appearing or disappearing between consecutive monthly snapshots."""
    return monthly_changes(_pages(spark, source))


def creature_run_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Whether each monthly list run paged to the end without gaps."""
    return run_completeness(_pages(spark, source))


def current_versions(spark: SparkSession, history_path: str) -> DataFrame:
    """Validity intervals over all detail documents merged into ``history_path``.

    A changed document closes the version before it, and an older document
    that arrives late splits the interval it falls in. Merging a batch twice
    or in another order changes nothing.
    """
    return detail_versions(spark.read.parquet(history_path).drop(BATCH))


def creature_details_versions(spark: SparkSession, source: str) -> DataFrame:
    """Validity intervals of each id's detail versions, merged batch by batch (one per quarter)."""
    details = _details(spark, source)
    history = fresh_run_dir(spark, "creature-versions")
    for number, in_batch in enumerate(ingestion_quarters(details)):
        merge_batch(history, details.where(in_batch), number)
    return current_versions(spark, history)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the landed tables that state what the jobs return;
# the test-suite compares each job with its statement.

_ENTRIES_SQL = ("(SELECT ingestion_date, r.name AS name, r.url AS url "
                "FROM (SELECT ingestion_date, unnest(results) AS r FROM creature_pages))")

LATEST_ENTITIES_SQL = f"""
SELECT ingestion_date, name, url FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY ingestion_date DESC, url DESC NULLS LAST) AS rn
  FROM {_ENTRIES_SQL}) WHERE rn = 1
"""

DETAIL_REQUESTS_SQL = f"SELECT DISTINCT url FROM ({LATEST_ENTITIES_SQL}) WHERE url IS NOT NULL"

PENDING_DETAILS_SQL = f"""
SELECT url, CASE WHEN regexp_matches(seg, '^[+-]?[0-9]+$') THEN TRY_CAST(seg AS BIGINT) END AS entity_id
FROM (SELECT url, string_split(trim(url, '/'), '/')[-1] AS seg FROM ({DETAIL_REQUESTS_SQL}))
WHERE seg NOT IN (SELECT CAST(id AS VARCHAR) FROM creature_details WHERE id IS NOT NULL)
"""

DETAILS_COUNT_SQL = "SELECT count(*) AS records FROM creature_details"

_CURRENT_DETAILS_SQL = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER
  (PARTITION BY id ORDER BY date_ingestion DESC) AS rn FROM creature_details) WHERE rn = 1)"""

CURRENT_DETAILS_SQL = f"""
SELECT id, name, base_experience, height, weight, is_default, "order", species.name AS species_name,
  list_transform(list_sort(types), lambda t: t.type.name) AS type_names, date_ingestion
FROM {_CURRENT_DETAILS_SQL}
"""

CATALOG_SQL = f"""
SELECT e.name, e.url, e.ingestion_date AS listed_at, d.id, d.species_name, d.type_names, d.base_experience,
  d.height, d.weight, d.date_ingestion AS detail_at
FROM ({LATEST_ENTITIES_SQL}) e LEFT JOIN ({CURRENT_DETAILS_SQL}) d
  ON CAST(d.id AS VARCHAR) = string_split(trim(e.url, '/'), '/')[-1]
"""

ENTITY_TYPES_SQL = f"""
SELECT id, t.slot AS slot, t.type.name AS type_name, t.type.url AS type_url
FROM (SELECT id, unnest(types) AS t FROM {_CURRENT_DETAILS_SQL})
"""

STATS_WIDE_SQL = "SELECT *, " + " + ".join(STAT_NAMES) + " AS total FROM (SELECT id, " + ", ".join(
    f"list_filter(stats, lambda s: replace(s.stat.name, '-', '_') = '{n}')[-1].base_stat AS {n}"
    for n in STAT_NAMES) + f" FROM {_CURRENT_DETAILS_SQL})"

TYPE_PROFILE_SQL = f"""
WITH m AS (SELECT t.type_name, d.name, s.* FROM (SELECT DISTINCT id, type_name FROM ({ENTITY_TYPES_SQL})) t
  JOIN ({CURRENT_DETAILS_SQL}) d ON d.id = t.id JOIN ({STATS_WIDE_SQL}) s ON s.id = t.id WHERE t.type_name IS NOT NULL),
b AS (SELECT type_name, max(total) AS best FROM m GROUP BY type_name)
SELECT m.type_name, count(*) AS creatures, {", ".join(f"avg({n}) AS avg_{n}" for n in STAT_NAMES)}, max(total) AS max_total,
  coalesce(list_sort(list(m.name) FILTER (WHERE m.total = b.best)), []) AS strongest
FROM m JOIN b ON b.type_name = m.type_name GROUP BY m.type_name
"""

NAME_TITLES_SQL = f"""
SELECT name, array_to_string(list_transform(
    regexp_extract_all(replace(name, '-', ' '), '(\\p{{L}}+|\\P{{L}}+)'),
    lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS title
FROM (SELECT DISTINCT name FROM {_ENTRIES_SQL} WHERE name IS NOT NULL)
"""

DISTINCT_NAMES_SQL = f"""
SELECT substr(ingestion_date, 1, 7) AS month, CAST(count(DISTINCT name) AS DOUBLE) AS distinct_names
FROM {_ENTRIES_SQL} GROUP BY 1
"""

MONTHLY_CHANGES_SQL = f"""
WITH m AS (SELECT DISTINCT substr(ingestion_date, 1, 7) AS month FROM creature_pages),
p AS (SELECT month, lag(month) OVER (ORDER BY month) AS prev FROM m),
n AS (SELECT DISTINCT substr(ingestion_date, 1, 7) AS month, name FROM {_ENTRIES_SQL} WHERE name IS NOT NULL)
SELECT p.month, n.name, 'added' AS change FROM p JOIN n ON n.month = p.month
WHERE p.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM n n2 WHERE n2.month = p.prev AND n2.name = n.name)
UNION ALL
SELECT p.month, n.name, 'removed' AS change FROM p JOIN n ON n.month = p.prev
WHERE NOT EXISTS (SELECT 1 FROM n n2 WHERE n2.month = p.month AND n2.name = n.name)
"""

RUN_COMPLETENESS_SQL = """
WITH o AS (
  SELECT substr(ingestion_date, 1, 7) AS month, page_path, count, next,
    CASE WHEN previous IS NULL THEN 0
         ELSE TRY_CAST(regexp_extract(previous, '[?&]offset=([^&#]*)', 1) AS BIGINT)
            + TRY_CAST(regexp_extract(previous, '[?&]limit=([^&#]*)', 1) AS BIGINT) END AS off
  FROM (SELECT DISTINCT * FROM creature_pages))
SELECT month, count(DISTINCT page_path) AS pages, max(count) AS listed_total, max(off) AS last_offset,
  bool_or(next IS NULL) AS reached_end,
  coalesce(bool_or(next IS NULL)
           AND count(DISTINCT CASE WHEN off % 100 = 0 THEN off END) = floor(max(off) / 100) + 1, false) AS complete
FROM o GROUP BY month
"""


# ---------------------------------------------------------------- collection

LIST_PAGE_FIELDS = "count BIGINT, next STRING, previous STRING, results ARRAY<STRUCT<name: STRING, url: STRING>>"
LIST_PAGE_SCHEMA = f"{LIST_PAGE_FIELDS}, ingestion_date STRING, batch STRING"
DETAIL_FIELDS = (
    "id BIGINT, name STRING, base_experience BIGINT, height BIGINT, weight BIGINT, is_default BOOLEAN, "
    "`order` BIGINT, species STRUCT<name: STRING, url: STRING>, "
    "types ARRAY<STRUCT<slot: BIGINT, type: STRUCT<name: STRING, url: STRING>>>, "
    "stats ARRAY<STRUCT<base_stat: BIGINT, effort: BIGINT, stat: STRUCT<name: STRING, url: STRING>>>, "
    "abilities ARRAY<STRUCT<ability: STRUCT<name: STRING, url: STRING>, is_hidden: BOOLEAN, slot: BIGINT>>")
DETAIL_SCHEMA = f"{DETAIL_FIELDS}, date_ingestion STRING, batch STRING"


def _labels(run_ts: dt.datetime) -> tuple[str, str]:
    return run_ts.strftime("%Y-%m-%d %H:%M:%S"), run_ts.strftime("%Y%m%d_%H%M%S_%f")


def collect_list_pages(spark: SparkSession, base_url: str, fetcher, run_ts: dt.datetime,
                       landing: str, limit: int = LIST_PAGE_SIZE, wave: int = 8) -> DataFrame:
    """Page the list endpoint by offset until ``next`` is null; stamp and land every page.

    Pages land as JSON objects under ``batch=<run stamp>``, so earlier runs
    stay; returns this run's landed pages read back.
    """
    created, batch = _labels(run_ts)
    pages = paginate_offset(spark, base_url, fetcher, limit=limit, wave=wave)
    docs = pages.where(accepted(F.col("status"))).select(F.from_json("body", LIST_PAGE_FIELDS).alias("d"))
    stamped = docs.select("d.*", F.lit(created).alias("ingestion_date"), F.lit(batch).alias("batch"))
    land_json_snapshots(stamped, landing, "batch")
    return scan_json_objects(spark, landing, LIST_PAGE_SCHEMA).where(F.col("batch") == batch)


def collect_details(requests: DataFrame, fetcher, run_ts: dt.datetime, landing: str) -> DataFrame:
    """Fetch every detail URL concurrently, stamp each document and land it as JSON.

    Failed fetches (after retries) land nothing; they stay in
    ``pending_details`` for the next run. Returns this run's landed documents.
    """
    spark = requests.sparkSession
    created, batch = _labels(run_ts)
    outcome = final_attempts(fetch_with_retry(requests.select("url"), fetcher))
    docs = outcome.where(accepted(F.col("status"))).select(F.from_json("body", DETAIL_FIELDS).alias("d"))
    stamped = docs.select("d.*", F.lit(created).alias("date_ingestion"), F.lit(batch).alias("batch"))
    land_json_snapshots(stamped, landing, "batch")
    return scan_json_objects(spark, landing, DETAIL_SCHEMA).where(F.col("batch") == batch)
