"""Character wiki scraping: index pages to links, detail pages to fields and tables.

Raw data: ``wiki_pages``, one fetched HTML page per row (url, fetch time,
status, html). Index pages link to character pages inside the content
container; a character page holds ``<em>Label: value</em>`` items in the
container's second paragraph and a list of appearances after its first
``h4``. Each page is parsed once (``quarry.functions.html.page_parts``); the
jobs derive links, labelled fields, appearance lists, a wide character table
and a quarantine report from the parsed parts with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.html import DEFAULT_CONTAINER, page_parts
from quarry.functions.text import name_from_url, split_key_value, url_last_segment
from quarry.functions.urls import resolve_reference
from quarry.operators.dedupe import latest_per_key
from quarry.operators.nested import dedupe_column_names
from quarry.operators.partitioning import spread
from quarry.operators.sinks import overwrite_table
from quarry.session import materialize, table_path
from quarry.sources.tables import read_landed

CORE_LABELS = {"full_name": "Nome completo", "age": "Idade", "status": "Status",
               "first_appearance": "Primeira aparição"}
DEFAULT_LABEL = "de nascimento"


def parsed_pages(pages: DataFrame, container_class: str = DEFAULT_CONTAINER) -> DataFrame:
    """Successful pages with their parsed parts in column ``doc``.

    The parse runs once per page; the result is reused by every column the
    caller derives from ``doc``.
    """
    ok = spread(pages.where((F.col("status") == 200) & F.col("html").isNotNull()))
    return ok.select("page_id", "url", "fetched_at", "status",
                     page_parts(F.col("html"), container_class).alias("doc"))


def index_links(parsed: DataFrame) -> DataFrame:
    """Every href inside the container, in document order, repeats kept."""
    return parsed.select("page_id", F.posexplode("doc.links").alias("position", "href")) \
        .select("page_id", F.col("position").cast("int").alias("position"), "href")


def labelled_fields(parsed: DataFrame, keep_rest: bool = False) -> DataFrame:
    """One row per page and label of the 'Label: value' items (last repeat wins).

    Values stop at a second ':' unless ``keep_rest`` is set.
    """
    kv = parsed.select("page_id", "url",
                       F.explode(split_key_value(F.col("doc.fields"), keep_rest)).alias("kv"))
    return kv.select("page_id", "url", F.col("kv.key").alias("label"), F.col("kv.value").alias("value"))


def appearances(parsed: DataFrame) -> DataFrame:
    """One row per item of the list after the first h4, untrimmed, in order."""
    return parsed.select("page_id", F.posexplode("doc.appearances").alias("position", "appearance")) \
        .select("page_id", F.col("position").cast("int").alias("position"), "appearance")


def character_core(parsed: DataFrame) -> DataFrame:
    """Wide rows over a fixed label list for pages whose container holds two paragraphs."""
    pages = parsed.where(F.col("doc.paragraphs") >= 2) \
        .withColumn("_labels", F.map_from_entries(split_key_value(F.col("doc.fields"))))
    return pages.select(
        "page_id", F.col("url").alias("link"), name_from_url(F.col("url")).alias("name"),
        *[F.element_at("_labels", F.lit(label)).alias(col) for col, label in CORE_LABELS.items()],
        F.col("doc.appearances").alias("appearances"))


def extraction_errors(pages: DataFrame, container_class: str = DEFAULT_CONTAINER) -> DataFrame:
    """First failing check per page: status, no_container, no_second_paragraph, no_heading."""
    fetched = (F.col("status") == 200) & F.col("html").isNotNull()
    doc = F.when(fetched, page_parts(F.col("html"), container_class))
    checked = pages.select("page_id", "url", fetched.alias("_ok"), doc.alias("doc"))
    reason = (F.when(~F.col("_ok"), "status")
              .when(~F.col("doc.has_container"), "no_container")
              .when(F.col("doc.paragraphs") < 2, "no_second_paragraph")
              .when(~F.col("doc.has_heading"), "no_heading"))
    return checked.select("page_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def character_names(pages: DataFrame) -> DataFrame:
    """Distinct page URLs with slug and display name."""
    urls = pages.select("url").distinct()
    return urls.select("url", url_last_segment(F.col("url")).alias("slug"),
                       name_from_url(F.col("url")).alias("name"))


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """The newest fetch of each URL (greatest fetched_at, then page_id).

    Only keys and status take part in the choice; page bodies are joined
    back by page_id afterwards, so no HTML travels through the shuffle.
    """
    return latest_per_key(pages.select("url", "fetched_at", "page_id", "status"),
                          ["url"], ["fetched_at", "page_id"])


def link_details(pages: DataFrame, container_class: str = DEFAULT_CONTAINER) -> DataFrame:
    """Each discovered link joined to its newest detail fetch, with field and list counts.

    Every successful page is parsed once; links come from that parse and the
    detail counts are joined from it by page_id.
    """
    parsed = materialize(parsed_pages(pages, container_class))
    links = index_links(parsed)
    counts = parsed.select(
        "page_id",
        F.coalesce(F.size(split_key_value(F.col("doc.fields"))), F.lit(0)).alias("_labels"),
        F.coalesce(F.size("doc.appearances"), F.lit(0)).alias("_appearances"))
    details = latest_fetch_per_url(pages).join(counts, "page_id", "left")
    ok = F.col("status") == 200
    counted = details.select(
        F.col("url").alias("href"), "status",
        F.when(ok, F.coalesce("_labels", F.lit(0))).alias("labels"),
        F.when(ok, F.coalesce("_appearances", F.lit(0))).alias("appearances"))
    joined = links.join(counted, "href", "left")
    return joined.select(F.col("page_id").alias("index_page_id"), "position", F.col("href").alias("link"),
                         name_from_url(F.col("href")).alias("name"), "status",
                         F.col("labels").cast("int").alias("labels"),
                         F.col("appearances").cast("int").alias("appearances"))


def label_filled(parsed: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Pages whose labelled fields fill ``label`` (to trace stray columns)."""
    return labelled_fields(parsed).where((F.col("label") == label) & F.col("value").isNotNull()) \
        .select("page_id", "url", "value")


def character_table(pages: DataFrame, container_class: str = DEFAULT_CONTAINER) -> DataFrame:
    """Index pages -> links -> detail pages -> one wide row per discovered link.

    Every label found becomes a column (looked up in each page's label map,
    so no pivot shuffle is needed); ``Aparicoes``, ``link`` and ``Nome`` are
    added last; a label of the same name, or without one, gets the suffix ``_label``. Failed or unusable
    detail pages leave the fields null. The label list is the only value
    brought to the driver.
    """
    parsed = materialize(parsed_pages(pages, container_class))
    links = index_links(parsed)
    usable = parsed.where(F.col("doc.paragraphs") >= 2).select(
        "page_id", F.map_from_entries(split_key_value(F.col("doc.fields"))).alias("_labels"),
        F.col("doc.appearances").alias("Aparicoes"))
    details = latest_fetch_per_url(pages).join(usable, "page_id") \
        .select(F.col("url").alias("href"), "_labels", "Aparicoes")
    reserved = {"aparicoes", "link", "nome"}
    found = [r[0] for r in details.select(F.explode(F.map_keys("_labels")).alias("k")).distinct()
             .orderBy("k").collect()]
    clashing = lambda label: not label or label.lower() in reserved
    joined = links.join(details, "href", "left")
    wide = joined.select("page_id", "position", *[F.col("_labels")[k].alias(f"{k}_label" if clashing(k) else k) for k in found],
                         "Aparicoes", F.col("href").alias("link"), name_from_url(F.col("href")).alias("Nome"))
    return dedupe_column_names(wide)


def crawl_plan(pages: DataFrame, container_class: str = DEFAULT_CONTAINER) -> DataFrame:
    """Linked addresses that were never fetched successfully, with the pages that link to them and past fetches.

    Links are resolved against the page that holds them and lose their fragment. Equal links of a
    page are folded before anything is shuffled.
    """
    hrefs = parsed_pages(pages, container_class).select("url", F.explode(F.array_distinct("doc.links")).alias("href"))
    href = F.regexp_replace("href", r"^\s+|\s+$", "")
    links = hrefs.select(F.regexp_replace(resolve_reference(F.col("url"), href), "(?s)#.*$", "").alias("link"), "url")
    wanted = links.where(F.col("link").rlike("(?i)^https?://")).distinct() \
        .groupBy(F.col("link").alias("url")).agg(F.count(F.lit(1)).alias("linked_from"))
    fetched = (F.col("status") == 200) & F.col("html").isNotNull()
    past = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"), F.count_if(fetched).alias("_good"),
                                    F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"))
    return wanted.join(past, "url", "left").where("_good IS NULL OR _good = 0").select(
        "url", "linked_from", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"), "last_status")


def title_cast(pages: DataFrame, container_class: str = DEFAULT_CONTAINER) -> DataFrame:
    """Who appears in each title and who makes a first appearance there, both by name.

    Of a character fetched several times the newest usable page counts.
    """
    core = character_core(parsed_pages(pages, container_class)).join(pages.select("page_id", "fetched_at"), "page_id")
    newest = latest_per_key(core.select("link", "name", "first_appearance", "appearances", "fetched_at", "page_id"),
                            ["link"], ["fetched_at", "page_id"])
    first = F.struct(F.col("first_appearance").alias("title"), F.lit(True).alias("debut"))
    listed = F.transform(F.coalesce("appearances", F.array().cast("array<string>")),
                         lambda t: F.struct(t.alias("title"), F.lit(False).alias("debut")))
    named = newest.select("name", F.explode(F.array_append(listed, first)).alias("t")).select(
        "name", F.regexp_replace("t.title", r"(?U)^\s+|\s+$", "").alias("title"), "t.debut")

    def names(condition: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.expr(condition), F.col("name"))))

    return named.where("title != ''").groupBy("title").agg(names("NOT debut").alias("characters"), names("debut").alias("debuts"))


# ---------------------------------------------------------------- jobs

def _pages(spark: SparkSession, source: str) -> DataFrame:
    return read_landed(spark, source, "wiki_pages")


def wiki_index_links(spark: SparkSession, source: str) -> DataFrame:
    """Links inside the content container of every fetched page."""
    return index_links(parsed_pages(_pages(spark, source)))


def wiki_labelled_fields(spark: SparkSession, source: str) -> DataFrame:
    """'Label: value' fields of every character page."""
    return labelled_fields(parsed_pages(_pages(spark, source)))


def wiki_appearances(spark: SparkSession, source: str) -> DataFrame:
    """Appearance lists of every character page."""
    return appearances(parsed_pages(_pages(spark, source)))


def wiki_character_core(spark: SparkSession, source: str) -> DataFrame:
    """Fixed-column character table, written as Parquet (replacing the previous file)."""
    path = table_path(spark, source, "gold", "wiki_character_core")
    return overwrite_table(character_core(parsed_pages(_pages(spark, source))), path)


def wiki_extraction_errors(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine report of pages that cannot yield character fields."""
    return extraction_errors(_pages(spark, source))


def wiki_character_names(spark: SparkSession, source: str) -> DataFrame:
    """Display names derived from page URLs."""
    return character_names(_pages(spark, source))


def wiki_link_details(spark: SparkSession, source: str) -> DataFrame:
    """Discovered links with their detail page's status and counts."""
    return link_details(_pages(spark, source))


def wiki_label_filled(spark: SparkSession, source: str) -> DataFrame:
    """Pages that filled the default sparse label."""
    return label_filled(parsed_pages(_pages(spark, source)))


def wiki_crawl_plan(spark: SparkSession, source: str) -> DataFrame:
    """Pages to fetch next: linked from fetched pages and not yet fetched themselves."""
    return crawl_plan(_pages(spark, source))


def wiki_title_cast(spark: SparkSession, source: str) -> DataFrame:
    """Characters and first appearances of every title."""
    return title_cast(_pages(spark, source))


def wiki_character_table(spark: SparkSession, source: str) -> DataFrame:
    """Wide character table, one row per discovered link, written as Parquet."""
    path = table_path(spark, source, "gold", "wiki_character_table")
    return overwrite_table(character_table(_pages(spark, source)), path)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statement over ``wiki_pages`` that states what the URL-name job returns.

CHARACTER_NAMES_SQL = """
SELECT url, slug, array_to_string(list_transform(
    regexp_extract_all(replace(slug, '-', ' '), '(\\p{L}+|\\P{L}+)'),
    lambda p: CASE WHEN regexp_matches(p, '^\\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS name
FROM (SELECT DISTINCT url, string_split(trim(url, '/'), '/')[-1] AS slug FROM wiki_pages)
"""
