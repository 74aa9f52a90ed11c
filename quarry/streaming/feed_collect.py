"""Follow numbered-page feeds as a stream whose progress is the page position of each feed.

The stream reads page requests: a feed, its next page and how many pages to ask for. A batch
fetches those pages for all its feeds at once, stores them, and adds a request for the pages after
them for every feed that goes on. The stream's checkpoint therefore records how far each feed was
read, and a stopped collection goes on at the next page. The number of pages doubles from request
to request, so long feeds need few batches.

A batch that is repeated after a stop stores its pages again. Readers take one copy of each page,
and requests that another batch has answered are left out, so nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payloads import json_items
from quarry.operators.dedupe import latest_per_key
from quarry.operators.merge import BATCH, current_rows, merge_batch, table_exists
from quarry.plans.feeds import backfill_walk, successful
from quarry.session import fresh_run_dir, materialize
from quarry.sources.fetch import DEFAULT_MAX_ATTEMPTS, Fetcher, fetch_with_retry
from quarry.sources.tables import read_landed
from quarry.streaming.upsert import run_until_caught_up

REQUEST = "feed STRING, first_page BIGINT, pages BIGINT"
ITEM_FIELDS = "id STRING, title STRING, published_at STRING"

#: Takes requests (feed, first_page, pages) and returns every reply to them:
#: feed, page, per_page, attempt, reply_id, status, body.
Service = Callable[[DataFrame], DataFrame]


def live_service(feeds: DataFrame, fetcher: Fetcher, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> Service:
    """Ask the services themselves. ``feeds`` has feed, per_page and base_url, which ends where the page number goes."""
    def ask(requests: DataFrame) -> DataFrame:
        pages = requests.join(feeds, "feed").withColumn(
            "page", F.explode(F.sequence("first_page", F.col("first_page") + F.col("pages") - 1)))
        urls = pages.select("feed", "page", "per_page", F.concat(
            "base_url", F.col("page").cast("string"), F.lit("&per_page="), F.col("per_page").cast("string")).alias("url"))
        return fetch_with_retry(urls, fetcher, max_attempts).withColumn("reply_id", F.xxhash64("url", "attempt"))

    return ask


def recorded_service(replies: DataFrame) -> Service:
    """Answer from recorded replies. The range of pages asked for reaches their scan."""
    def ask(requests: DataFrame) -> DataFrame:
        first, last = requests.agg(F.min("first_page"), F.max(F.col("first_page") + F.col("pages") - 1)).first()
        asked = replies.where(F.lit(False) if first is None else F.col("page").between(first, last)).join(requests, "feed")
        return asked.where((F.col("page") >= F.col("first_page")) & (F.col("page") < F.col("first_page") + F.col("pages")))

    return ask


def first_answers(replies: DataFrame) -> DataFrame:
    """Each page's first reply that holds a JSON array, with its items and whether it is short, which ends the feed."""
    answers = successful(replies).select("feed", "page", F.struct(
        "attempt", "reply_id", (F.json_array_length("body") < F.col("per_page")).alias("is_stop"),
        json_items(F.col("body"), ITEM_FIELDS).alias("items")).alias("answer"))
    return answers.groupBy("feed", "page").agg(F.min("answer").alias("answer")).select(
        "feed", "page", "answer.reply_id", "answer.is_stop", "answer.items")


def answer_requests(batch: DataFrame, number: int, folder: str, service: Service, most_pages: int) -> None:
    """Store the pages that ``batch`` asks for, how far each feed got, and the requests that follow."""
    spark, pages, positions = batch.sparkSession, f"{folder}/pages", f"{folder}/positions"
    due = batch.distinct()
    if table_exists(spark, positions):
        answered = spark.read.parquet(positions).where(F.col(BATCH) != number).select("feed", "first_page")
        due = due.join(answered, ["feed", "first_page"], "left_anti")
    due = materialize(due)
    merge_batch(pages, first_answers(service(due)), number)
    stored = latest_per_key(spark.read.parquet(pages).where(F.col(BATCH) == number).select("feed", "page", "reply_id", "is_stop"),
                            ["feed", "page"], ["reply_id"])
    walk = backfill_walk(due, stored).join(due.select("feed", "pages"), "feed")
    goes_on = F.col("stop_page").isNull() & (F.col("gap_page") == F.col("first_page") + F.col("pages"))
    reached = materialize(walk.select("feed", "first_page", "pages", "end_page", goes_on.alias("goes_on")))
    following = reached.where("goes_on").select(
        "feed", (F.col("end_page") + 1).alias("first_page"), F.least(F.col("pages") * 2, F.lit(most_pages)).alias("pages"))
    following.write.mode("append").parquet(f"{folder}/requests")
    merge_batch(positions, reached.drop("pages"), number)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether every feed has been read to its end."""
    if not table_exists(spark, f"{folder}/positions"):
        return False
    positions = spark.read.parquet(f"{folder}/positions")
    begun = positions.select("feed", (F.col("first_page") - 1).alias("end_page"))
    return positions.where("goes_on").join(begun, ["feed", "end_page"], "left_anti").isEmpty()


def follow_feeds(feeds: DataFrame, folder: str, service: Service, first_pages: int = 16, most_pages: int = 4096) -> None:
    """Read every feed from page 1 to its end into ``folder``. Called again after a stop, it goes on where it was.

    A feed ends with its first page that has fewer items than asked for, or before the first page without an answer.
    """
    spark = feeds.sparkSession
    if not table_exists(spark, f"{folder}/requests"):
        first = feeds.select("feed", F.lit(1).cast("bigint").alias("first_page"), F.lit(first_pages).cast("bigint").alias("pages"))
        first.distinct().write.mode("append").parquet(f"{folder}/requests")
    while not is_finished(spark, folder):
        requests = spark.readStream.schema(REQUEST).parquet(f"{folder}/requests")
        run_until_caught_up(requests.writeStream.foreachBatch(
            lambda batch, number: answer_requests(batch, number, folder, service, most_pages)), f"{folder}/checkpoint")


def collected_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the pages read so far, in the order of its page."""
    ends = spark.read.parquet(f"{folder}/positions").groupBy("feed").agg(F.max("end_page").alias("end_page"))
    pages = current_rows(spark, f"{folder}/pages", ["feed", "page"], [BATCH, "reply_id"])
    kept = pages.join(ends, "feed").where(F.col("page") <= F.col("end_page"))
    return kept.select("feed", "page", "reply_id", F.posexplode("items").alias("position", "it")).select(
        "feed", "page", "position", "reply_id", F.col("it.id").alias("item_id"), F.col("it.title").alias("title"),
        F.col("it.published_at").alias("published_at"))


def stream_feed_collect(spark: SparkSession, source: str) -> DataFrame:
    """Collect all feeds from their recorded replies, page after page."""
    replies, folder = read_landed(spark, source, "feed_replies"), fresh_run_dir(spark, "feed-collect")
    follow_feeds(replies.select("feed"), folder, recorded_service(replies))
    return collected_items(spark, folder)


# DuckDB statement over ``feed_replies`` that states which items a completed collection holds.
COLLECTED_ITEMS_SQL = """
WITH a AS (
  SELECT feed, page, reply_id, body, json_array_length(body) < per_page AS short FROM feed_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND page >= 1
  QUALIFY row_number() OVER (PARTITION BY feed, page ORDER BY attempt, reply_id) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY page) AS place,
        coalesce(max(short) OVER (PARTITION BY feed ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended
      FROM a)
SELECT n.feed, n.page, CAST(i.key AS INT) AS position, n.reply_id, json_extract_string(i.value, '$.id') AS item_id,
  json_extract_string(i.value, '$.title') AS title, json_extract_string(i.value, '$.published_at') AS published_at
FROM n, json_each(n.body) i WHERE n.page = n.place AND NOT n.ended
"""
