"""One agenda for all collectors: every request still open, and when it may be sent at the earliest.

Each service has its own queue and pause. Queues don't wait for one another, and none asks its
service faster than the pause allows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import surrogate_keys
from quarry.plans import creatures, feeds, race, weather, wiki

#: Seconds between two requests to a service; others are asked without a pause.
PAUSES = {"weather": 1, "news": 1, "podcast": 5}
RACE_MONTH = "2024-12"


def queued(requests: DataFrame, pauses: Mapping[str, int]) -> DataFrame:
    """``start_second`` of each distinct (service, url), in the order of the URLs within a service.

    Places come from one range sort of all requests, so no queue is sorted in one task.
    """
    placed = surrogate_keys(requests.select("service", "url").distinct(), ["service", "url"], key="_place", start=0)
    begins = placed.groupBy("service").agg(F.min("_place").alias("_begin"))
    pause = F.coalesce(*[F.when(F.col("service") == name, F.lit(seconds)) for name, seconds in pauses.items()], F.lit(0))
    # One row per service, whatever the number of requests.
    return placed.join(F.broadcast(begins), "service").select(
        "service", "url", ((F.col("_place") - F.col("_begin")) * pause).cast("bigint").alias("start_second"))


def collect_pending_plan(spark: SparkSession, source: str, month: str = RACE_MONTH,
                         pauses: Mapping[str, int] = PAUSES) -> DataFrame:
    """Open requests of the weather, creature, race, wiki and feed collectors with their earliest start."""
    def of(service: str, requests: DataFrame) -> DataFrame:
        return requests.select(F.lit(service).alias("service"), "url")

    pages = feeds.feed_resume_pages(spark, source).select(
        F.when(F.col("feed").startswith("podcast-"), "podcast").otherwise("news").alias("service"),
        F.concat("feed", F.lit("?page="), F.col("next_page").cast("string")).alias("url"))
    requests = of("weather", weather.weather_backfill_plan(spark, source)) \
        .unionByName(of("creatures", creatures.creature_detail_pending(spark, source))) \
        .unionByName(of("race", race.race_pending_requests(spark, source, month))) \
        .unionByName(of("wiki", wiki.wiki_crawl_plan(spark, source))).unionByName(pages)
    return queued(requests, pauses)
