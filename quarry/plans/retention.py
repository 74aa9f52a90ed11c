"""Which landed race files a later landing of the same request has replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.race import TYPED_LOAD_LOG_SQL, typed_load_log
from quarry.sources.tables import read_landed


def replaced_landings(typed: DataFrame) -> DataFrame:
    """Per landing of the typed load log the newest file of its request, and what to do with its own.

    ``keep``: it is the newest file of some request. ``delete``: the newest has at least as many rows.
    ``check``: it has fewer, or a number is missing. A landing without a readable time is the oldest.
    """
    request = Window.partitionBy("dimension", "url").orderBy(F.desc_nulls_last("landed_month"))
    rows = typed.withColumns({"newest_path": F.first("path").over(request), "_rows": F.first("total_rows").over(request)})
    kept = rows.select(F.col("newest_path").alias("_kept")).distinct()
    action = (F.when(F.col("_kept").isNotNull(), "keep").when(F.col("_rows") >= F.col("total_rows"), "delete")
              .otherwise("check"))
    return rows.join(kept, F.col("path") == F.col("_kept"), "left").select(
        "dimension", "url", "landed_month", "path", "total_rows", "newest_path", action.alias("action"))


def race_landing_cleanup(spark: SparkSession, source: str) -> DataFrame:
    """Landed race files that can be deleted without losing rows."""
    return replaced_landings(typed_load_log(read_landed(spark, source, "load_logs")))


# DuckDB statement over ``load_logs`` that states what the job returns.
REPLACED_LANDINGS_SQL = f"""
WITH l AS ({TYPED_LOAD_LOG_SQL}),
n AS (SELECT dimension, url, path, total_rows FROM l
      QUALIFY row_number() OVER (PARTITION BY dimension, url ORDER BY landed_month DESC NULLS LAST) = 1)
SELECT l.dimension, l.url, l.landed_month, l.path, l.total_rows, n.path AS newest_path,
  CASE WHEN l.path IN (SELECT path FROM n) THEN 'keep' WHEN n.total_rows >= l.total_rows THEN 'delete' ELSE 'check' END AS action
FROM l JOIN n ON n.dimension = l.dimension AND n.url = l.url
"""
