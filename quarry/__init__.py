"""quarry: lakehouse ingestion and modelling on Spark.

The library turns web-API responses and HTML pages into analysis-ready tables
with composable DataFrame operators: request planning, distributed and paged
collection, raw landing with load logs, nested JSON flattening, deduplication,
HTML field extraction and star schemas with repeatable surrogate keys.

Subpackages:

* ``quarry.sources``   - scans of landed data, HTTP collection, paging.
* ``quarry.operators`` - reusable DataFrame transforms (dedupe, flatten, keys, sinks).
* ``quarry.functions`` - Column expressions (URLs, titles, dates, JSON sizes).
* ``quarry.plans``     - the named jobs of each domain, built from the above.
* ``quarry.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
