"""Named jobs, one module per domain.

Each job function takes ``(spark, source)`` where ``source`` is the folder
holding the landed datasets (``<source>/<name>.parquet``), runs the job with
its default parameters and returns the resulting DataFrame. The transforms
they are built from take and return DataFrames, so they can be reused on any
landing. Jobs that write tables put them in the lake of ``source`` (see
``quarry.session.table_path``) and return what they read back.
"""
