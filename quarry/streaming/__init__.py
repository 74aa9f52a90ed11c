"""Structured Streaming versions of the incremental jobs.

Landed datasets are read as file streams. Progress (and, where the job needs
it, deduplication or aggregation state) lives in the query's checkpoint, so a
stopped job resumes after its last committed batch. Append-only results go to
Spark's file sink, which commits each batch exactly once; keyed results are
upserted from ``foreachBatch`` with newest-wins merges that give the same
table when a batch is replayed.
"""
