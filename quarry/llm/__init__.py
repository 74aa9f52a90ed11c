"""Operators that prepare text for language-model training, and the jobs built from them.

Each operator takes a DataFrame with an id and a text (or vector, or URL) column
and returns a DataFrame. Heavy per-text work runs in numpy over Arrow batches;
Spark partitions, shuffles and joins everything else. No other part of the
library imports this package.
"""
