"""Text expressions: URL segments, display titles, 'Label: value' splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUNS = r"(\p{L}+|\P{L}+)"  # alternating runs of Unicode letters and of anything else


def url_last_segment(url: Column) -> Column:
    """Text after the last '/' once leading and trailing '/' are stripped.

    Query strings and fragments stay attached to the segment.
    """
    return F.substring_index(F.btrim(url, F.lit("/")), "/", -1)


def title_runs(text: Column) -> Column:
    """Capitalise each maximal run of letters: first upper, rest lower.

    Digits, apostrophes, spaces and other non-letters break runs, so
    ``o'neil jr`` becomes ``O'Neil Jr`` and ``abc2def`` becomes ``Abc2Def``.
    """
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def slug_to_title(slug: Column) -> Column:
    """Hyphens become spaces, then every letter run is title-cased."""
    return title_runs(F.regexp_replace(slug, "-", " "))


def name_from_url(url: Column) -> Column:
    """Display name of a page: its last path segment as a title."""
    return slug_to_title(url_last_segment(url))


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other blanks stay)."""
    return F.btrim(text, F.lit(" "))


def split_key_value(texts: Column, keep_rest: bool = False) -> Column:
    """Turn an array of 'key: value' texts into an array of (key, value) structs.

    The key is the text before the first ':' and the value the text between
    the first and the second ':' (anything after a second ':' is dropped;
    ``keep_rest=True`` keeps everything after the first ':' instead); both
    lose leading and trailing spaces. Texts without ':' are skipped. When a
    key repeats, only its last occurrence is kept, in its original place.
    """
    def value(t: Column) -> Column:
        if keep_rest:
            return F.regexp_extract(t, r"^[^:]*:([\s\S]*)$", 1)
        return F.split(t, ":").getItem(1)

    parts = F.transform(
        F.filter(texts, lambda t: t.contains(":")),
        lambda t: F.struct(strip_spaces(F.split(t, ":").getItem(0)).alias("key"),
                           strip_spaces(value(t)).alias("value")))
    return F.filter(
        parts,
        lambda kv, i: ~F.exists(F.slice(parts, i + 2, F.greatest(F.size(parts), F.lit(1))),
                                lambda later: later["key"] == kv["key"]))
