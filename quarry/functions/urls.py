"""URL expressions: build request URLs, read query parameters, resolve references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_param(url: Column, name: str) -> Column:
    """Value of query parameter ``name``; null when absent or the URL is invalid."""
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name))


def form_encode(text: Column) -> Column:
    """application/x-www-form-urlencoded text: UTF-8 percent escapes, space as '+'."""
    return F.url_encode(text)


def without_dot_segments(path: Column) -> Column:
    """A URL path after its ``.`` and ``..`` segments have taken effect (RFC 3986, 5.2.4)."""
    relative = F.regexp_replace(path, r"^(\.{1,2}/)+|^\.{1,2}$", "")
    segments = F.filter(F.regexp_extract_all(relative, F.lit("/?[^/]*"), F.lit(0)), lambda s: s != "")
    kept = F.aggregate(
        segments, F.array().cast("array<string>"),
        lambda kept, s: F.when(s == "/..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        .when(s == "/.", kept).otherwise(F.array_append(kept, s)))
    return F.concat(F.array_join(kept, ""), F.when(relative.rlike(r"/\.{1,2}$"), "/").otherwise(""))


def resolve_reference(base: Column, reference: Column) -> Column:
    """The address that ``reference`` means on the page ``base`` (RFC 3986, 5.2.2).

    Nothing is re-encoded and case is kept. A scheme of its own makes a reference absolute.
    """
    split = r"(?s)^((?:[A-Za-z][A-Za-z0-9+.-]*:)?)((?://[^/?#]*)?)([^?#]*)((?:\?[^#]*)?)((?:#.*)?)$"

    def parts(url: Column) -> list[Column]:
        return [F.regexp_extract(url, split, i) for i in range(1, 6)]

    (scheme, host, path, query, fragment), (own_scheme, own_host, own_path, own_query, _) = parts(reference), parts(base)
    folder = F.when((own_host != "") & (own_path == ""), "/").otherwise(F.regexp_replace(own_path, r"[^/]*$", ""))
    absolute, hosted = scheme != "", (scheme != "") | (host != "")
    return F.concat(
        F.when(absolute, scheme).otherwise(own_scheme), F.when(hosted, host).otherwise(own_host),
        F.when(hosted | path.startswith("/"), without_dot_segments(path))
        .when(path == "", own_path).otherwise(without_dot_segments(F.concat(folder, path))),
        F.when(hosted | (path != "") | (query != ""), query).otherwise(own_query), fragment)
