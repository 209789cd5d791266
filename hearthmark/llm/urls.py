"""SURT-style URL sort keys that cluster pages by site and sites by domain."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
)

# Capture groups: host, port, path, query. Every component is optional, so any string matches.
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)(?:\?([^#]*))?"


def _part(url: Column, group: int) -> Column:
    return regexp_extract(trim(coalesce(url, lit(""))), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or an empty string if there is none."""
    return lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path and sorted query parameters, without the fragment."""
    path = coalesce(nullif(_part(url, 3), lit("")), lit("/"))
    return concat_ws(
        "?",
        path,
        nullif(array_join(sort_array(split(_part(url, 4), "&")), "&"), lit("")),
    )


def url_key(url: Column) -> Column:
    """Return the URL's canonical sort key, which contains no whitespace.

    For example, ``https://www.Example.org:443/a?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``.
    """
    host_labels = reverse(
        split(regexp_replace(extract_host(url), r"^www\d*\.|\.$", ""), r"\.")
    )
    port = regexp_replace(_part(url, 2), "^:(80|443|)$", "")
    return regexp_replace(
        concat(array_join(host_labels, ","), port, lit(")"), extract_path(url)),
        r"[\x00-\x20]",
        "%20",
    )
