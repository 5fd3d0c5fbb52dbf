"""URL pieces as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``; ``""`` without ``://``."""
    return F.lower(F.regexp_extract(url, r"://([^/]*)", 1))


def query_string(url: Column) -> Column:
    """Text after the first ``?`` up to any ``#``; null when there is no ``?``."""
    pos = F.instr(url, "?")
    after = F.substring(url, pos + 1, F.length(url))
    return F.when(pos > 0, F.substring_index(after, "#", 1))


def query_parameter_names(url: Column) -> Column:
    """Parameter names of a URL's query, in order, repeats kept, empty names dropped.

    The query splits at ``&``; a name is a piece up to its first ``=``.
    """
    pieces = F.split(F.coalesce(query_string(url), F.lit("")), "&")
    names = F.transform(pieces, lambda p: F.substring_index(p, "=", 1))
    return F.filter(names, lambda n: n != F.lit(""))
