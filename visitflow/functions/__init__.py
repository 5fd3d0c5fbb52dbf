"""Column expressions: XML fields, the integer rule, URLs, vectors and times."""

from visitflow.functions.times import format_time, log_line_time_text, parse_time, parse_time_strict
from visitflow.functions.urls import query_parameter_names, query_string, url_host
from visitflow.functions.vectors import add_arrays
from visitflow.functions.xml_fields import (
    action_full_url,
    action_rows,
    action_types,
    action_urls,
    first_int,
    first_text,
    flat_text,
    integer_or,
    strip_query,
)

__all__ = [
    "action_full_url",
    "action_rows",
    "action_types",
    "action_urls",
    "add_arrays",
    "first_int",
    "first_text",
    "flat_text",
    "integer_or",
    "log_line_time_text",
    "parse_time_strict",
    "query_parameter_names",
    "query_string",
    "strip_query",
    "url_host",
]
