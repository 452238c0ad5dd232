"""Column-level building blocks (pure Spark expressions)."""

from tidings.functions.envelope import (
    array_field,
    integer_field,
    is_object,
    is_single_object,
    json_text,
    parse_body,
    parse_single_object,
    string_field,
)
from tidings.functions.text import (
    form_encode,
    is_blank,
    is_searchable_topic,
    tokens,
    topic_terms,
)
from tidings.functions.times import parse_calendar_date, parse_instant, utc_day

__all__ = [
    "array_field",
    "form_encode",
    "integer_field",
    "is_blank",
    "is_object",
    "is_searchable_topic",
    "is_single_object",
    "json_text",
    "parse_body",
    "parse_calendar_date",
    "parse_instant",
    "parse_single_object",
    "string_field",
    "tokens",
    "topic_terms",
    "utc_day",
]
