"""Text column functions: tokens, blank checks, topics and URL encoding.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from pyspark.sql import Column, functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Blank text: empty or only Unicode white space.
_BLANK_PATTERN = r"(?U)^\s*$"
# A topic is a list of single words joined by this separator.
TOPIC_SEPARATOR = " OR "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Array of tokens of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), F.lit(0))


def is_blank(text) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(text)
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def trim_space(text) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def topic_parts(topic) -> Column:
    """The trimmed parts of a topic split on the exact separator ' OR '."""
    parts = F.split(_col(topic), TOPIC_SEPARATOR, -1)
    return F.transform(parts, lambda p: trim_space(p))


def is_searchable_topic(topic) -> Column:
    """True when every part of the topic is exactly one token.

    Such a topic can be answered locally by whole-word matching; anything
    else (AND, quotes, '/', '+', empty parts) is only meaningful to the API.
    """
    c = _col(topic)
    return F.coalesce(
        F.forall(topic_parts(c), lambda p: p.rlike(r"^[\p{L}\p{N}]+$")) & c.isNotNull(),
        F.lit(False),
    )


def topic_terms(topic) -> Column:
    """Distinct lower-cased terms of a searchable topic, else null."""
    c = _col(topic)
    return F.when(is_searchable_topic(c), F.array_distinct(F.transform(topic_parts(c), F.lower)))


def form_encode(text) -> Column:
    """application/x-www-form-urlencoded form of UTF-8 text.

    Letters, digits and ``. - * _`` are kept, a space becomes ``+`` and
    every other byte becomes an upper-case ``%XX``.
    """
    return F.url_encode(_col(text))
