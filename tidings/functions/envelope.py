"""Parsing of news-API reply bodies.

A body is parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the JSON types, so the checks below can tell a string ``"ok"`` from a
number, an integer from a decimal, and an object element from anything else
without a Python worker and without a fixed schema that would coerce values.
"""

from pyspark.sql import Column, SparkSession, functions as F

_JSON_SPACE = "[ \t\r\n]*"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as the standard does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body) -> Column:
    """VARIANT of the first JSON value in the body, null if it is not JSON."""
    return F.try_parse_json(_col(body))


def parse_single_object(body) -> Column:
    """VARIANT of the body when it is exactly one JSON object, else null.

    White space around the object is allowed; anything else after it is
    not. The parser stops after the first complete value, so the body is
    parsed inside two wrappers instead: ``[body]`` must be an array of one
    element and ``{"k":body}`` an object of one key. Trailing text that
    starts with ']' breaks the second, '}' breaks the first, ',' adds an
    element, and anything else is not JSON, so both hold only when nothing
    but white space follows. The object itself is the array's element.
    """
    b = _col(body)
    as_element = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))), "$", "array<variant>")
    as_value = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"k":'), b, F.lit("}"))), "$", "map<string,variant>")
    single = b.rlike("^" + _JSON_SPACE + r"\{") & (F.size(as_element) == 1) & (F.size(as_value) == 1)
    return F.when(F.coalesce(single, F.lit(False)), F.element_at(as_element, 1))


def is_single_object(body) -> Column:
    """True if the body is exactly one JSON object, white space around it allowed."""
    return parse_single_object(body).isNotNull()


def field_type(parsed, path: str) -> Column:
    """Type name of a field (``STRING``, ``BIGINT``, ``OBJECT<...>``...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(_col(parsed), path, "variant"))


def string_field(parsed, path: str) -> Column:
    """The field's value when it is a JSON string, else null."""
    p = _col(parsed)
    return F.when(field_type(p, path) == "STRING", F.try_variant_get(p, path, "string"))


def integer_field(parsed, path: str) -> Column:
    """The field's value when it is a JSON integer, else null."""
    p = _col(parsed)
    return F.when(field_type(p, path).isin(_INTEGER_TYPES), F.try_variant_get(p, path, "bigint"))


def array_field(parsed, path: str) -> Column:
    """The field as an array of VARIANT elements when it is a JSON array, else null."""
    return F.try_variant_get(_col(parsed), path, "array<variant>")


def is_object(value) -> Column:
    """True when a VARIANT value is a JSON object.

    Any object casts to an empty struct and nothing else does; unlike
    rendering the value's schema, the cast does not walk the object.
    """
    return F.try_variant_get(_col(value), "$", "struct<>").isNotNull()


def json_text(value, path: str) -> Column:
    """A field as text: a JSON string as is, null or missing as null,
    and any other value (number, boolean, object, array) as its JSON text."""
    f = F.try_variant_get(_col(value), path, "variant")
    as_text = F.coalesce(F.try_variant_get(f, "$", "string"), F.to_json(f))
    return F.when(f.isNotNull() & ~F.is_variant_null(f), as_text)


def json_type(value) -> Column:
    """The JSON type of a VARIANT value: string, number, boolean, object, array or null.

    Objects and arrays are told by casts, which don't walk their contents.
    """
    v = _col(value)
    return (
        F.when(F.is_variant_null(v), "null")
        .when(is_object(v), "object")
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), "array")
        .when(F.schema_of_variant(v) == "STRING", "string")
        .when(F.schema_of_variant(v) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
