"""Strict JSON decoding of wire bodies and canonical JSON text.

A body is parsed once into ``map<string, variant>``.  Jackson runs with single
quotes and NaN/Infinity literals disabled, so only one well-formed JSON object
gives a map; anything else (arrays, scalars, ``null``, empty text, truncated
text, a byte-order mark) gives null.  Text after the first complete object is
ignored.  Repeated keys stay in the map in order, which lets the decoder give
the last one precedence, and keys are matched ignoring letter case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


# Session settings the JSON functions rely on: repeated keys resolve to the
# last value when building variants and when building maps from entries.
JSON_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def prepare(spark) -> None:
    """Apply :data:`JSON_CONF` to the session (idempotent)."""
    for key, value in JSON_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def parse_object(value: Column) -> Column:
    """``map<string, variant>`` of a JSON object text, or null if it is not one."""
    return F.from_json(value, "map<string,variant>", _PARSE_OPTIONS)


def with_parsed(df, value_col: str = "value", parsed: str = "_m", entries: str = "_e"):
    """Add the parsed object, its lower-cased key entries and the map of last
    non-null values (``_vals``) as columns, computed exactly once per row.

    Both come out of a one-element ``explode`` (a Generate node): Catalyst
    does not push filters through it or inline its output, so later filters
    and the many field checks reuse one parse instead of repeating it.
    """
    prepare(df.sparkSession)
    out = df.select("*", F.explode(F.array(parse_object(F.col(value_col)))).alias(parsed))
    out = out.select("*", F.explode(F.array(key_entries(F.col(parsed)))).alias(entries))
    return out.select("*", F.explode(F.array(value_map(F.col(entries)))).alias("_vals"))


def materialize(df, columns):
    """Project ``columns`` through a one-element ``inline`` so that filters on
    the result are evaluated on the computed values instead of being pushed
    below and recomputing the expressions."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def key_entries(parsed: Column) -> Column:
    """``array<struct<k, v>>`` of a parsed object: lower-cased keys and their
    values in input order.  Build it once per row (in its own projection);
    lower-casing inside a per-field lambda costs far more."""
    keys = F.transform(F.map_keys(parsed), lambda k: F.lower(k))
    return F.zip_with(keys, F.map_values(parsed), lambda k, v: F.struct(k.alias("k"), v.alias("v")))


def entries_for(entries: Column, name: str) -> Column:
    """The non-null values of key ``name`` (any letter case), in input order.
    ``entries`` comes from :func:`key_entries`."""
    return F.filter(entries, lambda e: (e["k"] == F.lit(name.lower())) & ~F.is_variant_null(e["v"]))


def variant_kind(v: Column) -> Column:
    """Type name of a variant value, as ``schema_of_variant`` spells it."""
    return F.schema_of_variant(v)


def is_finite_number(v: Column) -> Column:
    """True when the variant holds a JSON number that fits a finite double."""
    kind = variant_kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (
        (kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"))
        & as_double.isNotNull()
        & (F.abs(as_double) < F.lit(float("inf")))
    )


def is_integral_number(v: Column) -> Column:
    """True when the variant holds a JSON integer (no fraction, no exponent form)."""
    kind = variant_kind(v)
    return kind.isin(*_INTEGRAL_TYPES) | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))


def type_ok(v: Column, json_type: str) -> Column:
    """Whether a variant value has the JSON type a wire field requires."""
    kind = variant_kind(v)
    if json_type == "string":
        return kind == "STRING"
    if json_type == "number":
        return is_finite_number(v)
    if json_type == "boolean":
        return kind == "BOOLEAN"
    if json_type == "object":
        return kind.startswith("OBJECT")
    raise ValueError(f"unknown JSON type {json_type!r}")


def field_type_ok(entries: Column, name: str, json_type: str) -> Column:
    """True when every non-null occurrence of the field has the right type."""
    return F.forall(entries_for(entries, name), lambda e: type_ok(e["v"], json_type))


def field_value(entries: Column, name: str) -> Column:
    """The last non-null variant value of the field, or null when absent."""
    return F.try_element_at(entries_for(entries, name), F.lit(-1))["v"]


def field_as(entries: Column, name: str, json_type: str) -> Column:
    """The field converted to its Spark type, with the wire zero value when absent."""
    v = field_value(entries, name)
    if json_type == "string":
        return F.coalesce(F.try_variant_get(v, "$", "string"), F.lit(""))
    if json_type == "number":
        return F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0))
    if json_type == "boolean":
        return F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False))
    if json_type == "object":
        return F.coalesce(sorted_json(v), F.lit("null"))
    raise ValueError(f"unknown JSON type {json_type!r}")


def sorted_json(v: Column) -> Column:
    """Compact JSON text of a variant with keys sorted by code point at every level.

    Variants order keys by UTF-16 unit, in which characters above U+FFFF come before
    U+E000 to U+FFFF.  Text with such characters is therefore parsed once more with a
    mark before each of the latter, U+D7FF, which sorts before all surrogates.
    """
    text = F.to_json(v)
    marked = F.regexp_replace(text, r"([\x{D7FF}\x{E000}-\x{FFFF}])", "\uD7FF$1")
    again = F.regexp_replace(F.to_json(F.try_parse_json(marked)), r"\x{D7FF}([\x{D7FF}\x{E000}-\x{FFFF}])", "$1")
    return F.when(text.rlike(r"[\x{10000}-\x{10FFFF}]"), again).otherwise(text)


def canonical_json(text: Column) -> Column:
    """Canonical compact JSON text: keys sorted by code point at every level,
    the last of repeated keys kept, no white space outside strings.

    The text ``null`` stays ``null``; text that is not
    JSON is returned unchanged.
    """
    return F.coalesce(sorted_json(F.try_parse_json(text)), text)


def integer_field(text: Column, key: str) -> Column:
    """Top-level ``key`` of a JSON object text as bigint when it is written as a
    JSON integer (no fraction or exponent), else null.

    Variant values drop trailing fraction zeros (``3.0`` reads as ``3``), so
    the token type comes from a typed parse, which accepts only integer
    tokens for a bigint field; the variant check rules out strings.
    """
    typed = F.from_json(text, f"struct<`{key}`: bigint>", {"mode": "PERMISSIVE"})[key]
    v = F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant")
    return F.when(is_integral_number(v), typed)


def value_map(entries: Column) -> Column:
    """``map<string, variant>`` from lower-cased key to its last non-null value.
    Needs ``spark.sql.mapKeyDedupPolicy=LAST_WIN`` (set by the session setup)."""
    return F.map_from_entries(F.filter(entries, lambda e: ~F.is_variant_null(e["v"])))


_TYPE_OK_SQL = {
    "string": "schema_of_variant({v}) = 'STRING'",
    "boolean": "schema_of_variant({v}) = 'BOOLEAN'",
    "object": "startswith(schema_of_variant({v}), 'OBJECT')",
    "number": ("((schema_of_variant({v}) IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
               " OR startswith(schema_of_variant({v}), 'DECIMAL'))"
               " AND abs(try_variant_get({v}, '$', 'double')) < CAST('Infinity' AS DOUBLE))"),
}


def any_bad_type(entries: str, fields) -> Column:
    """True when some non-null occurrence of a known field (``(name, type)``
    pairs) in the entries column ``entries`` has the wrong JSON type (or a
    number that overflows a double): one pass over the entries, written as
    one SQL expression."""
    branches = " ".join(
        f"WHEN '{name}' THEN NOT ({_TYPE_OK_SQL[jtype].format(v='e.v')})" for name, jtype in fields)
    return F.expr(f"exists({entries}, e -> NOT is_variant_null(e.v) AND coalesce(CASE e.k {branches} "
                  f"ELSE false END, true))")


def map_value(values: Column, name: str) -> Column:
    """The field's variant value from :func:`value_map`, or null."""
    return F.try_element_at(values, F.lit(name))


def map_value_as(values: Column, name: str, json_type: str) -> Column:
    """The field converted to its Spark type, with the wire zero value when absent."""
    v = map_value(values, name)
    if json_type == "string":
        return F.coalesce(F.try_variant_get(v, "$", "string"), F.lit(""))
    if json_type == "number":
        return F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0))
    if json_type == "boolean":
        return F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False))
    if json_type == "object":
        return F.coalesce(sorted_json(v), F.lit("null"))
    raise ValueError(f"unknown JSON type {json_type!r}")
