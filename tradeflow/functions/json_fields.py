"""Typed field access on JSON text, with exact JSON type checks.

Frames and topic values are parsed once into Spark's VARIANT
(``try_parse_json``), which keeps each value's JSON type: a quoted number
stays a string, an unquoted decimal stays an exact decimal.  That is what lets
the decoders tell ``"a":123`` from ``"a":"123"`` without a per-row parser.
Keys are matched case-sensitively (``m`` and ``M`` differ).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas

# Text of a plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def with_parsed(df: DataFrame, text: Column, name: str = "_doc") -> DataFrame:
    """Add the VARIANT of a JSON text; null when the text is not exactly one JSON value.

    The parser ignores what follows a value, so the text is parsed as the first element of an array whose
    second one is the text's own hash: a text that ends the array early, or adds elements, misses it.  Of repeated
    keys the last one counts, as most JSON readers have it.  The value comes out of a generator, which filters on
    decoded fields do not pass: each text is parsed once.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    only = F.transform(F.array(whole), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant")))
    return df.select("*", F.explode(only).alias(name))


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else '$["' + key + '"]'


def field(doc: Column, key: str) -> Column:
    """The value under ``key`` as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(doc, _path(key), "variant")


def kind(doc: Column, key: str) -> Column:
    """JSON type name of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (a JSON null), OBJECT<...>, ARRAY<...>; NULL when the key is absent."""
    return F.schema_of_variant(field(doc, key))


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def present(doc: Column, key: str) -> Column:
    return kind(doc, key).isNotNull()


def as_string(doc: Column, key: str) -> Column:
    """The field if it is a JSON string, else null."""
    return F.when(kind(doc, key) == "STRING", F.try_variant_get(doc, _path(key), "string"))


def as_strict_long(doc: Column, key: str) -> Column:
    """The field if it is a JSON integer (quoted numbers do not count), else null."""
    return F.when(kind(doc, key) == "BIGINT", F.try_variant_get(doc, _path(key), "bigint"))


def as_lenient_long(doc: Column, key: str) -> Column:
    """A JSON integer, or a string holding one; null for anything else."""
    k = kind(doc, key)
    text = F.try_variant_get(doc, _path(key), "string")
    return (F.when(k == "BIGINT", F.try_variant_get(doc, _path(key), "bigint"))
            .when((k == "STRING") & text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).try_cast("bigint")))


def as_plain_decimal(doc: Column, key: str, dtype=schemas.PRICE) -> Column:
    """A decimal given as a JSON string or number whose text is a plain decimal
    (no exponent, no separators), rounded half-up to the type's scale; null if
    it does not fit the type."""
    k = kind(doc, key)
    text = F.try_variant_get(doc, _path(key), "string")
    numeric = k.startswith("DECIMAL") | (k == "BIGINT")
    return (F.when(numeric, F.try_variant_get(doc, _path(key), dtype.simpleString()))
            .when((k == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast(dtype)))


def as_number(doc: Column, key: str, dtype=schemas.PRICE) -> Column:
    """A decimal from a JSON number in plain or exponent form, or a numeric string,
    read exactly and rounded half-up to the type's scale; null otherwise."""
    k = kind(doc, key)
    text = F.try_variant_get(doc, _path(key), "string")
    return (F.when(k.startswith("DECIMAL") | (k == "BIGINT"),
                   F.try_variant_get(doc, _path(key), dtype.simpleString()))
            .when(k == "DOUBLE", text.try_cast(dtype))
            .when(k == "STRING", F.trim(text).try_cast(dtype)))


def is_true(doc: Column, key: str) -> Column:
    """True only for a JSON ``true``; missing, false or quoted give false."""
    return F.coalesce((kind(doc, key) == "BOOLEAN")
                      & F.try_variant_get(doc, _path(key), "boolean"), F.lit(False))


def keys(text: Column) -> Column:
    """Top-level keys of a JSON object (null when the text is not an object)."""
    return F.json_object_keys(text)
