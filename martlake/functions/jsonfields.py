"""JSON field access: typed questions through Spark's VARIANT type, texts through ``from_json``.

Invalid JSON gives a null variant, so every field read from it is null as
well.  A variant normalises numbers and key order, so fields that must keep
their JSON text as written are read with :func:`texts`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_AFTER = "~end"


def accept_repeated_keys(spark: SparkSession) -> None:
    """JSON permits a key to be repeated in an object: its last value counts, in variants as in ``from_json``."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """The text as a variant; null unless it is exactly one JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements: anything else behind it would hide or move the second.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_AFTER}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == F.lit(_AFTER)) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def texts(text: Column, keys: list[str]) -> Column:
    """The named fields of a JSON object as a struct of texts: strings as they are, other values as written."""
    return F.from_json(text, T.StructType([T.StructField(k, T.StringType()) for k in keys]))


def texts_of(text: Column, key: str, keys: list[str]) -> Column:
    """The named fields of the object under ``key``, as :func:`texts`; null where there is no object."""
    inner = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(text, T.StructType([T.StructField(key, inner)])).getField(key)


def _path(keys: tuple[str, ...]) -> str:
    """A variant path with every key quoted, e.g. ``$['cm']['mid']``."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def field(v: Column, *keys: str) -> Column:
    """The variant at ``v.k1.k2...`` (null when any step is missing)."""
    return F.try_variant_get(v, _path(keys), "variant")


def text_value(v: Column, *keys: str) -> Column:
    """A field as text: strings as they are, other JSON values as their JSON text, null when missing or null."""
    return F.try_variant_get(v, _path(keys), "string")


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def string_or_empty(v: Column, *keys: str) -> Column:
    """A field's string value, or '' when it is missing, null or not a JSON string."""
    f = field(v, *keys)
    return F.when(is_string(f), F.try_variant_get(f, "$", "string")).otherwise(F.lit(""))


def int32_value(text: Column) -> Column:
    """An integer held as JSON number or digit string, within 32 bits; otherwise null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))
