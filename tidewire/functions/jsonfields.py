"""Strict reading of JSON text with Spark's variant type.

``from_json`` is lenient: it turns the number 5 into the text "5" and
accepts single quotes.  Parsing to a variant keeps JSON's own types, so a
field can be told apart as a string, a number, a JSON null or absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_object(text: Column) -> Column:
    """The variant of ``text`` when it holds exactly one JSON object, else null.

    The parser ignores what follows the first JSON value.  So the text becomes
    the first element of an array whose second is a hash of the text, and must
    be read as an object with that hash right behind it.  Text that closes the
    array early can't hold its own hash.  Repeated keys keep the last value
    (see ``session.use_utc``).
    """
    mark = F.sha2(text.cast("binary"), 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = F.schema_of_variant(first).startswith("OBJECT<")
    marked = F.try_variant_get(wrapped, "$[1]", "string") == mark
    return F.when(F.coalesce(is_object & marked, F.lit(False)), first)


def field_type(obj: Column, key: str) -> Column:
    """JSON type of ``obj.key``: STRING, BIGINT, DECIMAL(..), VOID (null), ...; null when absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant"))


def is_absent(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", "variant").isNull()


def string_field(obj: Column, key: str) -> Column:
    """``obj.key`` when it is a JSON string, else null."""
    return F.when(field_type(obj, key) == "STRING", F.try_variant_get(obj, f"$.{key}", "string"))
