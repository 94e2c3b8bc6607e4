"""The enrichment output schema, checked in Spark and inside the model workers.

Both checks are generated from the one field list below, so a response the
worker accepts (and stops retrying on) is exactly one the table-level check
accepts.  Valid: exactly one JSON object (surrounding white space allowed)
with string ``summary`` and ``reason``; ``importance`` an integer 1 to 10
given as a JSON integer, a number with zero fraction or a text of digits;
``category`` and ``sentiment`` from their enumerations; ``keywords`` an array
of 1 to 8 strings.  Other keys are ignored.
"""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.jsonfields import field_type, single_object
from tidewire.schemas import CATEGORIES, SENTIMENTS

TEXT_FIELDS = ["summary", "reason"]
ENUM_FIELDS = {"category": CATEGORIES, "sentiment": SENTIMENTS}
IMPORTANCE_RANGE = (1, 10)
KEYWORD_COUNT = (1, 8)
DIGITS = r"^[0-9]+\z"


# --- Spark ---------------------------------------------------------------------

OUTPUT_FIELDS = ["summary", "importance", "category", "keywords", "sentiment", "reason"]


def strip_unicode_space(text: Column) -> Column:
    """Remove surrounding white space of any kind, as ``str.strip`` does in the worker check."""
    space = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"
    return F.regexp_replace(text, f"^{space}|{space}\\z", "")


def _importance(t: Column, obj: Column) -> Column:
    as_text = F.try_variant_get(obj, "$.importance", "string")
    as_number = F.try_variant_get(obj, "$.importance", "decimal(38,28)")
    integral = (as_number == F.floor(as_number))
    value = (
        F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), as_number)
        .when((t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & integral, as_number)
        .when((t == "STRING") & as_text.rlike(DIGITS), as_text.try_cast("decimal(38,0)"))
    )
    lo, hi = IMPORTANCE_RANGE
    return F.when(value.between(lo, hi), value.cast("int"))


def with_enrichment_fields(df: DataFrame, response: str = "response", name: str = "fields") -> DataFrame:
    """``df`` plus a struct column ``name`` of the six output fields when valid, else null.

    The response is parsed once and each field's JSON type read once, in
    projections of their own, before the checks combine them.
    """
    parsed = df.select("*", single_object(strip_unicode_space(F.col(response))).alias("_eobj"))
    obj = F.col("_eobj")
    typed = parsed.select(
        "*",
        *[field_type(obj, f).alias(f"_et_{f}") for f in OUTPUT_FIELDS],
        F.try_variant_get(obj, "$.keywords", "array<string>").alias("_ekw"),
    )

    def t(field: str) -> Column:
        return F.col(f"_et_{field}")

    importance = _importance(t("importance"), obj)
    keywords = F.col("_ekw")
    ok = obj.isNotNull() & importance.isNotNull()
    for f in TEXT_FIELDS:
        ok = ok & F.coalesce(t(f) == "STRING", F.lit(False))
    for f, allowed in ENUM_FIELDS.items():
        ok = ok & F.coalesce((t(f) == "STRING") & F.try_variant_get(obj, f"$.{f}", "string").isin(allowed), F.lit(False))
    lo, hi = KEYWORD_COUNT
    ok = ok & F.coalesce(
        (t("keywords") == "ARRAY<STRING>") & F.size(keywords).between(lo, hi) & ~F.exists(keywords, lambda k: k.isNull()),
        F.lit(False))
    fields = F.when(ok, F.struct(
        F.try_variant_get(obj, "$.summary", "string").alias("summary"),
        importance.alias("importance"),
        F.try_variant_get(obj, "$.category", "string").alias("category"),
        keywords.alias("keywords"),
        F.try_variant_get(obj, "$.sentiment", "string").alias("sentiment"),
        F.try_variant_get(obj, "$.reason", "string").alias("reason"),
    ))
    internal = [c for c in typed.columns if c.startswith("_e")]
    return typed.select(*[c for c in typed.columns if c not in internal], fields.alias(name))


# --- Python (inside model workers) ----------------------------------------------

def _reject_constant(token: str) -> Any:
    raise ValueError(f"not JSON: {token}")


def parse_enrichment(text: str | None) -> dict | None:
    """The six output fields when ``text`` is a valid response, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text.strip(), parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    imp = obj.get("importance")
    if isinstance(imp, bool):
        return None
    if isinstance(imp, float):
        imp = int(imp) if imp.is_integer() else None
    elif isinstance(imp, str):
        imp = int(imp) if re.fullmatch(r"[0-9]+", imp) else None
    elif not isinstance(imp, int):
        imp = None
    lo, hi = IMPORTANCE_RANGE
    if imp is None or not lo <= imp <= hi:
        return None
    if not all(isinstance(obj.get(f), str) for f in TEXT_FIELDS):
        return None
    if not all(isinstance(obj.get(f), str) and obj[f] in allowed for f, allowed in ENUM_FIELDS.items()):
        return None
    kws = obj.get("keywords")
    klo, khi = KEYWORD_COUNT
    if not isinstance(kws, list) or not klo <= len(kws) <= khi or not all(isinstance(k, str) for k in kws):
        return None
    return {
        "summary": obj["summary"], "importance": imp, "category": obj["category"],
        "keywords": list(kws), "sentiment": obj["sentiment"], "reason": obj["reason"],
    }


def is_quota_error(text: str | None) -> bool:
    """Whether a failure text reports an exhausted quota."""
    if text is None:
        return False
    low = text.lower()
    return "resource_exhausted" in low or "quota" in low


def quota_error(col: Column) -> Column:
    """Spark twin of ``is_quota_error``."""
    low = F.lower(col)
    return F.coalesce(low.contains("resource_exhausted") | low.contains("quota"), F.lit(False))
