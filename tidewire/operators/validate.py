"""Validation of raw topic records into article messages or dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.jsonfields import field_type, single_object
from tidewire.functions.messages import iso_text
from tidewire.functions.text import lossy_utf8
from tidewire.functions.times import iso_instant

REQUIRED_TEXT = ["article_id", "title", "url", "source"]
VALID_ROWS = (
    "array<struct<partition:int,offset:bigint,article_id:string,title:string,url:string,source:string,"
    "published:timestamp,content:string,fetched_at:timestamp>>"
)
RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record named by (topic, partition, offset); copies collapse."""
    return records.dropDuplicates(RECORD_KEY)


MESSAGE_KEYS = ["article_id", "title", "url", "source", "published", "content", "fetched_at"]


def _checked(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Records with ``error`` (null when valid) and the parsed object ``_obj``.

    ``lenient`` lets any content and any publish time pass.

    The value is parsed once, and each field's JSON type read once, in
    projections of their own: inside a chain of conditions an expression
    that is not always evaluated is not shared, so inlining the parse into
    every check would parse the value once per check.
    """
    text = F.col("value").cast("string")
    parsed = records.select(
        "*", F.is_valid_utf8(text).alias("_utf8"), single_object(text).alias("_obj"))
    typed = parsed.select(
        "*", *[field_type(F.col("_obj"), k).alias(f"_t_{k}") for k in MESSAGE_KEYS],
        *[iso_instant(F.try_variant_get(F.col("_obj"), f"$.{k}", "string")).alias(f"_i_{k}")
          for k in ("published", "fetched_at")],
    )

    def t(key: str) -> Column:
        return F.col(f"_t_{key}")

    def time_ok(key: str, nullable: bool) -> Column:
        ok = t(key).isNull() | ((t(key) == "STRING") & F.col(f"_i_{key}").isNotNull())
        return ok | (t(key) == "VOID") if nullable else ok

    checks = [
        (F.col("value").isNull(), "value is null"),
        (~F.col("_utf8"), "value is not valid UTF-8"),
        (F.col("_obj").isNull(), "value is not exactly one JSON object"),
    ]
    for key in REQUIRED_TEXT:
        checks.append((F.coalesce(t(key), F.lit("")) != "STRING", f"{key} is missing or not a string"))
    if not lenient:
        checks += [
            (~time_ok("published", nullable=True), "published is not an ISO-8601 date-time"),
            (~(t("content").isNull() | (t("content") == "STRING")), "content is not a string"),
        ]
    checks += [
        (~time_ok("fetched_at", nullable=False), "fetched_at is not an ISO-8601 date-time"),
    ]
    error = F.lit(None).cast("string")
    for cond, message in reversed(checks):
        error = F.when(cond, F.lit(message)).otherwise(error)
    return typed.select("*", error.alias("error"))


def validate_messages(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Each record with ``valid``, ``error`` and the typed message fields (null when invalid).

    Valid: well-formed UTF-8 holding exactly one JSON object whose
    article_id, title, url and source are strings; published absent, null or
    ISO-8601 text; content absent or a string; fetched_at absent or ISO-8601
    text.  Other keys are ignored.  With ``lenient``, content that isn't a string
    counts as '' and a publish time that can't be read as unknown.
    """
    checked = _checked(records, lenient)
    ok = F.col("error").isNull()

    def text(key: str) -> Column:
        return F.when(ok, F.try_variant_get("_obj", f"$.{key}", "string"))

    content = F.when(F.col("_t_content") == "STRING", text("content"))
    published = F.when(ok & (F.col("_t_published") == "STRING"), F.col("_i_published"))

    internal = [c for c in checked.columns if c.startswith("_")]
    return checked.select(
        *[c for c in checked.columns if c not in internal],
        ok.alias("valid"),
        text("article_id").alias("article_id"),
        text("title").alias("title"),
        text("url").alias("url"),
        text("source").alias("source"),
        published.alias("published"),
        F.when(ok, F.coalesce(content, F.lit(""))).alias("content"),
        F.when(ok, F.col("_i_fetched_at")).alias("fetched_at"),
    )


def valid_messages(records: DataFrame) -> DataFrame:
    """Only the valid records, as (partition, offset) and the message fields.

    Rows are emitted by a generator (zero or one row per record) rather
    than by filtering on ``valid``: a filter would be pushed below the
    projection and re-evaluate the validation, parsing each value twice.
    """
    checked = _checked(records)
    fields = F.struct(
        F.col("partition"), F.col("offset"),
        *[F.try_variant_get("_obj", f"$.{k}", "string").alias(k) for k in ("article_id", "title", "url", "source")],
        F.col("_i_published").alias("published"),
        F.coalesce(F.try_variant_get("_obj", "$.content", "string"), F.lit("")).alias("content"),
        F.col("_i_fetched_at").alias("fetched_at"),
    )
    none = F.array().cast(VALID_ROWS)
    return checked.select(F.inline(F.when(F.col("error").isNull(), F.array(fields)).otherwise(none)))


def dead_letters(checked: DataFrame, now: Column | None = None) -> DataFrame:
    """Rejected records as the dead-letter topic receives them.

    The original key is kept (as text); a null value becomes ''.  As in ``valid_messages``,
    a generator picks the rows: a filter would repeat the validation for each of its checks.
    """
    stamp = now if now is not None else F.current_timestamp()
    letter = F.struct(
        lossy_utf8(F.col("key")).alias("key"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.coalesce(lossy_utf8(F.col("value")), F.lit("")).alias("original_value"),
        F.col("error"),
        stamp.cast("timestamp").alias("dead_lettered_at"),
    )
    return checked.select(F.inline(F.when(~F.col("valid"), F.array(letter))))


def dead_letter_json(dead: DataFrame) -> DataFrame:
    """Dead letters as topic records: original key, JSON value with the error and origin."""
    value = F.to_json(F.struct(
        F.col("error"), F.col("source_topic"), F.col("source_offset"),
        iso_text(F.col("dead_lettered_at")).alias("dead_lettered_at"), F.col("original_value"),
    ))
    return dead.select(F.col("key"), value.alias("value"))
