"""Article messages as JSON text, the form the topic and bronze carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.schemas import MESSAGE_FIELDS


def iso_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text ending in ``Z``.

    Six fraction digits are written only when the fraction is non-zero, so
    whole-second times read ``2026-03-01T00:00:00Z``.
    """
    whole = F.unix_micros(ts) % 1_000_000 == 0
    return F.when(
        ts.isNotNull(),
        F.when(whole, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
    )


def message_json(article_id: Column, title: Column, url: Column, source: Column,
                 published: Column, content: Column, fetched_at: Column) -> Column:
    """The message as one JSON object; nulls written as JSON null, times as ISO text."""
    fields = [article_id, title, url, source, iso_text(published), content, iso_text(fetched_at)]
    return F.to_json(
        F.struct(*[c.alias(n) for c, n in zip(fields, MESSAGE_FIELDS)]),
        {"ignoreNullFields": "false"},
    )
