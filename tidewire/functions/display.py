"""Display columns of the alert list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment markers: green circle, red circle, white circle.
POSITIVE_ICON = "\U0001f7e2"
NEGATIVE_ICON = "\U0001f534"
NEUTRAL_ICON = "⚪"


def keywords_text(col: Column) -> Column:
    """Keywords joined by ``", "``; '' for an empty list."""
    return F.coalesce(F.array_join(col, ", "), F.lit(""))


def sentiment_icon(col: Column) -> Column:
    return (
        F.when(col == "positive", F.lit(POSITIVE_ICON))
        .when(col == "negative", F.lit(NEGATIVE_ICON))
        .otherwise(F.lit(NEUTRAL_ICON))
    )


def minute_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` in the session zone (UTC), ``-`` for null."""
    return F.coalesce(F.date_format(col, "yyyy-MM-dd HH:mm"), F.lit("-"))


def short_id(col: Column) -> Column:
    """First 12 characters of an article id."""
    return F.substring(col, 1, 12)
