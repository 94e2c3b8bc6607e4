"""Reading date-time text as UTC instants with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, T or space, hh:mm[:ss[.fraction]], optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"

# RFC 822 date-time: optional weekday and comma, day, month abbreviation,
# 2- or 4-digit year, hh:mm[:ss], zone.
RFC822_DATETIME = (
    r"^(?:[A-Za-z]{3},?\s+)?(\d{1,2})\s+"
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(\d{4}|\d{2})\s+"
    r"(\d{2}):(\d{2})(?::(\d{2}))?\s+"
    r"(GMT|UT|Z|EST|EDT|CST|CDT|MST|MDT|PST|PDT|[+-]\d{4})$"
)

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Offsets of the RFC 822 named zones, in hours east of UTC.
ZONE_HOURS = {
    "GMT": 0, "UT": 0, "Z": 0,
    "EST": -5, "EDT": -4, "CST": -6, "CDT": -5,
    "MST": -7, "MDT": -6, "PST": -8, "PDT": -7,
}


def strip_ws(col: Column) -> Column:
    """Remove surrounding ASCII white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(col, r"^\s+|\s+\z", "")


def iso_instant(col: Column) -> Column:
    """ISO-8601 text to an instant, no zone meaning UTC; null when unreadable.

    The shape is checked first because a plain cast also accepts a bare
    year or a date without a time.  Relies on a UTC session zone for
    zone-less text.
    """
    text = strip_ws(col)
    spelled = F.regexp_replace(F.regexp_replace(text, " ", "T"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(spelled))


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")


def _zone_minutes(zone: Column) -> Column:
    named = F.create_map(*[x for k, v in ZONE_HOURS.items() for x in (F.lit(k), F.lit(v * 60))])
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    numeric = sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int"))
    return F.when(zone.rlike(r"^[+-]\d{4}$"), numeric).otherwise(named[zone])


def rfc822_instant(col: Column) -> Column:
    """RFC 822 text to a UTC instant; null when unreadable.

    Two-digit years follow the mail convention: above 68 is 19xx, else 20xx.
    """
    text = strip_ws(col)

    def part(i: int) -> Column:
        return F.regexp_extract(text, RFC822_DATETIME, i)

    year = part(3).cast("int")
    year = F.when(F.length(part(3)) == 2, F.when(year > 68, year + 1900).otherwise(year + 2000)).otherwise(year)
    seconds = F.when(part(6) == "", F.lit(0)).otherwise(part(6).cast("int"))
    local = F.try_make_timestamp(
        year, _month_number(part(2)), part(1).cast("int"), part(4).cast("int"), part(5).cast("int"),
        seconds.cast("decimal(16,6)"), F.lit("UTC"),
    )
    utc = F.timestamp_seconds(F.unix_seconds(local) - _zone_minutes(part(7)).cast("bigint") * 60)
    return F.when(text.rlike(RFC822_DATETIME), utc)


def entry_time(published_raw: Column, updated_raw: Column) -> Column:
    """First of the two texts that reads as RFC 822 or ISO 8601, in UTC, whole seconds."""
    def one(c: Column) -> Column:
        return F.coalesce(rfc822_instant(c), iso_instant(c))

    return F.date_trunc("second", F.coalesce(one(published_raw), one(updated_raw)))
