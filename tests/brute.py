"""Plain-Python statements of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?")


def iso(text):
    if not isinstance(text, str):
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not ISO.fullmatch(t):
        return None
    t = t.replace(" ", "T").replace("Z", "+00:00")
    m = re.search(r"([+-]\d{2})(\d{2})$", t)
    if m and ":" not in t[-5:]:
        t = t[: m.start()] + m.group(1) + ":" + m.group(2)
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _no_constants(token):
    raise ValueError(token)


def validate_message(value: bytes | None):
    """(valid, fields) of one raw topic value."""
    if value is None:
        return False, None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    if not all(isinstance(obj.get(k), str) for k in ("article_id", "title", "url", "source")):
        return False, None
    if "published" in obj and obj["published"] is not None and iso(obj["published"]) is None:
        return False, None
    if "content" in obj and not isinstance(obj["content"], str):
        return False, None
    if "fetched_at" in obj and iso(obj["fetched_at"]) is None:
        return False, None
    return True, (obj["article_id"], obj["title"], obj["url"], obj["source"], iso(obj.get("published")),
                  obj.get("content", ""), iso(obj.get("fetched_at")))
