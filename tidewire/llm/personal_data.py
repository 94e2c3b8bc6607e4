"""Personal data in texts: known formats first, then what stands where they stand.

Addresses, card and phone numbers in known formats are the seeds.  The word
before a seed is a pattern; a pattern is trusted by the share of its occurrences
in the whole corpus that an identifier of one kind follows ("card:" is, "the" is
not).  Trusted patterns name further identifiers, these support further patterns,
and so on over the graph of patterns and identifiers until nothing new is found.
Every identifier is then looked for in all texts, also where its format is not
seen, as in a card number right behind another number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.llm.tables import corpus_table, looked_up
from tidewire.session import ship_package
from tidewire.tables import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Not after a digit: a match that fails at the start of a number fails inside it too.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WITH_MARK = re.compile(r"(?<!\S)(?=[^\s0-9@]*[0-9@])\S+")
#: All that Python takes for white space, so that Spark cuts the same words.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_EDGES = ".,;:!?\"'()[]{}<>"

#: Spans that one broadcast may hold, about 30 MB.
BROADCAST_SPANS = 1 << 19

_MENTION = "struct<start:int,end:int,kind:string,name:string,before:string>"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        part = text[floor:at]
        start = floor + len(part.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of identifiers in known formats, by kind and then start.

    Matches of one kind don't overlap; a match that fails its check is dropped.
    """
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-9:]) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _word_before(text: str, start: int) -> str:
    """The last word before ``start``, however long, in small letters; empty at the beginning."""
    size = 64
    while True:
        words = text[max(0, start - size) : start].rsplit(maxsplit=1)
        if len(words) > 1 or size >= start:
            return words[-1].lower() if words else ""
        size *= 4


def _mentions(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """The known identifiers and everything else that could be one, each with the word before it."""
    found = [(start, end, kind) for kind, start, end in known]
    if "@" in text or _DIGIT.search(text):
        taken = sorted((start, end) for _, start, end in known)
        i = 0
        for m in _WITH_MARK.finditer(text):
            while i < len(taken) and taken[i][1] <= m.start():
                i += 1
            if i < len(taken) and taken[i][0] < m.end():
                continue
            start = m.end() - len(m[0].lstrip(_EDGES))
            end = start + len(m[0].strip(_EDGES))
            name = text[start:end]
            if 0 < name.find("@") < len(name) - 1 or sum(map(str.isdigit, name)) >= 6:
                found.append((start, end, None))
    return [
        {"start": s, "end": e, "kind": kind, "name": text[s:e].lower(), "before": _word_before(text, s)}
        for s, e, kind in found
    ]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("name", pa.string()), ("before", pa.string())])
    )
    for batch in batches:
        mentions = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            mentions.append(_mentions(text, known_formats(text)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(mentions, kind)], ["id", "mentions"])


def _word_counts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``before, total``: how often each wanted word occurs in all texts, counted where the texts are read."""
    keys = stored(wanted.select("before", F.xxhash64("before").alias("key")), "patterns")
    words = texts.select(F.explode_outer(F.split("text", WHITE_SPACE)).alias("word")).select(F.xxhash64(F.lower("word")).alias("key"))
    totals = looked_up(words, keys.select("key").distinct(), "key").groupBy("key").agg(F.count("*").alias("total"))
    return keys.join(totals, "key").select("before", "total")


def discovered(texts: DataFrame, mentions: DataFrame, least_names: int, least_share: float) -> DataFrame:
    """``name, kind`` of all identifiers: those in known formats and those that trusted patterns name.

    A pattern needs ``least_names`` different identifiers of its kind, and they
    must follow at least ``least_share`` of all occurrences of its word.  Stops when
    the patterns name nothing new.
    """
    found = stored(mentions.where("kind is not null").groupBy("name").agg(F.min("kind").alias("kind")), "names")
    open_names = mentions.where("kind is null").select("name", "before").distinct()
    frequent = (
        mentions.where("before <> ''").groupBy("before").agg(F.count_distinct("name").alias("n"))
        .where(F.col("n") >= least_names).select("before")
    )
    totals = stored(_word_counts(texts, frequent), "patterns")
    while True:
        trusted = (
            mentions.select("name", "before")
            .join(found, "name")
            .groupBy("before", "kind")
            .agg(F.count("*").alias("n"), F.count_distinct("name").alias("names"))
            .join(totals, "before")
            .where((F.col("names") >= least_names) & (F.col("n") >= least_share * F.col("total")))
            .groupBy("before")
            .agg(F.max_by("kind", F.struct("n", "kind")).alias("kind"))
        )
        named = open_names.join(trusted, "before").groupBy("name").agg(F.min("kind").alias("kind"))
        more = stored(named.join(found, "name", "left_anti"), "named")
        if more.isEmpty():
            return found
        found = stored(found.unionByName(more), "names")


def personal_spans(texts: DataFrame, least_names: int = 5, least_share: float = 0.5) -> DataFrame:
    """``id, spans`` for every row of ``texts`` (columns ``id``, ``text``).

    ``spans`` is an array of ``kind, start, end, known`` by kind and start, in code
    points with the end excluded; ``known`` is false for what stands in no known format there.
    Null and empty texts have none.
    """
    ship_package(texts.sparkSession)
    read = texts.select("id", "text").mapInArrow(_find, f"{texts.select('id').schema[0].simpleString().replace(':', ' ')}, mentions array<{_MENTION}>")
    read = stored(read, "mentions")
    mentions = read.select("id", F.explode("mentions").alias("m")).select("id", "m.*")
    new = mentions.where("kind is null").drop("kind").join(
        discovered(texts, mentions, least_names, least_share), "name"
    )
    span = lambda known: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place"), "start", "end", "kind", F.lit(known).alias("known")
    )
    added = new.groupBy("id").agg(F.collect_set(span(False)).alias("added"))
    return _with_spans(read, added)


def _with_spans(read: DataFrame, added: DataFrame) -> DataFrame:
    place = F.array(*map(F.lit, KINDS))
    known = F.transform(
        F.filter("mentions", lambda m: m.kind.isNotNull()),
        lambda m: F.struct(F.array_position(place, m.kind).alias("place"), m.start.alias("start"), m.end.alias("end"), m.kind.alias("kind"), F.lit(True).alias("known")),
    )
    every = F.array_sort(F.concat(known, F.coalesce("added", F.slice(known, 1, 0))))
    return read.join(added, "id", "left").select(
        "id", F.transform(every, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.known.alias("known"))).alias("spans")
    )


def spans_text(spans: F.Column) -> F.Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            parts, at = [], 0
            for span in sorted(spans or (), key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"<{span['kind'].upper()}>"]
                at = max(at, span["end"])
            texts.append(text if text is None else "".join(parts) + text[at:])
        yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(texts, pa.string())], ["kept", "text"])


def masked(texts: DataFrame) -> DataFrame:
    """``texts`` (columns ``id``, unique, and ``text``) with every span of personal data replaced by its kind, as in ``<EMAIL>``.

    Further columns stay as they are.  Up to ``BROADCAST_SPANS`` spans are sent to the
    texts, which then stay where they are; more are joined by a shuffle of both.
    """
    found = stored(personal_spans(texts).where("size(spans) > 0"), "spans")
    few = (found.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS
    others = [column for column in texts.columns if column != "text"]
    rows = texts.select("id", "text", F.struct(*others).alias("kept")).join(F.broadcast(found) if few else found, "id", "left")
    kind = StructType().add("kept", rows.schema["kept"].dataType).add("text", "string")
    return rows.select("kept", "text", "spans").mapInArrow(_mask, kind).select("kept.*", "text").select(texts.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: counts and digest of the known formats, and all spans."""
    found = personal_spans(corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text"))
    known = F.filter("spans", lambda s: s.known)
    counts = [F.expr(f"size(filter(spans, s -> s.known and s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )
