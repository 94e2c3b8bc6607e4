"""Chat data of any known layout as marked-up training text.

Datasets store conversations as message lists, as prompt and response, or as an
instruction with its answer.  A row's layout is told by which nested fields it
fills: the hash of their paths picks a declared mapping to turns.  Turns are then
written between control strings, with a loss mask over what the assistant says.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A way of storing a conversation.

    Either ``fields`` name the role and path of each turn in order, or ``messages``
    names an array and its role and text fields; ``roles`` renames roles.
    Rows fill the layout's paths, and may leave out the ``optional`` ones.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[tuple[str, ...]]:
        """Every set of paths that a row of this layout can fill."""
        if self.messages:
            array, role, text = self.messages
            return [(f"{array}[].{role}", f"{array}[].{text}")]
        fixed = [path for _, path in self.fields if path not in self.optional]
        return [(*fixed, *more) for n in range(len(self.optional) + 1) for more in combinations(self.optional, n)]

    def turns(self) -> Column:
        if not self.messages:
            said = [F.struct(F.lit(role).alias("role"), F.col(path).cast("string").alias("text")) for role, path in self.fields]
            return F.filter(F.array(*said), lambda t: t.text.isNotNull())
        array, role, text = self.messages

        def turn(message: Column) -> Column:
            named = message[role]
            for old, new in self.roles:
                named = F.when(message[role] == old, new).otherwise(named)
            return F.struct(named.alias("role"), message[text].cast("string").alias("text"))

        return F.transform(array, turn)


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("shares", messages=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", fields=(("system", "system_prompt"), ("user", "prompt"), ("assistant", "response")), optional=("system_prompt",)),
    Layout("instruction", fields=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def _leaves(kind: DataType, path: str, column: Column) -> list[tuple[str, Column]]:
    """Nested field paths of a column, each with the column that must not be null for it to be filled."""
    if isinstance(kind, StructType):
        return [leaf for f in kind for leaf in _leaves(f.dataType, f"{path}.{f.name}", column[f.name])]
    if isinstance(kind, ArrayType):
        return [(inner, column) for inner, _ in _leaves(kind.elementType, f"{path}[]", column)]
    return [(path, column)]


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Hash of the nested field paths, among ``columns``, that a row fills."""
    leaves = [leaf for c in columns for leaf in _leaves(rows.schema[c].dataType, c, F.col(c))]
    return _hash(F.array_compact(F.array(*(F.when(column.isNotNull(), path) for path, column in leaves))))


def canonical_turns(rows: DataFrame, key: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``key``, the ``layout`` of each row and its ``turns``, an array of role and text.

    All columns but the key take part in the fingerprint, so rows with further
    fields need a selection first.  A row that fits no layout has null in both.
    Null texts read as empty ones, and null roles too.
    """
    columns = [c for c in rows.columns if c != key]
    there = {path for c in columns for path, _ in _leaves(rows.schema[c].dataType, c, F.col(c))}
    marked = rows.withColumn("_fingerprint", fingerprint(rows, columns))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in layouts:
        known = [paths for paths in layout.paths() if there.issuperset(paths)]
        if not known or not there.issuperset(layout.paths()[-1]):
            continue
        fits = F.col("_fingerprint").isin(*(_hash(F.array(*map(F.lit, paths))) for paths in known))
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, layout.turns()).otherwise(turns)
    filled = F.transform(
        turns, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text"))
    )
    return marked.select(key, name.alias("layout"), filled.alias("turns"))


def turns_of_rows(rows: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id`` and ``messages`` in the order of ``turn``.

    Turns with one number follow their role and text.  Repeated rows stay repeated.
    """
    said = F.struct("turn", "role", F.col("text").alias("content"))
    ordered = F.transform(F.array_sort(F.collect_list(said)), lambda m: F.struct(m.role.alias("role"), m.content.alias("content")))
    return rows.groupBy("conv_id").agg(ordered.alias("messages"))


def escaped(text: Column) -> Column:
    r"""``text`` without ``<|``, which begins every control string.

    Backslashes are doubled and ``<|`` becomes ``<\|``.  Only that has one single
    backslash between the two characters, so the way back is unambiguous.
    """
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def formatted_chats(chats: DataFrame) -> DataFrame:
    """``chats`` (with ``turns``) as ``formatted`` text and ``loss_spans``.

    A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
    and a line break.  ``loss_spans`` are ``start, end`` in code points of what the
    assistant says, with the end excluded.
    """
    parts = chats.withColumn(
        "_parts",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(START), F.replace(escaped(t.role), F.lit("\n"), F.lit(LINE)), F.lit("\n")).alias("head"),
                escaped(t.text).alias("body"),
                (t.role == "assistant").alias("learned"),
            ),
        ),
    )
    close = len(END) + 1
    spans = F.expr(
        f"""aggregate(_parts, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)),
        (seen, p) -> named_struct(
            'at', seen.at + length(p.head) + length(p.body) + {close},
            'spans', if(p.learned, array_append(seen.spans, named_struct(
                'start', seen.at + length(p.head), 'end', seen.at + length(p.head) + length(p.body))), seen.spans)),
        seen -> seen.spans)"""
    )
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p.head, p.body, F.lit(END + "\n"))), "")
    return parts.withColumn("formatted", text).withColumn("loss_spans", spans).drop("_parts")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.split(formatted, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their text and loss mask, as digests."""
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s.start + 1, s.end - s.start)))
    found = chats.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
