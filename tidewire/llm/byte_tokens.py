"""Byte-level BPE: texts to token ids with their places, and ids back to bytes.

The vocabulary spells every byte as a visible character, so any text has tokens and
any tokens have bytes.  A token never reaches from a word into the white space after
it, so texts are cut there, and each distinct part of an Arrow batch is encoded once.
Places are counted in bytes first and then mapped to characters; a character that is
split over several tokens belongs to all of them.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tidewire.functions.text import lossy_utf8
from tidewire.llm.tables import corpus_table
from tidewire.llm.wordhash import Chunk, byte_class, text_chunks
from tidewire.session import ship_package

#: Bytes of text whose repeated parts are encoded once, and parts given to the tokenizer as one text.
CHUNK_BYTES = 3 << 20
AT_ONCE = 64
#: White space of one byte.
_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: First bytes of two-byte characters, but for 0xC2, which also begins two kinds of white space.
_LETTER_PAIR = byte_class((0xC3, 0xDF))


def byte_characters() -> list[str]:
    """The character that spells each byte: itself where it is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def tokenizer_of_ranks(path: str) -> str:
    """A tokenizer definition (JSON) from a file of base64 tokens and their ranks.

    Such a file joins any two neighbours whose bytes together are a token, the lowest
    rank first; so every way to cut a token in two becomes a merge of that token's rank.
    """
    spelled = byte_characters()
    with open(path, "rb") as file:
        ranks = {"".join(spelled[byte] for byte in base64.b64decode(token)): int(rank) for token, rank in map(bytes.split, file)}
    merges = [
        (token[:cut], token[cut:])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab=ranks, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


def default_tokenizer() -> str:
    """The multilingual byte-level vocabulary in the folder TOKENIZER_DIR."""
    return tokenizer_of_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@lru_cache(maxsize=2)
def _loaded(definition: str) -> tuple[Tokenizer, pa.LargeBinaryArray, np.ndarray]:
    """The tokenizer, the bytes of every id and their lengths; kept for the worker's next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    bytes_of = {character: byte for byte, character in enumerate(byte_characters())}
    texts = [b""] * (1 + max(tokenizer.get_vocab().values()))
    for token, number in tokenizer.get_vocab().items():
        texts[number] = bytes(bytes_of[c] for c in token) if all(c in bytes_of for c in token) else token.encode()
    return tokenizer, pa.array(texts, pa.large_binary()), np.array([len(t) for t in texts])


def _parts(chunk: Chunk) -> np.ndarray:
    """Where texts are cut: at their beginnings and at white space right after anything else."""
    data = chunk.data
    solid = (data < 0x80) & ~_SPACE[data]
    solid[1:] |= _LETTER_PAIR[data[:-1]]
    cut = np.zeros(len(data), bool)
    cut[1:] = _SPACE[data[1:]] & solid[:-1]
    cut[chunk.offsets[chunk.offsets < len(data)]] = True
    return np.flatnonzero(cut)


def _part_tokens(definition: str, parts: pa.StringArray) -> pa.ListArray:
    """The token ids of each part.

    A part that begins with white space and doesn't end in it has the same tokens
    between others of its kind, so the tokenizer gets many of these as one text.
    """
    tokenizer, _, lengths = _loaded(definition)
    texts = parts.to_pylist()
    joins = np.array([text[0] in " \t\n\v\f\r" and not text[-1].isspace() for text in texts], bool)
    order, alone = np.argsort(joins, kind="stable"), int((~joins).sum())
    moved = [texts[i] for i in order]
    joined = moved[:alone] + ["".join(moved[i : i + AT_ONCE]) for i in range(alone, len(moved), AT_ONCE)]
    ids = array("i")
    for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
        ids.extend(found.ids)
    sizes = np.asarray(pc.binary_length(parts))[order]
    ends = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum(sizes)) + 1
    own = pa.ListArray.from_arrays(pa.array(np.insert(ends, 0, 0), pa.int32()), pa.array(np.asarray(ids, np.int32)))
    return own.take(pa.array(np.argsort(order)))


def encode_chunk(definition: str, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts, the characters each token begins and ends in, and where each text's tokens begin."""
    _, _, lengths = _loaded(definition)
    cuts = _parts(chunk)
    borders = np.append(cuts, len(chunk.data)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(borders), pa.py_buffer(chunk.data)).dictionary_encode()
    own = _part_tokens(definition, parts.dictionary)
    ids = np.asarray(own.take(parts.indices).flatten())
    counts = np.asarray(own.value_lengths())[np.asarray(parts.indices)]
    rows = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(cuts, chunk.offsets)].astype(np.int32)

    until = np.cumsum(lengths[ids])
    characters = np.cumsum((chunk.data & 0xC0) != 0x80, dtype=np.int32)
    before = np.repeat(np.concatenate([[0], characters])[chunk.offsets[:-1]], np.diff(rows))
    return ids, characters[until - lengths[ids]] - 1 - before, characters[until - 1] - before, rows


def _encoder(definition: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text"), CHUNK_BYTES):
                *columns, rows = encode_chunk(definition, chunk)
                lists = [pa.ListArray.from_arrays(pa.array(rows), pa.array(c, pa.int32())) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(chunk.first, chunk.rows), *lists], ["id", "token_ids", "starts", "ends"]
                )

    return encode


def encoded(texts: DataFrame, definition: str) -> DataFrame:
    """``id, token_ids, starts, ends`` for every row of ``texts`` (columns ``id``, ``text``).

    ``definition`` is a byte-level tokenizer as JSON that splits words from the white
    space after them.  ``starts`` and ``ends`` (excluded) are characters of the text.
    Null and empty texts have no tokens; strings of special tokens are text like any other.
    """
    ship_package(texts.sparkSession)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(
        _encoder(definition), f"id {kind}, token_ids array<int>, starts array<int>, ends array<int>"
    )


def decode_lists(texts: pa.LargeBinaryArray, lists: pa.ListArray) -> pa.LargeBinaryArray:
    """The joined bytes of each list of ids; null gives none."""
    counts = np.asarray(lists.value_lengths().fill_null(0))
    joined = texts.take(lists.flatten()).fill_null(b"")
    _, borders, data = joined.buffers()
    borders = np.frombuffer(borders, np.int64)[joined.offset : joined.offset + len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
    ends = borders[np.concatenate([[0], np.cumsum(counts)])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])


def decoded(tokens: DataFrame, definition: str) -> DataFrame:
    """``id, data, text`` for every row of ``tokens`` (columns ``id``, ``token_ids``).

    ``data`` are the bytes of all tokens together, so split characters come whole
    again.  In ``text``, bytes that make no character are U+FFFD.  Unknown ids are an error.
    """
    ship_package(tokens.sparkSession)
    kind = tokens.schema["id"].dataType.simpleString()
    texts = _loaded(definition)[1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = decode_lists(texts, batch.column("token_ids")).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), data], ["id", "data"])

    found = tokens.select("id", "token_ids").mapInArrow(decode, f"id {kind}, data binary")
    return found.withColumn("text", lossy_utf8(F.col("data")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every whole document, and of the bytes that its tokens give back."""
    definition = default_tokenizer()
    tokens = encoded(corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text"), definition)
    counted = F.struct(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    back = decoded(tokens.select(counted.alias("id"), "token_ids"), definition)
    return back.select("id.*", F.sha2("data", 256).alias("decoded_sha256"))
