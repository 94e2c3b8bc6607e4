"""Byte-level tokens against another library, their places, and the way back."""

import base64
import os
import random

import tiktoken
from pyspark.sql import functions as F

from tidewire.llm.byte_tokens import decoded, default_tokenizer, encoded

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def other_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    """Random mixtures of letters, signs, several kinds of white space and characters of one to four bytes."""
    draw = random.Random(5)
    signs = ["a", "the", "é", "ß", "п", "語", "😀", "'s", "'", " ", " ", "  ", "\n", "\t", " ", "\u0085", "　", " ", "7", "-", "́", "\0"]
    return ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(3000)]


def test_tokens_equal_the_other_library_and_decode(spark):
    texts = [None, "", " ", "<|endoftext|>", "word " * 50000, "x" * 5000, *made_up_texts()]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    definition, other = default_tokenizer(), other_library()
    tokens = encoded(rows, definition)
    found = {r.id: r for r in tokens.collect()}
    back = {r.id: r for r in decoded(tokens, definition).collect()}
    assert len(found) == len(back) == len(texts)
    for i, text in enumerate(text or "" for text in texts):
        assert found[i].token_ids == other.encode_ordinary(text)
        assert bytes(back[i].data) == text.encode() and back[i].text == text
        for token, start, end in zip(found[i].token_ids, found[i].starts, found[i].ends, strict=True):
            own = other.decode_single_token_bytes(token)
            assert own in text[start:end].encode() and len(own) > len(text[start + 1 : end - 1].encode())


def test_split_characters(spark):
    definition = default_tokenizer()
    tokens = encoded(spark.createDataFrame([("k", "a\U00013000")], "id string, text string"), definition)
    row = tokens.first()
    assert len(row.token_ids) > 2 and {(s, e) for s, e in zip(row.starts[1:], row.ends[1:], strict=True)} == {(1, 2)}
    cut = decoded(tokens.withColumn("token_ids", F.slice("token_ids", 1, 2)), definition).first()
    assert cut.text.startswith("a") and set(cut.text[1:]) == {"�"}


def test_no_rows_and_missing_lists(spark):
    definition = default_tokenizer()
    none = spark.createDataFrame([], "id long, text string, token_ids string")
    assert encoded(none, definition).count() == 0
    lists = spark.createDataFrame([(1, None), (2, []), (3, [None])], "id long, token_ids array<int>")
    assert [bytes(r.data) for r in decoded(lists, definition).collect()] == [b"", b"", b""]
