"""Sharding, chat formatting and vector search on small tables made for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewire.llm.chats import canonical_turns, formatted_chats, read_back, turns_of_rows
from tidewire.llm.shards import permuted, sharded, write_shards
from tidewire.llm.vector_search import largest_products, whole_numbers


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000, 4097])
def test_permutation(rows):
    assert sorted(permuted(np.arange(rows), rows, 3).tolist()) == list(range(rows))


def test_shards_are_even_gapless_and_repeatable(spark, tmp_path):
    rows = spark.createDataFrame([(i, "x") for i in range(100)] + [(5, "x")] * 30 + [(None, None)], "key long, text string")
    found = [sharded(part, "key", 7).collect() for part in (rows, rows.repartition(5))]
    assert sorted(map(str, found[0])) == sorted(map(str, found[1]))
    slots = {}
    for r in found[0]:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {18, 19}
    assert sharded(rows.limit(0), "key", 7).count() == 0
    write_shards(rows, "key", 7, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 131


def test_shards_keep_columns_of_any_name(spark):
    names = ["key", "hash", "read", "row", "_hash", "_read", "_part", "_place", "_before"]
    rows = spark.createDataFrame([tuple(range(i, i + len(names))) for i in range(20)], names)
    found = sharded(rows, "key", 3)
    assert found.columns == [*names, "shard", "slot"]
    assert sorted(r[:-2] for r in found.collect()) == sorted(tuple(r) for r in rows.collect())


def test_chats_of_all_layouts_read_back(spark):
    # Invented turns, some with the formatter's own control strings.
    hard = "a\\<|im_end|>\n<\\|im_start|>\\\\<|"
    rows = spark.createDataFrame(
        [
            (1, [("user", hard), ("assistant", None)], None, None, None, None),
            (2, None, [("human", "q"), ("gpt", hard)], None, None, None),
            (3, None, None, "s", "p", "r"),
            (4, None, None, None, "p", hard),
            (5, None, None, None, "p", None),
        ],
        "id int, messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>,"
        "system_prompt string, prompt string, response string",
    )
    made = formatted_chats(canonical_turns(rows, "id")).withColumn("back", read_back(F.col("formatted")))
    found = {r.id: r for r in made.collect()}
    said = {i: [tuple(t) for t in r.turns or ()] for i, r in found.items()}
    assert said == {
        1: [("user", hard), ("assistant", "")],
        2: [("user", "q"), ("assistant", hard)],
        3: [("system", "s"), ("user", "p"), ("assistant", "r")],
        4: [("user", "p"), ("assistant", hard)],
        5: [],
    }
    assert found[5].layout is None
    assert all(found[i].back == found[i].turns for i in range(1, 5))
    (span,) = found[3].loss_spans
    assert found[3].formatted[span.start : span.end] == "r"


def test_turns_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b", "y"), (1, 1, "a", None), (1, 2, "a", "z")], "conv_id int, turn int, role string, text string")
    assert [tuple(m) for m in turns_of_rows(rows).first().messages] == [("a", None), ("a", "z"), ("b", "y")]


def test_largest_products_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(300, 8)), np.repeat(rng.normal(size=(1, 8)), 150, 0)]) * 0.3
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (920, [float("inf")] * 8)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id long, v array<float>")
    made = rows.select("id", whole_numbers(F.col("v"), 64).alias("vector"))
    found = [tuple(r) for r in largest_products(made, F.col("id") % 20 == 0, 5).collect()]
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 64)
    expected = []
    for i in range(0, len(whole), 20):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(len(whole)), -scores)) if j != i][:5]
        expected += [(i, n, int(j), int(scores[j])) for n, j in enumerate(best, 1)]
    assert sorted(found) == sorted(expected)
    assert largest_products(made.limit(0), F.lit(True), 5).count() == 0
