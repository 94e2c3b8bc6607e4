"""Periodic runs against every period and start tried in turn."""

import random
import re

import pytest

from tidewire.llm.periodic_runs import periodic_runs


def runs_by_trying(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            shorter = (stretch[:-p] == stretch[p:] for p in range(1, period))
            if end + period - start >= max(least, 2 * period) and not any(shorter):
                found.append((start, end + period - start, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    """Few words repeated with several periods, some cut short, between white space of all kinds."""
    draw = random.Random(2)
    for _ in range(600):
        words = []
        while len(words) < draw.randrange(1, 70):
            words += draw.choices("ab" if draw.random() < 0.6 else ["a", "A", "é", "word"], k=draw.randrange(1, 9)) * draw.choice([1, 1, 2, 3, 5])
            words = words[: len(words) - draw.randrange(2)]
        yield draw.choice([" ", "  ", "\n", "\t\v"]).join(words) + draw.choice(["", " "])


@pytest.mark.parametrize("least", [12, 5, 2])
def test_runs_equal_all_periods_tried(spark, least):
    texts = [None, "", " ", "one", "a " * 20000, "no break " * 3, *made_up_texts()]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    found = {r.id: r for r in periodic_runs(rows, least).collect()}
    assert len(found) == len(texts)
    assert [tuple(r) for r in found[4].runs] == [(0, 20000, 1)] and found[4].collapsed == "a"
    for i, text in enumerate(texts):
        if i == 4:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_trying(words, least)
        assert [tuple(r) for r in found[i].runs] == runs
        repeats = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(word for at, word in enumerate(words) if at not in repeats)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "id string, text string, runs int")).count() == 0
