"""Operators on small texts made for the tests, against plain Python versions of what they compute."""

import inspect
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tidewire.llm import sampled_pieces
from tidewire.llm.benchmark_overlap import benchmark_overlap
from tidewire.operators.components import components
from tidewire.llm.language import identify_languages
from tidewire.llm.near_copies import near_copy_groups
from tidewire.llm.personal_data import known_formats, masked, personal_spans
from tidewire.llm.quality import quality_scores
from tidewire.llm.sampled_pieces import read_pieces, sample_chunk, sampled_segmentations, vocabulary_bytes
from tidewire.llm.toxicity import toxicity_scores
from tidewire.llm.wordhash import mix64, text_chunks

ODD = [None, "", "   \n", "a", "...", "word " * 30000, "é漢😀 \\ <|x|>"]


def table(spark, rows, schema="id long, text string"):
    return spark.createDataFrame(rows, schema)


def words(rng, n, vocabulary=400):
    return [f"w{i}" for i in rng.integers(0, vocabulary, n)]


def copies(seed=1):
    """Texts in families whose members differ in few words, and odd ones."""
    rng, texts = np.random.default_rng(seed), list(ODD)
    for _ in range(25):
        base = words(rng, int(rng.integers(5, 300)))
        for _ in range(int(rng.integers(1, 7))):
            own = list(base)
            for at in rng.integers(0, len(own), int(len(own) * rng.choice([0, 0.01, 0.03, 0.06]))):
                own[at] = f"x{rng.integers(99)}"
            texts.append(" ".join(own).title() if rng.random() < 0.3 else " ".join(own))
    return list(enumerate(texts))


def brute_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        parts = (text or "").encode().lower().split()
        sets[i] = {tuple(parts[j : j + size]) for j in range(max(1, len(parts) - size + 1))} if parts else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copy_groups_equal_all_pairs(spark, size, percent):
    rows = copies()
    assert {tuple(r) for r in near_copy_groups(table(spark, rows), size, percent).collect()} == brute_groups(rows, size, percent)


def test_near_copy_groups_of_long_texts(spark):
    """Sizes on both sides of a power of two, just above and just below the threshold."""
    said = [f"w{i}" for i in range(6000)]
    cuts = [(0, 2000), (0, 2400), (700, 3100), (1300, 3700), (3000, 5000), (3100, 5150)]
    rows = [(i, " ".join(said[a:b])) for i, (a, b) in enumerate(cuts)]
    assert {tuple(r) for r in near_copy_groups(table(spark, rows)).collect()} == brute_groups(rows, 5, 80)


def test_near_copy_groups_of_no_rows(spark):
    assert near_copy_groups(table(spark, [])).count() == 0


def test_components_follow_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def brute_overlap(text, items, size):
    cut = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    own, hit, found = cut(text), set(), set()
    for item, said in items:
        parts = cut(said)
        for i in range(max(1, len(parts) - size + 1)) if parts and item is not None else ():
            window = parts[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_benchmark_overlap_equals_scan(spark):
    rng = np.random.default_rng(2)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([20, 13, 9, 1, 40])] + [(7, None), (8, "?!"), (None, "w1 w2"), (11, "ΑΣ'Α")]
    texts = [*ODD, *(" ".join(words(rng, 80)) for _ in range(10))]
    for i, said in items[:5]:
        texts += [f"w1, {said.upper()}! w2", " ".join(reversed(said.split())), said[: len(said) * 2 // 3] + "É"]
    texts.append("ΑΣ'Α")
    rows = list(enumerate(texts))
    found = benchmark_overlap(table(spark, rows, "doc_id long, text string"), table(spark, items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    assert got == {i: brute_overlap(text, items, 13) for i, text in rows}


def test_known_formats():
    # Invented addresses and numbers; the card number is the usual test one.
    text = "mail a.b@c-d.example now, 10.0.0.256 or 10.0.0.25, 4111 1111 1111 1111 and 4111111111111112, +1 (555) 010-0199."
    assert [(k, text[s:e]) for k, s, e in known_formats(text)] == [
        ("email", "a.b@c-d.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")
    ]


def test_patterns_find_unknown_formats(spark):
    # Invented numbers: the last one fails its checksum, so only its context tells what it is.
    cards = ["4111111111111111", "5500005555555559", "6011000990139424", "4012888888881881", "5105105105105100", "4111111111111112"]
    rows = [(i, f"the bill says cardno: {card} in the end") for i, card in enumerate(cards)] + [(9, None), (10, "the 123456789")]
    found = {r.id: [(s.kind, s.known) for s in r.spans] for r in personal_spans(table(spark, rows)).collect()}
    assert found == {**dict.fromkeys(range(5), [("card", True)]), 5: [("card", False)], 9: [], 10: []}
    clean = {r.id: r.text for r in masked(table(spark, rows)).collect()}
    assert clean[5] == "the bill says cardno: <CARD> in the end"
    assert clean[9] is None
    assert clean[10] == "the 123456789"


@pytest.mark.parametrize("space", [" ", "\u00a0", "\u3000\n", " " * 300])
def test_contexts_of_any_white_space_and_length(spark, space):
    # Invented numbers of over 128 digits, of which five are known through another word, and a very long context word.
    cards = ["4111111111111111", "5500005555555559", "6011000990139424", "4012888888881881", "5105105105105100"]
    word = "cardno" * 40 + ":"
    rows = [(i, f"pay {word}{space}{card} ok") for i, card in enumerate(cards)] + [(9, f"pay {word}{space}{'7' * 130} ok")]
    found = {r.id: [(s.kind, s.end - s.start) for s in r.spans] for r in personal_spans(table(spark, rows)).collect()}
    assert found == {**dict.fromkeys(range(5), [("card", 16)]), 9: [("card", 130)]}


def formats_by_pattern(text):
    """The known formats by plain patterns, each match checked afterwards."""

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, fine) in checks.items() for m in re.finditer(pattern, text) if fine(m[0])]


def test_known_formats_equal_plain_patterns():
    # Random strings of the signs that identifiers are made of.
    draw = random.Random(8)
    signs = ["a", "b.c", "@", "@", ".", "-", "+1", "+", " ", "(", ")", "4", "0", "255", "10.0.0.1", "4111111111111111", "é", "\n", "%"]
    for _ in range(20000):
        text = "".join(draw.choices(signs, k=draw.randrange(14)))
        assert known_formats(text) == formats_by_pattern(text), text


def test_known_identifiers_are_found_beside_other_numbers(spark):
    # The usual test card number, and an invented number before it that makes one long run of digits.
    rows = [(1, "paid by 4111111111111111 today"), (2, "paid by 1234567812345678 4111111111111111 today")]
    found = {r.id: [tuple(s) for s in r.spans] for r in personal_spans(table(spark, rows)).collect()}
    assert found == {1: [("card", 8, 24, True)], 2: [("card", 25, 41, False)]}
    assert {r.id: r.text for r in masked(table(spark, rows)).collect()}[2] == "paid by 1234567812345678 <CARD> today"


def test_patterns_lead_on_until_nothing_is_new(spark):
    # Invented numbers: each word is followed by five that the word before it led to, and by five more.
    cards = ["4111111111111111", "5500005555555559", "6011000990139424", "4012888888881881", "5105105105105100"]
    groups = [cards, *([f"{step}000000{i}" for i in range(5)] for step in range(1, 7))]
    said = [f"{word}: {name} ok" for word, pair in zip("abcdef", zip(groups, groups[1:])) for group in pair for name in group]
    found = personal_spans(table(spark, list(enumerate(said)))).collect()
    assert [r.id for r in found if [s.kind for s in r.spans] != ["card"]] == []


def test_patterns_are_counted_exactly(spark):
    # Invented addresses, chosen because a HyperLogLog sketch counts them all as one.
    names = ["10.0.10.231", "10.0.11.214", "10.0.11.228", "10.0.11.47", "10.0.15.91", "10-0-0-1729"]
    found = personal_spans(table(spark, [(i, f"host: {name} up") for i, name in enumerate(names)])).collect()
    assert {r.id: [(s.kind, s.known) for s in r.spans] for r in found} == {i: [("ip", i < 5)] for i in range(6)}


def test_language_of_held_out_texts(spark):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ßer"]}
    rng = np.random.default_rng(3)
    make = lambda lang: " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(40))
    labelled = spark.createDataFrame([(make(x), x) for x in sounds for _ in range(60)] + [("x", None), (None, "aa")], "text string, lang string")
    rows = [(i, make("aa" if i % 2 else "bb")) for i in range(40)] + [(100 + i, text) for i, text in enumerate([None, "", "12 !?"])]
    got = {r.id: r.lang_pred for r in identify_languages(table(spark, rows), labelled).collect()}
    assert got == {**{i: "aa" if i % 2 else "bb" for i in range(40)}, 100: "und", 101: "und", 102: "und"}
    assert {r.lang_pred for r in identify_languages(table(spark, rows), labelled.limit(0)).collect()} == {"und"}


def test_quality_and_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    good = lambda: " ".join(words(rng, 60)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in words(rng, 60))
    rows = table(spark, [(i, good() if i % 2 else bad()) for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD)])
    labelled = table(spark, [(good() if i % 2 else bad(), i % 2) for i in range(200)], "text string, label int")
    scores = {r.id: r.score for r in quality_scores(rows, labelled).collect()}
    assert len(scores) == 60 + len(ODD)
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(60))
    assert all(0 <= s <= 1 for s in scores.values())

    # "vex..." stands for an insult in this invented vocabulary.
    rude = lambda: " ".join([*words(rng, 50), f"vexor{rng.integers(9)}", "vexorum"])
    rows = table(spark, [(i, rude() if i % 2 else good()) for i in range(60)] + [(100, None)])
    toxic = table(spark, [(rude(),) for _ in range(60)], "text string")
    others = table(spark, [(rude() if i % 10 == 0 else good(),) for i in range(300)], "text string")
    scores = {r.id: r.score for r in toxicity_scores(rows, toxic, others, 0.1).collect()}
    assert sum((scores[i] >= 0.3) == bool(i % 2) for i in range(60)) >= 58
    assert {r.score for r in toxicity_scores(rows, toxic.limit(0), others, 0.1).collect()} == {0.0}


def test_segmentations_decode_and_differ(spark):
    rows = list(enumerate([*ODD, "the cat sat on the mat"]))
    found = sampled_segmentations(table(spark, rows), vocabulary_bytes(), samples=3).collect()
    assert all(r.decodes for r in found)
    assert {r.id for r in found} == {i for i, _ in rows}
    own = [tuple(r.piece_ids) for r in found if r.id == len(ODD)]
    assert len(own) == len(set(own)) == 3


def test_sampling_takes_little_memory_at_once():
    """Workers keep the memory that their largest chunk took, so it has to stay small in large batches."""
    rng, n = np.random.default_rng(5), 1000
    texts = [" ".join(words(rng, 300, 100_000)) for _ in range(n)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(texts), pa.array(range(n))], ["id", "text", "key"])
    at_once = inspect.signature(sampled_segmentations).parameters["chunk_bytes"].default
    found = sampled_pieces._sampler(vocabulary_bytes(), 2, at_once)(iter([batch]))
    rows = next(found).num_rows
    tracemalloc.start()
    try:
        rows += sum(part.num_rows for part in found)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
    assert rows == 2 * n


def test_every_piece_of_a_crowded_vocabulary_is_found(monkeypatch):
    """Hashes from a smaller range stand as close together as those of a far larger vocabulary."""
    hashes = sampled_pieces._hashes
    monkeypatch.setattr(sampled_pieces, "_hashes", lambda parts: hashes(parts) >> np.uint64(4))
    pieces = read_pieces(vocabulary_bytes())
    keys = pieces.keys[pieces.ids >= 0]
    assert (sampled_pieces._look_up(pieces, keys) == np.arange(len(keys))).all()


def test_segmentations_follow_their_probabilities():
    pieces, n = read_pieces(vocabulary_bytes()), 4000
    (chunk,) = text_chunks(pa.array(["abed in"] * n))
    found = sample_chunk(pieces, chunk, mix64(np.arange(n, dtype=np.uint64)), 2)
    chance = {tuple(ids): np.exp(p) for _, _, ids, p, _ in found}
    first = [tuple(ids) for _, turn, ids, _, _ in found if turn == 1]
    assert all(abs(first.count(ids) / n - p) < 0.03 for ids, p in chance.items())
