"""Spelling variants against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from epiframe.llm.spelling import choose_pivots, count_words, near_words, spelling_variants, word_runs


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aß漢𝒳"])
def test_near_words_are_all_pairs_one_edit_apart(spark, letters):
    draw = random.Random(5)
    words = sorted({"".join(draw.choices(letters, k=draw.randint(4, 7))) for _ in range(250)} | {"a" * 4, "a" * 5})
    found = near_words(spark.createDataFrame([(w, 9) for w in words], "word string, n long")).collect()
    expected = {p for a, b in combinations(words, 2) if _one_edit(a, b) for p in ((a, b), (b, a))}
    assert len(found) == len(expected)
    assert {(r.word, r.near) for r in found} == expected


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(2)
    for _ in range(300):
        places = sorted(draw.sample(range(12), draw.randint(3, 8)))
        cost = [draw.randint(1, 6) for _ in places]
        price = dict(zip(places, cost, strict=True))
        a, b = choose_pivots(places, cost)
        assert b - a >= 2
        assert price[a] + price[b] == min(price[x] + price[y] for x, y in combinations(places, 2) if y - x >= 2)


def test_forms_ties_and_chains(spark):
    words = [
        ("colour", 1000), ("colours", 200), ("coloursy", 40),  # a chain to the commonest word
        ("planet", 50), ("planex", 10), ("planey", 50),  # two forms equally common
        ("bridge", 10), ("bridgi", 49),  # not five times as common
        ("lonely", 5),
    ]
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame(words, "word string, n long")).collect()}
    assert len(rows) == len(words)
    assert tuple(rows["coloursy"]) == ("coloursy", "colours", "colour", 40, 1, 200)
    assert tuple(rows["colours"]) == ("colours", "colour", "colour", 200, 2, 1000)
    assert tuple(rows["planex"]) == ("planex", "planet", "planet", 10, 2, 50)
    assert tuple(rows["bridge"]) == ("bridge", None, "bridge", 10, 1, None)
    assert tuple(rows["lonely"]) == ("lonely", None, "lonely", 5, 0, None)


def test_words_come_from_whole_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Straße-STRASSE strasse 4strasse", 7), (1, "strasse", 7), (None, "Strasse ÉCOLES", 7), (2, None, 7), (3, "", 7)],
        "doc_id long, text string, run long",
    )
    words = count_words(word_runs(docs), min_count=1)
    assert {tuple(r) for r in words.collect()} == {("straße", 1), ("strasse", 5), ("Écoles", 1)}
    assert spelling_variants(count_words(word_runs(docs.limit(0)))).count() == 0
