"""Spelling variants against a comparison of all pairs. The words are made up for the test."""

from __future__ import annotations

import random

from ballotlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def variants(spark, counts: dict[str, int]) -> set[tuple]:
    return {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    dice = random.Random(3)
    words = {"".join(dice.choice("abÿ") for _ in range(dice.randint(5, 7))): dice.choice([3, 3, 6, 12, 24, 50]) for _ in range(250)}
    words |= {"é" * 3000: 3, "é" * 2999: 9, "é" * 2998 + "a": 18, "alone": 4}
    assert variants(spark, words) == expected(words)


def test_many_words_that_share_a_half_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 16)
    monkeypatch.setattr(spelling, "MOST_WORDS", 32)
    words = {f"prefix{a}{b}{c}": 3 + 5 * (a == b == c) for a in "abcde" for b in "abcde" for c in "abcde"}
    assert variants(spark, words) == expected(words)


def test_words_are_runs_of_letters_of_whole_texts(spark):
    rows = [(1, "Élan élan ÉLAN word5Words WORDS"), (2, "words élan " * 3), (3, None), (4, ""), (4, "1234 five")]
    counted = spelling.count_words(spark.createDataFrame(rows, "word int, text string"), 4, 2)
    assert {tuple(r) for r in counted.collect()} == {("élan", 4), ("Élan", 2), ("words", 5)}


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
