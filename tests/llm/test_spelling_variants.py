"""Spelling groups against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.rows import frame, odd_texts
from tunelens.llm.spelling_variants import count_words, group_variants, near_words


def _one_edit(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    return len(one) + 1 == len(other) and any(other[:i] + other[i + 1 :] == one for i in range(len(other)))


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    """Each word's form, root, count, number of near words and the form's count."""
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            form[word] = best
    groups = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        best = form.get(word)
        groups[word] = (best, root, n, len(near[word]), counts.get(best))
    return groups


def _counts() -> dict[str, int]:
    """Words of few letters and edited copies of them, short ones included; made up for the test."""
    pick = random.Random(7)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 9))) for _ in range(150)}
    for word in sorted(words):
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]}
    return {word: pick.choice((3, 3, 4, 6, 8, 20, 50, 400)) for word in sorted(words - {""})}


def test_groups_equal_a_comparison_of_all_words(spark):
    counts = _counts()
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(rows) == len(counts) and got == plain_groups(counts)
    assert sum(form is not None and form != root for form, root, *_ in got.values()) > 20


def test_words_are_counted_in_whole_texts(spark):
    texts = odd_texts() | {20: "Élan élan ELAN elan×2 x", 21: "elan-ELAN"}
    docs = frame(spark, texts)
    rows = {r["word"]: r["n"] for r in count_words(docs.union(docs)).collect()}
    want = Counter({"Élan": 2, "élan": 2, "elan": 6, "elan×": 2, "x": 4, "one": 4, "é": 2, "a" * 20_000: 2})
    assert {word: rows[word] for word in want} == want
    assert count_words(docs.limit(0)).count() == 0
    assert group_variants(count_words(docs.limit(0))).count() == 0
    assert group_variants(spark.createDataFrame([(None, 3), ("hello", 3)], "word string, n long")).count() == 1


def test_no_pieces_of_words_pass_through_the_driver(spark):
    pairs = near_words(spark.createDataFrame([("hello", 9), ("hallo", 3)], "word string, n long"))
    assert {(r["word"], r["near"]) for r in pairs.collect()} == {("hello", "hallo"), ("hallo", "hello")}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
