"""Licenses named or quoted in documents, against a plain search of the words."""

from __future__ import annotations

import random
import re

from tests.llm.rows import frame, odd_texts, prose
from tunelens.llm.license_scan import scan_licenses
from tunelens.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower().decode())


def _places(words: list[str], phrase: str) -> list[int]:
    sought = phrase.split()
    return [at for at in range(len(words)) if words[at : at + len(sought)] == sought]


def test_phrases_equal_a_search_of_all_places(spark):
    """The texts mix the words of the phrases; they are made up for the test."""
    pick = random.Random(3)
    parts = ["MIT", "license", "License.", "apache", "general", "public", "GENERAL-public", "é", "mit/license", "licensé", "\x00"]
    texts = odd_texts() | {100 + n: " ".join(pick.choices(parts, k=pick.randrange(40))) for n in range(200)}
    docs = frame(spark, texts | {None: "the MIT license"})
    rows = scan_licenses(docs.union(docs)).collect()
    assert len(rows) == 2 * (len(texts) + 1)
    for row in rows:
        words = _words(texts.get(row["doc_id"], "the MIT license"))
        want = sorted((at, label) for label, phrase in PHRASES for at in _places(words, phrase))
        assert row["n_words"] == len(words)
        assert sorted((span["start"], span["label"]) for span in row["spans"] if span["phrase"]) == want
    assert scan_licenses(docs.limit(0)).count() == 0


def test_changed_notices_are_found_where_they_stand(spark):
    pick = random.Random(11)
    texts, want = {}, {}
    for number, (label, notice) in enumerate(NOTICES):
        words = _words(notice)
        if len(words) > 30:
            words[len(words) // 3] = "changed"
            words.insert(len(words) // 2, "added")
            del words[-len(words) // 5]
        before = pick.randrange(200)
        texts[number] = f"{prose(number, before)} {' '.join(words)} {prose(-number, 50)}"
        want[number] = (label, before)
    texts[1000] = "The software may be used, copied and sold by any person subject to the following conditions."
    rows = {r["doc_id"]: r["spans"] for r in scan_licenses(frame(spark, texts)).collect()}
    for number, (label, start) in want.items():
        spans = [span for span in rows[number] if not span["phrase"]]
        assert {(span["label"], span["start"]) for span in spans} == {(label, start)}, rows[number]
    assert rows[1000] == []
