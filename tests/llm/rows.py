"""Small made-up documents for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n long, word string, key long"


def frame(spark, texts: dict[int | None, str | None]):
    """Documents with extra columns whose names the operators also use internally."""
    return spark.createDataFrame([(k, t, None, 7, "w", 1) for k, t in texts.items()], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Random words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary):x}" for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    """Missing, empty and blank texts, ties, odd characters and a very long text."""
    return {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: "\x1c é漢😀 \u2028x\x00", 7: prose(3, 30_000), 9: "a" * 20_000}
