"""Language-model scores against the plain word-count formula and their own probabilities."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.rows import frame, odd_texts, prose
from tunelens.llm.ppm_scoring import score_documents


ORDER = 3


class PlainModel:
    """The same model with a dictionary of contexts, one byte at a time."""

    def __init__(self, texts):
        self.seen = {}
        for text in texts:
            for context, byte in self.steps(text):
                for size in range(ORDER + 1):
                    self.seen.setdefault(context[ORDER - size :], Counter())[byte] += 1

    @staticmethod
    def steps(text):
        data = b"\xff" * ORDER + b" ".join((text or "").encode().lower().split()) + b"\xff"
        return [(data[i - ORDER : i], data[i]) for i in range(ORDER, len(data))]

    def chance(self, context, byte):
        chance, excluded = 1.0, set()
        for size in range(ORDER, -1, -1):
            seen = self.seen.get(context[ORDER - size :])
            if seen is None:
                continue
            left = sum(n for symbol, n in seen.items() if symbol not in excluded) + len(seen) + 1
            if byte in seen:
                return chance * seen[byte] / left
            chance, excluded = chance * (len(seen) + 1) / left, set(seen)
        return chance / max(1, 256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def test_chances_of_the_next_byte_add_up_to_one():
    model = PlainModel(["abracadabra", "abba", "cad"])
    for context in (b"\xff\xff\xff", b"abr", b"zzz", b"\xffca"):
        assert sum(model.chance(context, byte) for byte in range(256)) == pytest.approx(1)


@pytest.mark.parametrize("bits", [22, 6, 0])
def test_scores_equal_a_plain_model_whatever_is_broadcast(spark, bits):
    texts = odd_texts() | {20 + i: prose(i, 40) for i in range(40)} | {80 + i: "w\u00f6rter " * i + "aaaaaaaa" for i in range(20)}
    model = PlainModel([t for k, t in texts.items() if zlib.crc32(str(k).encode()) % 10])
    scored = score_documents(frame(spark, texts), order=ORDER, common_bits=bits, common_gram_bits=bits).collect()
    assert {r["doc_id"]: r["score"] for r in scored} == pytest.approx({k: model.score(t) for k, t in texts.items()})


def test_base_scores_follow_the_word_counts(spark):
    texts = odd_texts() | {20 + i: prose(i, 60) for i in range(40)}
    rows = {r["doc_id"]: r for r in score_documents(frame(spark, texts)).collect()}
    words = {k: (t or "").encode().lower().split() + [b"\n"] for k, t in texts.items()}
    counts = Counter(w for k, found in words.items() if zlib.crc32(str(k).encode()) % 10 for w in found)
    total = sum(counts.values())
    assert rows.keys() == texts.keys()
    for key, found in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in found)
        assert rows[key]["base_score"] == pytest.approx(base)
        assert (rows[key]["n_tokens"], rows[key]["n_known"]) == (len(found), sum(counts[w] > 0 for w in found))
        assert rows[key]["train_tokens"] == total and rows[key]["score"] < 0


def test_empty_table(spark):
    assert score_documents(frame(spark, {1: "a"}).limit(0)).count() == 0
