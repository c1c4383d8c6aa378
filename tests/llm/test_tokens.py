"""Token ids against the tokenizer libraries themselves."""

import hashlib
import os
import random
import zlib
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.rows import frame, odd_texts
from tunelens.llm import byte_bpe, token_files
from tunelens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, parse_ranks, with_token_ids
from tunelens.llm.token_files import read_checksums, write_token_files


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return parse_ranks(file.read())


def made_up_texts():
    pick = random.Random(2)
    return ["".join(pick.choice(" ab\n\t'sé漢😀\x1c1!") for _ in range(200)) for _ in range(50)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts() | {100 + i: text for i, text in enumerate(made_up_texts())}
    rows = encode_texts(frame(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = {r["doc_id"]: r["token_ids"] for r in with_token_ids(frame(spark, texts), ranks).collect()}
    assert kept[1] is None and kept[2] == [] and kept[4] == library.encode_ordinary("one")


def test_whole_buckets_merge_like_single_places(ranks):
    bpe = ByteBpe(ranks)
    pieces = [text.encode() for text in made_up_texts()] + [b"a" * 999]
    for whole, single in zip(bpe.merge(pieces), bpe.merge(pieces, leftmost_only=True), strict=True):
        assert whole.tolist() == single.tolist()


def test_a_merge_that_opens_a_lower_rank():
    """Made-up ranks in an order that no training gives: 'abc' ranks below 'ab'."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abca": 256, b"ab": 300, b"ca": 299}
    bpe = ByteBpe(ranks)
    assert [x.tolist() for x in bpe.merge([b"abcab"])] == [x.tolist() for x in bpe.merge([b"abcab"], leftmost_only=True)]


def test_token_files_hold_every_id_in_key_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        write_token_files(frame(spark, odd_texts()), file.read(), str(tmp_path / "tokens"), 3)
    rows = {r["doc_id"]: r for r in read_checksums(spark, str(tmp_path / "tokens")).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for key, text in sorted(odd_texts().items()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (rows[key]["start"], rows[key]["n_tokens"]) == (start, len(ids))
        assert rows[key]["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)


def _threads_started() -> int:
    """How many threads a process has more after it has met new words in a task."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files._worker_words(file.read())
    before = len(os.listdir("/proc/self/task"))
    words.encode(pa.array([" ".join(f"word{i}" for i in range(5000))]))
    return len(os.listdir("/proc/self/task")) - before


def test_a_task_tokenizes_without_threads_of_its_own(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as fresh:
        assert fresh.submit(_threads_started).result() == 0


def test_marks_and_case_make_no_new_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.WordIds(file.read())
    text = "The end. END, end; it's isn't, a=\u0338b <|endoftext|>! e\u0301. É,"
    ids, _ = words.encode(pa.array([text]))
    assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"end", "."} <= set(words.places) and not {"END,", "end.", "end;"} & set(words.places)


def test_a_full_table_gives_the_same_ids(monkeypatch, ranks):
    """Tables that start anew for every lot of texts lose nothing."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.WordIds(file.read())
    texts = [*made_up_texts(), "", "one two one"]
    want = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    bpe = ByteBpe(ranks)
    packed = list(bpe.encode_texts(texts))
    monkeypatch.setattr(token_files, "_KEPT_BYTES", -1)
    monkeypatch.setattr(byte_bpe, "_KEPT_BYTES", -1)
    monkeypatch.setattr(byte_bpe, "_CHARS_AT_ONCE", 300)
    for _ in range(2):
        ids, ends = words.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == want
        assert list(bpe.encode_texts(texts)) == packed


def test_repeated_rows_and_empty_tables(spark, tmp_path, ranks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = frame(spark, {1: "one two", 2: None})
    for name, rows, count in (("twice", docs.union(docs), 4), ("none", docs.limit(0), 0)):
        write_token_files(rows, tokenizer, str(tmp_path / name), 2)
        assert read_checksums(spark, str(tmp_path / name)).count() == count
        assert encode_texts(rows, ranks).count() == count
        assert with_token_ids(rows, ranks).columns == [*docs.columns, "token_ids"]
