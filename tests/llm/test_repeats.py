"""Removal of repeated passages against a plain search, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import repeats


def plain_removal(docs, length):
    """Kept bytes and number of removed spans by id."""
    first, out = {}, {}
    for doc_id, text in sorted(docs):
        content = (text or "").encode()
        gone = [False] * len(content)
        for i in range(len(content) - length + 1):
            if first.setdefault(content[i : i + length], doc_id) != doc_id:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(content, gone) if not g)
        out[doc_id] = (len(content), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept)
    return out


@pytest.fixture(scope="module")
def texts():
    random.seed(4)
    pieces = ["".join(random.choices("abcdé 😀\x00", k=random.randint(20, 120))) for _ in range(40)] + ["ab" * 60, "\n" * 90]
    made = ["".join(random.choices(pieces, k=random.randint(1, 6))) for _ in range(300)]
    # the same passage with another end in every text
    made += ["a passage that very many documents hold, word for word, " + str(random.random()) for _ in range(200)]
    return [None, "", "short", "a" * 49, "a" * 50, "a" * 51, *made, *made[:20]]


@pytest.mark.parametrize("most", [3, repeats.MOST])
def test_parts_cover_what_earlier_documents_hold(spark, texts, most):
    docs = list(enumerate(texts))
    random.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    gone = {doc_id: set() for doc_id, _ in docs}
    for r in repeats.repeated_parts(frame, most=most).collect():
        gone[r.doc_id].update(range(r.start, r.start + r.size))
    assert {i: len(g) for i, g in gone.items()} == {i: row[1] for i, row in plain_removal(docs, 50).items()}


def test_documents_lose_repeated_bytes_only(spark, texts):
    frame = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, kept binary")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(frame).collect()}
    assert found == plain_removal(enumerate(texts), 50)


def test_passages_are_merged_a_share_at_a_time(spark, texts, monkeypatch):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").filter("text is not null").select("doc_id", F.col("text").cast("binary")).coalesce(1)
    rows = lambda: sorted((r.anchor, bytes(r.passage), bytes(r.places)) for r in repeats._shared_passages(frame, 50).collect())
    whole = rows()
    monkeypatch.setattr(repeats, "AT_ONCE", 100)
    assert len(whole) > 200 and rows() == whole


def test_odd_rows(spark):
    text = "b" * 60
    frame = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(frame).collect())
    assert found == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 60)]
    assert repeats.without_repeats(frame.limit(0)).collect() == []


def test_passages_of_a_long_text_meet_at_piece_borders():
    random.seed(6)
    text = random.randbytes(repeats.PIECE + 5000).replace(b"\xff", b"a")
    starts, sizes, *_ = repeats.passages(text, np.array([len(text)]), 50)
    covered = [i for start, size in zip(starts.tolist(), sizes.tolist()) for i in range(start, start + size - 49)]
    assert covered == list(range(len(text) - 49))
