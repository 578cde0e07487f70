"""Fill-in-the-middle samples against plain slicing, on texts made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from marquee.llm import infilling

TEXTS = [None, "", "\n", "\n\n\n", "one line", "é\n😀\nlast", "a<M>b\nc", "x<\nP>\n<P\n>", "same\nrow", "same\nrow", "long line\n" * 30_000]


def plain_sample(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    first, middle, last = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(lines), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


def test_samples_equal_plain_slicing_and_give_the_text_back(spark):
    random.seed(3)
    texts = TEXTS + ["".join(random.choices(["a", "é", "\n", "<", "P>", " "], k=random.randint(1, 30))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sample = infilling.fill_in_middle(F.col("text"), F.col("doc_id"))
    rows = docs.select("doc_id", "text", sample.alias("s")).withColumn("back", infilling.restored(F.col("s"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row.s) == plain_sample(row.doc_id, row.text or "")
        assert row.back == (row.text or "")


def test_rate_and_order_are_parameters_and_a_null_key_counts_as_empty(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc")] * 2 + [(i, "a\nb\nc") for i in range(50)], "doc_id long, text string")
    sample = lambda **options: infilling.fill_in_middle(F.col("text"), F.col("doc_id"), **options)
    rows = docs.select(sample(rate=0).alias("none"), sample(suffix_first=0).alias("psm"), sample(suffix_first=100).alias("spm")).collect()
    assert {r.none.form for r in rows} == {"plain"} and {r.psm.form for r in rows} == {"psm"} and {r.spm.form for r in rows} == {"spm"}
    assert rows[0].psm == rows[1].psm
    assert docs.limit(0).select(sample().alias("s")).collect() == []


def test_rotation_exchanges_neighbouring_blocks():
    for cut in range(8):
        buffer = bytearray(b"-abcdefg-")
        infilling.rotate(buffer, 1, 1 + cut, 8)
        assert buffer == b"-" + b"abcdefg"[cut:] + b"abcdefg"[:cut] + b"-"
