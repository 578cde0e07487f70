"""Fill-in-the-middle samples: texts whose middle is moved behind what follows it.

A text is cut at two line ends. A mark goes before each part, and neighbouring parts change
places inside the same buffer by reversing each and then both. The same exchange, done again,
gives the text back byte for byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

SAMPLE = "n long, form string, prefix_chars long, middle_chars long, output binary"


def _reverse(buffer: np.ndarray) -> None:
    half = len(buffer) // 2
    left = buffer[:half].copy()
    buffer[:half] = buffer[::-1][:half]
    buffer[len(buffer) - half :] = left[::-1]


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:cut`` and ``cut:end`` in place."""
    block = np.frombuffer(buffer, "uint8")[start:end]
    _reverse(block[: cut - start])
    _reverse(block[cut - start :])
    _reverse(block)


def line_ends(text: bytes) -> np.ndarray:
    """The places where lines end, 0 first; a last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, "uint8") == 10) + 1
    rest = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, rest]).astype("int64")


def _chars(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, "uint8") & 0xC0 != 0x80))


def infill(text: bytes, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple:
    """One sample as in ``SAMPLE``, from four whole numbers drawn for the text."""
    ends = line_ends(text)
    n = len(ends) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rate:
        return n, "plain", None, None, text
    first, second = (int(ends[i]) for i in sorted(d % (n + 1) for d in draws[:2]))
    chars = _chars(text[:first]), _chars(text[first:second])
    buffer = bytearray(text)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return n, form, *chars, bytes(buffer)


def original(output: bytes, form: str) -> bytes:
    """The text that a sample was made from."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        place = buffer.index(mark)
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def fill_in_middle(text: Column, key: Column, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> Column:
    """A struct of ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix first, for ``suffix_first`` of 100)
    or 'plain' (text left as it is): empty and null texts, texts that hold a mark, and all but
    ``rate`` of 100. ``seed`` and ``key`` alone decide on cuts and form, so repeated rows come out
    alike; a null key counts as an empty one. Work and memory grow with the length of one text."""

    @F.pandas_udf(SAMPLE)
    def samples(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for content, name in zip(texts, keys):
            digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
            draws = tuple(int(digest[i : i + 8], 16) for i in range(0, 32, 8))
            rows.append(infill(bytes(content), draws, rate, suffix_first))
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    found = samples(F.coalesce(text, F.lit("")).cast("binary"), F.coalesce(key.cast("string"), F.lit("")))
    return found.withField("output", found["output"].cast("string"))


def restored(sample: Column) -> Column:
    """The exact text that a sample of :func:`fill_in_middle` was made from; '' for a null text."""

    @F.pandas_udf("binary")
    def originals(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(bytes(o), f) for o, f in zip(outputs, forms)], dtype=object)

    return originals(sample["output"].cast("binary"), sample["form"]).cast("string")


def document_infilling(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's sample and of the text rebuilt from it."""
    docs = documents(spark, location).select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("sample"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", "sample.n", "sample.form", "sample.prefix_chars", "sample.middle_chars",
        digest(F.col("sample.output")).alias("output_sha256"), digest(restored(F.col("sample"))).alias("restored_sha256"),
    )
