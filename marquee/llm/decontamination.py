"""Benchmark decontamination: passages of benchmark items inside documents.

Texts are compared as words. Every item is cut into windows of consecutive words, and a
Wu-Manber search finds all windows at once: a table of word pairs says how far the search
may jump, the last pair of a window selects the few windows to test, and a direct
comparison confirms each occurrence. A document without benchmark text is read in jumps
of almost a whole window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents
from marquee.sources.tables import table_path

FOUND = "n_words long, hits array<struct<start int, end int>>, items array<string>"

#: ASCII letters in lower case, digits and all bytes from 128 stay; the rest separates words.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII digits, ASCII letters in lower case and any other characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class WindowSearch:
    """All windows of one length, searched for together."""

    def __init__(self, length: int, windows: dict[tuple, set[str]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.tests: dict[tuple, list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), length - end)
            self.tests[window[-self.block :]].append((list(window), items))

    def find(self, words: list[bytes]):
        """Yield ``(start, items)`` for each occurrence."""
        end, block, length, shift = self.length, self.block, self.length, self.shift
        while end <= len(words):
            key = tuple(words[end - block : end])
            if step := shift.get(key, self.jump):
                end += step
                continue
            for window, items in self.tests[key]:
                if words[end - length : end] == window:
                    yield end - length, items
            end += 1


def searches(items: list[tuple[str, str | None]], window: int) -> list[WindowSearch]:
    """One search for full windows and one for each length of shorter items. An item without
    words has no window; items with equal text are found together."""
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(words_of(text))
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size][words[start : start + size]].add(item)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def _search(text: str | None, tables: list[WindowSearch]) -> tuple:
    words, hits, items = words_of(text), [], set()
    for table in tables:
        for start, named in table.find(words):
            items |= named
            hits.append((start, start + table.length))
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return len(words), [tuple(x) for x in merged], sorted(items)


def _blocks(benchmark: DataFrame, block_chars: int) -> list[list[tuple[str, str | None]]]:
    """The benchmark in parts of about ``block_chars`` characters, each small enough to be
    held by every task."""
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // block_chars
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [[(r.item_id, r.text) for r in items.filter(part == k).toLocalIterator()] for k in range(parts)]


def _found(text: Column, items: list[tuple[str, str | None]], window: int) -> Column:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = searches(shared.value, window)
        for texts in batches:
            yield pd.DataFrame([_search(t, tables) for t in texts], columns=["n_words", "hits", "items"])

    return search(text)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 16_000_000
) -> DataFrame:
    """``docs`` with a column ``overlap``: ``n_words``, ``n_hit`` (words inside any occurrence
    of a benchmark window), ``hits`` (those stretches, by word) and ``items`` (ids as text,
    sorted). ``benchmark`` has ``item_id`` and ``text``; rows that lack either are ignored.

    A null or empty text has no words and no hits. Equal rows get equal results, and with an
    empty benchmark nothing is hit. Other columns pass through. A benchmark of more than
    ``block_chars`` characters is searched for in parts, one pass over the documents each.
    """
    parts = _blocks(benchmark, block_chars)
    if len(parts) == 1:
        found = docs.withColumn("overlap", _found(F.col("text"), parts[0], window))
    else:
        key = F.xxhash64("text").alias("text_key")
        passes = [docs.select(key, _found(F.col("text"), part, window).alias("o")) for part in parts]
        one = reduce(DataFrame.unionAll, [p.groupBy("text_key").agg(F.first("o").alias("o")) for p in passes])
        whole = one.groupBy("text_key").agg(
            F.struct(
                F.max("o.n_words").alias("n_words"),
                F.array_sort(F.flatten(F.collect_list("o.hits"))).alias("hits"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("o.items")))).alias("items"),
            ).alias("overlap")
        )
        found = docs.withColumn("text_key", key).join(whole, "text_key").drop("text_key")
    # stretches are sorted by start, so each adds what lies beyond the furthest end so far
    hit = F.aggregate(
        "overlap.hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, h: F.struct(
            (a.n + F.greatest(h.end - F.greatest(h.start, a.end), F.lit(0))).alias("n"),
            F.greatest(a.end, h.end).alias("end"),
        ),
        lambda a: a.n.cast("long"),
    )
    return found.withColumn("overlap", F.col("overlap").withField("n_hit", hit))


def is_contaminated(overlap: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies inside benchmark text."""
    return (overlap.n_hit > 0) & (share * overlap.n_hit >= overlap.n_words)


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found."""
    docs = documents(spark, location).select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(table_path(location, "benchmark")))
    overlap = F.col("overlap")
    return found.select(
        "doc_id",
        overlap.n_words.alias("n_words"),
        overlap.n_hit.alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )
