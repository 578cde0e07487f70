"""Packing of documents into training sequences of several permitted lengths.

Variable-capacity best fit: documents go from long to short into the fullest open sequence
that still has room. If none has, a new one is opened in the length that costs least for
each token that can still come to fill it, and at the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents

#: Permitted lengths of a training sequence.
CAPACITIES = (1024, 2048, 4096, 8192)

PACKED = (
    "capacity int, used int, doc_ids array<bigint>, "
    "segments array<struct<doc_id bigint, start bigint, length int>>"
)


def pack_lengths(items: list[tuple], costs: dict[int, float]) -> list[tuple[int, int, list]]:
    """Pack ``(length, *rest)`` items into bins; returns ``(capacity, used, items)`` for each.
    ``costs`` has the cost of a bin for every permitted capacity; no item may be longer than
    the largest. Items of equal length go in the order of the rest of their tuples."""
    sizes = sorted(costs)
    left = sum(item[0] for item in items)
    room: list[tuple[int, int]] = []  # of bins that aren't full: what is free, and which bin
    bins: list[tuple[list, int]] = []
    for item in sorted(items, key=lambda x: (-x[0], x[1:])):
        at = bisect_left(room, (item[0], -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min((c for c in sizes if c >= item[0]), key=lambda c: (costs[c] / max(1, min(c, left)), -c))
            k = len(bins)
            bins.append(([], free))
        bins[k][0].append(item)
        left -= item[0]
        insort(room, (free - item[0], k))
    packed = []
    for inside, _ in bins:
        used = sum(item[0] for item in inside)
        packed.append((next(c for c in sizes if c >= used), used, inside))
    return packed


def pack_sequences(
    docs: DataFrame,
    length: Column,
    capacities: tuple[int, ...] = CAPACITIES,
    overhead: float = 64,
    block_rows: int = 50_000,
) -> DataFrame:
    """One row for each training sequence: its ``capacity`` and ``used`` length, the ids of the
    documents in it, and its ``segments``, which say what part of which document stands there.

    ``length`` is the document's length in tokens. A document longer than the largest capacity
    is cut into pieces of that length and a rest. A null length counts as 0; documents of no
    length are kept as empty segments. Every row is packed once, equal rows each for itself; a
    row without id keeps a null id. A sequence costs its capacity and ``overhead``. Each task
    packs its own documents, ``block_rows`` at a time, so nothing is shuffled and no group can
    be too large; only the last sequences of a block may stay short of full."""
    costs = {c: c + overhead for c in capacities}
    most = max(capacities)

    def pack(block: list[tuple]) -> pd.DataFrame:
        rows = []
        for capacity, used, inside in pack_lengths(block, costs):
            ids = [None if unnamed else doc for _, unnamed, doc, _ in inside]
            segments = [(d, start, size) for d, (size, _, _, start) in zip(ids, inside)]
            rows.append((capacity, used, ids, segments))
        return pd.DataFrame(rows, columns=["capacity", "used", "doc_ids", "segments"])

    def pack_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[tuple] = []
        for batch in batches:
            for doc, unnamed, size in zip(batch["doc_id"], batch["unnamed"], batch["length"]):
                for start in range(0, max(size, 1), most):
                    block.append((min(most, size - start), unnamed, doc, start))
                if len(block) >= block_rows:
                    yield pack(block)
                    block = []
        if block:
            yield pack(block)

    lengths = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(length.cast("long"), F.lit(0)).alias("length"),
    )
    return lengths.mapInPandas(pack_all, PACKED)


def byte_length(text: Column) -> Column:
    """Length of a text for a model that reads UTF-8 bytes."""
    return F.octet_length(text)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of UTF-8 bytes."""
    return pack_sequences(documents(spark, location), byte_length(F.col("text")))
