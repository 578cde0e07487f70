"""Near duplicates: documents linked by the similarity of their sets of word shingles.

One hash permutation is cut into bins, whose smallest values are the signature; an empty bin
takes the value of a random full one. Documents that agree in a band of the signature share a
bucket. In each bucket all are compared with one member only, so candidate pairs are no more
than bucket entries. Members that this leaves in different groups are compared with all those
that share one of their rarest shingles, which misses no link. Every link is confirmed on the
full sets. Texts with equal sets count as one, so a
thousand copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.tables import documents, stored

BINS = 320
#: Marks for the documents whose full sets are asked for.
MARKS = 1 << 24
#: Counters for the frequency of shingles.
SLOTS = 1 << 18
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)]
_SHIFT = np.uint64(32)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    for odd in _ODD[1:]:
        h = (h ^ (h >> _SHIFT)) * odd
    return h ^ (h >> _SHIFT)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, ASCII letters in lower case. Fewer
    words are one shingle; a text without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    found = np.zeros(len(words) - size + 1, "uint64")
    for i in range(size):
        found = _mixed(found * _ODD[0] + hashes[i : len(words) - size + 1 + i])
    return np.unique(found)


def rows_per_band(threshold: float, bins: int = BINS, missed: float = 1e-5) -> int:
    """The most signature rows a band can have if no more than a share of ``missed`` of the pairs
    at the threshold may agree in no band."""
    fits = [r for r in range(1, 33) if (1 - threshold**r) ** (bins // r) <= missed]
    return max(fits, default=1)


class Signatures:
    """Band keys of one-permutation signatures with densified bins."""

    def __init__(self, rows: int, bins: int = BINS):
        self.rows, self.bands, self.bins = rows, bins // rows, np.uint64(bins)
        rng = np.random.default_rng(11)
        # for each bin, the order in which it asks the others for a value
        self.asks = np.array([rng.permutation(bins) for _ in range(bins)])
        self.salt = np.arange(1, self.bands + 1, dtype="uint64") * _ODD[0]

    def bands_of(self, found: np.ndarray) -> np.ndarray:
        bins = ((found >> _SHIFT) * self.bins) >> _SHIFT
        first = np.flatnonzero(np.diff(bins, prepend=self.bins))  # hashes are sorted: the first of a bin is its least
        values, full = np.zeros(len(self.asks), "uint64"), np.zeros(len(self.asks), bool)
        values[bins[first].astype("int64")], full[bins[first].astype("int64")] = found[first], True
        if not full.all():
            empty = np.flatnonzero(~full)
            asks = self.asks[empty]
            values[empty] = values[asks[np.arange(len(empty)), full[asks].argmax(axis=1)]]
        keys = self.salt.copy()
        for row in values[: self.bands * self.rows].reshape(self.bands, self.rows).T:
            keys = _mixed(keys * _ODD[0] + row)
        return keys.view("int64")


def _signed(docs: DataFrame, size: int, rows: int) -> DataFrame:
    """For each document, the size of its set, a 128-bit digest of it and its band keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signatures = Signatures(rows)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, size)
                if len(found):
                    out.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), signatures.bands_of(found)))
                else:
                    out.append((doc, 0, None, None))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "bands"])

    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInPandas(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _mark(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def _marks(ids: DataFrame) -> np.ndarray:
    """An array of ``MARKS`` bits, of which those of ``ids`` are set. It has one size for any
    number of ids; with very many, it lets more others pass, which a join then leaves out."""
    mark = ids.select(_mark(F.col("doc_id")).alias("m"))
    part = F.bitmap_construct_agg(F.col("m") % 32768).alias("bits")
    bits = np.zeros(MARKS, "uint8")
    for r in mark.groupBy(F.floor(F.col("m") / 32768).alias("part")).agg(part).toLocalIterator():
        bits[r.part * 32768 : (r.part + 1) * 32768] = np.unpackbits(np.frombuffer(r.bits, "uint8"), bitorder="little")
    return bits


def _full_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, found``: the full shingle sets of the documents ``doc_id``, and perhaps of a few others."""
    marked = ids.sparkSession.sparkContext.broadcast(_marks(ids))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = marked.value
        for batch in batches:
            batch = batch[marks[batch["mark"]].astype(bool)]
            found = [shingles(text, size).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    doc_id = F.col("doc_id").cast("long")
    texts = docs.filter("doc_id is not null").select(doc_id.alias("doc_id"), "text", _mark(doc_id).alias("mark"))
    return stored(texts.mapInPandas(sets, "doc_id long, found binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have at least ``percent`` of their union in common."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")
            both = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    of = lambda side: full.select(F.col("doc_id").alias(side), F.col("found").alias(f"of_{side}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").filter(similar("of_a", "of_b")).select("a", "b")


def _frequencies(full: DataFrame) -> np.ndarray:
    """How often shingles occur, counted in ``SLOTS`` slots by hash whatever their number."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, "int64")
        for batch in batches:
            for found in batch["found"]:
                total += np.bincount(np.frombuffer(found, "uint64") % np.uint64(SLOTS), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counts = np.zeros(SLOTS, "int64")
    for r in full.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.slot] = r.n
    return counts


def _rare_pairs(full: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` of different groups that may have ``percent`` of their union in common.

    With all shingles in one order, rare ones first, two such sets share one near the start of
    both. So passages that many documents hold bring nobody together, and no pair is lost.
    ``groups`` has ``id, group`` and ``peers``, the size of the group."""
    shared = full.sparkSession.sparkContext.broadcast(_frequencies(full))

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often = shared.value
        for batch in batches:
            for doc, found in zip(batch["doc_id"], batch["found"]):
                found = np.frombuffer(found, "uint64")
                n = len(found)
                first = np.lexsort((found, often[found % np.uint64(SLOTS)]))[: n - -(-percent * n // 100) + 1]
                yield pd.DataFrame({"id": doc, "n": n, "place": np.arange(len(first)), "shingle": found[first].view("int64")})

    placed = full.mapInPandas(starts, "id long, n long, place long, shingle long").join(groups, "id")
    placed = stored(placed, "rare-shingles")
    # the largest group of a shingle is compared with the others, never with itself
    lead = placed.groupBy("shingle").agg(F.max(F.struct("peers", "group")).alias("lead"), F.min("group").alias("g"), F.max("group").alias("h"))
    others = placed.join(lead.filter("g != h"), "shingle").filter(F.col("group") != F.col("lead.group"))
    others = others.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "place", "group")))
    left = F.least(F.col("n") - F.col("place"), F.col("n_2") - F.col("place_2"))
    fits = (100 + percent) * left >= percent * (F.col("n") + F.col("n_2"))
    pairs = placed.join(others, "shingle").filter((F.col("group") != F.col("group_2")) & fits)
    return pairs.select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the size of each document's shingle set and the
    smallest id that can be reached from it over links between sets whose shared part is at
    least ``threshold`` of their union.

    Documents without words, null and empty texts included, are linked with nothing. Rows without
    an id are left out. Ids are taken to be unique; a repeated row comes back as often as it is
    there. At the threshold, one pair in 100,000 can be missed, and fewer above it."""
    percent = round(100 * threshold)
    signed = stored(_signed(docs, size, rows_per_band(threshold)), "signatures")
    sets = stored(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("set_id")), "sets")
    entries = (
        signed.join(sets, F.col("doc_id") == F.col("set_id"), "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    )
    entries = stored(entries, "bucket-entries")
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    entries = stored(entries.join(shared, "key"), "shared-buckets")

    # the member that shares most with others stands in the middle of a group more often than not
    known = entries.groupBy("id").agg(F.sum("members").alias("known"))
    entries = stored(entries.join(known, "id").drop("members"), "ranked-buckets")
    middle = entries.groupBy("key").agg(F.max(F.struct("known", "id", "n")).alias("m"))
    near = lambda n, m: (100 * F.least(n, m) >= percent * F.greatest(n, m))
    star = entries.join(middle, "key").filter((F.col("id") != F.col("m.id")) & near(F.col("n"), F.col("m.n")))
    star = stored(star.select(F.least("id", "m.id").alias("a"), F.greatest("id", "m.id").alias("b")).distinct(), "star-pairs")
    asked = star.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = stored(_confirmed(star, _full_sets(asked, docs, size), percent), "star-links")

    # members of a bucket that its star leaves in different groups may still be near each other
    apart = entries.join(components(links), F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    open_keys = apart.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g != h").select("key")
    apart = stored(apart.join(open_keys, "key", "left_semi").select("id", "group").distinct(), "open-buckets")
    apart = apart.join(apart.groupBy("group").agg(F.count("*").alias("peers")), "group")
    full = _full_sets(apart.select(F.col("id").alias("doc_id")), docs, size)
    rest = stored(_rare_pairs(full, apart, percent).join(star, ["a", "b"], "left_anti"), "open-pairs")
    links = links.unionAll(_confirmed(rest, full, percent))

    group = components(links).select(F.col("node").alias("set_id"), "component")
    of_set = sets.join(group, "set_id", "left").select("digest", F.coalesce("component", "set_id").alias("component_id"))
    return signed.join(of_set, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents of which 85 % of all three-word shingles are shared; the one with
    the smallest id is kept."""
    found = near_duplicates(documents(spark, location).select("doc_id", "text"), 3, 0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
