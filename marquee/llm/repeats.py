"""Removal of passages that stand in an earlier document too.

Every run of ``length`` bytes names an anchor: of all its strings of 24 bytes, the one with the
least hash. So equal runs name equal anchors, and runs one after another mostly the same one;
together they make a passage. Only passages whose anchor several documents hold are shuffled, by
anchor. A task sorts the passages it gets into a run-length compressed Burrows-Wheeler transform
and streams each backwards through it: at every byte, the position in the transform tells the
earliest document with a match of full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents, stored

ANCHOR = 24
#: Bytes whose anchors are found at once.
PIECE = 1 << 20
#: Passages of a batch that are cut out and merged at once, about.
AT_ONCE = 1 << 16
#: Marks for anchors held by several documents: 32 MB, whatever their number.
MARKS = 1 << 28
#: Different passages of one anchor that one task compares; more are compared run by run.
MOST = 1 << 14
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
_HALF, _PLACE = np.uint64(32), np.uint64((1 << 21) - 1)


def passages(joined: bytes, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, size, anchor and the anchor's place in every passage of texts written one after another; text ``i``
    ends at ``bounds[i]``. Passages cover all runs of ``length`` bytes, and none covers a bound."""
    starts, sizes, anchors, places = [], [], [], []
    for offset in range(0, len(joined) - length + 1, PIECE):
        part = joined[offset : offset + PIECE + length - 1]
        n = len(part) - ANCHOR + 1
        hashes = np.zeros(n, "uint64")
        for i in range(0, ANCHOR, 8):
            hashes = (hashes * _ODD[0]) ^ np.ndarray((n,), "<u8", part, i, (1,))
            hashes = (hashes ^ (hashes >> _HALF)) * _ODD[1]
        hashes ^= hashes >> _HALF
        # the least hash of every run, with its place in the low bits
        least, width, whole = (hashes & ~_PLACE) | np.arange(n, dtype="uint64"), 1, length - ANCHOR + 1
        while width < whole:
            step = min(width, whole - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _PLACE).astype("int64")
        inside = np.ones(len(place), bool)
        for bound in bounds[np.searchsorted(bounds, offset, "right") : np.searchsorted(bounds, offset + len(part))] - offset:
            inside[max(bound - length + 1, 0) : bound] = False
        first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])]))
        runs = np.diff(first, append=len(place))[inside[first]]
        first = first[inside[first]]
        starts.append(first + offset)
        sizes.append(runs + length - 1)
        anchors.append(hashes[place[first]])
        places.append(place[first] - first)
    joint = lambda found, kind: np.concatenate(found) if found else np.zeros(0, kind)
    return joint(starts, "int64"), joint(sizes, "int64"), joint(anchors, "uint64"), joint(places, "int64")


def _batch_passages(batch: pd.DataFrame, length: int) -> tuple:
    """The joined texts of a batch, their ends, and for each passage its text's row and what
    :func:`passages` says."""
    joined, bounds = b"".join(map(bytes, batch["text"])), batch["text"].map(len).to_numpy("int64").cumsum()
    found = passages(joined, bounds, length)
    return joined, bounds, np.searchsorted(bounds, found[0], "right"), *found


def _number(anchors: np.ndarray) -> np.ndarray:
    """31 bits of an anchor."""
    return (anchors >> np.uint64(33)).astype("int64")


def _marks(number):
    """The two marks of an anchor's number, an array or a column."""
    return number % MARKS, number * 0x5851F42D % 0x7FFFFFFF % MARKS


def _shared_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """``MARKS`` bits, of which those of anchors in more than one document are set. With very many
    anchors, others share their bits; they cost time and change nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, _, rows, _, _, anchors, _ = _batch_passages(batch, length)
            numbers = np.unique(_number(anchors) * (len(batch) + 1) + rows) // (len(batch) + 1)
            numbers, docs = np.unique(numbers, return_counts=True)
            yield pd.DataFrame({"number": numbers, "docs": np.minimum(docs, 2)})

    shared = texts.mapInPandas(count, "number int, docs int").groupBy("number").agg(F.sum("docs").alias("docs")).filter("docs > 1")
    shared = shared.select(F.explode(F.array(*_marks(F.col("number").cast("long")))).alias("mark"))
    part = F.bitmap_construct_agg(F.col("mark") % 32768).alias("bits")
    bits = np.zeros(MARKS // 8, "uint8")
    for r in shared.groupBy(F.floor(F.col("mark") / 32768).alias("part")).agg(part).toLocalIterator():
        bits[r.part * 4096 : (r.part + 1) * 4096] = np.frombuffer(r.bits, "uint8")
    return bits


def _merged(joined, ids, starts, places, sizes, anchors, inner) -> pd.DataFrame:
    """The rows of :func:`_shared_passages` for passages that start at ``starts`` of the joined texts
    and at ``places`` of their own."""
    found = [joined[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
    codes, distinct = pd.factorize(np.array(found, object))
    order = np.argsort(codes, kind="stable")
    first = np.searchsorted(codes[order], np.arange(len(distinct)))
    around = [bytes((i,)) + p[:i] + p[i + ANCHOR :] for p, i in zip(distinct, inner[order][first].tolist())]
    pairs = np.stack([ids, places], axis=1)[order]
    packed = [pairs[a:b].tobytes() for a, b in zip(first, [*first[1:], len(order)])]
    return pd.DataFrame({"anchor": anchors.view("int64")[order][first], "passage": around, "places": packed})


def _shared_passages(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, passage, places``: passages with shared anchors, equal ones of a batch in one row.
    ``passage`` holds the place of the anchor and the bytes around it (see :func:`_whole`),
    ``places`` pairs of document id and start."""
    shared = texts.sparkSession.sparkContext.broadcast(_shared_anchors(texts, length))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            joined, bounds, *found = _batch_passages(batch, length)
            one, two = (bits[m >> 3] >> (m & 7).astype("uint8") & 1 for m in _marks(_number(found[3])))
            found = [part[(one & two).astype(bool)] for part in found]
            texts_start, ids = np.concatenate([[0], bounds]), batch["doc_id"].to_numpy("int64")
            # equal passages have equal anchors, so those of a share of the anchors can be merged by themselves
            shares = -(-len(found[0]) // AT_ONCE)
            share = found[3] % np.uint64(max(shares, 1))
            for i in range(shares):
                rows, starts, sizes, anchors, inner = (part[share == i] for part in found)
                if len(rows):
                    yield _merged(joined, ids[rows], starts, starts - texts_start[rows], sizes, anchors, inner)

    return texts.mapInPandas(cut, "anchor long, passage binary, places binary")


def _whole(passage: bytes, anchor: int) -> bytes:
    """A passage in which the anchor's hash, as 24 hexadecimal digits, stands for the anchor."""
    place = passage[0] + 1
    return passage[1:place] + b"%024x" % (anchor % (1 << 64)) + passage[place:]


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform of byte strings, each from one document.

    Suffixes are sorted to the end of their string, equal ones in the order of the strings. Kept
    are the first position of every run of the transform, where the run leads, and for every
    position the earliest document whose suffix starts with the same ``length`` bytes."""

    def __init__(self, strings: list[bytes], docs: np.ndarray, length: int):
        self.sizes = np.fromiter(map(len, strings), "int64", len(strings))
        ends = np.cumsum(self.sizes + 1) - 1
        # 0 ends a string; UTF-8 has no byte 255, so the others fit one higher
        text = np.frombuffer(b"\xff".join(strings) + b"\xff" * 9, "uint8") + np.uint8(1)
        n = len(text) - 8
        at, end = np.arange(n), np.repeat(ends, self.sizes + 1)
        beyond = (8 - np.minimum(end - at, 8)).astype("uint64") * np.uint64(8) % np.uint64(64)
        key = np.ndarray((n,), ">u8", text.tobytes(), 0, (1,)).astype("uint64") >> beyond << beyond
        key[ends] = 0
        depth, longest, whole = 8, int(self.sizes.max()), None
        while True:
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order], prepend=key[order[:1]]) != 0
            rank = np.empty(n, "uint64")
            rank[order] = np.cumsum(new)
            if depth <= length < 2 * depth:
                # two overlapping parts make up the whole length
                whole = rank << _HALF | rank[np.minimum(at + length - depth, n - 1)]
            if depth >= max(longest, length):
                break
            key = rank << _HALF | rank[np.minimum(at + depth, end)]
            depth *= 2
        same = whole[order]
        full = (end - at >= length)[order]
        starts = np.flatnonzero(np.concatenate([[True], (same[1:] != same[:-1]) | ~full[1:] | ~full[:-1]]))
        owner = np.repeat(docs, self.sizes + 1)[order]
        self.earliest = np.repeat(np.minimum.reduceat(owner, starts), np.diff(starts, append=n))
        before = text[order - 1]
        before[order == 0] = 0
        self.runs = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        lengths = np.diff(self.runs, append=n)
        by_byte = np.argsort(before[self.runs], kind="stable")
        self.leads = np.empty(len(self.runs), "int64")
        self.leads[by_byte] = np.cumsum(lengths[by_byte]) - lengths[by_byte]
        self.docs, self.length = docs, length

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """String and place of every run of ``length`` bytes that an earlier document has too."""
        strings, places = [], []
        active = np.argsort(-self.sizes, kind="stable")
        position, sizes = active.copy(), self.sizes[active]
        for done in range(1, int(sizes[0]) + 1):
            count = np.searchsorted(-sizes, -done, "right")
            position = position[:count]
            run = np.searchsorted(self.runs, position, "right") - 1
            position = self.leads[run] + position - self.runs[run]
            if done >= self.length:
                hit = np.flatnonzero(self.earliest[position] < self.docs[active[:count]])
                strings.append(active[hit])
                places.append(sizes[hit] - done)
        return np.concatenate(strings), np.concatenate(places)


def _by_anchor(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Rows that come sorted by anchor, with all those of an anchor together. An anchor with more
    than ``most`` rows comes in several parts, marked as true."""
    rest, large = None, None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if large is not None:
            cut = int(np.searchsorted(rows["anchor"], large, "right"))
            yield rows[:cut], True
            rows = rows[cut:].reset_index(drop=True)
        if len(rows):
            large = None
            cut = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))
            yield rows[:cut], False
            rows = rows[cut:].reset_index(drop=True)
            if len(rows) > most:
                large = rows["anchor"].iloc[0]
                yield rows, True
                rows = rows[:0]
        rest = rows
    if rest is not None:
        yield rest, False


def _repeated(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """``doc_id, start, size`` of the parts of passages that an earlier document has too."""
    codes, distinct = pd.factorize(rows["passage"])
    places = np.frombuffer(b"".join(rows["places"]), "int64").reshape(-1, 2)
    code = np.repeat(codes, rows["places"].map(len) // 16)
    doc, start = places[:, 0], places[:, 1]
    first = np.full(len(distinct), np.iinfo("int64").max)
    np.minimum.at(first, code, doc)
    size = np.fromiter(map(len, distinct), "int64", len(distinct))
    later = doc > first[code]
    found = [pd.DataFrame({"doc_id": doc[later], "start": start[later], "size": size[code[later]]})]

    # where an anchor has different passages of different documents, parts of them may be equal
    groups = pd.DataFrame({"anchor": rows["anchor"].to_numpy()[np.unique(codes, return_index=True)[1]], "first": first})
    open_ = np.flatnonzero(groups.groupby("anchor")["first"].transform("nunique") > 1)
    if len(open_):
        index = RunLengthIndex([distinct[i] for i in open_], first[open_], length)
        string, place = index.matches()
        parts = pd.DataFrame({"code": open_[string], "place": place}).sort_values(["code", "place"])
        new = (parts["code"].diff() != 0) | (parts["place"].diff() != 1)
        parts = parts.groupby(new.cumsum()).agg(code=("code", "first"), place=("place", "first"), last=("place", "last"))
        whole = pd.DataFrame({"code": code[~later], "doc_id": doc[~later], "start": start[~later]}).merge(parts, on="code")
        whole["start"] += whole["place"]
        whole["size"] = whole["last"] - whole["place"] + length
        found.append(whole[["doc_id", "start", "size"]])
    return pd.concat(found)


def _single_runs(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """All runs of ``length`` bytes of the passages, each with a digest and its places."""
    out = []
    for passage, packed in zip(rows["passage"], rows["places"]):
        places = np.frombuffer(packed, "int64").reshape(-1, 2)
        for i in range(len(passage) - length + 1):
            digest = xxhash.xxh3_128_digest(passage[i : i + length])
            out += [(doc, start + i, length, digest) for doc, start in places.tolist()]
    return pd.DataFrame(out, columns=["doc_id", "start", "size", "run"])


def repeated_parts(docs: DataFrame, length: int = 50, most: int = MOST) -> DataFrame:
    """``doc_id, start, size`` of parts that together cover every run of ``length`` bytes which a
    document with a smaller id has too; parts may overlap. Places count bytes of UTF-8."""
    if not 32 <= length <= 250:
        raise ValueError("length must be between 32 and 250 bytes")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, large in _by_anchor(batches, most):
            if len(rows):
                rows = rows.assign(passage=[_whole(p, a) for p, a in zip(rows["passage"], rows["anchor"])])
                found = _single_runs(rows, length) if large else _repeated(rows, length).assign(run=None)
                yield found

    texts = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    grouped = _shared_passages(texts, length).repartition("anchor").sortWithinPartitions("anchor")
    found = stored(grouped.mapInPandas(compare, "doc_id long, start long, size long, run binary"), "repeated-parts")
    single = found.filter("run is not null")
    first = single.groupBy("run").agg(F.min("doc_id").alias("first"))
    later = single.join(first, "run").filter("doc_id > first")
    return found.filter("run is null").select("doc_id", "start", "size").unionAll(later.select("doc_id", "start", "size"))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each document without the bytes that stand in
    a run of ``length`` bytes which a document with a smaller id has too.

    Runs are compared in the texts as given, never in what is left of them. ``kept`` is binary, as
    a cut may fall inside a character. Null texts count as empty, texts shorter than ``length``
    stay as they are, and so do rows without an id. Ids are taken to be unique; a repeated row
    comes back as often as it is there. Further columns are left out. Texts are read in pieces, so
    a very long one costs memory in proportion to its own length only."""

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, parts: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, parts):
            if found is None:
                out.append((0, 0, text))
                continue
            edges = np.zeros(len(text) + 1, "int64")
            np.add.at(edges, found >> 20, 1)
            np.add.at(edges, (found >> 20) + (found & 0xFFFFF), -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = np.count_nonzero(np.diff(gone.astype("int8"), prepend=0) == 1)
            out.append((int(gone.sum()), spans, np.frombuffer(text, "uint8")[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    parts = repeated_parts(docs, length).groupBy("doc_id").agg(F.collect_list(F.shiftleft("start", 20) + F.col("size")).alias("parts"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    found = docs.select("doc_id", text.alias("text")).join(parts, "doc_id", "left")
    return found.select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut("text", "parts").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What every document loses by the removal of repeated passages, and a digest of the rest."""
    found = without_repeats(documents(spark, location))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
