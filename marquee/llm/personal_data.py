"""Personal data in texts, found by patterns and by the contexts they occur in.

Four kinds have patterns of their own: e-mail and IP addresses, payment cards and phone
numbers. From them and from well-known key formats, contextual extraction learns more: each
known value suggests the words before it as a lexical pattern, patterns are scored by how
many of their values are known, values by the patterns they occur in, and so on in turn.
Patterns that end with a high score mark values which no format gives away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents, stored

#: Kinds in the order in which they are listed, with a sign that a text must have to be searched
#: and the pattern. Quantifiers that can't gain by giving back don't, and a match never starts
#: inside a run that has failed before, so long runs are read once.
KINDS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[\x20-]?+[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Keys that their form gives away: hexadecimal digests of common lengths.
KEY_FORMAT = "(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})"
OTHER = "secret"
#: What values of any kind are made of.
_VALUE = "[A-Za-z0-9@._+/=~-]"
#: A word and up to six signs, then a run that patterns are learned from: not short, and with a digit early on.
_IN_CONTEXT = rf"\p{{L}}{{1,20}}[^\p{{L}}\p{{N}}\n]{{1,6}}(?=[A-Za-z@._+/=~-]{{0,127}}+[0-9]){_VALUE}{{6,}}+"
_CONTEXT = r"^\p{L}{1,20}[^\p{L}\p{N}\n]{1,6}"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _valid_span(kind: str):
    return lambda span: _valid(kind, span["value"])


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """What the numbers before each one add up to, then the sum of all. As every step copies the
    sums before it, long arrays are added up in blocks, about as many as each has numbers."""

    def sums(of: Column) -> Column:
        return F.aggregate(of, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    size = F.greatest(F.ceil(F.sqrt(F.size(numbers))), F.lit(50)).cast("int")
    firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), size)
    blocks = F.transform(firsts, lambda first: sums(F.slice(numbers, first, size)))

    def joined(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return _with(before, lambda before: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            F.slice(block, 1, F.size(block) - F.when(i < F.size(blocks) - 1, 1).otherwise(0)), lambda n: n + F.get(before, i)
        ))))

    return _with(blocks, joined)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their places in characters: what lies between them, and their lengths,
    add up to where each begins. Texts without any, as most are, are read once only."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["value"]), F.lit(0)))
        ends = _with(lengths, _running_sums)
        spans = F.transform(F.arrays_zip(found.alias("m"), F.slice(ends, 2, F.size(found)).alias("end")), lambda z: F.struct(
            F.lit(kind).alias("kind"), (z["end"] - F.length(z["m"]["value"])).alias("start"), z["end"].alias("end"),
            z["m"]["value"].alias("value"),
        ))
        # after the last match comes only the rest of the text
        return F.slice(spans, 1, F.size(found) - 1)

    found = _with(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value")), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _beside(spans: Column, length: Column, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` of a function that finds those of ``spans`` which may overlap a given one.

    A text of ``length`` characters is cut into stretches, about as many as each holds spans, and
    only the spans of the stretches that the given one touches are returned, so texts with many
    spans needn't compare all with all."""
    width = F.ceil((length + 1) / F.greatest(F.ceil(F.sqrt(F.size(spans))), F.lit(1))).cast("int")
    of = lambda place, width: F.floor(place / width).cast("int")

    def cut(width: Column) -> Column:
        touches = lambda i: lambda s: (s["start"] < (i + 1) * width) & (i * width < s["end"])
        stretches = F.transform(F.sequence(F.lit(0), of(length, width)), lambda i: F.filter(spans, touches(i)))
        return _with(stretches, lambda stretches: body(lambda span: F.flatten(F.slice(
            stretches, of(span["start"], width) + 1, of(span["end"] - 1, width) - of(span["start"], width) + 1
        ))))

    return _with(width, cut)


def base_spans(text: Column) -> Column:
    """Spans of the four kinds in their order, then by place. Matches that fail a kind's rules
    (parts of an IP address, the checksum of a card, the number of digits) are left out."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, (sign, pattern) in KINDS.items():
        there = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9] ?-?[0-9]")
        spans = F.filter(_matches(text, kind, pattern), _valid_span(kind))
        found.append(F.when(there, spans).otherwise(none))
    return F.concat(*found)


def _in_context(text: Column) -> Column:
    """Runs with a digit in them, each with the word and signs before it as its lexical pattern."""

    def split(span: Column) -> Column:
        before = F.regexp_extract(span["value"], _CONTEXT, 0)
        return F.struct(
            F.lower(before).alias("pattern"),
            (span["start"] + F.length(before)).alias("start"),
            span["end"].alias("end"),
            F.substr(span["value"], F.length(before) + 1).alias("value"),
        )

    none = F.array().cast("array<struct<pattern:string,start:int,end:int,value:string>>")
    return F.when(text.rlike("[0-9]"), F.transform(_matches(text, "", _IN_CONTEXT), split)).otherwise(none)


def _after(text: Column, kind: str, patterns: list[str]) -> Column:
    """Spans of whatever follows one of the lexical patterns, to its end."""
    longest_first = "|".join(rf"\Q{p}\E" for p in sorted(patterns, key=lambda p: (-len(p), p)))
    # a pattern begins with a word, or with the last 20 letters of a longer one
    before = rf"(?iu)(?:(?<!\p{{L}})|(?=\p{{L}}{{20}}\P{{L}}))(?:{longest_first})"

    def value(span: Column) -> Column:
        skipped = F.length(F.regexp_extract(span["value"], f"^{before}", 0))
        return F.struct(
            span["kind"].alias("kind"), (span["start"] + skipped).alias("start"), span["end"].alias("end"),
            F.substr(span["value"], skipped + 1).alias("value"),
        )

    return F.transform(_matches(text, kind, f"{before}{_VALUE}++"), value)


def learned_patterns(
    occurrences: DataFrame, rounds: int = 3, least_score: float = 0.6, least_values: int = 5
) -> DataFrame:
    """``pattern, kind`` of the lexical patterns worth trusting.

    ``occurrences`` has ``pattern``, ``value`` and ``known``, the kind of a value that its form
    gives away. A pattern's score for a kind is the sum of its values' scores over their number
    and two; a known value scores 1, another one the chance that not all of its patterns err.
    Both are worked out in turn. ``least_values`` different known values must support a pattern."""
    edges = stored(occurrences.groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern-values")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = edges.filter("known is not null").select("value", F.col("known").alias("kind")).distinct()
    support = edges.filter("known is not null").groupBy("pattern", F.col("known").alias("kind")).agg(F.count("*").alias("support"))
    scores = seeds.withColumn("score", F.lit(1.0))
    open_edges = edges.filter("known is null").select("pattern", "value")
    for _ in range(rounds):
        told = edges.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("s"))
        patterns = stored(told.join(sizes, "pattern").select("pattern", "kind", (F.col("s") / (F.col("n") + 2)).alias("score")), "patterns")
        err = F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))
        guessed = open_edges.join(patterns, "pattern").groupBy("value", "kind").agg((1 - err).alias("score"))
        scores = seeds.withColumn("score", F.lit(1.0)).unionByName(guessed)
    trusted = patterns.join(support, ["pattern", "kind"]).filter((F.col("score") >= least_score) & (F.col("support") >= least_values))
    return trusted.groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``text_key`` (a hash of it), ``base`` (the spans of the
    four kinds) and ``spans`` (these and the learned ones, by kind and place), each span with
    ``kind, start, end, value``; places count characters, and the end is exclusive.

    A null or empty text has none. Learned spans that overlap a base one are left out, unless
    they are secrets that reach beyond it. Each row is searched for itself, repeated ones too."""
    text = F.coalesce("text", F.lit(""))
    overlap = lambda s, t: (s["start"] < t["end"]) & (t["start"] < s["end"])

    def known(found: Column, beside: Callable[[Column], Column]) -> Column:
        covered = lambda kind: F.exists(beside(found), lambda s: (s["kind"] == kind) & overlap(s, found))
        of_base = F.coalesce(*(F.when(covered(kind), F.lit(kind)) for kind in KINDS))
        return F.coalesce(of_base, F.when(found["value"].rlike(f"^{KEY_FORMAT}$"), F.lit(OTHER)))

    def occurrences(base: Column) -> Column:
        return _beside(base, F.length(text), lambda beside: F.transform(_in_context(text), lambda found: F.struct(
            found["pattern"].alias("pattern"), found["value"].alias("value"), known(found, beside).alias("known")
        )))

    each = docs.select(F.explode(_with(base_spans(text), occurrences)).alias("m")).select("m.*")
    by_pattern: dict[str, list[str]] = {}
    for r in learned_patterns(each).collect():
        by_pattern.setdefault(r.kind, []).append(r.pattern)

    none = F.array().cast(f"array<{SPAN}>")
    learned = F.concat(none, *(_after(text, kind, patterns) for kind, patterns in sorted(by_pattern.items())))
    read = docs.withColumns({"text_key": F.xxhash64("text"), "base": base_spans(text), "_learned": learned, "_length": F.length(text)})
    read = stored(read.drop("text"), "read-texts")

    def is_new(span: Column, beside: Callable[[Column], Column]) -> Column:
        beyond = lambda s: (span["kind"] == OTHER) & ((span["start"] < s["start"]) | (s["end"] < span["end"]))
        return F.forall(beside(span), lambda s: ~overlap(s, span) | beyond(s))

    new = _beside(F.col("base"), F.col("_length"), lambda beside: F.filter("_learned", lambda span: is_new(span, beside)))
    joined = read.withColumn("_all", F.concat("base", F.when(F.size("_learned") > 0, new).otherwise(none)))
    by_kind = [F.array_sort(F.filter("_all", _of_kind(k))) for k in (*KINDS, OTHER)]
    return joined.withColumn("spans", F.concat(*by_kind)).drop("_learned", "_length", "_all")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; where
    spans overlap, the whole stretch is replaced by the first one's. Other columns and all rows
    stay as they are."""
    found = personal_data(docs.select("text")).filter(F.size("spans") > 0)
    found = found.select("text_key", F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans"))
    found = found.groupBy("text_key").agg(F.max("_spans").alias("_spans"))

    def step(done: Column, span: Column) -> Column:
        start, end, kind = span["start"], span["end"], span["kind"]
        ahead = F.substr("text", done["at"] + 1, start - done["at"])
        out = F.when(start >= done["at"], F.concat(done["out"], ahead, F.lit("<"), F.upper(kind), F.lit(">"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], end).alias("at"), out.alias("out"))

    clean = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda done: F.concat(done["out"], F.substr("text", done["at"] + 1)),
    )
    keyed = docs.withColumn("text_key", F.xxhash64("text")).join(found, "text_key", "left")
    return keyed.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """How much personal data of each kind every document has, with its places."""
    found = personal_data(documents(spark, location).select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("base", _of_kind(kind))).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(of(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
