"""Documents whose statistics lie far from those of their kind.

Six statistics of each text form a vector. For every language and source, repeated
concentration steps find the mean and covariance of the part of the documents that lie
closest together (the minimum covariance determinant), so junk can't widen the estimate that
should catch it. Documents beyond a Mahalanobis distance from it are rejected. All of it is
DataFrame expressions, and only sums by group are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
#: The statistics, with the least standard deviation that each is taken to have.
STATISTICS = {
    "log_words": 0.5,
    "word_length": 0.6,
    "symbol_share": 0.02,
    "duplicate_share": 0.05,
    "repeat_share": 0.05,
    "upper_share": 0.05,
}


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """``docs`` without ``text`` and with a struct ``stats``: ``n_words`` between white space,
    ``word_chars`` in them, ``n_symbols`` (``#*$%&|<>``), ``n_upper`` (capital letters),
    ``n_lines`` with a word, ``n_dup_lines`` equal to an earlier one, and ``n_repeat_words``
    inside runs of ``window`` words that occur twice or more. All are 0 for a null text."""
    words, runs, order, lines = (F.col(f"_{c}") for c in ("words", "runs", "order", "lines"))
    text = F.coalesce("text", F.lit(""))
    has_words = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    has_lines = has_words.withColumn("_lines", F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)))
    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window)))
    none = F.array().cast("array<bigint>")
    has_runs = has_lines.withColumn(
        "_runs", F.when(F.size(words) >= window, F.transform(F.sequence(F.lit(0), F.size(words) - window), run)).otherwise(none)
    )
    # only a text that repeats itself needs to know where
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    placed = F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    has_order = has_runs.withColumn("_order", F.when(repeats, F.sort_array(placed)))
    twice = F.filter(order, lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    stats = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    whole = has_order.withColumn("stats", F.struct(*(c.cast("long").alias(name) for name, c in stats.items())))
    return whole.drop("text", "_words", "_lines", "_runs", "_order")


def _vector(stats: Column) -> dict[str, Column]:
    share = lambda part, whole: stats[part] / F.greatest(stats[whole], F.lit(1))
    return {
        "log_words": F.log1p(stats["n_words"].cast("double")),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": F.least(share("n_symbols", "word_chars"), F.lit(1.0)),
        "duplicate_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "upper_share": F.least(share("n_upper", "word_chars"), F.lit(1.0)),
    }


def _peers(rows: DataFrame, least: int) -> DataFrame:
    """Give each row the group it is compared with: its language and source, or its language, or
    all rows, whichever has at least ``least`` rows. The row that is compared has ``_own``.

    A language, or all rows, that others are compared with has all its rows: those with a group
    of their own stand there once more, without ``_own`` and ``_row``."""
    lang, source = F.coalesce(F.col("_lang"), F.lit("")), F.coalesce(F.col("_source"), F.lit(""))
    rows = rows.withColumns({"_lang": lang, "_source": source})
    fine = stored(rows.groupBy("_lang", "_source").agg(F.count("*").alias("_n")), "group-sizes")
    coarse = fine.groupBy("_lang").agg(F.sum("_n").alias("_m"), F.min("_n").alias("_least"))
    smallest = coarse.agg(F.min("_m")).first()[0] or 0
    by_source, by_lang = F.col("_n") >= least, F.col("_m") >= least
    levels = [
        (F.concat_ws("\n", "_lang", "_source"), by_source, by_source),
        (F.col("_lang"), by_lang & (F.col("_least") < least), by_lang & ~by_source),
        (F.lit("\n\n"), F.lit(smallest < least), ~by_lang),
    ]
    uses = F.array(*(F.when(used, F.struct(peer.alias("_peer"), own.alias("_own"))) for peer, used, own in levels))
    groups = stored(fine.join(coarse, "_lang").select("_lang", "_source", F.array_compact(uses).alias("_uses")), "groups")
    placed = rows.join(groups, ["_lang", "_source"]).drop("_lang", "_source")
    return placed.select("*", F.inline("_uses")).drop("_uses").withColumn("_row", F.when(F.col("_own"), F.col("_row")))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, on the shared storage."""
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    mean = [F.avg(name).alias(f"_m{i}") for i, name in enumerate(names)]
    cov = [F.covar_pop(names[i], names[j]).alias(f"_c{i}{j}") for i, j in pairs]
    groups = rows.groupBy("_peer").agg(*mean, *cov)
    for i, j in pairs:
        rest = F.col(f"_c{i}{j}") + (F.lit(STATISTICS[names[i]] ** 2) if i == j else 0)
        rest = reduce(lambda c, k: c - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}"), range(j), rest)
        groups = groups.withColumn(f"_l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"_l{j}{j}"))
    return stored(groups.select("_peer", *(f"_m{i}" for i in range(len(names))), *(f"_l{i}{j}" for i, j in pairs)), "estimates")


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Set ``_d``, the squared Mahalanobis distance of each row from its group's mean."""
    near = rows.drop("_d").join(estimate, "_peer")
    for i, name in enumerate(STATISTICS):
        rest = reduce(lambda c, j: c - F.col(f"_l{i}{j}") * F.col(f"_y{j}"), range(i), F.col(name) - F.col(f"_m{i}"))
        near = near.withColumn(f"_y{i}", rest / F.col(f"_l{i}{i}"))
    squares = reduce(add, (F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(len(STATISTICS))))
    return near.withColumn("_d", squares).select(*rows.drop("_d").columns, "_d")


def robust_distances(
    docs: DataFrame, share: float = 0.75, steps: int = 3, least_group: int = 100
) -> DataFrame:
    """``docs`` (with ``text, lang, source``) without ``text``, with ``stats`` and ``distance``.

    Each group's estimate comes from the ``share`` of its documents that lie closest to the
    estimate before, ``steps`` times over, starting from all of them by their distance from the
    medians. Documents of groups with fewer than ``least_group`` are compared with all of their
    language, or with all documents if that has too few as well. Null languages and sources are groups too, and null texts count
    as empty ones. ``STATISTICS`` says how little spread a group is taken to have."""
    rows = text_statistics(docs.withColumns({"_lang": F.col("lang").cast("string"), "_source": F.col("source").cast("string")}))
    rows = stored(rows, "text-statistics")
    carried = [c for c in rows.columns if c not in ("_lang", "_source")]
    vectors = rows.select(F.struct(*carried).alias("_row"), "_lang", "_source").withColumns(_vector(F.col("_row.stats")))
    rows = stored(_peers(vectors, least_group), "vectors")

    middle = rows.groupBy("_peer").agg(*(F.percentile_approx(name, 0.5).alias(f"_m{i}") for i, name in enumerate(STATISTICS)))
    around = rows.join(stored(middle, "medians"), "_peer")
    squares = reduce(add, (((F.col(n) - F.col(f"_m{i}")) / least) ** 2 for i, (n, least) in enumerate(STATISTICS.items())))
    near = around.withColumn("_d", squares).select(*rows.columns, "_d")
    for _ in range(steps):
        border = stored(near.groupBy("_peer").agg(F.percentile_approx("_d", share).alias("_border")), "borders")
        inside = near.join(border, "_peer").filter(F.col("_d") <= F.col("_border"))
        near = _distance(rows, _estimate(inside))
    return near.filter("_own").select("_row.*", F.sqrt("_d").alias("distance"))


def document_rules(spark: SparkSession, location: str, furthest: float = 5.0) -> DataFrame:
    """Statistics of every document and whether it is kept: not if it has fewer than ten words,
    if a fifth of them are repeated runs, or if it lies further out than ``furthest``."""
    found = robust_distances(documents(spark, location).select("doc_id", "text", "lang", "source"))
    stats = F.col("stats")
    failed = (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(
        "doc_id",
        *(stats[name].alias(name) for name in names),
        failed.alias("base_failed"),
        (~failed & (F.col("distance") <= furthest)).alias("kept"),
        "distance",
    )
