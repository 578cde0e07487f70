"""Validation, key and reference rules for loading catalog rows.

Parquet tables have no primary or foreign keys, so these operators stand in
for them: candidates are validated with a reason per rejected row, only new
keys are inserted (stored rows always win), and references to parent tables
are checked with anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C


def title_reject_reason() -> Column:
    """The first loader or column-limit rule a candidate title row fails, or null."""
    overview_max = F.when(F.col("kind") == "movie", F.lit(C.OVERVIEW_MAX["movie"])).otherwise(F.lit(C.OVERVIEW_MAX["tv"]))
    runtime = F.col("runtime_min")
    movie = F.col("kind") == "movie"
    return (
        F.when(F.col("poster").isNull(), F.lit("missing poster"))
        .when(F.col("background").isNull(), F.lit("missing background"))
        .when(F.col("release_date").isNull(), F.lit("missing or invalid release date"))
        .when(F.col("rating").isNull() & ~F.coalesce(F.col("category") == "latest", F.lit(False)),
              F.lit("missing rating outside the latest window"))
        .when(C.code_points("title") > C.TITLE_MAX, F.lit(f"title over {C.TITLE_MAX} characters"))
        .when(F.coalesce(C.code_points("overview") > overview_max, F.lit(False)), F.lit("overview too long"))
        .when(movie & runtime.isNull(), F.lit("missing runtime"))
        .when(movie & ((runtime < 0) | (runtime > C.RUNTIME_MAX)), F.lit("runtime out of range"))
    )


def title_faults() -> Column:
    """Names of all rules a candidate title row fails, in ascending order."""
    movie = F.col("kind") == "movie"
    runtime = F.coalesce(F.col("runtime_min").between(0, C.RUNTIME_MAX), F.lit(False))
    overview_max = F.when(movie, F.lit(C.OVERVIEW_MAX["movie"])).otherwise(F.lit(C.OVERVIEW_MAX["tv"]))
    latest = F.coalesce(F.col("category") == "latest", F.lit(False))
    rules = {
        "bad_runtime": movie & ~runtime,
        "missing_image": F.col("poster").isNull() | F.col("background").isNull(),
        "missing_rating": F.col("rating").isNull() & ~latest,
        "missing_release_date": F.col("release_date").isNull(),
        "overview_too_long": C.code_points("overview") > overview_max,
        "title_too_long": C.code_points("title") > C.TITLE_MAX,
    }
    return F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in rules.items())))


def validate_titles(candidates: DataFrame) -> DataFrame:
    """Candidate title rows with ``accepted`` and ``reason`` (null when accepted)."""
    return candidates.withColumn("reason", title_reject_reason()).withColumn(
        "accepted", F.col("reason").isNull()
    )


def insert_new(stored: DataFrame, incoming: DataFrame, key: list[str], prefer: list | None = None) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``stored``, one per key.

    Within the batch a key's row is chosen by ``prefer`` (an ordering; any row
    when omitted). Stored rows are never updated.
    """
    fresh = incoming.join(stored.select(*key), key, "left_anti")
    if prefer:
        w = Window.partitionBy(*key).orderBy(*prefer)
        return fresh.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    return fresh.dropDuplicates(key)


def missing_references(child: DataFrame, parent: DataFrame, on: dict[str, str]) -> DataFrame:
    """Rows of ``child`` whose non-null reference (child column -> parent column)
    has no parent row. A null reference passes."""
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    return child.filter(nonnull).join(parent_keys, list(on), "left_anti")
