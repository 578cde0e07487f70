"""Landed documents: the current version of each document and the listing order.

A document may be landed several times (exact copies, or later refetches with
changed values). The current version is the earliest fetch; it is chosen with
``min_by`` inside a grouped aggregate, which combines partially on the map
side, so a document fetched many times never gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import running_offsets

def earliest_versions(docs: DataFrame, key: list[str], order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the version with the smallest ``order``, plus
    ``versions`` (rows landed for that key, copies included).

    Versions fetched at the same instant are normally copies; when they differ,
    a hash of their content breaks the tie, so every run picks the same one.
    """
    rest = [c for c in docs.columns if c not in key]
    picked = docs.groupBy(*key).agg(
        F.min_by(F.struct(*rest), F.struct(F.col(order), F.xxhash64(*rest))).alias("_doc"),
        F.count(F.lit(1)).alias("versions"),
    )
    return picked.select(*key, "_doc.*", "versions")


def latest_versions(docs: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: the version fetched last, ties broken as in :func:`earliest_versions`."""
    rest = [c for c in docs.columns if c not in key]
    picked = docs.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct("fetched_at", F.xxhash64(*rest))).alias("_doc"))
    return picked.select(*key, "_doc.*").select(*docs.columns)


def current_movie_docs(movie_docs: DataFrame) -> DataFrame:
    """The earliest fetch of each movie document."""
    return earliest_versions(movie_docs, ["id"])


def current_series_docs(series_docs: DataFrame) -> DataFrame:
    """The earliest fetch of each series document."""
    return earliest_versions(series_docs, ["id"])


def current_person_docs(person_docs: DataFrame) -> DataFrame:
    """The earliest fetch of each person document."""
    return earliest_versions(person_docs, ["id"])


def title_docs(movie_docs: DataFrame, series_docs: DataFrame) -> DataFrame:
    """Movie and series documents in one shape: ``kind, title_id, title,
    release_text, vote_average, fetched_at``."""
    movies = movie_docs.select(
        F.lit("movie").alias("kind"), F.col("id").alias("title_id"), "title",
        F.col("release_date").alias("release_text"), "vote_average", "fetched_at",
    )
    series = series_docs.select(
        F.lit("tv").alias("kind"), F.col("id").alias("title_id"), F.col("name").alias("title"),
        F.col("first_air_date").alias("release_text"), "vote_average", "fetched_at",
    )
    return movies.unionByName(series)


def read_title_docs(movie_docs: DataFrame, series_docs: DataFrame) -> DataFrame:
    """The current detail document of every title: ``kind, title_id, title,
    release_text, vote_average, fetched_at, versions``."""
    return earliest_versions(title_docs(movie_docs, series_docs), ["kind", "title_id"]).select(
        "kind", "title_id", "title", "release_text", "vote_average", "fetched_at", "versions"
    )


def distinct_credits(credit_docs: DataFrame) -> DataFrame:
    """One credits row per ``(kind, id)``; repeated rows are exact copies."""
    return credit_docs.dropDuplicates(["kind", "id"])


def read_listing(listing_pages: DataFrame, n: int | None = None, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Listed titles in listing order: ``kind, seq, page, title_id``.

    A page fetched twice counts once (its earliest fetch); pages are taken in
    page order and entries in list order, so ``seq`` is the 1-based position
    in each kind's concatenated list. Missing pages add nothing; an id listed
    twice appears twice and both count towards ``n``, the per-kind cap (all
    entries when ``None``).

    Each page's starting position is a prefix sum of page sizes, computed per
    range of pages and then across ranges, so no task orders a whole listing.
    """
    pages = listing_pages if kinds is None else listing_pages.filter(F.col("kind").isin(list(kinds)))
    pages = earliest_versions(pages.select("kind", "page", "results", "fetched_at"), ["kind", "page"])
    pages = running_offsets(
        pages,
        group=["kind"],
        order=["page"],
        weight=F.coalesce(F.size("results"), F.lit(0)),
        name="start",
    )
    entries = pages.select("kind", "page", "start", F.posexplode("results").alias("pos", "entry"))
    listed = entries.select(
        "kind", (F.col("start") + F.col("pos") + 1).cast("long").alias("seq"), "page",
        F.col("entry.id").alias("title_id"),
    )
    if n is not None:
        listed = listed.filter(F.col("seq") <= n)
    return listed


def listed_ids(listing_pages: DataFrame, kind: str, n: int | None = None) -> DataFrame:
    """Distinct title ids of ``kind`` among the first ``n`` listed entries."""
    return read_listing(listing_pages, n, kinds=(kind,)).select("title_id").distinct()
