"""Flatten landed documents into catalog rows.

Each function takes documents (as read with the declared schemas) and returns
candidate rows before validation. Documents are first reduced to their current
version (the earliest fetch), credits to one row per title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.sources import documents as docs
from marquee.sources.images import attach_images, title_images

#: How many leading cast entries a title's credits contribute.
CAST_SLOTS = 6


def classify_titles(titles: DataFrame, as_of: dt.date, months: int = 5, min_rating: float = 8) -> DataFrame:
    """``kind, title_id, months, category`` for every row: the calendar-month
    gap to ``as_of`` and the category it implies."""
    return titles.select(
        "kind", "title_id", C.month_gap(as_of, "release_date").alias("months"),
        C.category(as_of, "release_date", "rating", months, min_rating).alias("category"),
    )


def pick_trailers(current: DataFrame) -> DataFrame:
    """``kind, title_id, trailer_key``: the key of the first video of any type;
    null for an empty list. Documents without a video document give no row."""
    return current.filter(F.col("videos").isNotNull()).select(
        "kind", "title_id", F.try_element_at("videos.results", F.lit(1))["key"].alias("trailer_key")
    )


def extract_directors(credit_docs: DataFrame) -> DataFrame:
    """``title_id, director_id, director_name`` per movie with credits: the
    first crew entry whose job is exactly 'Director' (null when none)."""
    credits = docs.distinct_credits(credit_docs.filter(F.col("kind") == "movie"))
    first = F.try_element_at(F.filter("crew", lambda c: c["job"] == "Director"), F.lit(1))
    return credits.select(
        F.col("id").alias("title_id"), first["id"].alias("director_id"), first["name"].alias("director_name")
    )


def extract_creators(current_series: DataFrame) -> DataFrame:
    """``title_id, position, person_id, name, is_lead`` for every creator of
    each series; the first listed is the lead."""
    return current_series.select(
        F.col("id").alias("title_id"), F.posexplode("created_by").alias("position", "c")
    ).select(
        "title_id", F.col("position").cast("int"), F.col("c.id").alias("person_id"), F.col("c.name").alias("name"),
        (F.col("position") == 0).alias("is_lead"),
    )


def build_title_genres(current: DataFrame) -> DataFrame:
    """``kind, title_id, genre_name``: distinct genre names of each current
    document, exactly as written; null names and lists give nothing."""
    return (
        current.select("kind", "title_id", F.explode("genres.name").alias("genre_name"))
        .filter(F.col("genre_name").isNotNull())
        .distinct()
    )


def cast_entries(credit_docs: DataFrame, n: int = CAST_SLOTS) -> DataFrame:
    """``kind, title_id, position, person_id, name, profile_path`` for the
    first ``n`` cast entries of each title's credits (nameless ones included)."""
    credits = docs.distinct_credits(credit_docs)
    return credits.select(
        "kind", F.col("id").alias("title_id"), F.posexplode(F.slice("cast", 1, n)).alias("position", "c")
    ).select(
        "kind", "title_id", F.col("position").cast("int"), F.col("c.id").alias("person_id"),
        F.col("c.name").alias("name"), F.col("c.profile_path").alias("profile_path"),
    )


def build_title_cast(credit_docs: DataFrame, n: int = CAST_SLOTS) -> DataFrame:
    """``kind, title_id, person_id, billing``: each title's first ``n`` cast
    entries that carry a name (gaps are not back-filled), billing being the
    smallest such position of the person."""
    named = cast_entries(credit_docs, n).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    return named.groupBy("kind", "title_id", "person_id").agg(F.min("position").cast("int").alias("billing"))


def person_rows(current_people: DataFrame, assets: DataFrame, base: str = C.IMAGE_BASE) -> DataFrame:
    """``person_id, name, profile_path, picture`` of current person documents."""
    people = current_people.select(F.col("id").alias("person_id"), "name", "profile_path")
    return attach_images(people, assets, ["person_id"], {"picture": "profile_path"}, base)


def build_actors(credit_docs: DataFrame, current_people: DataFrame, assets: DataFrame, n: int = CAST_SLOTS,
                 base: str = C.IMAGE_BASE) -> DataFrame:
    """``kind, person_id, name, picture`` for people in the first ``n`` cast
    entries of any credits, who have a person document."""
    ids = cast_entries(credit_docs, n).select("kind", "person_id").distinct()
    people = person_rows(current_people, assets, base)
    return ids.join(people, "person_id").select("kind", "person_id", "name", "picture")


def build_movies(movie_docs: DataFrame, credit_docs: DataFrame, assets: DataFrame, as_of: dt.date,
                 base: str = C.IMAGE_BASE) -> DataFrame:
    """Candidate movie rows, one per movie document (its earliest fetch) that
    has credits and a video document."""
    current = docs.current_movie_docs(movie_docs).withColumn("kind", F.lit("movie")).withColumnRenamed("id", "title_id")
    current = current.filter(F.col("videos").isNotNull())
    directors = extract_directors(credit_docs).select("title_id", F.col("director_id").alias("lead_id"))
    rows = current.join(directors, "title_id")
    rows = rows.join(title_images(rows, assets, base), ["kind", "title_id"], "left")
    release = C.strict_date("release_date")
    return rows.select(
        "kind", "title_id", "title", "overview", "poster", "background", F.col("runtime").alias("runtime_min"),
        F.col("vote_average").alias("rating"), release.alias("release_date"), "lead_id",
        F.try_element_at("videos.results", F.lit(1))["key"].alias("trailer_key"),
        C.category(as_of, release, "vote_average").alias("category"),
    )


def build_series(series_docs: DataFrame, assets: DataFrame, as_of: dt.date, base: str = C.IMAGE_BASE) -> DataFrame:
    """Candidate series rows, one per series document (its earliest fetch)
    that has a video document."""
    current = docs.current_series_docs(series_docs).withColumn("kind", F.lit("tv")).withColumnRenamed("id", "title_id")
    current = current.filter(F.col("videos").isNotNull())
    rows = current.join(title_images(current, assets, base), ["kind", "title_id"], "left")
    release = C.strict_date("first_air_date")
    return rows.select(
        "kind", "title_id", F.col("name").alias("title"), "overview", "poster", "background",
        F.col("number_of_seasons").alias("season_count"), F.col("vote_average").alias("rating"),
        release.alias("release_date"), F.try_element_at("created_by", F.lit(1))["id"].alias("lead_id"),
        F.try_element_at("videos.results", F.lit(1))["key"].alias("trailer_key"),
        C.category(as_of, release, "vote_average").alias("category"),
    )


def genre_vocabulary(genre_lists: DataFrame) -> DataFrame:
    """``kind, genre_name``: distinct names of every vocabulary document, as written."""
    return (
        genre_lists.select("kind", F.explode("genres.name").alias("genre_name"))
        .filter(F.col("genre_name").isNotNull())
        .distinct()
    )
