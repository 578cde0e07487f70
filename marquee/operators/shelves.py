"""Home-page shelves: short ranked lists of titles.

Every shelf picks its eligible titles on narrow columns, keeps the ``k`` with
the smallest ``title_id`` (a shelf is not ranked by rating), and then attaches
card columns to those k keys only. Stored categories ('latest', 'trending') are
used as they were stored, even when stale.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import cards
from marquee.schemas import TITLE_KEY
from marquee.sources.tables import Catalog

LEAD_ROLE = {"movie": "director", "tv": "creator"}


# --- eligibility rules, as predicates over narrow title columns --------------

def featured_rule() -> Column:
    """Trending movies (cast is checked separately)."""
    return (F.col("kind") == "movie") & (F.col("category") == "trending")


def just_arrived_rule(kind: str, as_of: dt.date, days: int = 7) -> Column:
    """Movies: released at most ``days`` before ``as_of``, or any time later.
    Series: released any time before, up to ``days`` after ``as_of`` (the
    reverse window, kept as the site computes it)."""
    d = F.col("release_date")
    gap = F.datediff(F.lit(as_of), d) if kind == "movie" else F.datediff(d, F.lit(as_of))
    return (F.col("kind") == kind) & (F.col("category") == "latest") & (gap <= days)


def popular_rule(kind: str, min_rating: float = 8) -> Column:
    """Trending titles of ``kind`` rated strictly above ``min_rating``."""
    return (F.col("kind") == kind) & (F.col("category") == "trending") & (F.col("rating") > min_rating)


def month_rule(month: int = 10) -> Column:
    """Latest movies released in ``month`` of any year; rating plays no part."""
    return (F.col("kind") == "movie") & (F.col("category") == "latest") & (F.month("release_date") == month)


def wide_rule(kind: str, category: str) -> Column:
    """Titles of ``kind`` with the stored ``category`` (genres are checked separately)."""
    return (F.col("kind") == kind) & (F.col("category") == category)


# --- helpers ------------------------------------------------------------------

def _narrow(titles: DataFrame) -> DataFrame:
    return titles.select("kind", "title_id", "category", "rating", "release_date", "lead_id")


def _with_lead(df: DataFrame, people: DataFrame) -> DataFrame:
    """Rows whose lead is stored as the kind's director or creator."""
    leads = people.filter(
        reduce(lambda a, b: a | b, [(F.col("kind") == k) & (F.col("role") == r) for k, r in LEAD_ROLE.items()])
    ).select("kind", F.col("person_id").alias("lead_id"))
    return df.join(leads, ["kind", "lead_id"], "left_semi")


def linked_actor_names(short: cards.ShortList, cat: Catalog, n: int, distinct: bool) -> DataFrame:
    """``kind, title_id, actor_names``: names of each listed title's linked
    actors in person-id order, null names skipped, the first ``n`` kept (after
    removing repeated names when ``distinct``)."""
    links = short.only(cat.title_cast)
    actors = cat.people.filter((F.col("role") == "actor") & F.col("name").isNotNull()).select(
        "kind", "person_id", "name"
    )
    named = links.join(actors, ["kind", "person_id"])
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("person_id", "name"))), lambda s: s["name"])
    names = F.array_distinct(ordered) if distinct else ordered
    return named.groupBy(*TITLE_KEY).agg(F.slice(names, 1, n).alias("actor_names"))


def _poster_shelf(titles: DataFrame, title_genres: DataFrame, rule: Column, kind: str, k: int) -> DataFrame:
    eligible = _narrow(titles).filter(rule).select(*TITLE_KEY)
    short = cards.ShortList(cards.first_k(eligible, k), k)
    shelf = cards.attach_titles(short, titles, cards.poster_card_columns(kind))
    shelf = cards.with_genre_names(shelf, title_genres, short)
    tail = "runtime_text" if kind == "movie" else "season_count"
    cols = ["rank", "title_id", "title", "overview", "poster", "rating", "release_year", "genre_names", tail]
    return shelf.select(*cols)


def _backdrop_shelf(cat: Catalog, rule: Column, k: int) -> DataFrame:
    eligible = cards.has_genre(_narrow(cat.titles).filter(rule), cat.title_genres).select(*TITLE_KEY)
    short = cards.ShortList(cards.first_k(eligible, k), k)
    shelf = cards.attach_titles(short, cat.titles, cards.backdrop_card_columns())
    shelf = cards.with_genre_names(shelf, cat.title_genres, short)
    return shelf.select("rank", "title_id", "title", "overview", "background", "stars", "release_year", "genre_names")


# --- shelves ----------------------------------------------------------------

def featured_movies(cat: Catalog, k: int = 5) -> DataFrame:
    """The first ``k`` trending movies that have cast, with runtime, genres and
    up to three distinct actor names in person-id order."""
    eligible = _narrow(cat.titles).filter(featured_rule())
    eligible = eligible.join(cat.title_cast.select(*TITLE_KEY), TITLE_KEY, "left_semi").select(*TITLE_KEY)
    short = cards.ShortList(cards.first_k(eligible, k), k)
    shelf = cards.attach_titles(
        short,
        cat.titles,
        [
            "title",
            "overview",
            "background",
            C.runtime_text("runtime_min").alias("runtime_text"),
            "rating",
            C.release_year().alias("release_year"),
        ],
    )
    shelf = cards.with_genre_names(shelf, cat.title_genres, short)
    shelf = shelf.join(F.broadcast(linked_actor_names(short, cat, 3, distinct=True)), TITLE_KEY, "left")
    return shelf.select(
        "rank", "title_id", "title", "overview", "background", "runtime_text", "rating", "release_year",
        "genre_names", F.coalesce("actor_names", C.empty_strings()).alias("actor_names"),
    )


def just_arrived(cat: Catalog, kind: str, as_of: dt.date, days: int = 7, k: int = 2) -> DataFrame:
    """Latest titles around ``as_of`` (see :func:`just_arrived_rule`), as poster cards."""
    return _poster_shelf(cat.titles, cat.title_genres, just_arrived_rule(kind, as_of, days), kind, k)


def popular(cat: Catalog, kind: str, k: int = 4, min_rating: float = 8) -> DataFrame:
    """Trending titles rated above ``min_rating``, the ``k`` smallest ids, as poster cards."""
    return _poster_shelf(cat.titles, cat.title_genres, popular_rule(kind, min_rating), kind, k)


def combined_shelf(movies: DataFrame, series: DataFrame) -> DataFrame:
    """A two-part shelf: movie and series rows side by side, tagged by kind,
    each side keeping its own limit and ranks."""
    both = movies.withColumn("kind", F.lit("movie")).unionByName(
        series.withColumn("kind", F.lit("tv")), allowMissingColumns=True
    )
    return both.select(
        "kind", "rank", "title_id", "title", "overview", "poster", "rating", "release_year", "genre_names",
        F.col("runtime_text").cast("string").alias("runtime_text"),
        F.col("season_count").cast("int").alias("season_count"),
    )


def movie_of_month(cat: Catalog, month: int = 10) -> DataFrame:
    """One latest movie released in ``month`` (any year) that has cast and a
    stored director; the smallest id wins. Empty when none qualifies."""
    eligible = _narrow(cat.titles).filter(month_rule(month))
    eligible = eligible.join(cat.title_cast.select(*TITLE_KEY), TITLE_KEY, "left_semi")
    eligible = _with_lead(eligible, cat.people).select(*TITLE_KEY)
    short = cards.ShortList(cards.first_k(eligible, 1), 1)
    shelf = cards.attach_titles(short, cat.titles, cards.poster_card_columns("movie") + ["lead_id"])
    shelf = cards.with_genre_names(shelf, cat.title_genres, short)
    directors = cat.people.filter((F.col("kind") == "movie") & (F.col("role") == "director")).select(
        F.col("person_id").alias("lead_id"), F.col("name").alias("director_name")
    )
    shelf = shelf.join(directors, "lead_id", "left")
    shelf = shelf.join(F.broadcast(linked_actor_names(short, cat, 2, distinct=False)), TITLE_KEY, "left")
    return shelf.select(
        "title_id", "title", "overview", "poster", "rating", "release_year", "genre_names", "runtime_text",
        "director_name", F.coalesce("actor_names", C.empty_strings()).alias("actor_names"),
    )


def latest_movies(cat: Catalog, k: int = 8) -> DataFrame:
    """Latest movies that have a genre, the ``k`` smallest ids, as backdrop cards."""
    return _backdrop_shelf(cat, wide_rule("movie", "latest"), k)


def trending_series(cat: Catalog, k: int = 8) -> DataFrame:
    """Trending series that have a genre, the ``k`` smallest ids, as backdrop cards."""
    return _backdrop_shelf(cat, wide_rule("tv", "trending"), k)


def home_page_shelves(cat: Catalog, as_of: dt.date, month: int = 10) -> DataFrame:
    """Every home-page shelf in one job: ``shelf, kind, rank, title_id``.

    One narrow scan of the titles carries three existence flags (cast, genre,
    stored lead); each row is tagged with the shelves it qualifies for and a
    single ranked limit per (shelf, kind) keeps each shelf's first ids.
    """
    facts = _narrow(cat.titles)
    cast_keys = cat.title_cast.select(*TITLE_KEY).distinct().withColumn("has_cast", F.lit(True))
    genre_keys = cat.title_genres.select(*TITLE_KEY).distinct().withColumn("has_genre", F.lit(True))
    with_lead = _with_lead(facts.select("kind", "title_id", "lead_id"), cat.people).select(
        *TITLE_KEY, F.lit(True).alias("has_lead")
    )
    facts = (
        facts.join(cast_keys, TITLE_KEY, "left")
        .join(genre_keys, TITLE_KEY, "left")
        .join(with_lead, TITLE_KEY, "left")
    )
    has_cast = F.coalesce("has_cast", F.lit(False))
    has_genre = F.coalesce("has_genre", F.lit(False))
    has_lead = F.coalesce("has_lead", F.lit(False))
    # (shelf name, predicate, shelf length)
    rules = [
        ("featured", featured_rule() & has_cast, 5),
        ("just_arrived", just_arrived_rule("movie", as_of) | just_arrived_rule("tv", as_of), 2),
        ("popular", popular_rule("movie") | popular_rule("tv"), 4),
        ("movie_of_month", month_rule(month) & has_cast & has_lead, 1),
        ("latest_movies", wide_rule("movie", "latest") & has_genre, 8),
        ("trending_series", wide_rule("tv", "trending") & has_genre, 8),
    ]
    tags = F.filter(
        F.array(*[F.when(rule, F.struct(F.lit(name).alias("shelf"), F.lit(k).alias("k"))) for name, rule, k in rules]),
        lambda t: t.isNotNull(),
    )
    tagged = facts.select(*TITLE_KEY, F.explode(tags).alias("t")).select("t.shelf", "t.k", *TITLE_KEY)
    ranked = cards.first_k(tagged, max(k for _, _, k in rules), partition=("shelf", "kind"))
    return ranked.filter(F.col("rank") <= F.col("k")).select("shelf", "kind", F.col("rank").cast("int"), "title_id")
