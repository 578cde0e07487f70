"""Search, faceted browse, paging and listing cards."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import cards
from marquee.operators.numbering import sequence_numbers
from marquee.schemas import TITLE_KEY
from marquee.sources.tables import Catalog



def search_titles(titles: DataFrame, term: str, k: int = 5) -> DataFrame:
    """Search box: up to ``k`` movies whose title contains ``term``, ignoring
    case, smallest ids first. The term is trimmed; an empty term finds nothing.
    ``%`` and ``_`` in the term act as wildcards, everything else is literal."""
    term = (term or "").strip()
    movies = titles.filter(F.col("kind") == "movie").select("kind", "title_id", "title", "release_date")
    movies = movies.filter(C.title_contains("title", term)) if term else movies.filter(F.lit(False))
    ranked = cards.first_k(movies, k)
    return ranked.select(F.col("rank").cast("int"), "title_id", "title", C.release_year().alias("release_year"))


def search_terms(titles: DataFrame, min_length: int = 4) -> DataFrame:
    """Distinct lower-cased words of stored movie titles (split on spaces), at
    least ``min_length`` characters long and free of LIKE wildcards."""
    words = titles.filter(F.col("kind") == "movie").select(F.explode(F.split(F.lower("title"), " ")).alias("term"))
    return words.filter(
        (F.length("term") >= min_length) & ~F.col("term").contains("%") & ~F.col("term").contains("_")
    ).distinct()


def batch_title_search(titles: DataFrame, terms: DataFrame, k: int = 5) -> DataFrame:
    """The search box for many terms at once: ``term, rank, title_id`` for the
    ``k`` matching movies with the smallest ids per term.

    Terms hold no wildcard, so a match is plain substring containment, which no
    equi-join expresses directly. Each movie title is cut into its distinct
    substrings of every length that some term has (the set of lengths is a
    scalar subquery, at most the longest title), and those are equi-joined to
    the terms: work per title is bounded by its length times the number of
    distinct term lengths, only true matches are produced, and each term's
    matches are cut to ``k`` by a partial limit before the shuffle.
    """
    lengths = terms.select(F.array_sort(F.collect_set(F.length("term")))).scalar()
    movies = titles.filter(F.col("kind") == "movie").select(
        "title_id", F.lower("title").alias("lt"), lengths.alias("lengths")
    )
    sizes = F.filter("lengths", lambda n: n <= F.length("lt"))
    pieces = movies.select(
        "title_id",
        F.explode(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        sizes,
                        lambda n: F.transform(
                            F.sequence(F.lit(1), F.length("lt") - n + 1), lambda i: F.substring(F.col("lt"), i, n)
                        ),
                    )
                )
            )
        ).alias("term"),
    )
    matches = pieces.join(terms, "term").distinct()
    ranked = cards.first_k(matches, k, partition=("term",))
    return ranked.select("term", F.col("rank").cast("int"), "title_id")


def browse(
    cat: Catalog,
    kind: str,
    year: int | None = None,
    min_rating: float | None = None,
    genre: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Faceted browse: one backdrop card per stored title of ``kind`` that has a
    genre and passes every given filter (all optional, ANDed).

    ``year`` becomes a release-date range, which Parquet statistics can use to
    skip row groups; ``min_rating`` is inclusive and fails a null rating;
    ``genre`` matches any of the title's genres ignoring case; ``text`` is a
    case-insensitive containment test with ``%`` and ``_`` as wildcards. Each
    card lists all of the title's genres, not only the matched one.
    """
    rules = [F.col("kind") == kind]
    if year is not None:
        rules.append(
            (F.col("release_date") >= F.lit(dt.date(year, 1, 1)))
            & (F.col("release_date") < F.lit(dt.date(year + 1, 1, 1)))
        )
    if min_rating is not None:
        rules.append(F.col("rating") >= F.lit(float(min_rating)))
    if text is not None:
        rules.append(C.title_contains("title", text))
    titles = cat.titles.filter(reduce(lambda a, b: a & b, rules))
    genres = cards.genre_names(cat.title_genres.filter(F.col("kind") == kind))
    if genre is not None:
        wanted = genre.lower()
        genres = genres.filter(F.exists("genre_names", lambda g: F.lower(g) == F.lit(wanted)))
    out = titles.join(genres, TITLE_KEY)
    return out.select("title_id", *cards.backdrop_card_columns(), "genre_names")


def page_numbers(df: DataFrame, size: int = 12, order: tuple[str, ...] = ("title_id",)) -> DataFrame:
    """Number a result in ``order`` (ties broken by ``title_id``) and cut it
    into pages of ``size``: adds ``position`` (1-based), ``page``, ``slot``
    (1..size) and ``total_pages``.

    Positions come from per-range counts and prefix sums, so no task sorts the
    whole result; the total is a scalar subquery, not a driver round trip.
    """
    keys = list(order) + ([] if "title_id" in order else ["title_id"])
    numbered = sequence_numbers(df, group=[], order=keys)
    total = df.select(F.count(F.lit(1))).scalar()
    return numbered.select(
        *df.columns,
        F.col("seq").alias("position"),
        F.ceil(F.col("seq") / size).cast("long").alias("page"),
        (((F.col("seq") - 1) % size) + 1).cast("int").alias("slot"),
        F.ceil(total / F.lit(size)).cast("long").alias("total_pages"),
    )


def browse_page(df: DataFrame, page: int = 2, size: int = 12, order: tuple[str, ...] = ("title_id",)) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of a result in ``order`` (ties
    broken by ``title_id``), with ``position`` and the page count (0 when the
    result is empty).

    Every page is found in the same way, by numbering the result over key ranges
    (see :func:`page_numbers`), so no task holds all of it.
    """
    keys = list(order) + ([] if "title_id" in order else ["title_id"])
    narrow = df.select(*dict.fromkeys(["title_id", "title", *keys]))
    rows = page_numbers(narrow, size, tuple(keys)).filter(F.col("page") == page)
    return rows.select(F.col("position").cast("long"), "title_id", "title", "total_pages")


def page_borders(df: DataFrame, size: int = 12) -> DataFrame:
    """``page, first_id, last_id, first_position, total_pages``: which ids each page of a result in
    id order holds, and the position of the first row with ``first_id``, which lies on an earlier
    page if repeated rows of a title stand on both."""
    ids = page_numbers(df.select("title_id"), size).groupBy("title_id").agg(
        F.min("position").alias("first"), F.max("position").alias("last"), F.max("total_pages").alias("total_pages")
    )
    page = lambda position: F.ceil(F.col(position) / size).cast("long")
    return ids.withColumn("page", F.explode(F.sequence(page("first"), page("last")))).groupBy("page").agg(
        F.min("title_id").alias("first_id"), F.max("title_id").alias("last_id"),
        F.min("first").alias("first_position"), F.max("total_pages").alias("total_pages"),
    )


def page_within(df: DataFrame, borders: DataFrame, page: int = 2, size: int = 12) -> DataFrame:
    """The page that :func:`browse_page` finds, from the :func:`page_borders` of the same result.

    The page's ids become a filter on the scans, so any page costs about as much as the first."""
    border = borders.filter(F.col("page") == page).first()
    first, last, start, total = (0, -1, 1, 0) if border is None else border[1:]
    rows = df.filter(F.col("title_id").between(first, last)).select("title_id", "title")
    # the window holds the titles of one page
    rows = rows.withColumn("position", F.row_number().over(Window.orderBy("title_id")).cast("long") + (start - 1))
    rows = rows.filter(F.col("position").between((page - 1) * size + 1, page * size))
    return rows.select("position", "title_id", "title", F.lit(total).cast("long").alias("total_pages"))


def listing_cards(df: DataFrame) -> DataFrame:
    """Display fields of browse cards: shortened title, first two genres and a
    'title year' label."""
    return df.select(
        "title_id",
        C.short_title("title").alias("short_title"),
        F.slice(F.array_sort("genre_names"), 1, 2).alias("top_genres"),
        F.concat_ws(" ", F.col("title"), F.col("release_year").cast("string")).alias("label"),
    )
