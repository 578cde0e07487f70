"""Shelf jobs over a stored catalog location, with SQL statements of the same results.

Each job takes ``(spark, location)`` and returns a lazy DataFrame. The SQL
constants state the same results over the catalog tables registered as views
under their file names; the test suite runs them in DuckDB as an independent
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import shelves
from marquee.sources.tables import read_catalog

AS_OF = dt.date(2024, 1, 31)

# Shared SQL pieces: genre lists per title, runtime text, poster columns.
_GENRES_SQL = """
genre_lists AS (
  SELECT kind, title_id, list_sort(list(DISTINCT genre_name)) AS genre_names
  FROM catalog_title_genres GROUP BY kind, title_id
)"""
_RUNTIME_SQL = (
    "CAST(floor(coalesce(t.runtime_min, 0) / 60) AS BIGINT)::VARCHAR || 'h ' || "
    "(coalesce(t.runtime_min, 0) % 60)::VARCHAR || 'm'"
)


def _poster_sql(where: str, k: int, movie: bool) -> str:
    tail = f"{_RUNTIME_SQL} AS runtime_text" if movie else "t.season_count"
    return f"""
WITH {_GENRES_SQL.strip()},
top AS (
  SELECT kind, title_id, row_number() OVER (ORDER BY title_id) AS rank
  FROM catalog_titles WHERE {where} QUALIFY rank <= {k}
)
SELECT CAST(top.rank AS INTEGER) AS rank, t.title_id, t.title, t.overview, t.poster, t.rating,
       CAST(year(t.release_date) AS INTEGER) AS release_year,
       coalesce(g.genre_names, []::VARCHAR[]) AS genre_names, {tail}
FROM top JOIN catalog_titles t USING (kind, title_id)
LEFT JOIN genre_lists g USING (kind, title_id)
"""


def _backdrop_sql(where: str, k: int) -> str:
    return f"""
WITH {_GENRES_SQL.strip()},
top AS (
  SELECT kind, title_id, row_number() OVER (ORDER BY title_id) AS rank
  FROM catalog_titles t WHERE {where}
    AND EXISTS (SELECT 1 FROM catalog_title_genres x WHERE x.kind = t.kind AND x.title_id = t.title_id)
  QUALIFY rank <= {k}
)
SELECT CAST(top.rank AS INTEGER) AS rank, t.title_id, t.title, t.overview, t.background,
       CAST(round(coalesce(t.rating, 0) * 5 / 10) AS INTEGER) AS stars,
       CAST(year(t.release_date) AS INTEGER) AS release_year, g.genre_names
FROM top JOIN catalog_titles t USING (kind, title_id)
JOIN genre_lists g USING (kind, title_id)
"""


_JUST_ARRIVED_MOVIES_WHERE = "kind = 'movie' AND category = 'latest' AND DATE '2024-01-31' - release_date <= 7"
_JUST_ARRIVED_SERIES_WHERE = "kind = 'tv' AND category = 'latest' AND release_date - DATE '2024-01-31' <= 7"
_POPULAR_MOVIES_WHERE = "kind = 'movie' AND category = 'trending' AND rating > 8"
_POPULAR_SERIES_WHERE = "kind = 'tv' AND category = 'trending' AND rating > 8"

JUST_ARRIVED_MOVIES_SQL = _poster_sql(_JUST_ARRIVED_MOVIES_WHERE, 2, movie=True)
JUST_ARRIVED_SERIES_SQL = _poster_sql(_JUST_ARRIVED_SERIES_WHERE, 2, movie=False)
POPULAR_MOVIES_SQL = _poster_sql(_POPULAR_MOVIES_WHERE, 4, movie=True)
POPULAR_SERIES_SQL = _poster_sql(_POPULAR_SERIES_WHERE, 4, movie=False)
LATEST_MOVIES_SQL = _backdrop_sql("kind = 'movie' AND category = 'latest'", 8)
TRENDING_SERIES_SQL = _backdrop_sql("kind = 'tv' AND category = 'trending'", 8)


def _combined_sql(movie_sql: str, series_sql: str) -> str:
    return f"""
SELECT 'movie' AS kind, rank, title_id, title, overview, poster, rating, release_year, genre_names,
       runtime_text, CAST(NULL AS INTEGER) AS season_count
FROM ({movie_sql}) m
UNION ALL
SELECT 'tv' AS kind, rank, title_id, title, overview, poster, rating, release_year, genre_names,
       CAST(NULL AS VARCHAR) AS runtime_text, season_count
FROM ({series_sql}) s
"""


JUST_ARRIVED_SHELF_SQL = _combined_sql(JUST_ARRIVED_MOVIES_SQL, JUST_ARRIVED_SERIES_SQL)
POPULAR_SHELF_SQL = _combined_sql(POPULAR_MOVIES_SQL, POPULAR_SERIES_SQL)

FEATURED_MOVIES_SQL = f"""
WITH {_GENRES_SQL.strip()},
top AS (
  SELECT kind, title_id, row_number() OVER (ORDER BY title_id) AS rank
  FROM catalog_titles t
  WHERE kind = 'movie' AND category = 'trending'
    AND EXISTS (SELECT 1 FROM catalog_title_cast c WHERE c.kind = t.kind AND c.title_id = t.title_id)
  QUALIFY rank <= 5
),
named AS (
  SELECT c.title_id, p.name, min(p.person_id) AS first_id
  FROM catalog_title_cast c
  JOIN catalog_people p ON p.kind = c.kind AND p.person_id = c.person_id AND p.role = 'actor'
  WHERE c.kind = 'movie' AND p.name IS NOT NULL
  GROUP BY c.title_id, p.name
),
actors AS (SELECT title_id, list(name ORDER BY first_id)[1:3] AS actor_names FROM named GROUP BY title_id)
SELECT CAST(top.rank AS INTEGER) AS rank, t.title_id, t.title, t.overview, t.background,
       {_RUNTIME_SQL} AS runtime_text, t.rating, CAST(year(t.release_date) AS INTEGER) AS release_year,
       coalesce(g.genre_names, []::VARCHAR[]) AS genre_names,
       coalesce(a.actor_names, []::VARCHAR[]) AS actor_names
FROM top JOIN catalog_titles t USING (kind, title_id)
LEFT JOIN genre_lists g USING (kind, title_id)
LEFT JOIN actors a ON a.title_id = t.title_id
"""

MOVIE_OF_MONTH_SQL = f"""
WITH {_GENRES_SQL.strip()},
top AS (
  SELECT kind, title_id FROM catalog_titles t
  WHERE kind = 'movie' AND category = 'latest' AND month(release_date) = 10
    AND EXISTS (SELECT 1 FROM catalog_title_cast c WHERE c.kind = t.kind AND c.title_id = t.title_id)
    AND EXISTS (SELECT 1 FROM catalog_people p WHERE p.kind = 'movie' AND p.role = 'director'
                AND p.person_id = t.lead_id)
  ORDER BY title_id LIMIT 1
),
actors AS (
  SELECT c.title_id, list(p.name ORDER BY p.person_id)[1:2] AS actor_names
  FROM catalog_title_cast c
  JOIN catalog_people p ON p.kind = c.kind AND p.person_id = c.person_id AND p.role = 'actor'
  WHERE c.kind = 'movie' AND p.name IS NOT NULL
  GROUP BY c.title_id
)
SELECT t.title_id, t.title, t.overview, t.poster, t.rating, CAST(year(t.release_date) AS INTEGER) AS release_year,
       coalesce(g.genre_names, []::VARCHAR[]) AS genre_names, {_RUNTIME_SQL} AS runtime_text,
       d.name AS director_name, coalesce(a.actor_names, []::VARCHAR[]) AS actor_names
FROM top JOIN catalog_titles t USING (kind, title_id)
LEFT JOIN genre_lists g USING (kind, title_id)
LEFT JOIN catalog_people d ON d.kind = 'movie' AND d.role = 'director' AND d.person_id = t.lead_id
LEFT JOIN actors a ON a.title_id = t.title_id
"""

HOME_PAGE_SHELVES_SQL = f"""
SELECT 'featured' AS shelf, 'movie' AS kind, rank, title_id FROM ({FEATURED_MOVIES_SQL}) x
UNION ALL SELECT 'just_arrived', kind, rank, title_id FROM ({JUST_ARRIVED_SHELF_SQL}) x
UNION ALL SELECT 'popular', kind, rank, title_id FROM ({POPULAR_SHELF_SQL}) x
UNION ALL SELECT 'movie_of_month', 'movie', 1, title_id FROM ({MOVIE_OF_MONTH_SQL}) x
UNION ALL SELECT 'latest_movies', 'movie', rank, title_id FROM ({LATEST_MOVIES_SQL}) x
UNION ALL SELECT 'trending_series', 'tv', rank, title_id FROM ({TRENDING_SERIES_SQL}) x
"""


def featured_movies(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """Featured shelf: first ``k`` trending movies that have cast."""
    return shelves.featured_movies(read_catalog(spark, location), k)


def just_arrived_movies(spark: SparkSession, location: str, as_of: dt.date = AS_OF, days: int = 7, k: int = 2) -> DataFrame:
    """Just-arrived movies: latest movies released at most ``days`` before ``as_of``, or later."""
    return shelves.just_arrived(read_catalog(spark, location), "movie", as_of, days, k)


def just_arrived_series(spark: SparkSession, location: str, as_of: dt.date = AS_OF, days: int = 7, k: int = 2) -> DataFrame:
    """Just-arrived series: latest series released up to ``days`` after ``as_of``."""
    return shelves.just_arrived(read_catalog(spark, location), "tv", as_of, days, k)


def just_arrived_shelf(spark: SparkSession, location: str, as_of: dt.date = AS_OF, days: int = 7, k: int = 2) -> DataFrame:
    """Both just-arrived shelves side by side."""
    cat = read_catalog(spark, location)
    return shelves.combined_shelf(
        shelves.just_arrived(cat, "movie", as_of, days, k), shelves.just_arrived(cat, "tv", as_of, days, k)
    )


def popular_movies(spark: SparkSession, location: str, k: int = 4, min_rating: float = 8) -> DataFrame:
    """Popular movies: trending and rated above ``min_rating``."""
    return shelves.popular(read_catalog(spark, location), "movie", k, min_rating)


def popular_series(spark: SparkSession, location: str, k: int = 4, min_rating: float = 8) -> DataFrame:
    """Popular series: trending and rated above ``min_rating``."""
    return shelves.popular(read_catalog(spark, location), "tv", k, min_rating)


def popular_shelf(spark: SparkSession, location: str, k: int = 4, min_rating: float = 8) -> DataFrame:
    """Both popular shelves side by side."""
    cat = read_catalog(spark, location)
    return shelves.combined_shelf(shelves.popular(cat, "movie", k, min_rating), shelves.popular(cat, "tv", k, min_rating))


def movie_of_month(spark: SparkSession, location: str, month: int = 10) -> DataFrame:
    """Best movie of the month (any year)."""
    return shelves.movie_of_month(read_catalog(spark, location), month)


def latest_movies(spark: SparkSession, location: str, k: int = 8) -> DataFrame:
    """Wide shelf of latest movies with a genre."""
    return shelves.latest_movies(read_catalog(spark, location), k)


def trending_series(spark: SparkSession, location: str, k: int = 8) -> DataFrame:
    """Wide shelf of trending series with a genre."""
    return shelves.trending_series(read_catalog(spark, location), k)


def home_page_shelves(spark: SparkSession, location: str, as_of: dt.date = AS_OF, month: int = 10) -> DataFrame:
    """Every home-page shelf in one job, tagged by shelf."""
    return shelves.home_page_shelves(read_catalog(spark, location), as_of, month)
