"""Detail, credit and count jobs over a stored catalog location, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import details as D
from marquee.operators.details import Ids
from marquee.sources.tables import read_catalog

_GENRES_SQL = """
SELECT kind, title_id, list_sort(list(DISTINCT genre_name)) AS genre_names
FROM catalog_title_genres GROUP BY kind, title_id
"""

MOVIE_DETAILS_SQL = f"""
SELECT t.title_id, t.title, t.overview, t.poster, t.background,
       CAST(floor(coalesce(t.runtime_min, 0) / 60) AS BIGINT)::VARCHAR || 'h '
         || (coalesce(t.runtime_min, 0) % 60)::VARCHAR || 'm' AS runtime_text,
       coalesce(strftime(t.release_date, '%-m/%-d/%Y'), '') AS release_text,
       t.trailer_key, coalesce(g.genre_names, []::VARCHAR[]) AS genre_names
FROM catalog_titles t LEFT JOIN ({_GENRES_SQL}) g USING (kind, title_id)
WHERE t.kind = 'movie'
"""

SERIES_DETAILS_SQL = f"""
SELECT t.title_id, t.title, t.overview, t.poster, t.background, t.season_count,
       coalesce(strftime(t.release_date, '%-m/%-d/%Y'), '') AS release_text,
       t.trailer_key, coalesce(g.genre_names, []::VARCHAR[]) AS genre_names
FROM catalog_titles t LEFT JOIN ({_GENRES_SQL}) g USING (kind, title_id)
WHERE t.kind = 'tv'
"""


def _cast_sql(kind: str) -> str:
    return f"""
SELECT c.title_id, c.person_id, c.billing, p.name, p.picture
FROM catalog_title_cast c
JOIN catalog_people p ON p.kind = c.kind AND p.person_id = c.person_id AND p.role = 'actor'
WHERE c.kind = '{kind}'
"""


def _lead_sql(kind: str, role: str) -> str:
    return f"""
SELECT t.title_id, p.person_id, p.name, p.picture
FROM catalog_titles t
JOIN catalog_people p ON p.kind = t.kind AND p.role = '{role}' AND p.person_id = t.lead_id
WHERE t.kind = '{kind}'
"""


MOVIE_CAST_SQL = _cast_sql("movie")
SERIES_CAST_SQL = _cast_sql("tv")
MOVIE_DIRECTOR_SQL = _lead_sql("movie", "director")
SERIES_CREATOR_SQL = _lead_sql("tv", "creator")

CATALOG_COUNTS_SQL = """
WITH kinds AS (SELECT * FROM (VALUES ('movie'), ('tv')) k(kind)),
counted AS (
  SELECT 'titles' AS table_name, kind FROM catalog_titles
  UNION ALL SELECT 'title_genres', kind FROM catalog_title_genres
  UNION ALL SELECT 'title_cast', kind FROM catalog_title_cast
  UNION ALL SELECT 'people', kind FROM catalog_people
),
names AS (SELECT * FROM (VALUES ('titles'), ('title_genres'), ('title_cast'), ('people')) n(table_name))
SELECT n.table_name, k.kind,
       (SELECT count(*) FROM counted c WHERE c.table_name = n.table_name AND c.kind = k.kind) AS row_count
FROM names n, kinds k
UNION ALL
SELECT 'latest_movies', 'movie', count(*) FROM catalog_titles WHERE kind = 'movie' AND category = 'latest'
"""


PERSON_CREDITS_SQL = """
SELECT c.kind, c.person_id, 'actor' AS role, c.title_id, c.billing
FROM catalog_title_cast c
JOIN catalog_people p ON p.kind = c.kind AND p.role = 'actor' AND p.person_id = c.person_id
UNION ALL
SELECT t.kind, t.lead_id, p.role, t.title_id, NULL::INTEGER
FROM catalog_titles t
JOIN catalog_people p ON p.kind = t.kind AND p.person_id = t.lead_id
 AND p.role = CASE WHEN t.kind = 'movie' THEN 'director' ELSE 'creator' END
"""


def person_credits(spark: SparkSession, location: str) -> DataFrame:
    """Every stored title a stored person is credited on: as a linked actor
    (with billing) or as the title's director or lead creator."""
    return D.person_credits(read_catalog(spark, location))


def movie_details(spark: SparkSession, location: str, ids: Ids = None) -> DataFrame:
    """Detail record of each movie (all movies by default)."""
    return D.details(read_catalog(spark, location), "movie", ids)


def series_details(spark: SparkSession, location: str, ids: Ids = None) -> DataFrame:
    """Detail record of each series (all series by default)."""
    return D.details(read_catalog(spark, location), "tv", ids)


def movie_cast(spark: SparkSession, location: str, ids: Ids = None) -> DataFrame:
    """Linked actors of each movie, with name and picture."""
    return D.cast(read_catalog(spark, location), "movie", ids)


def series_cast(spark: SparkSession, location: str, ids: Ids = None) -> DataFrame:
    """Linked actors of each series, with name and picture."""
    return D.cast(read_catalog(spark, location), "tv", ids)


def movie_director(spark: SparkSession, location: str, ids: Ids = None) -> DataFrame:
    """Stored director of each movie."""
    return D.lead(read_catalog(spark, location), "movie", ids)


def series_creator(spark: SparkSession, location: str, ids: Ids = None) -> DataFrame:
    """Stored lead creator of each series."""
    return D.lead(read_catalog(spark, location), "tv", ids)


def catalog_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of each stored table per kind, plus latest movies."""
    return D.catalog_counts(read_catalog(spark, location))


TRAILER_LINKS_SQL = """
SELECT kind, title_id, 'https://www.youtube.com/embed/' || nullif(trailer_key, '') AS trailer_url FROM catalog_titles
"""


def trailer_links(spark: SparkSession, location: str) -> DataFrame:
    """The link that each title's detail page plays as its trailer, if it has one."""
    titles = read_catalog(spark, location).titles
    return titles.select("kind", "title_id", C.trailer_url("trailer_key").alias("trailer_url"))
