"""Search and browse jobs over a stored catalog location, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import browse as B
from marquee.session import scratch_location
from marquee.sources import title_index as I
from marquee.sources.tables import read_catalog


def _browse_sql(kind: str, where: str = "TRUE") -> str:
    return f"""
WITH g AS (
  SELECT kind, title_id, list_sort(list(DISTINCT genre_name)) AS genre_names
  FROM catalog_title_genres WHERE kind = '{kind}' GROUP BY kind, title_id
)
SELECT t.title_id, t.title, t.overview, t.background,
       CAST(round(coalesce(t.rating, 0) * 5 / 10) AS INTEGER) AS stars,
       CAST(year(t.release_date) AS INTEGER) AS release_year, g.genre_names
FROM catalog_titles t JOIN g USING (kind, title_id)
WHERE t.kind = '{kind}' AND {where}
"""


_FILTERS_SQL = (
    "year(t.release_date) = 2023 AND t.rating >= 4 "
    "AND len(list_filter(g.genre_names, lambda x: lower(x) = 'drama')) > 0 AND lower(t.title) LIKE '%o%'"
)
BROWSE_MOVIES_SQL = _browse_sql("movie", _FILTERS_SQL)
BROWSE_SERIES_SQL = _browse_sql("tv", _FILTERS_SQL)
LIST_SERIES_SQL = _browse_sql("tv")

SEARCH_MOVIE_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title_id) AS INTEGER) AS rank, title_id, title,
       CAST(year(release_date) AS INTEGER) AS release_year
FROM catalog_titles WHERE kind = 'movie' AND lower(title) LIKE '%the%'
QUALIFY rank <= 5
"""

INDEXED_TITLE_SEARCH_SQL = SEARCH_MOVIE_TITLES_SQL

TITLE_INDEX_SQL = """
SELECT kind, unnest(list_distinct(flatten(
         [[substring(lower(title), i, n) for i in range(1, greatest(length(lower(title)), 1) + 1)] for n in range(0, 4)]
       ))) AS piece, title_id, title, release_date
FROM catalog_titles WHERE title IS NOT NULL
"""

BATCH_TITLE_SEARCH_SQL = """
WITH words AS (
  SELECT DISTINCT unnest(string_split(lower(title), ' ')) AS term FROM catalog_titles WHERE kind = 'movie'
),
terms AS (SELECT term FROM words WHERE length(term) >= 4 AND strpos(term, '%') = 0 AND strpos(term, '_') = 0)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY t.title_id) AS INTEGER) AS rank, t.title_id
FROM terms JOIN catalog_titles t ON t.kind = 'movie' AND contains(lower(t.title), term)
QUALIFY rank <= 5
"""

_ALL_MOVIES_SQL = _browse_sql("movie")

BROWSE_PAGE_SQL = f"""
WITH b AS ({_ALL_MOVIES_SQL}),
n AS (SELECT count(*) AS c FROM b),
p AS (SELECT row_number() OVER (ORDER BY title_id) AS position, title_id, title FROM b)
SELECT CAST(position AS BIGINT) AS position, title_id, title, CAST(ceil(n.c / 12) AS BIGINT) AS total_pages
FROM p, n WHERE position > 12 AND position <= 24
"""

BROWSE_STORED_PAGE_SQL = BROWSE_PAGE_SQL

STORE_PAGE_BORDERS_SQL = f"""
WITH p AS (SELECT title_id, row_number() OVER (ORDER BY title_id) AS position FROM ({_ALL_MOVIES_SQL}) b),
i AS (SELECT title_id, min(position) AS first, max(position) AS last FROM p GROUP BY title_id),
n AS (SELECT CAST(ceil(count(*) / 12) AS BIGINT) AS total_pages FROM p)
SELECT page, min(title_id) AS first_id, max(title_id) AS last_id, min(first) AS first_position, total_pages
FROM (SELECT unnest(range(1, total_pages + 1)) AS page, total_pages FROM n) t
JOIN i ON first <= page * 12 AND last > (page - 1) * 12
GROUP BY page, total_pages
"""

BROWSE_ALL_PAGES_SQL = f"""
WITH b AS ({_ALL_MOVIES_SQL}),
n AS (SELECT count(*) AS c FROM b),
p AS (SELECT row_number() OVER (ORDER BY title_id) AS position, title_id FROM b)
SELECT title_id, CAST(ceil(position / 12) AS BIGINT) AS page, CAST((position - 1) % 12 + 1 AS INTEGER) AS slot,
       CAST(ceil(n.c / 12) AS BIGINT) AS total_pages
FROM p, n
"""

LISTING_CARDS_SQL = f"""
SELECT title_id,
       CASE WHEN length(title) > 24 THEN substring(title, 1, 24) || '...' ELSE title END AS short_title,
       genre_names[1:2] AS top_genres,
       title || ' ' || release_year::VARCHAR AS label
FROM ({_ALL_MOVIES_SQL}) b
"""


def search_movie_titles(spark: SparkSession, location: str, term: str = "the", k: int = 5) -> DataFrame:
    """Search box over movie titles."""
    return B.search_titles(read_catalog(spark, location).titles, term, k)


def title_index(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Index the stored titles that the index at ``target`` lacks, for :func:`indexed_title_search`.
    Run it after each load; a new index is made under the shared folder by default."""
    return I.index_titles(read_catalog(spark, location).titles, target or scratch_location(spark, "title-index"))


def indexed_title_search(spark: SparkSession, location: str, term: str = "the", k: int = 5,
                         index: str | None = None) -> DataFrame:
    """The search box answered from the title index at ``index``, reading only titles that share a
    piece with the term. Without a path, the titles are indexed first."""
    found = I.read_title_index(spark, index) if index else title_index(spark, location)
    return B.search_titles(I.candidates(found, term), term, k)


def batch_title_search(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The search box for every word (four letters or more) used in stored movie titles."""
    titles = read_catalog(spark, location).titles
    return B.batch_title_search(titles, B.search_terms(titles), k)


def browse_movies(spark: SparkSession, location: str, year: int | None = 2023, min_rating: float | None = 4,
                  genre: str | None = "drama", text: str | None = "o") -> DataFrame:
    """Faceted movie browse with optional year, minimum rating, genre and title text."""
    return B.browse(read_catalog(spark, location), "movie", year, min_rating, genre, text)


def browse_series(spark: SparkSession, location: str, year: int | None = 2023, min_rating: float | None = 4,
                  genre: str | None = "drama", text: str | None = "o") -> DataFrame:
    """Faceted TV browse with the same optional filters."""
    return B.browse(read_catalog(spark, location), "tv", year, min_rating, genre, text)


def list_series(spark: SparkSession, location: str) -> DataFrame:
    """Every series with a genre, as backdrop cards."""
    return B.browse(read_catalog(spark, location), "tv")


def browse_page(spark: SparkSession, location: str, page: int = 2, size: int = 12) -> DataFrame:
    """One page of the unfiltered movie browse, with the page count."""
    return B.browse_page(B.browse(read_catalog(spark, location), "movie"), page, size)


def store_page_borders(spark: SparkSession, location: str, size: int = 12, target: str | None = None) -> DataFrame:
    """Write which ids each page of the unfiltered movie browse holds to ``target``, a new folder
    (under the shared folder by default), for :func:`browse_stored_page`. Run it after each load."""
    target = target or scratch_location(spark, "page-borders")
    borders = B.page_borders(B.browse(read_catalog(spark, location), "movie"), size)
    borders.repartitionByRange("page").sortWithinPartitions("page").write.parquet(target)
    return spark.read.schema(borders.schema).parquet(target)


def browse_stored_page(spark: SparkSession, location: str, page: int = 2, size: int = 12,
                       borders: str | None = None) -> DataFrame:
    """One page of the unfiltered movie browse, read by the borders stored at ``borders``. Without
    a path, they are worked out first."""
    found = spark.read.parquet(borders) if borders else store_page_borders(spark, location, size)
    return B.page_within(B.browse(read_catalog(spark, location), "movie"), found, page, size)


def browse_all_pages(spark: SparkSession, location: str, size: int = 12) -> DataFrame:
    """Page and slot of every movie in the unfiltered browse, for precomputed paging."""
    pages = B.page_numbers(B.browse(read_catalog(spark, location), "movie").select("title_id"), size)
    return pages.select("title_id", "page", "slot", "total_pages")


def listing_cards(spark: SparkSession, location: str) -> DataFrame:
    """Display fields of every unfiltered movie browse card."""
    return B.listing_cards(B.browse(read_catalog(spark, location), "movie"))
