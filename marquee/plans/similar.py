"""Recommendation jobs over a stored catalog location, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import similar as S
from marquee.schemas import TITLE_KEY
from marquee.sources.tables import read_catalog

_STORED_LINKS_SQL = """
SELECT g.kind, g.title_id, g.genre_name FROM catalog_title_genres g
JOIN catalog_titles t ON t.kind = g.kind AND t.title_id = g.title_id
"""


def _similar_sql(kind: str, target: str, tail: str) -> str:
    return f"""
WITH st AS ({_STORED_LINKS_SQL}),
target AS (SELECT {target} AS id),
tg AS (SELECT DISTINCT genre_name FROM st, target WHERE st.kind = '{kind}' AND st.title_id = target.id),
c AS (
  SELECT st.title_id, count(DISTINCT st.genre_name) AS shared
  FROM st, target WHERE st.kind = '{kind}' AND st.title_id <> target.id
    AND st.genre_name IN (SELECT genre_name FROM tg)
  GROUP BY st.title_id
),
r AS (
  SELECT c.title_id, c.shared,
         row_number() OVER (ORDER BY c.shared DESC, t.release_date DESC NULLS LAST, c.title_id) AS rank
  FROM c JOIN catalog_titles t ON t.kind = '{kind}' AND t.title_id = c.title_id
  QUALIFY rank <= 2
),
g AS (SELECT kind, title_id, list_sort(list(DISTINCT genre_name)) AS genre_names FROM catalog_title_genres GROUP BY ALL)
SELECT CAST(r.rank AS INTEGER) AS rank, r.title_id, CAST(r.shared AS INTEGER) AS shared_genres, t.title,
       t.overview, t.poster, t.rating, CAST(year(t.release_date) AS INTEGER) AS release_year,
       coalesce(g.genre_names, []::VARCHAR[]) AS genre_names, {tail}
FROM r JOIN catalog_titles t ON t.kind = '{kind}' AND t.title_id = r.title_id
LEFT JOIN g ON g.kind = t.kind AND g.title_id = t.title_id
"""


SIMILAR_MOVIES_SQL = _similar_sql(
    "movie",
    "4180447",
    "CAST(floor(coalesce(t.runtime_min, 0) / 60) AS BIGINT)::VARCHAR || 'h ' "
    "|| (coalesce(t.runtime_min, 0) % 60)::VARCHAR || 'm' AS runtime_text",
)
SIMILAR_SERIES_SQL = _similar_sql(
    "tv",
    "(SELECT min(title_id) FROM st WHERE kind = 'tv')",
    "coalesce(t.season_count, 0) AS season_count",
)

SIMILAR_TITLES_ALL_SQL = f"""
WITH st AS ({_STORED_LINKS_SQL}),
pairs AS (
  SELECT a.kind, a.title_id, b.title_id AS similar_id, count(DISTINCT a.genre_name) AS shared
  FROM st a JOIN st b ON a.kind = b.kind AND a.genre_name = b.genre_name AND a.title_id <> b.title_id
  GROUP BY ALL
),
ranked AS (
  SELECT p.kind, p.title_id, p.similar_id, p.shared,
         row_number() OVER (PARTITION BY p.kind, p.title_id
                            ORDER BY p.shared DESC, t.release_date DESC NULLS LAST, p.similar_id) AS rank
  FROM pairs p JOIN catalog_titles t ON t.kind = p.kind AND t.title_id = p.similar_id
)
SELECT kind, title_id, CAST(rank AS INTEGER) AS rank, similar_id, CAST(shared AS INTEGER) AS shared_genres
FROM ranked WHERE rank <= 2
"""


def first_series_with_genre(cat) -> Column:
    """The smallest stored series id that has a genre, as a scalar subquery."""
    stored = cat.title_genres.filter(F.col("kind") == "tv").join(
        cat.titles.filter(F.col("kind") == "tv").select(*TITLE_KEY), TITLE_KEY, "left_semi"
    )
    return stored.select(F.min("title_id")).scalar()


def similar_movies(spark: SparkSession, location: str, title_id: int = 4180447, k: int = 2) -> DataFrame:
    """The ``k`` movies most like one movie."""
    return S.similar_to(read_catalog(spark, location), "movie", title_id, k)


def similar_series(spark: SparkSession, location: str, title_id: int | None = None, k: int = 2) -> DataFrame:
    """The ``k`` series most like one series (by default the first series with a genre)."""
    cat = read_catalog(spark, location)
    target = first_series_with_genre(cat) if title_id is None else title_id
    return S.similar_to(cat, "tv", target, k)


def similar_titles_all(spark: SparkSession, location: str, k: int = 2) -> DataFrame:
    """Top ``k`` same-kind recommendations for every stored title."""
    return S.similar_titles_all(read_catalog(spark, location), k)
