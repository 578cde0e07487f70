"""Document-reading and row-building jobs over a landed-data location, with SQL
statements of the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import ingest as I
from marquee.operators import quality as Q
from marquee.sources import documents as docs
from marquee.sources.images import title_images
from marquee.sources.tables import read_catalog, read_raw

AS_OF = dt.date(2024, 1, 31)

# --- SQL pieces ----------------------------------------------------------------

_CURRENT_MOVIES_SQL = "SELECT * FROM movie_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1"
_CURRENT_SERIES_SQL = "SELECT * FROM series_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1"
_ASSETS_SQL = "SELECT url, min(content) AS content FROM image_assets GROUP BY url"
_BASE = C.IMAGE_BASE


def _date_sql(s: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
        f"try(make_date(split_part({s}, '-', 1)::INT, split_part({s}, '-', 2)::INT, split_part({s}, '-', 3)::INT)) END"
    )


def _category_sql(d: str, rating: str) -> str:
    return (
        f"CASE WHEN {d} IS NULL THEN NULL WHEN (2024 - year({d})) * 12 + 1 - month({d}) <= 5 THEN 'latest' "
        f"WHEN {rating} > 8 THEN 'trending' END"
    )


READ_LISTING_SQL = """
WITH p AS (
  SELECT kind, page, results FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY kind, page ORDER BY fetched_at) = 1
),
e AS (SELECT kind, page, unnest(results).id AS title_id, generate_subscripts(results, 1) AS pos FROM p)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY page, pos) AS BIGINT) AS seq, page, title_id FROM e
"""

READ_TITLE_DOCS_SQL = """
WITH d AS (
  SELECT 'movie' AS kind, id AS title_id, title, release_date AS release_text, vote_average, fetched_at FROM movie_docs
  UNION ALL
  SELECT 'tv', id, name, first_air_date, vote_average, fetched_at FROM series_docs
)
SELECT kind, title_id, title, release_text, vote_average, fetched_at,
       count(*) OVER (PARTITION BY kind, title_id) AS versions
FROM d QUALIFY row_number() OVER (PARTITION BY kind, title_id ORDER BY fetched_at) = 1
"""

READ_PERSON_DOCS_SQL = f"""
WITH p AS (
  SELECT id, name, profile_path, count(*) OVER (PARTITION BY id) AS versions FROM person_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
),
a AS ({_ASSETS_SQL})
SELECT p.id AS person_id, p.name, p.profile_path, a.content AS picture, p.versions
FROM p LEFT JOIN a ON a.url = '{_BASE}' || nullif(p.profile_path, '')
"""

_TITLE_IMAGES_SQL = f"""
WITH d AS (
  SELECT 'movie' AS kind, id AS title_id, poster_path, backdrop_path FROM ({_CURRENT_MOVIES_SQL})
  UNION ALL SELECT 'tv', id, poster_path, backdrop_path FROM ({_CURRENT_SERIES_SQL})
),
a AS ({_ASSETS_SQL})
SELECT d.kind, d.title_id, p.content AS poster, b.content AS background FROM d
LEFT JOIN a p ON p.url = '{_BASE}' || nullif(d.poster_path, '')
LEFT JOIN a b ON b.url = '{_BASE}' || nullif(d.backdrop_path, '')
"""
ATTACH_IMAGES_SQL = _TITLE_IMAGES_SQL

BUILD_MOVIES_SQL = f"""
WITH c AS ({_CURRENT_MOVIES_SQL}),
cr AS (SELECT DISTINCT ON (id) id, crew FROM credit_docs WHERE kind = 'movie'),
img AS ({_TITLE_IMAGES_SQL}),
rows AS (
  SELECT c.*, list_filter(cr.crew, lambda x: x.job = 'Director')[1].id AS lead_id, {_date_sql('c.release_date')} AS d
  FROM c JOIN cr ON cr.id = c.id WHERE c.videos IS NOT NULL
)
SELECT 'movie' AS kind, r.id AS title_id, r.title, r.overview, img.poster, img.background, r.runtime AS runtime_min,
       r.vote_average AS rating, r.d AS release_date, r.lead_id, r.videos.results[1].key AS trailer_key,
       {_category_sql('r.d', 'r.vote_average')} AS category
FROM rows r LEFT JOIN img ON img.kind = 'movie' AND img.title_id = r.id
"""

BUILD_SERIES_SQL = f"""
WITH c AS ({_CURRENT_SERIES_SQL}),
img AS ({_TITLE_IMAGES_SQL}),
rows AS (SELECT c.*, {_date_sql('c.first_air_date')} AS d FROM c WHERE c.videos IS NOT NULL)
SELECT 'tv' AS kind, r.id AS title_id, r.name AS title, r.overview, img.poster, img.background,
       r.number_of_seasons AS season_count, r.vote_average AS rating, r.d AS release_date,
       r.created_by[1].id AS lead_id, r.videos.results[1].key AS trailer_key,
       {_category_sql('r.d', 'r.vote_average')} AS category
FROM rows r LEFT JOIN img ON img.kind = 'tv' AND img.title_id = r.id
"""

REASON_SQL = f"""
CASE WHEN poster IS NULL THEN 'missing poster'
     WHEN background IS NULL THEN 'missing background'
     WHEN release_date IS NULL THEN 'missing or invalid release date'
     WHEN rating IS NULL AND coalesce(category = 'latest', false) = false THEN 'missing rating outside the latest window'
     WHEN length(title) > {C.TITLE_MAX} THEN 'title over {C.TITLE_MAX} characters'
     WHEN coalesce(length(overview) > CASE WHEN kind = 'movie' THEN 1000 ELSE 2000 END, false) THEN 'overview too long'
     WHEN kind = 'movie' AND runtime_min IS NULL THEN 'missing runtime'
     WHEN kind = 'movie' AND (runtime_min < 0 OR runtime_min > {C.RUNTIME_MAX}) THEN 'runtime out of range'
END"""

VALIDATE_TITLES_SQL = f"""
WITH cand AS (
  SELECT kind, title_id, title, overview, poster, background, runtime_min, rating, release_date, category
  FROM ({BUILD_MOVIES_SQL})
  UNION ALL
  SELECT kind, title_id, title, overview, poster, background, NULL, rating, release_date, category
  FROM ({BUILD_SERIES_SQL})
),
r AS (SELECT kind, title_id, {REASON_SQL} AS reason FROM cand)
SELECT kind, title_id, reason IS NULL AS accepted, reason FROM r
"""

REJECTED_TITLES_SQL = f"""
WITH cand AS (
  SELECT kind, title_id, title, overview, poster, background, runtime_min, rating, release_date, category
  FROM ({BUILD_MOVIES_SQL})
  UNION ALL
  SELECT kind, title_id, title, overview, poster, background, NULL, rating, release_date, category
  FROM ({BUILD_SERIES_SQL})
),
r AS (
  SELECT kind, title_id, title, list_filter([
    CASE WHEN kind = 'movie' AND (runtime_min IS NULL OR runtime_min NOT BETWEEN 0 AND 1439) THEN 'bad_runtime' END,
    CASE WHEN poster IS NULL OR background IS NULL THEN 'missing_image' END,
    CASE WHEN rating IS NULL AND category IS DISTINCT FROM 'latest' THEN 'missing_rating' END,
    CASE WHEN release_date IS NULL THEN 'missing_release_date' END,
    CASE WHEN length(overview) > CASE kind WHEN 'movie' THEN 1000 ELSE 2000 END THEN 'overview_too_long' END,
    CASE WHEN length(title) > 250 THEN 'title_too_long' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM cand
)
SELECT kind, title_id, title, reasons FROM r
WHERE len(reasons) > 0 AND (kind, title_id) IN (SELECT (kind, title_id) FROM ({READ_LISTING_SQL}))
"""

CLASSIFY_TITLES_SQL = f"""
SELECT kind, title_id, CAST((2024 - year(release_date)) * 12 + 1 - month(release_date) AS INTEGER) AS months,
       {_category_sql('release_date', 'rating')} AS category
FROM catalog_titles
"""

EXTRACT_DIRECTORS_SQL = """
WITH cr AS (SELECT DISTINCT ON (id) id, crew FROM credit_docs WHERE kind = 'movie'),
f AS (SELECT id, list_filter(crew, lambda x: x.job = 'Director')[1] AS d FROM cr)
SELECT id AS title_id, d.id AS director_id, d.name AS director_name FROM f
"""

EXTRACT_CREATORS_SQL = f"""
WITH c AS ({_CURRENT_SERIES_SQL}),
e AS (SELECT id, unnest(created_by) AS cb, generate_subscripts(created_by, 1) AS i FROM c)
SELECT id AS title_id, CAST(i - 1 AS INTEGER) AS position, cb.id AS person_id, cb.name AS name, i = 1 AS is_lead FROM e
"""

PICK_TRAILERS_SQL = f"""
SELECT 'movie' AS kind, id AS title_id, videos.results[1].key AS trailer_key
FROM ({_CURRENT_MOVIES_SQL}) WHERE videos IS NOT NULL
UNION ALL
SELECT 'tv', id, videos.results[1].key FROM ({_CURRENT_SERIES_SQL}) WHERE videos IS NOT NULL
"""

CAST_ENTRIES_SQL = """
WITH cr AS (SELECT DISTINCT ON (kind, id) kind, id, "cast" FROM credit_docs),
e AS (SELECT kind, id, unnest("cast"[1:6]) AS c, generate_subscripts("cast"[1:6], 1) AS i FROM cr)
SELECT kind, id AS title_id, CAST(i - 1 AS INTEGER) AS position, c.id AS person_id, c.name AS name FROM e
"""

BUILD_TITLE_CAST_SQL = f"""
SELECT kind, title_id, person_id, CAST(min(position) AS INTEGER) AS billing
FROM ({CAST_ENTRIES_SQL}) WHERE name IS NOT NULL AND name <> ''
GROUP BY kind, title_id, person_id
"""

BUILD_ACTORS_SQL = f"""
WITH ids AS (SELECT DISTINCT kind, person_id FROM ({CAST_ENTRIES_SQL})),
p AS ({READ_PERSON_DOCS_SQL})
SELECT ids.kind, ids.person_id, p.name, p.picture FROM ids JOIN p USING (person_id)
"""

BUILD_TITLE_GENRES_SQL = f"""
WITH d AS (
  SELECT 'movie' AS kind, id AS title_id, genres FROM ({_CURRENT_MOVIES_SQL})
  UNION ALL SELECT 'tv', id, genres FROM ({_CURRENT_SERIES_SQL})
),
e AS (SELECT kind, title_id, unnest(genres).name AS genre_name FROM d)
SELECT DISTINCT kind, title_id, genre_name FROM e WHERE genre_name IS NOT NULL
"""

LOAD_REPORT_SQL = f"""
WITH kinds AS (SELECT * FROM (VALUES ('movie'), ('tv')) k(kind)),
d AS (
  SELECT 'movie' AS kind, count(DISTINCT id) AS n FROM movie_docs
  UNION ALL SELECT 'tv', count(DISTINCT id) FROM series_docs
),
v AS (SELECT kind, count(*) AS candidates, count_if(accepted) AS accepted, count_if(NOT accepted) AS rejected
      FROM ({VALIDATE_TITLES_SQL}) GROUP BY kind),
cr AS (SELECT DISTINCT ON (kind, id) kind, id, "cast" FROM credit_docs),
c AS (SELECT kind, count_if(len("cast") = 0) AS no_cast, count_if(len("cast") < 6) AS short_cast FROM cr GROUP BY kind)
SELECT kinds.kind, coalesce(d.n, 0) AS documents, coalesce(v.candidates, 0) AS candidates,
       coalesce(v.accepted, 0) AS accepted, coalesce(v.rejected, 0) AS rejected,
       coalesce(c.no_cast, 0) AS no_cast, coalesce(c.short_cast, 0) AS short_cast
FROM kinds LEFT JOIN d USING (kind) LEFT JOIN v USING (kind) LEFT JOIN c USING (kind)
"""

CHECK_REFERENCES_SQL = """
WITH kinds AS (SELECT * FROM (VALUES ('movie'), ('tv')) k(kind)),
vocab AS (SELECT DISTINCT kind, unnest(genres).name AS genre_name FROM genre_lists),
o AS (
  SELECT 'title_genres' AS child_table, 'titles' AS parent_table, g.kind FROM catalog_title_genres g
  WHERE NOT EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = g.kind AND t.title_id = g.title_id)
  UNION ALL
  SELECT 'title_genres', 'genres', g.kind FROM catalog_title_genres g
  WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.kind = g.kind AND v.genre_name = g.genre_name)
  UNION ALL
  SELECT 'title_cast', 'titles', c.kind FROM catalog_title_cast c
  WHERE NOT EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = c.kind AND t.title_id = c.title_id)
  UNION ALL
  SELECT 'title_cast', 'people', c.kind FROM catalog_title_cast c
  WHERE NOT EXISTS (SELECT 1 FROM catalog_people p WHERE p.kind = c.kind AND p.role = 'actor'
                    AND p.person_id = c.person_id)
  UNION ALL
  SELECT 'titles', 'people', t.kind FROM catalog_titles t
  WHERE t.lead_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM catalog_people p WHERE p.kind = t.kind AND p.person_id = t.lead_id
      AND p.role = CASE WHEN t.kind = 'movie' THEN 'director' ELSE 'creator' END)
  UNION ALL
  SELECT 'comment_posts', 'titles', c.kind FROM comment_posts c
  WHERE NOT EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = c.kind AND t.title_id = c.title_id)
),
pairs AS (
  SELECT * FROM (VALUES ('title_genres', 'titles'), ('title_genres', 'genres'), ('title_cast', 'titles'),
                        ('title_cast', 'people'), ('titles', 'people'), ('comment_posts', 'titles')) p(child_table, parent_table)
)
SELECT p.child_table, p.parent_table, k.kind,
       (SELECT count(*) FROM o WHERE o.child_table = p.child_table AND o.parent_table = p.parent_table
                                 AND o.kind = k.kind) AS orphan_rows
FROM pairs p, kinds k
"""


# --- jobs ------------------------------------------------------------------------

def read_listing(spark: SparkSession, location: str, n: int | None = None) -> DataFrame:
    """Listed titles of both kinds in listing order (the first ``n`` per kind)."""
    return docs.read_listing(read_raw(spark, location, "listing_pages"), n)


def read_title_docs(spark: SparkSession, location: str) -> DataFrame:
    """The current detail document of every title."""
    return docs.read_title_docs(read_raw(spark, location, "movie_docs"), read_raw(spark, location, "series_docs"))


def read_person_docs(spark: SparkSession, location: str) -> DataFrame:
    """The current document of every person, with the picture resolved."""
    current = docs.current_person_docs(read_raw(spark, location, "person_docs"))
    people = I.person_rows(current, read_raw(spark, location, "image_assets"))
    return people.join(current.select(F.col("id").alias("person_id"), "versions"), "person_id").select(
        "person_id", "name", "profile_path", "picture", "versions"
    )


def _current_titles(spark: SparkSession, location: str) -> DataFrame:
    movies = docs.current_movie_docs(read_raw(spark, location, "movie_docs")).select(
        F.lit("movie").alias("kind"), F.col("id").alias("title_id"), "poster_path", "backdrop_path"
    )
    series = docs.current_series_docs(read_raw(spark, location, "series_docs")).select(
        F.lit("tv").alias("kind"), F.col("id").alias("title_id"), "poster_path", "backdrop_path"
    )
    return movies.unionByName(series)


def attach_images(spark: SparkSession, location: str) -> DataFrame:
    """Poster and background bytes of every current title document."""
    return title_images(_current_titles(spark, location), read_raw(spark, location, "image_assets"))


def build_movies(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Candidate movie rows before validation."""
    return I.build_movies(
        read_raw(spark, location, "movie_docs"), read_raw(spark, location, "credit_docs"),
        read_raw(spark, location, "image_assets"), as_of,
    )


def build_series(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Candidate series rows before validation."""
    return I.build_series(read_raw(spark, location, "series_docs"), read_raw(spark, location, "image_assets"), as_of)


def candidate_titles(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Candidate movie and series rows in the catalog titles shape."""
    movies = build_movies(spark, location, as_of).withColumn("season_count", F.lit(None).cast("int"))
    series = build_series(spark, location, as_of).withColumn("runtime_min", F.lit(None).cast("int"))
    return movies.unionByName(series)


def validate_titles(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Accepted or rejected, with a reason, for every candidate title row."""
    return Q.validate_titles(candidate_titles(spark, location, as_of)).select("kind", "title_id", "accepted", "reason")


def rejected_titles(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every listed title that the loaders refuse, with all rules it fails, to mend at the source."""
    listed = read_listing(spark, location).select("kind", "title_id").distinct()
    listed_titles = candidate_titles(spark, location, as_of).join(listed, ["kind", "title_id"], "left_semi")
    faults = listed_titles.select("kind", "title_id", "title", Q.title_faults().alias("reasons"))
    return faults.filter(F.size("reasons") > 0)


def classify_titles(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month gap and category of every stored title for ``as_of``."""
    return I.classify_titles(read_catalog(spark, location).titles, as_of)


def extract_directors(spark: SparkSession, location: str) -> DataFrame:
    """The director of each movie from its credits."""
    return I.extract_directors(read_raw(spark, location, "credit_docs"))


def extract_creators(spark: SparkSession, location: str) -> DataFrame:
    """Every creator of each series with its position."""
    return I.extract_creators(docs.current_series_docs(read_raw(spark, location, "series_docs")))


def pick_trailers(spark: SparkSession, location: str) -> DataFrame:
    """The trailer key of each title with a video document."""
    movies = docs.current_movie_docs(read_raw(spark, location, "movie_docs")).select(
        F.lit("movie").alias("kind"), F.col("id").alias("title_id"), "videos"
    )
    series = docs.current_series_docs(read_raw(spark, location, "series_docs")).select(
        F.lit("tv").alias("kind"), F.col("id").alias("title_id"), "videos"
    )
    return I.pick_trailers(movies.unionByName(series))


def build_actors(spark: SparkSession, location: str) -> DataFrame:
    """Actor rows for the first six cast entries of every credited title."""
    return I.build_actors(
        read_raw(spark, location, "credit_docs"), docs.current_person_docs(read_raw(spark, location, "person_docs")),
        read_raw(spark, location, "image_assets"),
    )


def build_title_cast(spark: SparkSession, location: str) -> DataFrame:
    """Cast links from credits."""
    return I.build_title_cast(read_raw(spark, location, "credit_docs"))


def build_title_genres(spark: SparkSession, location: str) -> DataFrame:
    """Title-genre links from the current detail documents."""
    movies = docs.current_movie_docs(read_raw(spark, location, "movie_docs")).select(
        F.lit("movie").alias("kind"), F.col("id").alias("title_id"), "genres"
    )
    series = docs.current_series_docs(read_raw(spark, location, "series_docs")).select(
        F.lit("tv").alias("kind"), F.col("id").alias("title_id"), "genres"
    )
    return I.build_title_genres(movies.unionByName(series))


def load_report(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per kind: documents read, candidates, accepted, rejected, titles with no or short cast."""
    kinds = spark.createDataFrame([("movie",), ("tv",)], "kind string")
    docs_read = read_title_docs(spark, location).groupBy("kind").agg(F.count(F.lit(1)).alias("documents"))
    checked = Q.validate_titles(candidate_titles(spark, location, as_of)).groupBy("kind").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    credits = docs.distinct_credits(read_raw(spark, location, "credit_docs")).groupBy("kind").agg(
        F.count_if(F.size("cast") == 0).alias("no_cast"), F.count_if(F.size("cast") < I.CAST_SLOTS).alias("short_cast")
    )
    out = kinds.join(docs_read, "kind", "left").join(checked, "kind", "left").join(credits, "kind", "left")
    counts = ["documents", "candidates", "accepted", "rejected", "no_cast", "short_cast"]
    return out.select("kind", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def check_references(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose reference to a parent table has no match, per child, parent and kind."""
    cat = read_catalog(spark, location)
    vocab = I.genre_vocabulary(read_raw(spark, location, "genre_lists"))
    leads = cat.people.filter(
        ((F.col("kind") == "movie") & (F.col("role") == "director")) | ((F.col("kind") == "tv") & (F.col("role") == "creator"))
    )
    actors = cat.people.filter(F.col("role") == "actor")
    posts = read_raw(spark, location, "comment_posts")
    # (child table, parent table, orphan rows)
    checks = [
        ("title_genres", "titles", Q.missing_references(cat.title_genres, cat.titles, {"kind": "kind", "title_id": "title_id"})),
        ("title_genres", "genres", Q.missing_references(cat.title_genres, vocab, {"kind": "kind", "genre_name": "genre_name"})),
        ("title_cast", "titles", Q.missing_references(cat.title_cast, cat.titles, {"kind": "kind", "title_id": "title_id"})),
        ("title_cast", "people", Q.missing_references(cat.title_cast, actors, {"kind": "kind", "person_id": "person_id"})),
        ("titles", "people", Q.missing_references(cat.titles.select("kind", "lead_id"), leads, {"kind": "kind", "lead_id": "person_id"})),
        ("comment_posts", "titles", Q.missing_references(posts.select("kind", "title_id"), cat.titles, {"kind": "kind", "title_id": "title_id"})),
    ]
    grid = spark.createDataFrame(
        [(c, p, k) for c, p, _ in checks for k in ("movie", "tv")], "child_table string, parent_table string, kind string"
    )
    counted = None
    for child, parent, orphans in checks:
        part = orphans.groupBy("kind").agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "kind", "orphan_rows"
        )
        counted = part if counted is None else counted.unionByName(part)
    out = grid.join(counted, ["child_table", "parent_table", "kind"], "left")
    return out.select("child_table", "parent_table", "kind", F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"))
