"""Catalog loaders: landed documents become catalog rows, appended when their key is new.

Each loader reads the listing and documents with declared schemas, builds and
validates rows, writes rejected rows with a reason to a side table, and
appends only keys the catalog does not hold yet, so a rerun after a stop adds
nothing. The catalog is a :class:`~marquee.sources.catalog_store.CatalogStore`:
a writable location, optionally over a read-only base snapshot.

Foreign keys decide the order of a full load: genres and people first, then
titles, then the genre and cast links (see :func:`load_full_catalog`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import columns as C
from marquee.operators import ingest as I
from marquee.operators import quality as Q
from marquee.session import scratch_location
from marquee.plans import ingest as SQL
from marquee.sources import documents as docs
from marquee import schemas
from marquee.sources.catalog_store import CatalogStore, row_counts, written
from marquee.sources.tables import read_raw

AS_OF = dt.date(2024, 1, 31)
LEAD_ROLE = {"movie": "director", "tv": "creator"}


# --- SQL statements of the loaders' results over the landed and stored tables --

def _listed_sql(kind: str) -> str:
    return f"SELECT DISTINCT title_id FROM ({SQL.READ_LISTING_SQL}) WHERE kind = '{kind}'"


_TITLE_COLUMNS_SQL = (
    "kind, title_id, title, overview, poster, background, runtime_min, season_count, rating, release_date, "
    "lead_id, trailer_key, category"
)


def _load_titles_sql(kind: str, built: str, listed: str | None) -> str:
    extra = "NULL::INTEGER AS season_count" if kind == "movie" else "NULL::INTEGER AS runtime_min"
    only_listed = f"AND title_id IN ({listed})" if listed else ""
    return f"""
WITH b AS (SELECT *, {extra} FROM ({built})),
v AS (SELECT *, {SQL.REASON_SQL} AS reason FROM b)
SELECT {_TITLE_COLUMNS_SQL} FROM v
WHERE reason IS NULL {only_listed}
  AND NOT EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = v.kind AND t.title_id = v.title_id)
"""


LOAD_MOVIE_TITLES_SQL = _load_titles_sql("movie", SQL.BUILD_MOVIES_SQL, _listed_sql("movie"))
LOAD_SERIES_TITLES_SQL = _load_titles_sql("tv", SQL.BUILD_SERIES_SQL, _listed_sql("tv"))
#: The continuous movie loader treats every movie with a document as listed.
STREAM_TITLE_DOCS_SQL = _load_titles_sql("movie", SQL.BUILD_MOVIES_SQL, None)


def _new_people_sql(kind: str, role: str, ids: str, person_join: str) -> str:
    return f"""
WITH ids AS ({ids}),
p AS ({SQL.READ_PERSON_DOCS_SQL})
SELECT '{kind}' AS kind, '{role}' AS role, ids.person_id, p.name, p.picture
FROM ids {person_join} JOIN p USING (person_id)
WHERE NOT EXISTS (SELECT 1 FROM catalog_people c WHERE c.kind = '{kind}' AND c.role = '{role}'
                  AND c.person_id = ids.person_id)
"""


LOAD_MOVIE_DIRECTORS_SQL = _new_people_sql(
    "movie", "director",
    f"SELECT DISTINCT director_id AS person_id FROM ({SQL.EXTRACT_DIRECTORS_SQL}) "
    f"WHERE director_id IS NOT NULL AND title_id IN ({_listed_sql('movie')})",
    "LEFT",
)
LOAD_SERIES_CREATORS_SQL = _new_people_sql(
    "tv", "creator",
    f"SELECT DISTINCT person_id FROM ({SQL.EXTRACT_CREATORS_SQL}) "
    f"WHERE person_id IS NOT NULL AND title_id IN ({_listed_sql('tv')})",
    "LEFT",
)


def _actors_ids_sql(kind: str) -> str:
    return (
        f"SELECT DISTINCT person_id FROM ({SQL.CAST_ENTRIES_SQL}) "
        f"WHERE kind = '{kind}' AND person_id IS NOT NULL AND title_id IN ({_listed_sql(kind)})"
    )


LOAD_MOVIE_ACTORS_SQL = _new_people_sql("movie", "actor", _actors_ids_sql("movie"), "")
LOAD_SERIES_ACTORS_SQL = _new_people_sql("tv", "actor", _actors_ids_sql("tv"), "")


def _cast_links_sql(kind: str) -> str:
    return f"""
WITH l AS (SELECT * FROM ({SQL.BUILD_TITLE_CAST_SQL}) WHERE kind = '{kind}')
SELECT l.kind, l.title_id, l.person_id, l.billing FROM l
WHERE EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = l.kind AND t.title_id = l.title_id)
  AND NOT EXISTS (SELECT 1 FROM catalog_title_cast c WHERE c.kind = l.kind AND c.title_id = l.title_id
                  AND c.person_id = l.person_id)
"""


LOAD_MOVIE_CAST_LINKS_SQL = _cast_links_sql("movie")
LOAD_SERIES_CAST_LINKS_SQL = _cast_links_sql("tv")

LOAD_GENRE_VOCABULARY_SQL = """
SELECT DISTINCT kind, genre_name FROM (SELECT kind, unnest(genres).name AS genre_name FROM genre_lists)
WHERE genre_name IS NOT NULL
"""


def _genre_links_sql(kind: str) -> str:
    return f"""
WITH l AS (SELECT * FROM ({SQL.BUILD_TITLE_GENRES_SQL}) WHERE kind = '{kind}')
SELECT l.kind, l.title_id, l.genre_name FROM l
WHERE l.title_id IN ({_listed_sql(kind)})
  AND EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = l.kind AND t.title_id = l.title_id)
  AND EXISTS (SELECT 1 FROM ({LOAD_GENRE_VOCABULARY_SQL}) v WHERE v.kind = l.kind AND v.genre_name = l.genre_name)
  AND NOT EXISTS (SELECT 1 FROM catalog_title_genres g WHERE g.kind = l.kind AND g.title_id = l.title_id
                  AND g.genre_name = l.genre_name)
"""


LOAD_MOVIE_GENRE_LINKS_SQL = _genre_links_sql("movie")
LOAD_SERIES_GENRE_LINKS_SQL = _genre_links_sql("tv")


def open_store(spark: SparkSession, location: str, target: str | None) -> CatalogStore:
    """The catalog to load into: ``target`` over the stored catalog at ``location``
    (a fresh location under the shared folder when ``target`` is omitted)."""
    return CatalogStore(spark, target or scratch_location(spark, "catalog"), base=location)


def _listed(spark: SparkSession, location: str, kind: str, n: int | None) -> DataFrame:
    return docs.listed_ids(read_raw(spark, location, "listing_pages"), kind, n)


def _reject(store: CatalogStore, table: str, rows: DataFrame, key: list[str]) -> None:
    """Record rejected rows of ``table`` with their reason, once per kind, key and reason."""
    out = rows.select(
        F.lit(table).alias("table_name"), "kind",
        F.to_json(F.struct(*key)).alias("row_key"), F.col("reason").cast("string").alias("reason"),
    )
    seen = store.read_side("rejects", REJECT_SCHEMA).filter(F.col("table_name") == table)
    same = [out[c].eqNullSafe(seen[c]) for c in ("kind", "row_key", "reason")]
    store.write_side("rejects", out.join(seen, same, "left_anti"))


#: Rejected rows of every loader: the table, the row's key as JSON and the failed rule.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def load_titles(spark: SparkSession, location: str, kind: str, target: str | None = None,
                as_of: dt.date = AS_OF, n: int | None = None, image_base: str = C.IMAGE_BASE,
                store: CatalogStore | None = None) -> DataFrame:
    """Load listed titles of ``kind`` (the first ``n`` listed entries, all by
    default): build, validate, quarantine rejects and append accepted rows
    whose key is new. Returns the appended rows."""
    store = store or open_store(spark, location, target)
    listed = _listed(spark, location, kind, n).withColumnRenamed("title_id", "id")
    assets = read_raw(spark, location, "image_assets")
    if kind == "movie":
        movie_docs = read_raw(spark, location, "movie_docs").join(listed, "id", "left_semi")
        rows = I.build_movies(movie_docs, read_raw(spark, location, "credit_docs"), assets, as_of, image_base)
        rows = rows.withColumn("season_count", F.lit(None).cast("int"))
    else:
        series_docs = read_raw(spark, location, "series_docs").join(listed, "id", "left_semi")
        rows = I.build_series(series_docs, assets, as_of, image_base).withColumn("runtime_min", F.lit(None).cast("int"))
    checked = written(Q.validate_titles(rows), "checked-titles")
    _reject(store, "titles", checked.filter(~F.col("accepted")), ["title_id"])
    return store.append("titles", checked.filter(F.col("accepted")))


def load_movie_titles(spark: SparkSession, location: str, target: str | None = None, as_of: dt.date = AS_OF,
                      n: int | None = None) -> DataFrame:
    """Whole movie loader."""
    return load_titles(spark, location, "movie", target, as_of, n)


def load_series_titles(spark: SparkSession, location: str, target: str | None = None, as_of: dt.date = AS_OF,
                       n: int | None = None) -> DataFrame:
    """Whole TV loader."""
    return load_titles(spark, location, "tv", target, as_of, n)


def _person_details(spark: SparkSession, location: str, image_base: str = C.IMAGE_BASE) -> DataFrame:
    current = docs.current_person_docs(read_raw(spark, location, "person_docs"))
    return I.person_rows(current, read_raw(spark, location, "image_assets"), image_base).select("person_id", "name", "picture")


def load_leads(spark: SparkSession, location: str, kind: str, target: str | None = None, n: int | None = None,
               store: CatalogStore | None = None) -> DataFrame:
    """Director (movies: the first crew entry with job 'Director') or every
    creator (TV) of each listed title becomes a person row when new. A lead
    without a person document is still loaded, with null name and picture."""
    store = store or open_store(spark, location, target)
    listed = _listed(spark, location, kind, n)
    if kind == "movie":
        leads = I.extract_directors(read_raw(spark, location, "credit_docs")).join(listed, "title_id", "left_semi")
        ids = leads.select(F.col("director_id").alias("person_id"))
    else:
        current = docs.current_series_docs(read_raw(spark, location, "series_docs"))
        current = current.join(listed.withColumnRenamed("title_id", "id"), "id", "left_semi")
        ids = I.extract_creators(current).select("person_id")
    ids = ids.filter(F.col("person_id").isNotNull()).distinct()
    rows = ids.join(_person_details(spark, location), "person_id", "left").select(
        F.lit(kind).alias("kind"), F.lit(LEAD_ROLE[kind]).alias("role"), "person_id", "name", "picture"
    )
    return store.append("people", rows)


def load_movie_directors(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Director loader."""
    return load_leads(spark, location, "movie", target)


def load_series_creators(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Creator loader."""
    return load_leads(spark, location, "tv", target)


def load_actors(spark: SparkSession, location: str, kind: str, target: str | None = None, n: int | None = None,
                store: CatalogStore | None = None) -> DataFrame:
    """People in the first six cast entries of listed titles with credits
    become actor rows when new. People without a person document are skipped
    and counted in the ``load_notes`` side table."""
    store = store or open_store(spark, location, target)
    listed = _listed(spark, location, kind, n)
    credits = read_raw(spark, location, "credit_docs").filter(F.col("kind") == kind)
    entries = I.cast_entries(credits).join(listed, "title_id", "left_semi")
    ids = entries.select("person_id").filter(F.col("person_id").isNotNull()).distinct()
    people = _person_details(spark, location)
    rows = ids.join(people, "person_id").select(
        F.lit(kind).alias("kind"), F.lit("actor").alias("role"), "person_id", "name", "picture"
    )
    skipped = ids.join(people, "person_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    store.write_side(
        "load_notes",
        skipped.select(F.lit(f"{kind} actors").alias("step"), F.lit("no person document").alias("note"), "n"),
    )
    return store.append("people", rows)


def load_movie_actors(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Actor loader for movies."""
    return load_actors(spark, location, "movie", target)


def load_series_actors(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Actor loader for TV."""
    return load_actors(spark, location, "tv", target)


def load_cast_links(spark: SparkSession, location: str, kind: str, target: str | None = None,
                    store: CatalogStore | None = None) -> DataFrame:
    """Link each stored title of ``kind`` to its first six named cast entries
    (no back-filling), skipping stored links; credits of unknown titles become
    rejected links. Linked people lacking an actor row get a name-only row
    (name from the credits, no picture). Returns the appended links."""
    store = store or open_store(spark, location, target)
    credits = read_raw(spark, location, "credit_docs").filter(F.col("kind") == kind)
    named = I.cast_entries(credits).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    first = named.groupBy("kind", "title_id", "person_id").agg(
        F.min_by("name", "position").alias("name"), F.min("position").cast("int").alias("billing")
    )
    titles = store.read("titles").filter(F.col("kind") == kind).select("title_id", F.lit(True).alias("known")).distinct()
    first = written(first.join(titles, "title_id", "left"), "cast-links")
    links = first.filter("known")
    unknown = first.filter("known is null").withColumn("reason", F.lit("unknown title"))
    _reject(store, "title_cast", unknown, ["title_id", "person_id"])
    actors = store.read("people").filter((F.col("kind") == kind) & (F.col("role") == "actor")).select("kind", "person_id")
    missing = links.join(actors, ["kind", "person_id"], "left_anti").groupBy("kind", "person_id").agg(
        F.min_by("name", F.struct("billing", "title_id")).alias("name")
    )
    store.append(
        "people",
        missing.select("kind", F.lit("actor").alias("role"), "person_id", "name", F.lit(None).cast("binary").alias("picture")),
    )
    return store.append("title_cast", links.select("kind", "title_id", "person_id", "billing"))


def load_movie_cast_links(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Cast-link loader for movies."""
    return load_cast_links(spark, location, "movie", target)


def load_series_cast_links(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Cast-link loader for TV."""
    return load_cast_links(spark, location, "tv", target)


def load_genre_vocabulary(spark: SparkSession, location: str, target: str | None = None,
                          store: CatalogStore | None = None) -> DataFrame:
    """Genre names of each kind's vocabulary documents become the genre table."""
    store = store or CatalogStore(spark, target or scratch_location(spark, "catalog"))
    return store.append("genres", I.genre_vocabulary(read_raw(spark, location, "genre_lists")))


def load_genre_links(spark: SparkSession, location: str, kind: str, target: str | None = None, n: int | None = None,
                     store: CatalogStore | None = None) -> DataFrame:
    """Genres of each listed, stored title's current document become links;
    names missing from the kind's vocabulary (exact match) are rejected."""
    store = store or open_store(spark, location, target)
    listed = _listed(spark, location, kind, n)
    table = "movie_docs" if kind == "movie" else "series_docs"
    current = docs.earliest_versions(read_raw(spark, location, table), ["id"]).select(
        F.lit(kind).alias("kind"), F.col("id").alias("title_id"), "genres"
    )
    stored = store.read("titles").filter(F.col("kind") == kind).select("kind", "title_id")
    current = current.join(listed, "title_id", "left_semi").join(stored, ["kind", "title_id"], "left_semi")
    links = I.build_title_genres(current)
    vocab = I.genre_vocabulary(read_raw(spark, location, "genre_lists"))
    _reject(
        store, "title_genres",
        links.join(vocab, ["kind", "genre_name"], "left_anti").withColumn("reason", F.lit("genre not in vocabulary")),
        ["title_id", "genre_name"],
    )
    return store.append("title_genres", links.join(vocab, ["kind", "genre_name"], "left_semi"))


def load_movie_genre_links(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Genre-link loader for movies."""
    return load_genre_links(spark, location, "movie", target)


def load_series_genre_links(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Genre-link loader for TV."""
    return load_genre_links(spark, location, "tv", target)


def stage_landing(spark: SparkSession, location: str, folder: str, image_base: str = C.IMAGE_BASE) -> str:
    """Write the current version of every landed table below ``folder`` and
    return it as a landing location the loaders can read.

    Documents are reduced to their earliest fetch once instead of once per
    loader, and every image any loader needs (title posters and backdrops,
    profile pictures) is resolved with a single join against the asset table,
    the largest input, which is then scanned once per load instead of once per
    loader. The staged tables are written tables, so later steps never
    recompute them from the raw landing.
    """
    def raw(name):
        return read_raw(spark, location, name)

    current = {
        "movie_docs": docs.current_movie_docs(raw("movie_docs")),
        "series_docs": docs.current_series_docs(raw("series_docs")),
        "person_docs": docs.current_person_docs(raw("person_docs")),
        "listing_pages": docs.earliest_versions(raw("listing_pages"), ["kind", "page"]),
        "credit_docs": docs.distinct_credits(raw("credit_docs")),
        "genre_lists": raw("genre_lists"),
    }
    for name, df in current.items():
        df.select(*schemas.RAW_TABLES[name].fieldNames()).write.parquet(f"{folder}/{name}.parquet")
    staged = {name: read_raw(spark, folder, name) for name in current}
    paths = [
        staged["movie_docs"].select(F.explode(F.array("poster_path", "backdrop_path")).alias("path")),
        staged["series_docs"].select(F.explode(F.array("poster_path", "backdrop_path")).alias("path")),
        staged["person_docs"].select(F.col("profile_path").alias("path")),
    ]
    wanted = paths[0].unionByName(paths[1]).unionByName(paths[2]).select(C.image_url("path", image_base).alias("url"))
    wanted = wanted.filter(F.col("url").isNotNull()).distinct()
    raw("image_assets").join(wanted, "url", "left_semi").write.parquet(f"{folder}/image_assets.parquet")
    return folder


#: The tables that loaders fill.
LOADED = ("titles", "title_genres", "title_cast", "people", "genres")


def _load_all(spark: SparkSession, location: str, store: CatalogStore, as_of: dt.date, n: int | None) -> None:
    landing = stage_landing(spark, location, scratch_location(spark, "landing"))
    load_genre_vocabulary(spark, landing, store=store)
    for kind in ("movie", "tv"):
        load_leads(spark, landing, kind, n=n, store=store)
        load_actors(spark, landing, kind, n=n, store=store)
    for kind in ("movie", "tv"):
        load_titles(spark, landing, kind, as_of=as_of, n=n, store=store)
    for kind in ("movie", "tv"):
        load_genre_links(spark, landing, kind, n=n, store=store)
        load_cast_links(spark, landing, kind, store=store)


def load_full_catalog(spark: SparkSession, location: str, target: str | None = None, as_of: dt.date = AS_OF,
                      n: int | None = None) -> DataFrame:
    """Load every catalog table from the landed documents in key order:
    genres, directors and creators, actors, titles, genre links, cast links.
    The landing is staged first (:func:`stage_landing`, in a new scratch folder). Every step appends only new keys and rejects
    orphans, so the whole load is safe to rerun after a stop. Returns
    ``table_name, kind, row_count``: rows added by this store (base rows
    excluded)."""
    store = open_store(spark, location, target)
    _load_all(spark, location, store, as_of, n)
    return row_counts({name: store.added(name) for name in LOADED})


_NEW_TITLES_SQL = f"""
SELECT * FROM (
  SELECT kind, title_id, title, category, lead_id, poster, background, release_date, rating, overview, runtime_min
  FROM ({SQL.BUILD_MOVIES_SQL})
  UNION ALL
  SELECT kind, title_id, title, category, lead_id, poster, background, release_date, rating, overview, NULL
  FROM ({SQL.BUILD_SERIES_SQL})
) WHERE ({SQL.REASON_SQL}) IS NULL AND (kind, title_id) IN (SELECT (kind, title_id) FROM ({SQL.READ_LISTING_SQL}))
"""

RELOAD_CATALOG_SQL = f"""
WITH t AS ({_NEW_TITLES_SQL}),
g AS (
  SELECT kind, title_id, count(*) AS n FROM ({SQL.BUILD_TITLE_GENRES_SQL}) l
  WHERE (kind, genre_name) IN (SELECT (kind, genre_name) FROM ({LOAD_GENRE_VOCABULARY_SQL})) GROUP BY ALL
),
a AS (SELECT kind, title_id, count(*) AS n FROM ({SQL.BUILD_TITLE_CAST_SQL}) GROUP BY ALL)
SELECT t.kind, t.title_id, t.title, t.category, p.name AS lead_name,
       coalesce(g.n, 0) AS genres, coalesce(a.n, 0) AS actors
FROM t LEFT JOIN ({SQL.READ_PERSON_DOCS_SQL}) p ON p.person_id = t.lead_id
LEFT JOIN g USING (kind, title_id) LEFT JOIN a USING (kind, title_id)
"""


def reload_catalog(spark: SparkSession, location: str, target: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Start the catalog at ``target`` afresh: its titles, people, genres and links are emptied and
    loaded again from the documents at ``location``.

    Everything is loaded into new tables first, and readers switch to them together at the end, so
    a stopped reload leaves the old catalog whole. Rejected rows are kept with a reason. Comments
    stay. Returns one row per title: ``kind, title_id, title, category, lead_name``, and the
    numbers of its ``genres`` and ``actors``."""
    store = CatalogStore(spark, target or scratch_location(spark, "catalog"))
    new = store.draft(LOADED)
    _load_all(spark, location, new, as_of, None)
    store.publish(new)
    role = F.when(F.col("kind") == "movie", F.lit(LEAD_ROLE["movie"])).otherwise(F.lit(LEAD_ROLE["tv"]))
    leads = store.added("people").filter(F.col("role") == role).select(
        "kind", F.col("person_id").alias("lead_id"), F.col("name").alias("lead_name")
    )
    count = lambda table, name: store.added(table).groupBy("kind", "title_id").agg(F.count(F.lit(1)).alias(name))
    titles = store.added("titles").select("kind", "title_id", "title", "category", "lead_id")
    rows = titles.join(leads, ["kind", "lead_id"], "left")
    for table, name in (("title_genres", "genres"), ("title_cast", "actors")):
        rows = rows.join(count(table, name), ["kind", "title_id"], "left")
    return rows.select(
        "kind", "title_id", "title", "category", "lead_name",
        F.coalesce("genres", F.lit(0)).alias("genres"), F.coalesce("actors", F.lit(0)).alias("actors"),
    )
