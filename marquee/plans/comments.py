"""Comment jobs: batch appends, rejects and comment threads, with SQL statements of the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import columns as C
from marquee.operators import comments as M
from marquee.operators.numbering import sequence_numbers
from marquee.session import scratch_location
from marquee.sources.catalog_store import CatalogStore, written
from marquee.sources.tables import read_catalog, read_raw

#: Arrival time that splits the two batches of the incremental append.
SECOND_BATCH_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

_FIRST_RECEIVED_SQL = """
SELECT * FROM comment_posts
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1
"""

_CHECKED_SQL = f"""
SELECT p.*,
       NOT EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = p.kind AND t.title_id = p.title_id) AS unknown_title,
       coalesce(length(p.name) > 250, false) AS name_too_long,
       coalesce(length(p.body) > 1000, false) AS body_too_long
FROM ({_FIRST_RECEIVED_SQL}) p
"""

APPEND_COMMENTS_SQL = f"""
SELECT kind,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY submitted_at, submission_id) AS BIGINT) AS comment_id,
       submission_id, title_id, name, body, CAST(timezone('UTC', submitted_at) AS DATE) AS posted_on
FROM ({_CHECKED_SQL}) c
WHERE NOT unknown_title AND NOT name_too_long AND NOT body_too_long
"""

REJECTED_COMMENTS_SQL = f"""
SELECT submission_id, kind, title_id, unknown_title, name_too_long, body_too_long
FROM ({_CHECKED_SQL}) c
WHERE unknown_title OR name_too_long OR body_too_long
"""


def _thread_sql(kind: str) -> str:
    return f"""
SELECT title_id, comment_id, name, strftime(posted_on, '%-m/%-d/%Y') AS posted_text, body
FROM ({APPEND_COMMENTS_SQL}) l WHERE kind = '{kind}'
"""


MOVIE_COMMENTS_SQL = _thread_sql("movie")
SERIES_COMMENTS_SQL = _thread_sql("tv")


COMMENT_ACTIVITY_SQL = f"""
SELECT kind, title_id, posted_on, count(*) AS comments
FROM ({APPEND_COMMENTS_SQL}) l GROUP BY ALL
"""


def _batch_sql(where: str) -> str:
    return f"""
SELECT p.*,
       NOT EXISTS (SELECT 1 FROM catalog_titles t WHERE t.kind = p.kind AND t.title_id = p.title_id)
         OR coalesce(length(p.name) > 250, false) OR coalesce(length(p.body) > 1000, false) AS refused
FROM comment_posts p WHERE {where}
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1
"""


INCREMENTAL_COMMENT_APPEND_SQL = f"""
WITH b1 AS (SELECT * FROM ({_batch_sql("received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'")}) WHERE NOT refused),
a1 AS (
  SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY submitted_at, submission_id) AS comment_id,
         submission_id, 1 AS batch, title_id, submitted_at FROM b1
),
b2 AS (
  SELECT * FROM ({_batch_sql("received_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'")})
  WHERE NOT refused AND submission_id NOT IN (SELECT submission_id FROM a1)
),
last AS (SELECT kind, max(comment_id) AS last_id FROM a1 GROUP BY kind),
a2 AS (
  SELECT b2.kind, coalesce(last.last_id, 0)
           + row_number() OVER (PARTITION BY b2.kind ORDER BY submitted_at, submission_id) AS comment_id,
         submission_id, 2 AS batch, title_id, submitted_at
  FROM b2 LEFT JOIN last ON last.kind = b2.kind
)
SELECT kind, CAST(comment_id AS BIGINT) AS comment_id, submission_id, CAST(batch AS INTEGER) AS batch, title_id,
       CAST(timezone('UTC', submitted_at) AS DATE) AS posted_on
FROM (SELECT * FROM a1 UNION ALL SELECT * FROM a2)
"""


def comment_log(spark: SparkSession, location: str) -> DataFrame:
    """The comment log built from every post (lazy; nothing is written)."""
    cat = read_catalog(spark, location)
    return M.append_comments(read_raw(spark, location, "comment_posts"), cat.titles).accepted


def append_comments(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append every valid post to the comment log at ``target`` (a fresh
    location under the shared folder by default) and reject the others with a
    reason. Appending the same posts again adds nothing. Returns the log."""
    store = CatalogStore(spark, target or scratch_location(spark, "comment-log"))
    cat = read_catalog(spark, location)
    posts = read_raw(spark, location, "comment_posts")
    append_posts(store, posts, cat.titles)
    return store.added("comments")


def append_posts(store: CatalogStore, posts: DataFrame, titles: DataFrame, batch: int | None = None) -> DataFrame:
    """Append one batch of posts to the store's comment log; returns the rows
    added. Rejected posts go to the ``comment_rejects`` side table, and no later copy of
    them is accepted."""
    log = store.added("comments")
    seen = store.read_side("comment_rejects", _REJECT_SCHEMA).select("submission_id")
    result = M.append_comments(posts, titles, log, seen)
    added = store.append("comments", result.accepted)
    rejects = result.rejected
    if batch is not None:
        rejects = rejects.withColumn("batch", F.lit(batch))
        added = added.withColumn("batch", F.lit(batch))
    store.write_side("comment_rejects", rejects.select(*_REJECT_SCHEMA.fieldNames()))
    return added


_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("unknown_title", T.BooleanType()),
        T.StructField("name_too_long", T.BooleanType()),
        T.StructField("body_too_long", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


def rejected_comments(spark: SparkSession, location: str) -> DataFrame:
    """Posts the append refuses, one per submission, with the failed rules."""
    cat = read_catalog(spark, location)
    rejected = M.append_comments(read_raw(spark, location, "comment_posts"), cat.titles).rejected
    return rejected.select("submission_id", "kind", "title_id", "unknown_title", "name_too_long", "body_too_long")


def incremental_comment_append(spark: SparkSession, location: str, target: str | None = None,
                               split_at: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    """Append posts in two batches split by arrival time; ids of the second
    batch continue after the first batch's largest id per kind."""
    store = CatalogStore(spark, target or scratch_location(spark, "comment-log"))
    cat = read_catalog(spark, location)
    posts = read_raw(spark, location, "comment_posts")
    first = append_posts(store, posts.filter(F.col("received_at") < F.lit(split_at)), cat.titles, batch=1)
    second = append_posts(store, posts.filter(F.col("received_at") >= F.lit(split_at)), cat.titles, batch=2)
    return first.unionByName(second).select(
        "kind", "comment_id", "submission_id", F.col("batch").cast("int"), "title_id", "posted_on"
    )


def comment_activity(spark: SparkSession, location: str) -> DataFrame:
    """Comments per title and posting day in the log of all posts, for
    "most discussed" lists. A title holding a large share of all posts is
    counted with partial aggregates, never gathered in one task."""
    cat = read_catalog(spark, location)
    return M.count_comments(read_raw(spark, location, "comment_posts"), cat.titles, ["kind", "title_id", "posted_on"])


COMMENT_ACTIVITY_RANKED_SQL = f"""
WITH a AS ({COMMENT_ACTIVITY_SQL})
SELECT a.posted_on, a.kind, a.title_id, t.title, a.comments,
       CAST(row_number() OVER (PARTITION BY a.posted_on, a.kind ORDER BY a.comments DESC, a.title_id) AS INTEGER) AS rank
FROM a JOIN catalog_titles t USING (kind, title_id)
"""


def comment_activity_ranked(spark: SparkSession, location: str) -> DataFrame:
    """Every title discussed on a day with its rank among those of its kind. A day on which very
    many titles are discussed is ranked by several tasks."""
    titles = read_catalog(spark, location).titles.select("kind", "title_id", "title")
    counts = written(comment_activity(spark, location), "comment-activity").withColumn("fewest", -F.col("comments"))
    ranked = sequence_numbers(counts, group=["posted_on", "kind"], order=["fewest", "title_id"], name="rank")
    return ranked.join(titles, ["kind", "title_id"]).select(
        "posted_on", "kind", "title_id", "title", "comments", F.col("rank").cast("int")
    )


STORED_COMMENTS_SQL = """
SELECT kind, title_id, comment_id, name, strftime(posted_on, '%-m/%-d/%Y') AS posted_text, body FROM catalog_comments
"""


def stored_comments(spark: SparkSession, location: str, titles: DataFrame | None = None) -> DataFrame:
    """Comments shown under the given titles (``kind, title_id``; all by default), read from
    the stored comment table."""
    stored = CatalogStore(spark, location).added("stored_comments")
    if titles is not None:
        stored = stored.join(titles.select("kind", "title_id").distinct(), ["kind", "title_id"], "left_semi")
    return stored.select("kind", "title_id", "comment_id", "name", C.date_text("posted_on").alias("posted_text"), "body")


APPLY_COMMENT_CHANGES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (change_id) * FROM comment_changes
  WHERE action = 'delete' OR (action = 'edit' AND coalesce(length(body), 0) <= 1000)
),
e AS (
  SELECT kind, comment_id, body AS new_body, true AS edited FROM c WHERE action = 'edit'
  QUALIFY row_number() OVER (PARTITION BY kind, comment_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT s.kind, s.comment_id, s.title_id, s.name, CASE WHEN edited THEN new_body ELSE s.body END AS body, s.posted_on
FROM catalog_comments s LEFT JOIN e USING (kind, comment_id)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.action = 'delete' AND c.kind = s.kind AND c.comment_id = s.comment_id)
"""


def apply_comment_changes(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply visitors' edits and deletions to the stored comments.

    The changed table is written to ``target``, which may be ``location`` itself; refused changes go
    to its ``refused_changes`` side table with a reason. Returns the comments that remain."""
    stored = CatalogStore(spark, location).added("stored_comments")
    result = M.apply_changes(stored, read_raw(spark, location, "comment_changes"))
    store = CatalogStore(spark, target or scratch_location(spark, "catalog"))
    store.replace({"stored_comments": result.comments})
    store.write_side("refused_changes", result.refused)
    return store.added("stored_comments")


def movie_comments(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Comments under each movie, from the log of all posts."""
    return M.comment_thread(comment_log(spark, location), "movie", ids)


def series_comments(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Comments under each series, from the log of all posts."""
    return M.comment_thread(comment_log(spark, location), "tv", ids)
