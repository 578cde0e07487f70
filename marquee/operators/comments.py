"""Comment appends and comment threads.

Posts arrive with a ``submission_id``; a replay repeats a submission with a
later ``received_at`` and counts once (the first received copy is used). A post
is accepted when its title is stored and its name and body fit their limits
(null and empty pass). Accepted comments are numbered per kind, continuing
after the largest id already in the log, in order of
``(submitted_at, submission_id)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.details import Ids, only_ids
from marquee.operators.numbering import sequence_numbers

POST_COLUMNS = ["submission_id", "kind", "title_id", "name", "body", "submitted_at", "received_at"]


@dataclass(frozen=True)
class AppendResult:
    """Numbered accepted comments and rejected posts with their flags and reason."""

    accepted: DataFrame
    rejected: DataFrame


def first_received(posts: DataFrame, *kept: str | Column) -> DataFrame:
    """One row per submission: its first received copy, or only the columns ``kept`` of it.

    ``min_by`` aggregates partially on the map side, so a submission replayed
    many times never gathers its copies in one task. Copies received at the
    same instant are normally identical; when they differ, a hash of their
    content breaks the tie, so every run keeps the same one.
    """
    rest = [c for c in POST_COLUMNS if c != "submission_id"]
    copies = posts.select("submission_id", F.struct(*(kept or rest)).alias("p"), F.struct("received_at", F.xxhash64(*rest)).alias("order"))
    return copies.groupBy("submission_id").agg(F.min_by("p", "order").alias("p")).select("submission_id", "p.*")


def check_posts(posts: DataFrame, titles: DataFrame) -> DataFrame:
    """Flag each post: unknown title, name too long, body too long; ``reason``
    names the first failed rule (null when the post is accepted)."""
    known = titles.select("kind", "title_id").distinct().withColumn("_known", F.lit(True))
    flagged = posts.join(known, ["kind", "title_id"], "left").select(
        *posts.columns,
        F.col("_known").isNull().alias("unknown_title"),
        F.coalesce(C.code_points("name") > C.COMMENT_NAME_MAX, F.lit(False)).alias("name_too_long"),
        F.coalesce(C.code_points("body") > C.COMMENT_BODY_MAX, F.lit(False)).alias("body_too_long"),
    )
    reason = (
        F.when(F.col("unknown_title"), F.lit("unknown title"))
        .when(F.col("name_too_long"), F.lit(f"name over {C.COMMENT_NAME_MAX} characters"))
        .when(F.col("body_too_long"), F.lit(f"body over {C.COMMENT_BODY_MAX} characters"))
    )
    return flagged.withColumn("reason", reason)


def number_comments(accepted: DataFrame, start_ids: DataFrame | None = None,
                    sample_from: DataFrame | None = None) -> DataFrame:
    """Give accepted posts ``comment_id`` 1, 2, 3... per kind in order of
    ``(submitted_at, submission_id)``, after ``start_ids`` (``kind, last_id``).

    Posts are range-partitioned on that order and numbered per partition with
    prefix sums across partitions, so a kind's posts (or a burst of posts in
    one minute) are never sorted in one task.
    """
    numbered = sequence_numbers(
        accepted, group=["kind"], order=["submitted_at", "submission_id"], name="seq", sample_from=sample_from
    )
    if start_ids is None:
        numbered = numbered.withColumn("comment_id", F.col("seq"))
    else:
        numbered = numbered.join(F.broadcast(start_ids), "kind", "left").withColumn(
            "comment_id", F.coalesce("last_id", F.lit(0)) + F.col("seq")
        )
    return numbered.select(
        "kind", F.col("comment_id").cast("long"), "submission_id", "title_id", "name", "body",
        C.utc_date("submitted_at").alias("posted_on"),
    )


def last_ids(log: DataFrame) -> DataFrame:
    """``kind, last_id``: the largest comment id per kind in a comment log (two rows at most)."""
    return log.groupBy("kind").agg(F.max("comment_id").alias("last_id"))


def accepted_posts(posts: DataFrame, titles: DataFrame) -> DataFrame:
    """Posts the append accepts (first received copy of each submission),
    before numbering; enough for counting comments per title or day."""
    return check_posts(first_received(posts), titles).filter(F.col("reason").isNull()).withColumn(
        "posted_on", C.utc_date("submitted_at")
    )


def count_comments(posts: DataFrame, titles: DataFrame, by: list[str]) -> DataFrame:
    """Accepted posts per ``by``, which holds ``kind`` and ``title_id`` and may hold ``posted_on``.

    Posts are counted before titles are joined, so a title with very many posts meets the join
    as a few rows. Names and bodies are measured where they are read and not sorted or sent on."""
    fits = lambda name, most: F.coalesce(C.code_points(name) <= most, F.lit(True))
    short = (fits("name", C.COMMENT_NAME_MAX) & fits("body", C.COMMENT_BODY_MAX)).alias("short")
    first = first_received(posts, "kind", "title_id", C.utc_date("submitted_at").alias("posted_on"), short)
    counts = first.filter("short").groupBy(*by).agg(F.count(F.lit(1)).alias("comments"))
    return counts.join(titles.select("kind", "title_id"), ["kind", "title_id"], "left_semi").select(*by, "comments")


def append_comments(posts: DataFrame, titles: DataFrame, log: DataFrame | None = None,
                    refused: DataFrame | None = None) -> AppendResult:
    """Turn posts into numbered comments.

    Submissions already in ``log`` add nothing, so appending the same posts
    twice is a no-op; new comment ids continue after the log's largest id per
    kind. Submissions in ``refused`` were turned down before and stay so, whatever a
    later copy says. Rejected posts come back with their flags and reason.
    """
    raw = posts
    posts = first_received(posts)
    if log is not None:
        posts = posts.join(log.select("submission_id"), "submission_id", "left_anti")
    if refused is not None:
        posts = posts.join(refused.select("submission_id"), "submission_id", "left_anti")
    checked = check_posts(posts, titles)
    accepted = checked.filter(F.col("reason").isNull())
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "submission_id", "kind", "title_id", "unknown_title", "name_too_long", "body_too_long", "reason"
    )
    start = last_ids(log) if log is not None else None
    return AppendResult(number_comments(accepted, start, sample_from=raw), rejected)


@dataclass(frozen=True)
class ChangeResult:
    """Comments after their changes, and refused changes with a reason."""

    comments: DataFrame
    refused: DataFrame


def apply_changes(comments: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply edits and deletions to stored comments.

    A deletion is final, so one is enough whenever it happened. Of a comment's edits the last by
    ``changed_at, change_id`` counts; it replaces the body as given, null included. The order of
    arrival plays no part, repeated rows of a change count once, and applying the same changes
    again alters nothing. Changes are reduced to one row per comment before they meet the comments."""
    changes = changes.dropDuplicates(["change_id"])
    too_long = (F.col("action") == "edit") & F.coalesce(C.code_points("body") > C.COMMENT_BODY_MAX, F.lit(False))
    fault = F.when(~F.coalesce(F.col("action").isin("edit", "delete"), F.lit(False)), F.lit("unknown action")).when(
        too_long, F.lit(f"body over {C.COMMENT_BODY_MAX} characters")
    )
    checked = changes.withColumn("reason", fault)
    good = checked.filter("reason is null")
    unknown = good.drop("reason").join(comments.select("kind", "comment_id"), ["kind", "comment_id"], "left_anti")
    refused = checked.filter("reason is not null").unionByName(unknown.withColumn("reason", F.lit("unknown comment")))
    edited = F.when(F.col("action") == "edit", F.struct("changed_at", "change_id"))
    last = good.groupBy("kind", "comment_id").agg(
        F.max_by(F.struct("body"), edited).alias("edit"), F.max(F.col("action") == "delete").alias("deleted")
    )
    left = comments.join(last, ["kind", "comment_id"], "left").filter(~F.coalesce("deleted", F.lit(False)))
    body = F.when(F.col("edit").isNotNull(), F.col("edit.body")).otherwise(F.col("body"))
    return ChangeResult(left.withColumn("body", body).select(*comments.columns), refused)


def comment_thread(log: DataFrame, kind: str, ids: Ids = None) -> DataFrame:
    """Comments shown under each title of ``kind``: name, date text and body as stored."""
    rows = only_ids(log.filter(F.col("kind") == kind), ids)
    return rows.select(
        "title_id", "comment_id", "name", C.date_text("posted_on").alias("posted_text"), "body"
    )
