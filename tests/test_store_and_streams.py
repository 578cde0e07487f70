"""Round trips, reruns and stream restarts over fresh scratch folders."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq

from marquee import schemas
from marquee.operators import comments as M
from marquee.plans import comments as comment_jobs
from marquee.plans import loaders
from marquee.sources.catalog_store import CatalogStore, write_catalog
from marquee.sources.tables import read_catalog, read_raw
from tests.compare import assert_same, data_dir, duck, spark_rows


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_write_catalog_round_trip_and_append(spark):
    source = data_dir("sf0.01")
    cat = read_catalog(spark, source)
    tables = {name: cat.table(name) for name in ("titles", "title_genres", "title_cast", "people")}
    target = fresh_folder()
    first = {(r.table_name, r.kind): r.row_count for r in write_catalog(spark, tables, target, "overwrite").collect()}
    back = read_catalog(spark, target)
    for name, df in tables.items():
        assert spark_rows(back.table(name)) == spark_rows(df), name
    again = {(r.table_name, r.kind): r.row_count for r in write_catalog(spark, tables, target, "append").collect()}
    assert again == first
    loads = [d for d in os.listdir(os.path.join(target, "catalog_titles.parquet")) if d.startswith("load=")]
    assert len(loads) == 1
    assert os.path.isdir(os.path.join(target, "catalog_titles.parquet", loads[0], "kind=movie"))


def test_empty_strings_and_nulls_stay_apart(spark):
    rows = [("movie", 1, "", None, b"", None, None, None, None, None, None, "", None)]
    titles = spark.createDataFrame(rows, schemas.TITLES)
    target = fresh_folder()
    write_catalog(spark, {"titles": titles}, target, "overwrite")
    back = CatalogStore(spark, target).added("titles").first()
    assert back.title == "" and back.overview is None and back.poster == bytearray(b"") and back.background is None
    assert back.trailer_key == "" and back.category is None


def test_comment_append_replay_adds_nothing(spark):
    source = data_dir("sf0.01")
    store = CatalogStore(spark, fresh_folder())
    posts = read_raw(spark, source, "comment_posts")
    titles = read_catalog(spark, source).titles
    added = comment_jobs.append_posts(store, posts, titles).count()
    again = comment_jobs.append_posts(store, posts, titles).count()
    assert added > 0 and again == 0
    log = store.added("comments")
    assert log.count() == added
    per_kind = {r.kind: (r.n, r.hi) for r in log.groupBy("kind").agg({"comment_id": "max", "*": "count"})
                .withColumnRenamed("max(comment_id)", "hi").withColumnRenamed("count(1)", "n").collect()}
    assert all(n == hi for n, hi in per_kind.values())


def test_comment_ids_continue_after_the_log(spark):
    # made-up posts for the test
    t = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
    titles = spark.createDataFrame([("movie", 1), ("tv", 1)], "kind string, title_id long")
    posts = spark.createDataFrame(
        [
            (1, "movie", 1, "Ann", "first", t, t),
            (1, "movie", 1, "Ann", "first", t, t + dt.timedelta(hours=3)),   # replay
            (2, "movie", 1, None, "", t + dt.timedelta(seconds=1), t),
            (3, "movie", 2, "Bob", "unknown title", t, t),
            (4, "tv", 1, "x" * 251, "name too long", t, t),
            (5, "tv", 1, "Cid", "b" * 1000, t, t),
        ],
        schemas.COMMENT_POSTS,
    )
    log = spark.createDataFrame([("movie", 7, 99, 1, "old", "old", dt.date(2023, 9, 1))], schemas.COMMENTS)
    result = M.append_comments(posts, titles, log)
    got = sorted((r.kind, r.comment_id, r.submission_id) for r in result.accepted.collect())
    assert got == [("movie", 8, 1), ("movie", 9, 2), ("tv", 1, 5)]
    rejected = {r.submission_id: r.reason for r in result.rejected.collect()}
    assert rejected == {3: "unknown title", 4: "name over 250 characters"}


def test_loader_rerun_adds_nothing(spark):
    source = data_dir("sf0.01")
    target = fresh_folder()
    first = loaders.load_movie_titles(spark, source, target).count()
    second = loaders.load_movie_titles(spark, source, target).count()
    assert first > 0 and second == 0
    rejects = CatalogStore(spark, target).read_side("rejects", loaders.REJECT_SCHEMA)
    assert rejects.filter("reason is null").count() == 0 and rejects.count() > 0


def test_full_load_rerun_adds_nothing_and_leaves_no_orphans(spark):
    source = data_dir("sf0.01")
    target = fresh_folder()
    first = {(r.table_name, r.kind): r.row_count for r in loaders.load_full_catalog(spark, source, target).collect()}
    second = {(r.table_name, r.kind): r.row_count for r in loaders.load_full_catalog(spark, source, target).collect()}
    assert first == second and sum(first.values()) > 0
    store = CatalogStore(spark, target, base=source)
    titles = store.read("titles").select("kind", "title_id")
    assert store.added("title_cast").join(titles, ["kind", "title_id"], "left_anti").count() == 0
    assert store.added("title_genres").join(titles, ["kind", "title_id"], "left_anti").count() == 0
    actors = store.read("people").filter("role = 'actor'").select("kind", "person_id")
    assert store.added("title_cast").join(actors, ["kind", "person_id"], "left_anti").count() == 0
    # the staged landing loads the same titles as the standalone loaders
    con = duck(source)
    want = f"SELECT * FROM ({loaders.LOAD_MOVIE_TITLES_SQL}) UNION ALL SELECT * FROM ({loaders.LOAD_SERIES_TITLES_SQL})"
    assert_same(store.added("titles"), con, want)


def split_table(source_file: str, folder: str, name: str, parts: int, sort_by: str | None = None, reverse=False):
    """Copy a Parquet table into ``parts`` files named ``<name>-<i>.parquet``."""
    table = pq.read_table(source_file)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def test_json_documents_keep_bad_lines(spark):
    from marquee.sources.tables import read_json_documents, split_corrupt

    folder = fresh_folder()
    # made-up documents for the test; the third line is deliberately broken
    lines = [
        '{"id": 1, "name": "Ann", "profile_path": "/a.jpg", "fetched_at": "2023-01-01T00:00:00Z"}',
        '{"id": 2, "name": null, "profile_path": "", "fetched_at": "2023-01-02T00:00:00Z"}',
        '{"id": 3, "name": "Bob", "profile_path": ',
    ]
    with open(os.path.join(folder, "people.json"), "w") as out:
        out.write("\n".join(lines) + "\n")
    good, bad = split_corrupt(read_json_documents(spark, folder, "person_docs").cache())
    assert sorted((r.id, r.name) for r in good.collect()) == [(1, "Ann"), (2, None)]
    assert [r[0] for r in bad.collect()] == [lines[2]]


def test_image_folder_becomes_assets(spark):
    from marquee.sources.tables import read_image_folder

    folder = fresh_folder()
    os.makedirs(os.path.join(folder, "w500"))
    for rel, data in [("a.jpg", b"\xff\xd8one"), ("w500/b.jpg", b"\xff\xd8two"), ("w500/c.jpg", b""), ("notes.txt", b"skip")]:
        with open(os.path.join(folder, rel), "wb") as out:
            out.write(data)
    assets = read_image_folder(spark, folder, "https://img.example/p", "*.jpg")
    got = sorted((r.url, bytes(r.content)) for r in assets.collect())
    # zero-byte files never reach a file scan, so they are absent
    assert got == [("https://img.example/p/a.jpg", b"\xff\xd8one"), ("https://img.example/p/w500/b.jpg", b"\xff\xd8two")]


def test_create_catalog_then_load(spark):
    from marquee.sources.catalog_store import create_catalog

    target = fresh_folder()
    counts = create_catalog(spark, target).collect()
    assert counts and all(r.row_count == 0 for r in counts)
    assert read_catalog(spark, target).titles.count() == 0
    again = create_catalog(spark, target).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, counts))
    added = loaders.load_genre_vocabulary(spark, data_dir("sf0.01"), target).count()
    assert added > 0 and CatalogStore(spark, target).added("genres").count() == added


def read_catalog_titles(spark, location):
    return CatalogStore(spark, location).added("titles")
