"""Catalogs that are replaced, reloaded, refreshed and fed from files. Rows are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pytest

from marquee import schemas
from marquee.operators import comments as M
from marquee.plans import comments, loaders
from marquee.sources.catalog_store import CatalogStore, write_catalog
from marquee.sources.tables import read_catalog, table_path
from tests.compare import data_dir, spark_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def copy_tables(spark, names, source, target):
    for name in names:
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(target, name))


CATALOG = ["catalog_titles", "catalog_title_genres", "catalog_title_cast", "catalog_people"]
LANDING = ["listing_pages", "movie_docs", "series_docs", "credit_docs", "person_docs", "image_assets", "genre_lists"]


def test_loads_keep_titles_stored_in_plain_files(spark):
    place = fresh_folder()
    copy_tables(spark, CATALOG + LANDING, data_dir("sf0.001"), place)
    before = read_catalog(spark, place).titles.select("kind", "title_id").collect()
    new = loaders.load_movie_titles(spark, place, target=place).select("kind", "title_id").collect()
    assert new and sorted(read_catalog(spark, place).titles.select("kind", "title_id").collect()) == sorted(before + new)
    assert loaders.load_movie_titles(spark, place, target=place).count() == 0


def genre_rows(spark, *names):
    return spark.createDataFrame([("movie", 1, n) for n in names], schemas.TITLE_GENRES)


def test_no_rows_can_replace_rows_and_tables_change_together(spark):
    place = fresh_folder()
    titles = read_catalog(spark, data_dir("sf0.001")).titles.limit(3)
    write_catalog(spark, {"titles": titles, "title_genres": genre_rows(spark, "Drama", "War")}, place)
    broken = spark.range(1).selectExpr("'movie' kind", "id title_id", "string(raise_error('stopped')) genre_name")
    with pytest.raises(Exception, match="stopped"):
        write_catalog(spark, {"titles": titles.limit(0), "title_genres": broken}, place)
    store = CatalogStore(spark, place)
    assert (store.added("titles").count(), store.added("title_genres").count()) == (3, 2)
    counts = write_catalog(spark, {"title_genres": genre_rows(spark)}, place)
    assert sum(r.row_count for r in counts.collect()) == 0
    store = CatalogStore(spark, place)
    assert (store.added("titles").count(), store.added("title_genres").count()) == (3, 0)
    assert store.append("title_genres", genre_rows(spark, "War")).count() == 1


def test_reload_leaves_nothing_of_the_old_catalog(spark, monkeypatch):
    place = fresh_folder()
    copy_tables(spark, CATALOG + LANDING, data_dir("sf0.001"), place)
    old = spark_rows(read_catalog(spark, place).people)

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(loaders, "load_cast_links", stop)
        loaders.reload_catalog(spark, place, target=place)
    assert spark_rows(read_catalog(spark, place).people) == old

    first = spark_rows(loaders.reload_catalog(spark, place, target=place))
    new = read_catalog(spark, place)
    assert first == spark_rows(loaders.reload_catalog(spark, data_dir("sf0.001")))
    assert new.titles.count() == len(first) and spark_rows(new.people) != old
    for links in (new.title_genres, new.title_cast):
        assert links.join(new.titles, ["kind", "title_id"], "left_anti").count() == 0
    actors = new.people.filter("role = 'actor'")
    assert new.title_cast.join(actors, ["kind", "person_id"], "left_anti").count() == 0


def test_comment_changes_give_the_same_result_in_any_order(spark):
    stored = spark.createDataFrame(
        [(kind, i, 1, "Ann", f"text {i}", dt.date(2023, 7, 1)) for kind in ("movie", "tv") for i in range(1, 6)], schemas.STORED_COMMENTS
    )
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    changes = [
        (1, "movie", 1, "edit", "second", at(2)), (2, "movie", 1, "edit", "first", at(1)), (2, "movie", 1, "edit", "first", at(1)),
        (3, "movie", 2, "delete", None, at(1)), (4, "movie", 2, "edit", "too late", at(2)),
        (5, "movie", 3, "edit", None, at(1)), (6, "tv", 1, "edit", "x" * 1001, at(1)), (7, "tv", 9, "delete", None, at(1)),
        (8, "tv", 2, "Edit", "odd action", at(1)), (9, "tv", 3, "edit", "a", at(1)), (10, "tv", 3, "edit", "b", at(1)),
    ]
    want = {("movie", 1): "second", ("movie", 3): None, ("movie", 4): "text 4", ("movie", 5): "text 5",
            ("tv", 1): "text 1", ("tv", 2): "text 2", ("tv", 3): "b", ("tv", 4): "text 4", ("tv", 5): "text 5"}
    for order in (changes, changes[::-1]):
        frame = spark.createDataFrame(order, schemas.COMMENT_CHANGES)
        result = M.apply_changes(stored, frame)
        assert {(r.kind, r.comment_id): r.body for r in result.comments.collect()} == want
        assert {r.change_id: r.reason for r in result.refused.collect()} == {
            6: "body over 1000 characters", 7: "unknown comment", 8: "unknown action"
        }
        again = M.apply_changes(result.comments, frame).comments
        assert {(r.kind, r.comment_id): r.body for r in again.collect()} == want


def test_changed_comments_are_served_from_then_on(spark):
    place = fresh_folder()
    copy_tables(spark, ["catalog_comments", "comment_changes"], data_dir("sf0.01"), place)
    changed = spark_rows(comments.apply_comment_changes(spark, place, target=place))
    assert len(changed) == comments.stored_comments(spark, place).count()
    assert spark_rows(comments.apply_comment_changes(spark, place, target=place)) == changed


def test_a_refused_post_blocks_later_copies(spark):
    titles = spark.createDataFrame([("movie", 1)], "kind string, title_id long")
    post = lambda body, hour: spark.createDataFrame(
        [(1, "movie", 1, "Ann", body, T0, T0 + dt.timedelta(hours=hour))], schemas.COMMENT_POSTS
    )
    store = CatalogStore(spark, fresh_folder())
    assert comments.append_posts(store, post("x" * 1001, 0), titles).count() == 0
    assert comments.append_posts(store, post("short", 1), titles).count() == 0


GOOD = {"id": 5, "title": "Été 😀", "runtime": 90, "genres": [{"name": "Drama"}, {"name": "Drama"}], "videos": {"results": []},
        "credits": {"cast": [{"id": 3, "name": "Ann"}]}, "extra": 1}
FILES = {
    "good": json.dumps(GOOD), "spaced": "\n " + json.dumps(GOOD, ensure_ascii=False, indent=1) + " \n", "bare": '{"id": 6, "title": ""}',
    "cut": json.dumps(GOOD)[:-1], "more": json.dumps(GOOD) + "{}", "page": "<html></html>", "list": "[" + json.dumps(GOOD) + "]",
    "closed": json.dumps(GOOD) + "]", "text id": '{"id": "5", "title": "a"}', "part id": '{"id": 5.5, "title": "a"}',
    "untitled": '{"id": 5, "name": "a"}', "null title": '{"id": 5, "title": null}', "other case": '{"ID": 5, "title": "a"}', "blank": "  ",
}
