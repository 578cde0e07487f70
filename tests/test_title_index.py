"""Searches through the title index against scans of all titles. The titles are made up for the tests."""

import datetime as dt

import pytest

from marquee.operators.browse import search_titles
from marquee.session import scratch_location
from marquee.sources import title_index

TITLES = [
    "The Other Side", "the the", "Up", "Ü", "", None, "100% Wolf", "snake_case", "a\\b", "Amélie", "AMÉLIE 2", "It",
    "Side by Side", "  spaced  ", "😀 Movie", "Theodora",
]
SCHEMA = "kind string, title_id long, title string, release_date date"


def frame(spark, titles, first=1):
    rows = [("movie", first + i, title, dt.date(2000 + i, 1, 1)) for i, title in enumerate(titles)]
    return spark.createDataFrame([*rows, ("tv", first, "The Show", None)], SCHEMA)


@pytest.fixture(scope="module")
def indexed(spark):
    titles = frame(spark, TITLES)
    return titles, title_index.index_titles(titles, scratch_location(spark, "title-index")).cache()


@pytest.mark.parametrize("term", [
    "the", "THE", "side", "u", "ü", "it", "%", "_", "t_e", "the%side", "0%", "\\", "amél", " spaced ", "😀", "zebra", "", None,
])
def test_finds_what_a_scan_finds(indexed, term):
    titles, index = indexed
    found = search_titles(title_index.candidates(index, term), term, 20)
    assert found.collect() == search_titles(titles, term, 20).collect()


def test_candidates_share_the_rarest_piece(indexed):
    # "the" and "heo" are pieces of the term, and only one title has the second
    assert [r.title for r in title_index.candidates(indexed[1], "theo").collect()] == ["Theodora"]


def test_later_titles_are_added_once(spark):
    path = scratch_location(spark, "title-index")
    title_index.index_titles(frame(spark, ["First"]), path)
    both = frame(spark, ["First", "Last"])
    size = title_index.index_titles(both, path).count()
    index = title_index.index_titles(both, path)
    assert index.count() == size == title_index.title_pieces(both).count()
    assert [r.title_id for r in search_titles(title_index.candidates(index, "st"), "st").collect()] == [1, 2]


def test_an_empty_catalog_has_an_empty_index(spark):
    index = title_index.index_titles(spark.createDataFrame([], SCHEMA), scratch_location(spark, "title-index"))
    assert search_titles(title_index.candidates(index, "the"), "the").collect() == []


def test_only_rows_of_the_piece_are_read(indexed, spark, capsys):
    path = scratch_location(spark, "title-index")
    title_index.candidates(title_index.index_titles(indexed[0], path), "zebra").explain()
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "EqualTo(piece," in pushed and "EqualTo(kind,movie)" in pushed
