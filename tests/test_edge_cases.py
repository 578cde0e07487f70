"""Small hand-built cases for rules that the sample tables may not reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import browse as B
from marquee.operators import details as D
from marquee.operators import quality as Q
from marquee.operators import shelves
from marquee.operators.numbering import sequence_numbers
from marquee.operators.similar import similar_to
from tests.test_operators import make_catalog


def candidate(kind="movie", title_id=1, title="T", overview="o", poster=b"p", background=b"b", runtime=90,
              seasons=None, rating=5.0, release=dt.date(2020, 1, 1), category=None):
    return (kind, title_id, title, overview, poster, background, runtime, seasons, rating, release, None, None, category)


def test_validation_reasons(spark):
    rows = [
        candidate(title_id=1),
        candidate(title_id=2, poster=None),
        candidate(title_id=3, background=None),
        candidate(title_id=4, release=None),
        candidate(title_id=5, rating=None),
        candidate(title_id=6, rating=None, category="latest"),
        candidate(title_id=7, title="x" * 251),
        candidate(title_id=8, title=" " + "x" * 249),      # outer spaces count: 250 passes
        candidate(title_id=9, overview="y" * 1001),
        candidate(kind="tv", title_id=9, overview="y" * 1001, runtime=None, seasons=3),
        candidate(kind="tv", title_id=10, overview="y" * 2001, runtime=None),
        candidate(title_id=11, runtime=None),
        candidate(title_id=12, runtime=1440),
        candidate(title_id=13, runtime=1439),
        candidate(title_id=14, poster=b""),                  # empty image is available
        candidate(title_id=15, overview=None),
    ]
    checked = Q.validate_titles(spark.createDataFrame(rows, schemas.TITLES))
    got = {(r.kind, r.title_id): r.accepted for r in checked.collect()}
    accepted = {k for k, ok in got.items() if ok}
    assert accepted == {("movie", 1), ("movie", 6), ("movie", 8), ("tv", 9), ("movie", 13), ("movie", 14), ("movie", 15)}
    assert checked.filter(~F.col("accepted") & F.col("reason").isNull()).count() == 0


def test_search_edge_cases(spark):
    titles = [("movie", i, dt.date(2020, 1, 1), 5.0, None) for i in range(1, 8)] + [("tv", 1, dt.date(2020, 1, 1), 5.0, None)]
    cat = make_catalog(spark, titles, [])
    names = {1: "The Road", 2: "Rather", 3: "50% Off", 4: "It's Here", 5: "THE END", 6: "Other", 7: "the"}
    t = cat.titles.withColumn("title", F.element_at(F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]), F.col("title_id")))
    t = t.withColumn("title", F.when(F.col("kind") == "tv", F.lit("The Series")).otherwise(F.col("title")))

    def ids(term, k=5):
        return [r.title_id for r in B.search_titles(t, term, k).orderBy("rank").collect()]

    assert ids("the") == [1, 2, 5, 6, 7]          # movies only, smallest ids first
    assert ids("the", 2) == [1, 2]
    assert ids("   ") == [] and ids("") == []
    assert ids("  tHe  ") == [1, 2, 5, 6, 7]      # trimmed, case ignored
    assert ids("%off") == [3]
    assert ids("it's") == [4]
    assert ids("r_ad") == [1]


def test_empty_shelves_and_unknown_titles(spark):
    titles = [("movie", 1, dt.date(2020, 1, 1), 9.5, "trending"), ("movie", 2, dt.date(2023, 10, 5), 5.0, "latest")]
    cat = make_catalog(spark, titles, [("movie", 1, "Drama")])
    assert shelves.featured_movies(cat).count() == 0           # no cast anywhere
    assert shelves.movie_of_month(cat).count() == 0            # no cast and no director
    assert similar_to(cat, "movie", 99, 2).count() == 0        # not stored
    assert similar_to(cat, "movie", 2, 2).count() == 0         # no genre
    assert similar_to(cat, "tv", 1, 2).count() == 0            # kinds never mix
    assert D.details(cat, "movie", 99).count() == 0
    assert D.details(cat, "tv", 1).count() == 0


def test_id_lookups_accept_one_many_or_a_frame(spark):
    titles = [("movie", i, dt.date(2020, 1, i), 5.0, None) for i in range(1, 6)]
    cat = make_catalog(spark, titles, [("movie", 2, "Drama"), ("movie", 2, "Action")])
    one = D.details(cat, "movie", 2).collect()
    assert len(one) == 1 and one[0].genre_names == ["Action", "Drama"] and one[0].release_text == "1/2/2020"
    assert sorted(r.title_id for r in D.details(cat, "movie", [1, 3, 42]).collect()) == [1, 3]
    frame = spark.createDataFrame([(4,), (5,), (5,)], "title_id long")
    assert sorted(r.title_id for r in D.details(cat, "movie", frame).collect()) == [4, 5]
    assert D.details(cat, "movie").count() == 5


def test_browse_without_filters_lists_every_title_with_a_genre(spark):
    titles = [("tv", i, dt.date(2023, 3, 1), float(i), None) for i in range(1, 5)]
    links = [("tv", 1, "Drama"), ("tv", 2, "drama"), ("tv", 3, "Comedy"), ("tv", 9, "Drama")]
    cat = make_catalog(spark, titles, links)
    assert sorted(r.title_id for r in B.browse(cat, "tv").collect()) == [1, 2, 3]
    assert sorted(r.title_id for r in B.browse(cat, "tv", genre="DRAMA").collect()) == [1, 2]
    assert sorted(r.title_id for r in B.browse(cat, "tv", min_rating=2).collect()) == [2, 3]
    assert sorted(r.title_id for r in B.browse(cat, "tv", year=2022).collect()) == []
    stars = {r.title_id: r.stars for r in B.browse(cat, "tv").collect()}
    assert stars == {1: 1, 2: 1, 3: 2}


def test_accepted_and_rejected_partition_the_candidates(spark):
    from marquee.plans import ingest
    from tests.compare import data_dir

    source = data_dir("sf0.01")
    checked = ingest.validate_titles(spark, source)
    candidates = ingest.candidate_titles(spark, source)
    assert checked.count() == candidates.count() == checked.select("kind", "title_id").distinct().count()
    report = {r.kind: r for r in ingest.load_report(spark, source).collect()}
    for kind in ("movie", "tv"):
        part = checked.filter(F.col("kind") == kind)
        assert report[kind].candidates == part.count()
        assert report[kind].accepted == part.filter("accepted").count()
        assert report[kind].accepted + report[kind].rejected == report[kind].candidates


def test_a_null_group_is_numbered_like_others(spark):
    rows = [(None if i % 3 == 0 else "ab"[i % 2], i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, i long")
    got = sequence_numbers(df, group=["g"], order=["i"], buckets=7).collect()
    want = {(g, i): sum(h == g and j <= i for h, j in rows) for g, i in rows}
    assert {(r.g, r.i): r.seq for r in got} == want and len(got) == 200
