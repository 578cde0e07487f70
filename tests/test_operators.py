"""Operators checked against brute-force versions on small rows built here,
including odd rows: ties, hot keys, nulls and repeated entries."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import browse as B
from marquee.operators import cards, shelves
from marquee.operators.numbering import running_offsets, sequence_numbers
from marquee.operators.similar import similar_titles_all, similar_to
from marquee.sources import documents as docs
from marquee.sources.tables import Catalog


def make_catalog(spark, titles, links, cast=(), people=()):
    """A catalog from short tuples: titles (kind, id, date, rating, category), links (kind, id, genre)."""
    rows = [
        (k, i, f"T{i}", "", b"p", b"b", 90 if k == "movie" else None, None if k == "movie" else 2, r, d, None, None, c)
        for k, i, d, r, c in titles
    ]
    return Catalog(
        titles=spark.createDataFrame(rows, schemas.TITLES),
        title_genres=spark.createDataFrame(list(links), schemas.TITLE_GENRES),
        title_cast=spark.createDataFrame(list(cast), schemas.TITLE_CAST),
        people=spark.createDataFrame(list(people), schemas.PEOPLE),
    )


def brute_similar(titles, links, k):
    """Plain pairwise scoring of every title pair of the same kind."""
    genres = {}
    for kind, i, g in links:
        genres.setdefault((kind, i), set()).add(g)
    stored = {(kind, i): d for kind, i, d, _r, _c in titles}
    out = set()
    for (kind, i), gs in genres.items():
        if (kind, i) not in stored:
            continue
        cands = []
        for (kind2, j), gs2 in genres.items():
            if kind2 != kind or j == i or (kind2, j) not in stored:
                continue
            shared = len(gs & gs2)
            if shared:
                cands.append((-shared, -stored[(kind2, j)].toordinal(), j, shared))
        for rank, c in enumerate(sorted(cands)[:k], start=1):
            out.add((kind, i, rank, c[2], c[3]))
    return out


def random_catalog(seed, n_titles=120, hot_share=0.4):
    rnd = random.Random(seed)
    vocab = [f"G{i}" for i in range(7)]
    titles, links = [], []
    for i in range(n_titles):
        kind = "movie" if i % 3 else "tv"
        # few distinct dates, so date ties are common and the id decides
        d = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(5))
        titles.append((kind, i, d, 5.0, None))
        if rnd.random() < hot_share:
            chosen = {"G0"}  # one hot signature holding a large share of titles
        else:
            chosen = set(rnd.sample(vocab, rnd.randint(1, 4)))
        for g in chosen:
            links.append((kind, i, g))
    # links of a title that is not stored, and a stored title with no genre
    links.append(("movie", 10_000, "G1"))
    titles.append(("movie", 20_000, dt.date(2021, 1, 1), 5.0, None))
    return titles, links


def test_similar_titles_all_matches_brute_force(spark):
    for seed in range(3):
        titles, links = random_catalog(seed)
        cat = make_catalog(spark, titles, links)
        for k in (1, 2, 3):
            got = {tuple(r) for r in similar_titles_all(cat, k).collect()}
            assert got == brute_similar(titles, links, k), (seed, k)


def test_sets_that_share_a_genre_are_not_paired(spark, monkeypatch):
    # 300 different sets, all with one common genre
    sets = [("G", *pair) for pair in itertools.combinations([f"g{i:02}" for i in range(25)], 2)]
    titles = [("movie", i, dt.date(2020, 1, 1 + i % 9), 5.0, None) for i in range(len(sets))]
    links = [("movie", i, g) for i, chosen in enumerate(sets) for g in chosen]
    ranked, first_k = [], cards.first_k
    monkeypatch.setattr(cards, "first_k", lambda keys, *args, **kw: ranked.append(keys) or first_k(keys, *args, **kw))
    got = {tuple(r) for r in similar_titles_all(make_catalog(spark, titles, links), 2).collect()}
    assert got == brute_similar(titles, links, 2)
    assert max(keys.count() for keys in ranked) <= 7 * 3 * len(sets)


def test_large_genre_sets_rank_with_small_ones(spark):
    rnd = random.Random(5)
    titles = [("movie", i, dt.date(2020, 1, 1 + i % 4), 5.0, None) for i in range(60)]
    links = [("movie", i, f"G{g}") for i in range(60) for g in rnd.sample(range(14), rnd.choice((1, 2, 3, 8, 9, 12)))]
    got = {tuple(r) for r in similar_titles_all(make_catalog(spark, titles, links), 3).collect()}
    assert got == brute_similar(titles, links, 3)


def test_similar_to_agrees_with_all_titles_job(spark):
    titles, links = random_catalog(7)
    cat = make_catalog(spark, titles, links)
    every = {(r.title_id, r.rank): (r.similar_id, r.shared_genres)
             for r in similar_titles_all(cat, 2).filter("kind = 'movie'").collect()}
    for target in (1, 2, 4, 5):
        one = similar_to(cat, "movie", target, 2).collect()
        assert {(target, r.rank): (r.title_id, r.shared_genres) for r in one} == {
            key: v for key, v in every.items() if key[0] == target
        }


def test_titles_with_very_many_genres(spark):
    genres = [f"g{i:02}" for i in range(33)]
    links = [("movie", 1, g) for g in genres] + [("movie", 2, g) for g in genres[:32]] + [("movie", 3, "g00")]
    titles = spark.createDataFrame([("movie", i, dt.date(2023, 1, i)) for i in (1, 2, 3)], "kind string, title_id long, release_date date")
    links = spark.createDataFrame(links, "kind string, title_id long, genre_name string")
    got = similar_titles_all(Catalog(titles, links, None, None)).collect()
    assert sorted((r.title_id, r.rank, r.similar_id, r.shared_genres) for r in got) == [
        (1, 1, 2, 32), (1, 2, 3, 1), (2, 1, 1, 32), (2, 2, 3, 1), (3, 1, 2, 1), (3, 2, 1, 1),
    ]


def test_sequence_numbers_match_row_number_with_a_hot_instant(spark):
    rnd = random.Random(3)
    # half the rows share one instant, like a burst of posts
    rows = [(rnd.choice(["movie", "tv"]), 7 if rnd.random() < 0.5 else rnd.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind string, t long, id long").repartition(5)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("kind").orderBy("t", "id")))
    for parts in (1, 4, 16):
        got = sequence_numbers(df, ["kind"], ["t", "id"], buckets=parts)
        assert sorted(map(tuple, got.select("kind", "id", "seq").collect())) == sorted(
            map(tuple, want.select("kind", "id", "seq").collect())
        )


def test_splitters_spread_a_hot_instant(spark):
    from marquee.operators.numbering import bucket_of, splitters

    rows = [("movie", 7, i) for i in range(4000)] + [("tv", 9, i) for i in range(100)]
    df = spark.createDataFrame(rows, "kind string, t long, id long")
    keys = ["kind", "t", "id"]
    bounds = splitters(df, keys, 8)
    types = dict(df.dtypes)
    sizes = [r["count"] for r in df.groupBy(bucket_of(keys, bounds, [types[k] for k in keys]).alias("b")).count().collect()]
    assert len(bounds) >= 6 and max(sizes) < 1500
    got = sequence_numbers(df, ["kind"], ["t", "id"], buckets=8)
    assert [r.id for r in got.filter("kind = 'movie'").orderBy("seq").collect()] == list(range(4000))


def test_sequence_numbers_over_shuffled_input_are_stable(spark):
    t0 = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(["movie", "tv"][i % 2], t0 + dt.timedelta(seconds=i % 50), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "kind string, ts timestamp, id long").repartition(7, "id").groupBy(
        "kind", "ts", "id").agg(F.count(F.lit(1)).alias("n"))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("kind").orderBy("ts", "id")))
    got = sequence_numbers(df, ["kind"], ["ts", "id"], buckets=16)
    assert sorted(map(tuple, got.select("kind", "id", "seq").collect())) == sorted(
        map(tuple, want.select("kind", "id", "seq").collect())
    )


def test_running_offsets_with_weights(spark):
    df = spark.createDataFrame([("a", p, w) for p, w in [(1, 3), (2, 0), (5, 2), (3000, 4)]], "g string, p int, w int")
    got = running_offsets(df, ["g"], ["p"], weight=F.col("w"), buckets=3)
    assert sorted((r.p, r.offset) for r in got.collect()) == [(1, 0), (2, 3), (5, 3), (3000, 5)]


def test_read_listing_pages(spark):
    t0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("movie", 1, [{"id": 10}, {"id": 11}], t0),
        ("movie", 1, [{"id": 11}, {"id": 10}], t1),   # refetch, reordered: ignored
        ("movie", 3, [{"id": 30}, {"id": 11}], t0),   # page 2 missing; 11 listed twice
        ("tv", 1, [{"id": 10}], t0),
    ]
    pages = spark.createDataFrame(rows, schemas.LISTING_PAGES)
    got = sorted(map(tuple, docs.read_listing(pages).collect()))
    assert got == [("movie", 1, 1, 10), ("movie", 2, 1, 11), ("movie", 3, 3, 30), ("movie", 4, 3, 11), ("tv", 1, 1, 10)]
    capped = sorted(map(tuple, docs.read_listing(pages, n=3).collect()))
    assert capped == got[:3] + [("tv", 1, 1, 10)]


def test_just_arrived_boundaries(spark):
    as_of = dt.date(2024, 1, 31)
    titles = [
        ("movie", 1, dt.date(2024, 1, 24), 5.0, "latest"),
        ("movie", 2, dt.date(2024, 1, 23), 5.0, "latest"),
        ("movie", 3, dt.date(2024, 5, 1), None, "latest"),
        ("tv", 1, dt.date(2024, 2, 7), 5.0, "latest"),
        ("tv", 2, dt.date(2024, 2, 8), 5.0, "latest"),
        ("tv", 3, dt.date(2001, 1, 1), 5.0, "latest"),
    ]
    cat = make_catalog(spark, titles, [])
    movies = [r.title_id for r in shelves.just_arrived(cat, "movie", as_of, k=5).orderBy("rank").collect()]
    series = [r.title_id for r in shelves.just_arrived(cat, "tv", as_of, k=5).orderBy("rank").collect()]
    assert movies == [1, 3]
    assert series == [1, 3]


def test_featured_actor_names_distinct_in_person_order(spark):
    titles = [("movie", 1, dt.date(2020, 1, 1), 9.0, "trending")]
    cast = [("movie", 1, 5, 0), ("movie", 1, 3, 1), ("movie", 1, 4, 2), ("movie", 1, 9, 3), ("movie", 1, 7, 4)]
    people = [
        ("movie", "actor", 3, "Ann", None),
        ("movie", "actor", 4, "Ann", None),        # namesake: counted once
        ("movie", "actor", 5, None, None),         # no name: skipped
        ("movie", "director", 5, "Dir", None),     # other role: ignored
        ("movie", "actor", 7, "Bob", None),
        ("movie", "actor", 9, "Cid", None),
    ]
    cat = make_catalog(spark, titles, [("movie", 1, "Drama")], cast, people)
    row = shelves.featured_movies(cat).first()
    assert row.actor_names == ["Ann", "Bob", "Cid"]
    assert row.runtime_text == "1h 30m"


def test_browse_page(spark):
    rows = [(i, f"T{i}") for i in random.Random(1).sample(range(10_000_000), 500)]
    df = spark.createDataFrame(rows, "title_id long, title string")
    deep = [tuple(r) for r in B.browse_page(df, page=7, size=12).orderBy("position").collect()]
    assert len(deep) == 12
    ordered = sorted(rows)
    assert [r[1] for r in deep] == [t[0] for t in ordered[72:84]]
    assert {r[3] for r in deep} == {42}
    past_end = B.browse_page(df, page=43, size=12).count()
    assert past_end == 0


def test_pages_partition_the_result(spark):
    rows = [(i * 7919 % 1_000_003,) for i in range(1, 302)]
    df = spark.createDataFrame(rows, "title_id long")
    pages = B.page_numbers(df, 12).collect()
    assert len(pages) == 301 and {r.total_pages for r in pages} == {26}
    by_page = {}
    for r in pages:
        by_page.setdefault(r.page, []).append(r.slot)
    assert all(sorted(v) == list(range(1, 13)) for p, v in by_page.items() if p < 26)
    assert sorted(by_page[26]) == list(range(1, 2))


def test_batch_title_search_matches_plain_scan(spark):
    names = ["The Other Side", "Mother Earth", "Brother Bear", "Otherworld", "Earthbound", "Bear Necessities",
             "Side Effects", "the the the", "Weather Report", "Southern Bear"] * 2
    titles = [("movie", i, dt.date(2020, 1, 1), 5.0, None) for i in range(len(names))]
    cat = make_catalog(spark, titles, [])
    cat = Catalog(
        titles=cat.titles.withColumn("title", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("title_id").cast("int") + 1)),
        title_genres=cat.title_genres, title_cast=cat.title_cast, people=cat.people,
    )
    got = {tuple(r) for r in B.batch_title_search(cat.titles, B.search_terms(cat.titles)).collect()}
    terms = {w for n in names for w in n.lower().split(" ") if len(w) >= 4}
    want = set()
    for term in terms:
        hits = sorted(i for i, n in enumerate(names) if term in n.lower())[:5]
        want |= {(term, rank, i) for rank, i in enumerate(hits, start=1)}
    assert got == want


def test_first_k_keeps_k_per_partition(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", i) for i in range(3)], "kind string, title_id long")
    got = cards.first_k(df, 4).collect()
    assert sorted((r.kind, r.rank, r.title_id) for r in got) == [
        ("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("b", 1, 0), ("b", 2, 1), ("b", 3, 2)
    ]


def test_comment_numbering_with_many_buckets_matches_row_number(spark):
    from marquee.operators import comments as M
    from marquee.sources.tables import read_catalog, read_raw
    from tests.compare import data_dir

    source = data_dir("sf0.01")
    posts = read_raw(spark, source, "comment_posts")
    accepted = M.accepted_posts(posts, read_catalog(spark, source).titles)
    got = sequence_numbers(accepted, ["kind"], ["submitted_at", "submission_id"], buckets=16, sample_from=posts)
    want = accepted.withColumn(
        "seq", F.row_number().over(Window.partitionBy("kind").orderBy("submitted_at", "submission_id"))
    )
    assert sorted(map(tuple, got.select("submission_id", "seq").collect())) == sorted(
        map(tuple, want.select("submission_id", "seq").collect())
    )


def test_paging_in_another_order(spark):
    rows = [(i, f"T{i}", float(i % 7)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "title_id long, title string, rating double")
    want = [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))][12:24]
    got = [r.title_id for r in B.browse_page(df, 2, 12, order=("rating",)).orderBy("position").collect()]
    assert got == want


def test_repartitioned_inputs_change_nothing(spark):
    from marquee.operators import comments as M
    from marquee.sources.tables import read_catalog, read_raw
    from tests.compare import data_dir, spark_rows

    source = data_dir("sf0.01")
    cat = read_catalog(spark, source)
    shuffled = Catalog(*[cat.table(n).repartition(13) for n in ("titles", "title_genres", "title_cast", "people")])
    assert spark_rows(similar_titles_all(cat, 2)) == spark_rows(similar_titles_all(shuffled, 2))
    posts = read_raw(spark, source, "comment_posts")
    plain = M.append_comments(posts, cat.titles).accepted
    mixed = M.append_comments(posts.repartition(11, "title_id"), shuffled.titles).accepted
    assert spark_rows(plain) == spark_rows(mixed)
    assert spark_rows(shelves.home_page_shelves(cat, dt.date(2024, 1, 31))) == spark_rows(
        shelves.home_page_shelves(shuffled, dt.date(2024, 1, 31))
    )


def test_automatic_buckets_above_one_bucket_of_rows(spark):
    from marquee.operators.numbering import ROWS_PER_BUCKET, splitters

    n = 3 * ROWS_PER_BUCKET
    # ids in a scrambled order, so numbering has real work to do
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("key"))
    bounds = splitters(df, ["key"])
    assert 2 <= len(bounds) <= 4
    got = sequence_numbers(df, [], ["key"]).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.abs(F.col("seq") - F.col("key") - 1)).alias("off")
    ).first()
    assert got.rows == n and got.off == 0


def test_all_faults_of_refused_titles(spark):
    from marquee.operators.quality import title_faults

    # made up for the test: a movie and a series with one id, and rows at the borders of the rules
    schema = ("kind string, title_id long, title string, overview string, poster binary, background binary, "
              "runtime_min int, rating double, release_date date, category string")
    image, day = bytearray(b"x"), dt.date(2024, 1, 1)
    rows = [
        ("movie", 1, "T" * 251, "o" * 1001, None, image, 1440, None, None, None),
        ("tv", 1, "T" * 250, "o" * 1001, image, None, None, None, day, "latest"),
        ("movie", 2, "T", None, image, image, 1439, 0.0, day, None),
        ("movie", 3, None, "", image, image, None, 1.0, day, None),
    ]
    got = [r.f for r in spark.createDataFrame(rows, schema).select("kind", "title_id", title_faults().alias("f")).collect()]
    assert got == [
        ["bad_runtime", "missing_image", "missing_rating", "missing_release_date", "overview_too_long", "title_too_long"],
        ["missing_image"], [], ["bad_runtime"],
    ]


def test_counting_comments_of_a_busy_title(spark):
    from marquee.operators.comments import count_comments

    # made up for the test: most posts are under one movie; one is sent twice, one is too long, one has no title
    at = dt.datetime(2024, 1, 1, 12)
    posts = [(i, "movie", 1, "n", "b", at, at) for i in range(50)] + [(0, "movie", 1, "n", "b", at, at + dt.timedelta(1))]
    posts += [(60, "movie", 1, "n", "b" * 5000, at, at), (61, "tv", 1, None, None, at, at), (62, "tv", 9, "n", "b", at, at)]
    schema = "submission_id long, kind string, title_id long, name string, body string, submitted_at timestamp, received_at timestamp"
    titles = spark.createDataFrame([("movie", 1), ("tv", 1)], "kind string, title_id long")
    got = count_comments(spark.createDataFrame(posts, schema), titles, ["kind", "title_id"]).collect()
    assert sorted(map(tuple, got)) == [("movie", 1, 50), ("tv", 1, 1)]
