"""Shared-genre recommendations.

Candidates for a title are the other stored titles of the same kind sharing at
least one genre, ranked by the number of distinct shared genres (descending),
then release date (newest first), then ``title_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import cards
from marquee.schemas import TITLE_KEY
from marquee.sources.tables import Catalog

#: Genres of the largest sets that are compared by their parts, at most 255 each.
MOST_GENRES = 8


def rank_order() -> tuple:
    """Most shared genres first, then the newest, then the smallest id."""
    return (F.desc("shared_genres"), F.desc_nulls_last("release_date"), F.asc("title_id"))


def _stored_links(cat: Catalog, kind: str | None = None) -> DataFrame:
    links = cat.title_genres if kind is None else cat.title_genres.filter(F.col("kind") == kind)
    titles = cat.titles if kind is None else cat.titles.filter(F.col("kind") == kind)
    return links.join(titles.select(*TITLE_KEY), TITLE_KEY, "left_semi")


def similar_to(cat: Catalog, kind: str, title_id: int | Column, k: int = 2) -> DataFrame:
    """The ``k`` titles most like one stored title: ``rank, title_id,
    shared_genres`` plus a poster card. Empty when the title is not stored or
    has no genre.

    The target's genres (at most the vocabulary) are broadcast; the links of
    other titles are counted per candidate with a partial aggregate; the
    ranking keeps ``k`` rows per task before the final merge.
    """
    target_id = title_id if isinstance(title_id, Column) else F.lit(title_id)
    links = _stored_links(cat, kind)
    target = links.filter(F.col("title_id") == target_id).select("kind", "genre_name").distinct()
    shared = (
        links.filter(F.col("title_id") != target_id)
        .join(F.broadcast(target), ["kind", "genre_name"])
        .groupBy(*TITLE_KEY)
        .agg(F.count_distinct("genre_name").cast("int").alias("shared_genres"))
    )
    dated = shared.join(cat.titles.select(*TITLE_KEY, "release_date"), TITLE_KEY)
    ranked = cards.first_k(dated, k, order=rank_order()).select(*TITLE_KEY, "rank", "shared_genres")
    short = cards.ShortList(ranked, k)
    shelf = cards.attach_titles(short, cat.titles, cards.poster_card_columns(kind))
    shelf = cards.with_genre_names(shelf, cat.title_genres, short)
    tail = (
        ["runtime_text"] if kind == "movie" else [F.coalesce("season_count", F.lit(0)).alias("season_count")]
    )
    return shelf.select(
        F.col("rank").cast("int"), "title_id", "shared_genres", "title", "overview", "poster", "rating",
        "release_year", "genre_names", *tail,
    )


def _parts(genres: str) -> Column:
    """All parts of a sorted genre set but the empty one, each sorted too."""
    none = F.array(F.array().cast("array<string>"))
    longer = lambda found, genre: F.concat(found, F.transform(found, lambda part: F.concat(part, F.array(genre))))
    return F.filter(F.aggregate(genres, none, longer), lambda part: F.size(part) > 0)


def similar_titles_all(cat: Catalog, k: int = 2) -> DataFrame:
    """Top ``k`` same-kind recommendations for every stored title with a genre:
    ``kind, title_id, rank, similar_id, shared_genres``.

    The score depends only on the two genre sets, and each set offers only its best
    k+1 titles (newest, then smallest id). Titles that share exactly some genres of a
    set are met through that part of it: the k+1 best titles that have a part make up
    all that can rank for it, so work grows with the sets and their parts, not with
    pairs of sets. Only sets of more than ``MOST_GENRES`` genres, which have too many
    parts, are paired with the others through single genres. Every set keeps the k+1
    best offers; a title drops itself from those of its set and keeps k.
    """
    n = k + 1
    links = _stored_links(cat)
    sigs = links.groupBy(*TITLE_KEY).agg(F.array_sort(F.collect_set("genre_name")).alias("sig"))
    dated = sigs.join(cat.titles.select(*TITLE_KEY, "release_date"), TITLE_KEY)
    by_date = (F.desc_nulls_last("release_date"), F.asc("title_id"))
    large = F.size("sig") > MOST_GENRES

    sig_best = cards.first_k(dated, n, partition=("kind", "sig"), order=by_date).withColumnRenamed("rank", "place")
    sets = dated.select("kind", "sig").distinct()
    parts = sig_best.filter(~large).withColumn("part", F.explode(_parts("sig"))).drop("sig")
    best = cards.first_k(parts, n, partition=("kind", "part"), order=(*by_date, F.asc("place"))).drop("rank")
    offered = sets.filter(~large).withColumn("part", F.explode(_parts("sig"))).join(best, ["kind", "part"])
    candidates = offered.groupBy("kind", "sig", "title_id", "release_date", "place").agg(
        F.max(F.size("part")).alias("shared_genres")
    )

    each = sets.withColumn("genre", F.explode("sig"))
    others = each.withColumnRenamed("sig", "cand_sig")
    pairs = each.filter(large).join(others, ["kind", "genre"]).unionByName(
        each.filter(~large).join(others.filter(F.size("cand_sig") > MOST_GENRES), ["kind", "genre"])
    )
    shared = pairs.groupBy("kind", "sig", "cand_sig").agg(F.count("*").cast("int").alias("shared_genres"))
    of_large = shared.join(sig_best.withColumnRenamed("sig", "cand_sig"), ["kind", "cand_sig"]).drop("cand_sig")

    per_sig = cards.first_k(
        candidates.unionByName(of_large),
        n,
        partition=("kind", "sig"),
        order=(F.desc("shared_genres"), *by_date),
    ).select("kind", "sig", F.col("title_id").alias("cand_id"), "shared_genres", F.col("rank").alias("sig_rank"))

    paired = sigs.join(per_sig, ["kind", "sig"]).filter(F.col("cand_id") != F.col("title_id"))
    w = Window.partitionBy(*TITLE_KEY).orderBy("sig_rank")
    ranked = paired.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "kind", "title_id", F.col("rank").cast("int"), F.col("cand_id").alias("similar_id"), "shared_genres"
    )
