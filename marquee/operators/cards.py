"""Building blocks shared by shelves, browse pages and details.

Wide columns (the poster and background images) are attached last: eligibility,
ranking and paging run on narrow key columns, and only the surviving keys are
joined back to the title rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.schemas import TITLE_KEY


def genre_names(title_genres: DataFrame) -> DataFrame:
    """``kind, title_id, genre_names``: each title's genres sorted ascending.

    A title's list is bounded by the genre vocabulary; the aggregation runs
    partially on the map side before the shuffle on the title key.
    """
    return title_genres.groupBy(*TITLE_KEY).agg(
        F.array_sort(F.collect_set("genre_name")).alias("genre_names")
    )


def with_genre_names(df: DataFrame, title_genres: DataFrame, short: ShortList | None = None) -> DataFrame:
    """Left-join each row's genre list ([] when it has none).

    When the rows are a :class:`ShortList`, only the links of those titles are
    read and aggregated.
    """
    links = title_genres if short is None else short.only(title_genres)
    genres = genre_names(links)
    if short is not None:
        genres = F.broadcast(genres)
    return df.join(genres, TITLE_KEY, "left").withColumn("genre_names", C.sorted_or_empty("genre_names"))


def has_genre(titles: DataFrame, title_genres: DataFrame) -> DataFrame:
    """Titles with at least one genre link (a semi join, never duplicating rows)."""
    return titles.join(title_genres.select(*TITLE_KEY), TITLE_KEY, "left_semi")


def first_k(keys: DataFrame, k: int, partition: tuple[str, ...] = ("kind",), order: tuple = ("title_id",)) -> DataFrame:
    """The ``k`` rows per partition with the smallest order, ranked 1..k.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each task forwards at most k rows per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return keys.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


class ShortList:
    """A ranked key list known to hold at most ``bound`` rows.

    The rows are brought to the driver (the same bounded transfer a broadcast
    makes) and become a literal key predicate, which Spark pushes into the
    Parquet scans of the title, genre and cast tables: the wide image columns
    are then read only from row groups that can hold the listed titles.
    """

    def __init__(self, ranked: DataFrame, bound: int):
        rows = ranked.limit(bound + 1).collect()
        if len(rows) > bound:
            raise ValueError(f"expected at most {bound} ranked rows")
        self.rows = rows
        self.frame = ranked.sparkSession.createDataFrame(rows, ranked.schema)

    def predicate(self) -> Column:
        """``(kind, title_id)`` in the list, as literals (false when empty)."""
        by_kind: dict[str, list[int]] = {}
        for r in self.rows:
            by_kind.setdefault(r["kind"], []).append(int(r["title_id"]))
        terms = [(F.col("kind") == k) & F.col("title_id").isin(ids) for k, ids in sorted(by_kind.items())]
        return reduce(lambda a, b: a | b, terms, F.lit(False))

    def only(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose title key is in the list."""
        return df.filter(self.predicate())


def attach_titles(short: ShortList, titles: DataFrame, columns: list) -> DataFrame:
    """The listed keys with wide title columns, read only for those titles."""
    return short.only(titles).join(F.broadcast(short.frame), TITLE_KEY).select(*short.frame.columns, *columns)


def poster_card_columns(kind: str) -> list:
    """Poster card: text, poster, rating, year and runtime or season count."""
    base = ["title", "overview", "poster", "rating", C.release_year().alias("release_year")]
    if kind == "movie":
        return base + [C.runtime_text("runtime_min").alias("runtime_text")]
    return base + ["season_count"]


def backdrop_card_columns() -> list:
    """Backdrop card: text, background image, stars and year."""
    return [
        "title",
        "overview",
        "background",
        C.stars("rating").alias("stars"),
        C.release_year().alias("release_year"),
    ]
