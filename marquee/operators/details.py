"""Detail records, credits and catalog counts.

Each operator takes ``ids``: ``None`` for every title of the kind, an id or a
list of ids, or a DataFrame with a ``title_id`` column. A point lookup and the
bulk form share one plan; the bulk form is a semi join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import cards
from marquee.sources.tables import Catalog

LEAD_ROLE = {"movie": "director", "tv": "creator"}

Ids = int | Iterable[int] | DataFrame | None


def only_ids(df: DataFrame, ids: Ids, column: str = "title_id") -> DataFrame:
    """Keep the rows whose ``column`` is in ``ids`` (all rows for ``None``)."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col("title_id").alias(column)).distinct(), column, "left_semi")
    if isinstance(ids, int):
        return df.filter(F.col(column) == F.lit(ids))
    return df.filter(F.col(column).isin([int(i) for i in ids]))


def details(cat: Catalog, kind: str, ids: Ids = None) -> DataFrame:
    """Detail record of each stored title of ``kind``: text, both images, the
    runtime (movies) or season count (TV), date text, trailer key and genres.
    An id that is not a stored title of that kind gives no row."""
    titles = only_ids(cat.titles.filter(F.col("kind") == kind), ids)
    genres = only_ids(cat.title_genres.filter(F.col("kind") == kind), ids)
    out = cards.with_genre_names(titles, genres)
    middle = (
        [C.runtime_text("runtime_min").alias("runtime_text")] if kind == "movie" else ["season_count"]
    )
    return out.select(
        "title_id", "title", "overview", "poster", "background", *middle,
        C.date_text("release_date").alias("release_text"), "trailer_key", "genre_names",
    )


def cast(cat: Catalog, kind: str, ids: Ids = None) -> DataFrame:
    """Linked actors of each title: one row per cast link whose person is stored
    as an actor of that kind. Filtering the role first keeps a person who is
    also a director from doubling the link."""
    links = only_ids(cat.title_cast.filter(F.col("kind") == kind), ids)
    actors = cat.people.filter((F.col("kind") == kind) & (F.col("role") == "actor")).select(
        "person_id", "name", "picture"
    )
    return links.join(actors, "person_id").select("title_id", "person_id", "billing", "name", "picture")


def lead(cat: Catalog, kind: str, ids: Ids = None) -> DataFrame:
    """The director (movies) or lead creator (TV) of each title, when stored
    under that role; no row otherwise."""
    titles = only_ids(cat.titles.filter((F.col("kind") == kind) & F.col("lead_id").isNotNull()), ids)
    people = cat.people.filter((F.col("kind") == kind) & (F.col("role") == LEAD_ROLE[kind])).select(
        F.col("person_id").alias("lead_id"), "name", "picture"
    )
    return titles.select("title_id", "lead_id").join(people, "lead_id").select(
        "title_id", F.col("lead_id").alias("person_id"), "name", "picture"
    )


def person_credits(cat: Catalog) -> DataFrame:
    """``kind, person_id, role, title_id, billing`` for every actor link whose
    person is stored as an actor, and every title whose lead is stored as its
    director or creator (billing null). A prolific person is a hot join key;
    adaptive execution splits that partition."""
    acting = cast(cat, "movie").select(F.lit("movie").alias("kind"), "person_id", "title_id", "billing").unionByName(
        cast(cat, "tv").select(F.lit("tv").alias("kind"), "person_id", "title_id", "billing")
    ).select("kind", "person_id", F.lit("actor").alias("role"), "title_id", "billing")
    leading = None
    for kind, role in LEAD_ROLE.items():
        part = lead(cat, kind).select(
            F.lit(kind).alias("kind"), "person_id", F.lit(role).alias("role"), "title_id",
            F.lit(None).cast("int").alias("billing"),
        )
        leading = part if leading is None else leading.unionByName(part)
    return acting.unionByName(leading)


def catalog_counts(cat: Catalog) -> DataFrame:
    """Stored rows per table and kind (0 included), plus the number of latest movies."""
    parts = []
    for name in ("titles", "title_genres", "title_cast", "people"):
        df = cat.table(name)
        parts.append(
            df.agg(
                *[F.count_if(F.col("kind") == k).alias(k) for k in ("movie", "tv")]
            ).select(F.lit(name).alias("table_name"), F.stack(F.lit(2), F.lit("movie"), "movie", F.lit("tv"), "tv"))
        )
    latest = cat.titles.agg(
        F.count_if((F.col("kind") == "movie") & (F.col("category") == "latest")).alias("row_count")
    ).select(F.lit("latest_movies").alias("table_name"), F.lit("movie").alias("kind"), "row_count")
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    counted = counted.toDF("table_name", "kind", "row_count")
    return counted.unionByName(latest).select("table_name", "kind", F.col("row_count").cast("long"))
