"""Declared schemas of the landed documents and of the catalog tables.

Documents are nested (lists of structs); every reader declares these types
instead of inferring them, so a malformed file can never change the plan.
Movie and TV ids are separate key spaces, so ``kind`` ('movie' or 'tv') is part
of every title key.
"""

from __future__ import annotations

from pyspark.sql import types as T

KINDS = ("movie", "tv")

_NAME = T.StructType([T.StructField("name", T.StringType())])
_VIDEOS = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("site", T.StringType()),
                        T.StructField("type", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("results", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MOVIE_DOCS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genres", T.ArrayType(_NAME)),
        T.StructField("videos", _VIDEOS),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SERIES_DOCS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("number_of_seasons", T.IntegerType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("first_air_date", T.StringType()),
        T.StructField(
            "created_by",
            T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
        ),
        T.StructField("genres", T.ArrayType(_NAME)),
        T.StructField("videos", _VIDEOS),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CREDIT_DOCS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField(
            "cast",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("profile_path", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "crew",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("job", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

PERSON_DOCS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("profile_path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

IMAGE_ASSETS = T.StructType([T.StructField("url", T.StringType()), T.StructField("content", T.BinaryType())])

GENRE_LISTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("genres", T.ArrayType(_NAME)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

COMMENT_POSTS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TITLES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster", T.BinaryType()),
        T.StructField("background", T.BinaryType()),
        T.StructField("runtime_min", T.IntegerType()),
        T.StructField("season_count", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("lead_id", T.LongType()),
        T.StructField("trailer_key", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

TITLE_GENRES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("genre_name", T.StringType()),
    ]
)

TITLE_CAST = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("billing", T.IntegerType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("picture", T.BinaryType()),
    ]
)

GENRES = T.StructType([T.StructField("kind", T.StringType()), T.StructField("genre_name", T.StringType())])

COMMENTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("submission_id", T.LongType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("posted_on", T.DateType()),
    ]
)

#: Comments stored before posts were numbered here.
STORED_COMMENTS = T.StructType([f for f in COMMENTS.fields if f.name != "submission_id"])

COMMENT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

#: Downloaded detail documents as text, one file a row.
RAW_DOCUMENTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

#: Landed document tables and their schemas, by table name.
RAW_TABLES = {
    "listing_pages": LISTING_PAGES,
    "movie_docs": MOVIE_DOCS,
    "series_docs": SERIES_DOCS,
    "credit_docs": CREDIT_DOCS,
    "person_docs": PERSON_DOCS,
    "image_assets": IMAGE_ASSETS,
    "genre_lists": GENRE_LISTS,
    "comment_posts": COMMENT_POSTS,
    "comment_changes": COMMENT_CHANGES,
    "raw_documents": RAW_DOCUMENTS,
}

#: Stored catalog tables, their schemas and primary keys.
CATALOG_TABLES = {
    "titles": (TITLES, ("kind", "title_id")),
    "title_genres": (TITLE_GENRES, ("kind", "title_id", "genre_name")),
    "title_cast": (TITLE_CAST, ("kind", "title_id", "person_id")),
    "people": (PEOPLE, ("kind", "role", "person_id")),
}

TITLE_KEY = ["kind", "title_id"]
