"""A stored index from pieces of titles to titles, for search boxes that can't scan every title.

Each title is listed under every distinct piece of up to three characters of its lower-cased
text, and under the empty piece. A title that contains a search term holds all pieces of the
term, so reading the titles of the term's rarest piece finds every match. Rows are sorted by
piece, which lets a read skip all other parts of the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import TITLE_KEY
from marquee.sources.catalog_store import read_parquet_or_empty

#: Characters in the longest pieces.
LONGEST = 3
INDEX = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("piece", T.StringType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
])


def title_pieces(titles: DataFrame) -> DataFrame:
    """One row per title and distinct piece. A title without a text can't be found and has none."""
    text = F.lower("title")
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    pieces = (F.transform(places, lambda i: F.substring(text, i, n)) for n in range(1, LONGEST + 1))
    every = F.array_distinct(F.concat(F.array(F.lit("")), *pieces))
    return titles.withColumn("piece", F.explode(every)).select(*INDEX.fieldNames())


def read_title_index(spark: SparkSession, path: str) -> DataFrame:
    """The index at ``path``; an empty one if there is none yet."""
    return read_parquet_or_empty(spark, path, INDEX)


def index_titles(titles: DataFrame, path: str) -> DataFrame:
    """Add the titles that the index at ``path`` lacks, and return the index.

    Indexed titles keep the text that they had; after stored titles have changed theirs, index
    them at a new path. A frequent piece is spread over tasks by title id."""
    known = read_title_index(titles.sparkSession, path).filter(F.col("piece") == "")
    fresh = title_pieces(titles.join(known.select(*TITLE_KEY), TITLE_KEY, "left_anti"))
    order = ["kind", "piece", "title_id"]
    fresh.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(path)
    return read_title_index(titles.sparkSession, path)


def term_pieces(term: str) -> list[str]:
    """Pieces that every title containing ``term`` has; % and _ in it stand for other characters."""
    runs = [run for run in re.split("[%_]", term.lower()) if run] or [""]
    return sorted({run[i : i + LONGEST] for run in runs for i in range(max(len(run) - LONGEST + 1, 1))})


def candidates(index: DataFrame, term: str, kind: str = "movie") -> DataFrame:
    """``kind, title_id, title, release_date`` of the titles under the rarest piece of ``term``: all
    that contain it, and some that don't."""
    pieces = term_pieces((term or "").strip())
    index = index.filter(F.col("kind") == kind)
    listed = index.filter(F.col("piece").isin(pieces)).groupBy("piece").count()
    counts = {r["piece"]: r["count"] for r in listed.collect()}  # one row per piece of the term
    rarest = min(pieces, key=lambda piece: counts.get(piece, 0))
    return index.filter(F.col("piece") == rarest).drop("piece")
