"""Readers for the landed documents and the stored catalog.

Tables are Parquet, one folder (or file) per table under a location, named
``<table>.parquet``. Every read declares its schema; Spark prunes columns and
pushes filters into the scan from there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One landed document table, read with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(location, name))


CORRUPT = "_corrupt_record"


def read_json_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Landed JSON-lines documents of table ``name`` with its declared schema.

    A malformed line does not stop the load: it comes back with null fields and
    its raw text in ``_corrupt_record`` (see :func:`split_corrupt`).
    """
    schema = T.StructType(schemas.RAW_TABLES[name].fields + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )


def split_corrupt(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: parsed documents without the corrupt column, and the
    raw text of lines that could not be parsed."""
    good = docs.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = docs.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return good, bad


def read_image_folder(spark: SparkSession, folder: str, base: str, pattern: str = "*") -> DataFrame:
    """Downloaded image files under ``folder`` as an asset table ``url, content``:
    each file's path below ``folder`` is appended to ``base``, the URL the
    documents refer to. Spark's file listing skips zero-byte files, so an empty
    image must be landed in the asset table itself to count as available."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    marker = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    relative = F.regexp_extract("path", "^.*?" + re.escape(marker) + "(/.*)$", 1)
    return files.select(F.concat(F.lit(base), relative).alias("url"), "content")


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded JSON files under ``folder``, one a row, as ``file_id, kind, document, fetched_at``.

    The folder that holds a file names its kind ('movie' or 'tv'); ``file_id`` is a hash of its path
    and ``fetched_at`` its time of change. Spark's file listing skips zero-byte files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.xxhash64("path").alias("file_id"), F.regexp_extract("path", "/([^/]+)/[^/]+$", 1).alias("kind"),
        F.col("content").cast("string").alias("document"), F.col("modificationTime").alias("fetched_at"),
    )


#: File names of the stored catalog tables inside a catalog location.
CATALOG_FILES = {
    "titles": "catalog_titles",
    "title_genres": "catalog_title_genres",
    "title_cast": "catalog_title_cast",
    "people": "catalog_people",
}


#: Table of a catalog's versions; each row names the folders of tables that were replaced.
VERSIONS = "catalog_versions"


@dataclass(frozen=True)
class Catalog:
    """The four stored catalog tables."""

    titles: DataFrame
    title_genres: DataFrame
    title_cast: DataFrame
    people: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def current_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """Folder names of the catalog's tables in its newest version. A table that was never replaced
    isn't among them; it lies under its own name."""
    try:
        versions = spark.read.schema("version string, folders map<string, string>").parquet(table_path(location, VERSIONS))
    except AnalysisException:
        return {}
    newest = versions.agg(F.max_by("folders", "version")).first()[0]
    return dict(newest or {})


def read_catalog(spark: SparkSession, location: str) -> Catalog:
    """Scan the stored catalog tables at ``location``.

    The files may be flat or split into ``kind=`` folders (as written by
    :func:`marquee.sources.catalog_store.write_catalog`); both read the same.
    """
    frames, folders = {}, current_folders(spark, location)
    for name, (schema, _key) in schemas.CATALOG_TABLES.items():
        df = spark.read.schema(schema).parquet(table_path(location, folders.get(name, CATALOG_FILES[name])))
        frames[name] = df.select(*schema.fieldNames())
    return Catalog(**frames)
