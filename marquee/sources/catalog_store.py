"""Writable catalog tables: Parquet folders split by ``kind``.

Parquet has no keys and no in-place update, so catalog tables only grow:
loaders compute the rows whose key is new and append them as one load, a
folder ``load=<id>`` below the table split by ``kind``. The rows a load added
are read back from that folder, which cuts their lineage on shared storage, so
no executor loss can lose or recompute them differently. Every write is an
anti join against what is already stored, so rerunning a load after a stop
adds nothing; a load whose job failed never committed its folder.

Replacing rows means a new folder: all tables that change are written beside the old
ones, and one row appended to the catalog's table of versions then points readers to
them together. Until that row is there, every reader sees the old tables, so a stopped
or failed replacement changes nothing. A store takes one writer at a time.

A store may sit on top of a read-only base catalog (for example, a snapshot
produced by an earlier system); reads then see base rows and added rows
together, and base rows always win.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.quality import insert_new
from marquee.session import scratch_location
from marquee.sources.tables import CATALOG_FILES, VERSIONS, current_folders, table_path

#: Table names, file names, schemas and keys of everything a store holds.
STORE_TABLES = {
    "titles": (CATALOG_FILES["titles"], schemas.TITLES, ["kind", "title_id"]),
    "title_genres": (CATALOG_FILES["title_genres"], schemas.TITLE_GENRES, ["kind", "title_id", "genre_name"]),
    "title_cast": (CATALOG_FILES["title_cast"], schemas.TITLE_CAST, ["kind", "title_id", "person_id"]),
    "people": (CATALOG_FILES["people"], schemas.PEOPLE, ["kind", "role", "person_id"]),
    "genres": ("catalog_genres", schemas.GENRES, ["kind", "genre_name"]),
    "comments": ("comments", schemas.COMMENTS, ["submission_id"]),
    "stored_comments": ("catalog_comments", schemas.STORED_COMMENTS, ["kind", "comment_id"]),
}


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class CatalogStore:
    """Catalog tables at ``location``, optionally over a read-only ``base``."""

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = base
        self.folders = current_folders(spark, self.location)

    def path(self, name: str) -> str:
        return table_path(self.location, self.folders.get(name, STORE_TABLES[name][0]))

    def added(self, name: str) -> DataFrame:
        """Rows written to this store (base rows excluded)."""
        _file, schema, _key = STORE_TABLES[name]
        return read_parquet_or_empty(self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        """Base rows and added rows of a table."""
        file, schema, key = STORE_TABLES[name]
        added = self.added(name)
        if self.base is None:
            return added
        folder = current_folders(self.spark, self.base).get(name, file)
        base = read_parquet_or_empty(self.spark, table_path(self.base, folder), schema)
        return base.unionByName(added.join(base.select(*key), key, "left_anti"))

    def append(self, name: str, incoming: DataFrame, prefer: list | None = None) -> DataFrame:
        """Append the rows of ``incoming`` whose key is new; returns them.

        ``prefer`` orders competing rows of one key within the batch. A table kept in plain
        files is first copied into a load, as Spark would not read them beside one.
        """
        _file, schema, key = STORE_TABLES[name]
        table = self._files(name)
        if table is not None and "load" not in table.columns and table.inputFiles():
            self.replace({name: self.added(name)})
        fresh = insert_new(self.read(name), incoming.select(*schema.fieldNames()), key, prefer)
        return write_load(self.spark, fresh, self.path(name), schema, key)

    def _files(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(STORE_TABLES[name][1]).parquet(self.path(name))
        except AnalysisException:
            return None

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Make these rows, which may be none or come from the catalog itself, the tables' only ones.
        Readers see all tables change at once. A table that isn't there yet is written under its own name."""
        new = self.draft(tuple(name for name in tables if self._files(name) is not None))
        for name, rows in tables.items():
            _file, schema, key = STORE_TABLES[name]
            write_load(self.spark, rows, new.path(name), schema, key)
        if new.folders:
            self.publish(new)

    def draft(self, names: tuple[str, ...]) -> CatalogStore:
        """A store for new, empty tables of these names at the same location. No reader of the
        catalog sees them before :meth:`publish`."""
        new = CatalogStore(self.spark, self.location)
        version = new_load_id()
        new.folders = {name: f"{STORE_TABLES[name][0]}-{version}" for name in names}
        return new

    def publish(self, new: CatalogStore) -> None:
        """Let the tables of a draft take the place of those in the catalog. The old folders stay."""
        folders = {**self.folders, **new.folders}
        row = self.spark.createDataFrame([(new_load_id(), folders)], "version string, folders map<string, string>")
        row.coalesce(1).write.mode("append").parquet(table_path(self.location, VERSIONS))
        self.folders = folders

    def write_side(self, name: str, df: DataFrame, mode: str = "append") -> None:
        """Write a side table (rejects, load notes) under ``location/<name>``."""
        df.write.mode(mode).parquet(f"{self.location}/{name}")

    def read_side(self, name: str, schema: T.StructType) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.location}/{name}", schema)


def clustered(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows sorted by key inside each task, so every Parquet row group covers a
    narrow key range and key filters can skip the others (no extra shuffle)."""
    return df.sortWithinPartitions(*key)


def new_load_id() -> str:
    """A load folder name that sorts by time and never repeats."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_load(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Add ``rows`` as one load to the table at ``path`` and return them read back."""
    load = new_load_id()
    out = clustered(rows.select(*schema.fieldNames()), key).withColumn("load", F.lit(load))
    out.write.mode("append").partitionBy("load", "kind").parquet(path)
    return read_parquet_or_empty(spark, f"{path}/load={load}", schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back, for steps that need its rows more than once."""
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_catalog(spark: SparkSession, location: str, names: tuple[str, ...] = tuple(STORE_TABLES)) -> DataFrame:
    """Create the empty tables of a catalog at ``location`` (tables that
    already hold rows are left alone), so readers and loaders can start from
    it. Returns the row counts held there."""
    store = CatalogStore(spark, location)
    for name in names:
        _file, schema, key = STORE_TABLES[name]
        try:
            spark.read.parquet(store.path(name))
        except AnalysisException:
            write_load(spark, spark.createDataFrame([], schema), store.path(name), schema, key)
    return row_counts({name: store.added(name) for name in names})


def row_counts(store_tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, kind, row_count`` for kinds 'movie' and 'tv' (0 included)."""
    parts = []
    for name, df in store_tables.items():
        parts.append(
            df.agg(*[F.count_if(F.col("kind") == k).alias(k) for k in schemas.KINDS]).select(
                F.lit(name).alias("table_name"), F.stack(F.lit(2), F.lit("movie"), "movie", F.lit("tv"), "tv")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.toDF("table_name", "kind", "row_count").select(
        "table_name", "kind", F.col("row_count").cast("long")
    )


def write_catalog(spark: SparkSession, tables: dict[str, DataFrame], location: str, mode: str = "overwrite") -> DataFrame:
    """Persist catalog tables under ``location``, split by kind.

    ``mode='overwrite'`` replaces all given tables together; ``mode='append'`` writes only
    rows whose key the location does not already hold. Images stay binary and
    nulls stay apart from empty strings. Returns the row counts now held.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    store = CatalogStore(spark, location)
    if mode == "overwrite":
        store.replace(tables)
    else:
        for name, df in tables.items():
            store.append(name, df)
    return row_counts({name: store.added(name) for name in tables})
