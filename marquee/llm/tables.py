"""What the text operators share: folds, stored intermediates and table reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_location
from marquee.sources.tables import table_path


def documents(spark: SparkSession, location: str) -> DataFrame:
    """The documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(location, "documents"))


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on the shared storage and read back, so that later
    jobs neither repeat its work nor depend on files that a lost executor held."""
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Intermediates:
    """Tables on the shared storage that are removed again once no later step reads them."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        """Like :func:`stored`; the write's own shuffle files go as soon as it is done."""
        spark, path = df.sparkSession, scratch_location(df.sparkSession, name)
        setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = spark.conf.get(setting, "false")
        spark.conf.set(setting, "true")
        try:
            df.write.parquet(path, compression=compression)
        finally:
            spark.conf.set(setting, before)
        table = spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove ``tables``, which :meth:`store` returned; others are left alone."""
        for table, path in [made for made in self._made if any(made[0] is t for t in tables)]:
            jvm = table.sparkSession._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
            self._made = [made for made in self._made if made[1] != path]
