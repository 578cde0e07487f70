"""Resolve image paths of documents to downloaded image bytes.

The asset table holds ``url, content``. Image requests of many rows and slots
(poster, background, profile picture) are resolved with one join against the
assets and folded back per row, so the asset table is read and shuffled once
and only matched images move again. A URL landed twice with different bytes
resolves to the smallest content, so repeated loads agree. An empty
(zero-byte) content is an available image, not a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C


def attach_images(
    df: DataFrame, assets: DataFrame, key: list[str], slots: dict[str, str], base: str = C.IMAGE_BASE
) -> DataFrame:
    """Add one binary column per ``slots`` entry (output name -> path column):
    the content of the asset at ``base`` + path, null when the path is null or
    empty or no asset was downloaded."""
    requests = df.select(
        *key,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("slot"), C.image_url(path, base).alias("url")) for name, path in slots.items()])
        ).alias("r"),
    ).select(*key, "r.slot", "r.url").filter(F.col("url").isNotNull())
    found = requests.join(assets.select("url", "content"), "url")
    folded = found.groupBy(*key).agg(
        *[F.min(F.when(F.col("slot") == name, F.col("content"))).alias(name) for name in slots]
    )
    return df.join(folded, key, "left")


def title_images(current_docs: DataFrame, assets: DataFrame, base: str = C.IMAGE_BASE) -> DataFrame:
    """``kind, title_id, poster, background`` for current title documents
    (columns ``kind, title_id, poster_path, backdrop_path``)."""
    docs = current_docs.select("kind", "title_id", "poster_path", "backdrop_path")
    out = attach_images(docs, assets, ["kind", "title_id"], {"poster": "poster_path", "background": "backdrop_path"}, base)
    return out.select("kind", "title_id", "poster", "background")
