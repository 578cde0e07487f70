"""Quality scores of whole texts by their nearest labelled neighbours.

Labelled texts are turned into latent-semantic vectors: weighted counts of frequent terms,
reduced by a truncated singular value decomposition. The vectors go to every task, which
computes the cosine of each of its documents with all of them, in blocks, and lets the
nearest vote with a weight that follows their similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents, fold, stored
from marquee.sources.tables import table_path

_TERM = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+")
#: Stands for a term equal to the one before it; no text can hold it.
REPEATED = " repeated"


def terms_of(text: str | None) -> Counter:
    """Terms of a text: runs of letters and digits, in their case, and runs of signs. A term said
    again at once doesn't count again, but as a repetition."""
    terms = _TERM.findall(text or "")
    return Counter(REPEATED if again else term for term, again in zip(terms, map(eq, terms, ["", *terms])))


@dataclass
class Neighbours:
    """terms: column of each known term. weights: rarity of each term. axes: from terms to the
    latent space. vectors: unit vectors of the labelled texts. labels: 0 or 1 for each.
    usual: share of 1 among them."""

    terms: dict[str, int]
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _axes(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """The first right singular vectors, by subspace iteration from a fixed start."""
    start = np.random.default_rng(7).standard_normal((matrix.shape[1], dimensions + 8)).astype("float32")
    basis = start
    for _ in range(5):
        basis, _r = np.linalg.qr(matrix.T @ (matrix @ basis))
    _u, _s, right = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ right.T)[:, :dimensions].astype("float32")


def fit_neighbours(
    labelled: DataFrame, max_terms: int = 4096, dimensions: int = 64
) -> Neighbours:
    """Learn from ``doc_id, text, label``, a sample of bounded size such as that of
    :func:`labelled_sample`: of its terms, the ``max_terms`` that most texts have count. Rows
    without a label teach nothing; a null text is an empty one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, label, text in zip(batch["doc_id"], batch["label"], batch["text"]):
                counts = terms_of(text) or {"": 0}
                yield pd.DataFrame({"row": row, "label": label, "term": list(counts), "count": list(counts.values())})

    rows_of = labelled.filter("label is not null").select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("label").cast("int"), "text")
    terms = stored(rows_of.mapInPandas(count, "row long, label int, term string, count long"), "labelled-terms")
    known = terms.filter("term != ''").groupBy("term").agg(F.count("*").alias("texts"))
    chosen = known.filter("texts >= 3").orderBy(F.desc("texts"), "term").limit(max_terms).collect()
    column = {r.term: i for i, r in enumerate(chosen)}
    labels = {r.row: r.label for r in terms.select("row", "label").distinct().collect()}
    place = {row: i for i, row in enumerate(sorted(labels))}
    kept = terms.join(F.broadcast(terms.sparkSession.createDataFrame([(t,) for t in column] or [("",)], "term string")), "term")
    matrix = np.zeros((len(place), len(column)), "float32")
    for r in kept.select("row", "term", "count").toLocalIterator():
        if r.term in column:
            matrix[place[r.row], column[r.term]] = 1 + np.log(r["count"])
    weights = np.log((1 + len(place)) / (1 + np.array([r.texts for r in chosen], "float32"))) + 0.1
    matrix = _unit(matrix * weights)
    axes = _axes(matrix, min(dimensions, *matrix.shape)) if matrix.size else np.zeros((len(column), 1), "float32")
    truth = np.array([labels[row] for row in sorted(labels)], "float32")
    usual = float(truth.mean()) if len(truth) else 0.5
    return Neighbours(column, weights.astype("float32"), axes, _unit(matrix @ axes), truth, usual)


def _known(counts: Counter, terms: dict[str, int]) -> dict[int, int]:
    return {column: n for term, n in counts.items() if (column := terms.get(term)) is not None}


def _vectors(texts: list[str], model: Neighbours) -> np.ndarray:
    latent = np.zeros((len(texts), model.axes.shape[1]), "float32")
    for i, text in enumerate(texts):
        counts = _known(terms_of(text), model.terms)
        if counts:
            columns = np.fromiter(counts, "int64", len(counts))
            tf = 1 + np.log(np.fromiter(counts.values(), "float32", len(counts)))
            latent[i] = (tf * model.weights[columns]) @ model.axes[columns]
    return _unit(latent)


def _vote(vectors: np.ndarray, model: Neighbours, nearest: int, sharpness: float) -> np.ndarray:
    cosines = vectors @ model.vectors.T
    near = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** sharpness
    prior = 0.01
    return ((weight * model.labels[near]).sum(axis=1) + prior * model.usual) / (weight.sum(axis=1) + prior)


def quality(text: Column, model: Neighbours, nearest: int = 25, sharpness: float = 8.0, block: int = 512) -> Column:
    """Score from 0 to 1: the share of label 1 among the ``nearest`` labelled texts, each
    weighted by its cosine to the power ``sharpness``. A text without known terms, null and
    empty ones included, gets the usual share of label 1."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            if not len(known.labels):
                yield pd.Series([known.usual] * len(texts))
                continue
            of = [t or "" for t in texts]
            parts = [
                _vote(_vectors(of[i : i + block], known), known, min(nearest, len(known.labels)), sharpness)
                for i in range(0, len(of), block)
            ]
            yield pd.Series(np.concatenate(parts).astype("float64") if parts else [], dtype="float64")

    return score(text)


def labelled_sample(spark: SparkSession, location: str, rows: int = 4000) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` documents whose quality is known, picked by a
    hash of their id. One in five is never among them, to measure by."""
    labels = spark.read.parquet(table_path(location, "labels"))
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label"))
    picked = known.filter(fold(F.col("doc_id"), 5) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents(spark, location).select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document, with 0.3 as the border of label 1."""
    docs = documents(spark, location)
    score = quality(F.col("text"), fit_neighbours(labelled_sample(spark, location)))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
