"""Language identification of whole texts, with a label for every span.

Each run of letters is a word. The script of its first letter narrows the candidate
languages; character n-grams score it in each of them; and a Viterbi path over the
words, which pays a penalty for every switch, labels the spans of a text that mixes
languages. The model is fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import documents, fold, stored

UNKNOWN = "und"
LABEL = "lang string, score double, spans array<struct<lang string, start int, end int>>"

#: First code point of each script range, in order, with the script's name.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"),
]
_STARTS = [start for start, _ in SCRIPTS]
_WORD = re.compile(r"[^\W\d_]+")
#: Score of a word in a language that isn't written in the word's script.
_WRONG_SCRIPT = -30.0
#: Words whose scores a task remembers before it starts anew.
_REMEMBERED = 300_000


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def grams_of(word: str) -> list[str]:
    """Runs of three characters in a word with its borders marked."""
    w = f"_{word.lower()}_"
    return [w[i : i + 3] for i in range(len(w) - 2)]


@dataclass
class LanguageModel:
    """languages: the learned labels, sorted. grams: row of each n-gram in ``weights``,
    whose columns are log probabilities per language, less their mean; an n-gram that
    isn't there says nothing. scripts: the scripts each language is written in."""

    languages: list[str]
    grams: dict[str, int]
    weights: np.ndarray
    scripts: list[set[str]]


def _labelled_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Documents with the least hashes of each language. They are picked within slices first, so
    no task ranks a whole language, and are few enough to be sent to all tasks: texts stay in place."""
    known = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    picked = known.withColumn("slice", F.pmod("hash", F.lit(64)))
    for part in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*part).orderBy("hash", "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    picked = F.broadcast(picked.select("doc_id").distinct())
    return labelled.select("doc_id", "lang", "text").filter("lang is not null").join(picked, "doc_id", "left_semi")


def fit_languages(labelled: DataFrame, per_language: int = 1000, max_grams: int = 50_000) -> LanguageModel:
    """Learn from ``doc_id, text, lang``: whole texts of at most ``per_language`` documents
    of each language, and their ``max_grams`` most frequent n-grams. Rows without text or
    language teach nothing. Without any labelled text the model knows no language."""
    words = (
        _labelled_sample(labelled, per_language)
        .select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", F.lower("word").alias("word"))
        .count()
    )
    words = stored(words, "language-words")
    marked = F.concat(F.lit("_"), "word", F.lit("_"))
    grams = F.transform(F.sequence(F.lit(1), F.length(marked) - 2), lambda i: F.substring(marked, i, F.lit(3)))
    counted = (
        words.select("lang", "count", F.explode(grams).alias("gram"))
        .groupBy("gram", "lang")
        .agg(F.sum("count").alias("n"))
        .groupBy("gram")
        .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
        .orderBy(F.desc("total"), "gram")
        .limit(max_grams)
        .collect()
    )
    first = F.substring("word", 1, 1)
    letters = words.groupBy("lang", first.alias("letter")).agg(F.sum("count").alias("n")).collect()
    languages = sorted({r.lang for r in letters})
    column = {lang: i for i, lang in enumerate(languages)}
    written = [dict() for _ in languages]
    for r in letters:
        script = script_of(r.letter)
        written[column[r.lang]][script] = written[column[r.lang]].get(script, 0) + r.n
    scripts = [{s for s, n in by.items() if 50 * n >= sum(by.values())} for by in written]
    counts = np.full((len(counted), len(languages)), 0.5)
    for row, r in enumerate(counted):
        for lang, n in r.by_lang.items():
            counts[row, column[lang]] += n
    weights = np.log(counts / counts.sum(axis=0)) if len(counted) else counts
    weights -= weights.mean(axis=1, keepdims=True) if len(languages) else 0
    return LanguageModel(languages, {r.gram: i for i, r in enumerate(counted)}, weights.astype("float32"), scripts)


class _Words:
    """Scores of words in every language, each computed once and then remembered."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows, self.fits = model, {}, {}
        self.weights = np.vstack([model.weights, np.zeros((1, len(model.languages)), "float32")])
        self.scores = np.zeros((1024, len(model.languages)), "float32")
        self.letters = np.zeros(1024, "int64")

    def add(self, words: list[str]) -> None:
        """Score words that aren't known yet, all at once."""
        m, first = self.model, len(self.rows)
        while first + len(words) > len(self.letters):
            self.scores, self.letters = np.concatenate([self.scores] * 2), np.concatenate([self.letters] * 2)
        nothing = len(m.grams)
        rows = [[m.grams.get(g, nothing) for g in grams_of(w)] for w in words]
        starts = np.cumsum([0, *map(len, rows[:-1])])
        flat = np.fromiter(chain.from_iterable(rows), "int64")
        new = slice(first, first + len(words))
        self.scores[new] = np.add.reduceat(self.weights[flat], starts, axis=0)
        self.letters[new] = [len(w) if w.isalpha() else sum(c.isalpha() for c in w) for w in words]
        for i, word in enumerate(words, first):
            self.rows[word] = i
            if (script := script_of(word)) not in self.fits:
                fits = np.array([script in s for s in m.scripts])
                self.fits[script] = None if fits.all() else fits
            if (fits := self.fits[script]) is not None:
                self.scores[i] = np.where(fits, self.scores[i], _WRONG_SCRIPT) if fits.any() else 0

    def rows_of(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.rows]
        if len(self.rows) + len(new) > _REMEMBERED:
            self.rows, new = {}, list(set(words))
        if new:
            self.add(new)
        return np.fromiter(map(self.rows.__getitem__, words), "int64", len(words))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The column for each row that makes the sum of scores, less ``penalty`` for each change
    of column, the largest; ties stay in the same column, then go to the first."""
    best = int(scores.sum(axis=0).argmax())
    ahead = np.cumsum(scores - scores[:, [best]], axis=0, dtype="float64")
    lowest = np.minimum.accumulate(np.vstack([np.zeros(ahead.shape[1]), ahead[:-1]]), axis=0)
    if (ahead - lowest).max() <= penalty:  # no stretch of words pays for even one change
        return np.full(len(scores), best)
    columns = range(scores.shape[1])
    so_far, came = [0.0] * len(columns), []
    for row in scores.tolist():
        top = max(columns, key=so_far.__getitem__)
        switch = so_far[top] - penalty
        came.append([top if switch > so_far[k] else k for k in columns])
        so_far = [max(so_far[k], switch) + row[k] for k in columns]
    path = np.empty(len(scores), "int64")
    at = max(columns, key=so_far.__getitem__)
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i][at]
    return path


def _label(text: str, words: _Words, penalty: float) -> tuple:
    found = _WORD.findall(text)
    languages = words.model.languages
    if not found or not languages:
        return UNKNOWN, 0.0, []
    rows = words.rows_of(found)
    letters = words.letters[rows]
    if not letters.any():
        return UNKNOWN, 0.0, []
    scores = words.scores[rows]
    path = best_path(scores, penalty)
    by_language = np.bincount(path, weights=letters, minlength=len(languages))
    main = int(by_language.argmax())
    own = scores[path == main].sum(axis=0, dtype="float64")
    certain = 1 / np.exp(np.minimum(own - own[main], 50)).sum()
    changes = (np.flatnonzero(np.diff(path)) + 1).tolist()
    starts = [0]
    if changes:
        at = [m.start() for m in _WORD.finditer(text)]
        starts += [at[i] for i in changes]
    spans = [(languages[path[i]], a, b) for i, a, b in zip([0, *changes], starts, [*starts[1:], len(text)])]
    return languages[main], float(certain * by_language[main] / by_language.sum()), spans


def language(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Struct of ``lang``, ``score`` from 0 to 1 and ``spans`` (language, start and end in
    characters, together the whole text). ``lang`` is the one with most letters; ``score``
    is its share of the letters times how surely its words are of it. A null text and one
    without letters get ``und``, 0 and no spans; so does any text if no language is known.
    A text in an unknown script gets the first language with a low score."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(LABEL)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _Words(shared.value)
        for texts in batches:
            yield pd.DataFrame([_label(t or "", words, penalty) for t in texts], columns=["lang", "score", "spans"])

    return label(text)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones;
    ``held_out`` marks the other fifth, on which accuracy can be measured."""
    docs = documents(spark, location)
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
