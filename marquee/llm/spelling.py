"""Spelling variants: words one letter apart, the rarer led to the more frequent.

Pairs of near words are found through their pivots: of a word's rarest letter pairs, two that
don't overlap. One change of a letter spares one of the two, so it stands among the rarest pairs
of the other word, at most one place further, and all letters before it or all behind it are the
same. Words that agree in this are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

LETTERS = "a-zÀ-ÿ"


def letter_runs(text: Column, least: int = 1) -> Column:
    """All maximal runs of at least ``least`` letters (Latin with its accents), A-Z in lower case;
    null for a null text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))


def pivots(places: list[int], costs: list[int], count: int = 2) -> list[int]:
    """Indexes of ``count`` letter pairs that don't overlap and cost least in all.

    ``places`` ascend. The table holds the best choice of each size among the pairs so far."""
    best: list[list[tuple[int, list[int]]]] = [[(0, [])] * (len(places) + 1)]
    for size in range(1, count + 1):
        row: list[tuple[int, list[int]]] = [(1 << 62, [])]
        for i, place in enumerate(places):
            before = i
            while before and places[before - 1] > place - 2:
                before -= 1
            cost, chosen = best[size - 1][before]
            row.append(min(row[-1], (cost + costs[i], [*chosen, i])))
        best.append(row)
    return best[count][-1][1]


def _grams(ranks: dict[str, int]):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                found = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))
                first, last = sorted(found[:3], key=lambda g: g[1]), found[2][0]
                chosen = {first[i] for i in pivots([p for _, p in first], [r for r, _ in first])}
                letters = sum({1 << ord(letter) % 61 for letter in word})
                rows += [(word, n, last, letters, place, (rank, place) in chosen) for rank, place in found if rank <= last]
            yield pd.DataFrame(rows, columns=["word", "n", "last", "letters", "place", "pivot"])

    return cut


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of the distinct words ``word, n`` that differ by exactly
    one inserted, deleted or replaced letter, both ways round. Words have four letters at least."""
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    # the alphabet bounds the letter pairs: there are no more than 90 x 90
    order = sorted((r.n, r.gram) for r in pairs.groupBy("gram").agg(F.count("*").alias("n")).collect())
    ranks = {gram: i for i, (_, gram) in enumerate(order)}
    grams = stored(
        words.mapInPandas(_grams(ranks), "word string, n long, last int, letters long, place int, pivot boolean"), "letter-pairs"
    )
    # the change lies behind the shared letter pair or before it, so all on its other side is equal
    parts = F.explode(F.array(
        F.concat(F.lit("<"), F.substring("word", F.lit(1), F.col("place") + 2)), F.concat(F.lit(">"), F.substring("word", F.col("place") + 1, F.length("word")))
    ))
    sizes = F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda by: F.length("word") + by))
    asking = grams.filter("pivot").select("word", "n", "last", "letters", parts.alias("part")).select("*", sizes.alias("size"))
    other = grams.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"),
        F.col("letters").alias("near_letters"), F.length("word").alias("size"), parts.alias("part"),
    )
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    found = asking.join(other, ["part", "size"]).filter(
        (F.col("last") <= F.col("near_last")) & alike & (F.levenshtein("word", "near", 1) == 1)
    )
    found = found.select("word", "n", "near", "near_n")
    return found.unionAll(found.select("near", "near_n", "word", "n")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` lead in the end. Every round doubles the
    number of links followed. Links must not run in a circle."""
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return now


def spelling_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` of the occurrences that has
    ``least_letters`` and occurs ``least_count`` times.

    ``form`` is the most frequent near word (of equals, the first in code-point order) if it is
    ``factor`` times as frequent as the word itself, else null; ``root`` is where the forms lead in
    the end, or the word itself. Null words are left out, further columns are ignored, and no words give no rows.
    Occurrences are counted before they are shuffled, so a very frequent word is no burden."""
    if least_letters < 4 or factor < 2:
        raise ValueError("words need 4 letters at least, and a form must be more frequent than its variant")
    counted = occurrences.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = stored(words.join(found, "word", "left"), "near-words")
    fits = -F.col("best.rank") >= factor * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n"),
    )
    led = found.join(roots(found.filter("form is not null")), "word", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
