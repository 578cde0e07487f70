"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F

from marquee.llm import spelling


def one_change(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) and len(long) - len(short) == 1


def test_near_words_are_those_of_all_pairs(spark):
    random.seed(9)
    words = {"".join(random.choices("abé", k=random.randint(4, 9))) for _ in range(500)} | {"aaaa", "aaaaa", "aaaaaa", "ababab", "bababa"}
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = {(r.word, r.near) for r in spelling.near_words(frame).collect()}
    assert found == {(a, b) for a, b in itertools.product(words, repeat=2) if one_change(a, b)}


def test_variants_lead_to_the_most_frequent_word(spark):
    counts = {"colours": 500, "colour": 90, "colourz": 100, "coloux": 5, "lonely": 7, "seldom": 4, "tiny": 900, "lovely": 35, "lonelx": 7}
    rows = [(w, w) for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 3
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, near string"))
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert rows == {
        "colours": (None, "colours", 500, 2, None),
        "colour": ("colours", "colours", 90, 3, 500),
        "colourz": ("colours", "colours", 100, 2, 500),
        "coloux": ("colour", "colours", 5, 1, 90),
        "lonely": ("lovely", "lovely", 7, 2, 35),
        "lovely": (None, "lovely", 35, 1, None),
        "lonelx": (None, "lonelx", 7, 1, None),
    }


def test_letter_runs_keep_accents_and_lower_only_ascii(spark):
    texts = [None, "", "ÀB1cd-×Éé StraßeĀx"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.w for r in frame.select(spelling.letter_runs(F.col("text")).alias("w")).collect()] == [
        None, [], ["Àb", "cd", "×Éé", "straße", "x"]
    ]


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_pivots_cost_least_without_overlap():
    random.seed(2)
    for _ in range(200):
        places = sorted(random.sample(range(8), random.randint(3, 6)))
        costs = [random.randint(0, 9) for _ in places]
        choices = [c for c in itertools.combinations(range(len(places)), 2) if places[c[1]] - places[c[0]] >= 2]
        assert sum(costs[i] for i in spelling.pivots(places, costs)) == min(sum(costs[i] for i in c) for c in choices)
