"""Text operators against plain versions of the same rules, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, languages, near_duplicates, outliers, packing, pages, personal_data, quality
from marquee.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_words int, score double"
ODD = [None, "", " \n\t ", "word", "word", "é" * 30, "a b c " * 3000, "\x00 ퟿ 😀", "1.2.3.4 a@b.c"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None if i % 3 else "en", None, 7, 0.5) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[3:5], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def spans(found):
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in found)


def test_personal_data_follows_the_plain_patterns(spark):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    random.seed(5)
    parts = ["a@b.c", "@", ".", "1", "22", "255", "1.2.3.4", "4111 1111 1111 1111", "-", " ", "+1 (555) 555-1234", "é", "😀", "_"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 20))) for _ in range(500)] + ["1" * 50_000, "a." * 30_000 + "@"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("text", personal_data.base_spans(F.col("text")).alias("b"))
    for row in frame.collect():
        want = [f"{kind}:{m.start()}:{m.end()}" for kind, rule, ok in rules for m in re.finditer(rule, row.text) if ok(m.group())]
        assert spans(row.b) == ",".join(want)


def test_places_in_a_text_of_very_many_matches(spark):
    # addresses made up for the test
    text = " ".join(f"mail: {i}@b.cd" if i % 2 else str(i) for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.perf_counter()
    row = personal_data.personal_data(docs).first()
    assert time.perf_counter() - start < 60
    want = [(m.start(), m.end(), m.group()) for m in re.finditer(r"\d+@b\.cd", text)]
    assert [(s.start, s.end, s.value) for s in row.base] == want and row.spans == row.base


def test_contexts_of_known_keys_reveal_others(spark):
    # keys made up for the test; the last has no known form
    texts = [f'text before key = "{hashlib.md5(bytes([i])).hexdigest()}" after' for i in range(20)] + ['x key = "ab12-xyz-77" y']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}[20]
    assert [s.value for s in last.spans] == ["ab12-xyz-77"]
    masked = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert masked[20] == 'x key = "<SECRET>" y' and len(masked) == 21


def test_values_after_trusted_words_are_masked_to_their_end(spark):
    # keys made up for the test: a long one, one with other signs, one without digits and a short one
    keys = ["ab1" * 100, "ab/cd==12~ef/+4930123456789/x", "abcdefgh", "xyz"]
    texts = [f'key = "{hashlib.md5(bytes([i])).hexdigest()}"' for i in range(20)] + [f'my Key = "{key}" y' for key in keys]
    masked = personal_data.redacted(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sorted({r.text for r in masked.collect()}) == ['key = "<SECRET>"', 'my Key = "<SECRET>" y']


@pytest.mark.parametrize("block_chars", [16_000_000, 300])
def test_benchmark_words_are_found_wherever_they_stand(spark, block_chars):
    random.seed(9)
    vocabulary = ["w%d" % i for i in range(12)]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([0, 1, 3, 13, 20])))) for i in range(20)] + [(None, "w1"), (99, None)]
    texts = []
    for i in range(60):
        words = random.choices(vocabulary, k=random.randint(0, 40))
        texts.append((i, " ".join(words + random.choice(items[:20])[1].upper().split() + words)))
    docs = spark.createDataFrame(texts + [(60, None)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.benchmark_overlap(docs, bench, 13, block_chars).collect():
        words, hit, found = (row.text or "").lower().split(), set(), set()
        for item, text in items:
            own = (text or "").split() if item is not None else []
            size = min(13, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[a : a + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(words), len(hit), sorted(found))


def test_near_duplicates_match_all_pairs(spark):
    random.seed(2)
    texts = []
    for _ in range(12):
        base = [str(random.randrange(500)) for _ in range(random.choice([2, 8, 60]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(random.randrange(4)):
                copy[random.randrange(len(copy))] = str(random.randrange(500))
            texts.append(" ".join(copy))
    # one passage in many texts that are not near each other, but for every fourth and the one before it
    passage = [str(i) for i in range(1000, 1060)]
    for i in range(60):
        own = own if i % 4 == 3 else [str(random.randrange(10_000)) for _ in range(25)]
        texts.append(" ".join(passage + own + ["end"] * (i % 2)))
    texts += [None, "", "one", "ONE"]
    sets = {i: set(near_duplicates.shingles(t, 3).tolist()) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 200}


def test_statistics_match_plain_counts(spark):
    text = "a b c d e f\na b c d e f\n\n x| \na b c d e f"
    docs = spark.createDataFrame([(text,), (None,), ("A B",)], "text string")
    stats = [r.stats for r in outliers.text_statistics(docs).collect()]
    assert (stats[0].n_words, stats[0].word_chars, stats[0].n_symbols, stats[0].n_dup_lines, stats[0].n_repeat_words) == (19, 20, 1, 2, 18)
    assert tuple(stats[1]) == (0,) * 7 and stats[2].n_upper == 2


def test_small_groups_are_compared_with_their_whole_language(spark):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice(("one", "three", "seven", "eleven")) for _ in range(rng.randint(80, 120)))
    rows = [(i, text(), "en", "large") for i in range(150)]
    rows += [(150, "#$%& " * 100, "en", "rare"), (151, text(), "en", "rare"), (152, "#$%& " * 100, "xx", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    far = {r.doc_id for r in outliers.robust_distances(docs).filter("distance > 5").collect()}
    assert far == {150, 152} and outliers.robust_distances(docs).count() == len(rows)


def test_packing_keeps_every_part_once(spark, odd):
    random.seed(1)
    rows = [(i, random.randint(0, 300)) for i in range(400)] + [(None, 5), (400, None)]
    bins = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, n long"), F.col("n"), (32, 64, 128), block_rows=150).collect()
    parts = sorted((s.doc_id if s.doc_id is not None else -1, s.start, s.length) for b in bins for s in b.segments)
    want = sorted((-1 if i is None else i, a, min(128, (n or 0) - a)) for i, n in rows for a in range(0, max(n or 0, 1), 128))
    assert parts == want
    for b in bins:
        assert b.used == sum(s.length for s in b.segments) <= b.capacity
        assert b.capacity == min(c for c in (32, 64, 128) if c >= b.used)


def test_mixed_text_is_cut_where_the_language_changes():
    scores = languages.np.array([[1.0, 0.0]] * 9 + [[0.0, 1.0]] * 9 + [[1.0, 0.0]])
    assert languages.best_path(scores, 2.0).tolist() == [0] * 9 + [1] * 10
    assert languages.best_path(scores, 20.0).tolist() == [0] * 19


def test_pages_show_what_a_browser_would():
    html = "<head><title>t</title></head><p>one<p hidden>no<p>two<br>three<ul><li>a<li>b<ol start=3><li>x</ol></ul>"
    html += "<table><tr><th>Name<th>n<tr><td>Ann<td>12</table><script>var x='<p>'</script>end"
    assert pages.render(html) == "one\n\ntwo\nthree\n\n- a\n- b\n  3. x\n\nName  n\nAnn   12\n\nend"
    assert pages.render(None) is None and pages.render("") == "" and pages.render("<td>x</li></table>") == "x"


@pytest.mark.parametrize("html, text", [
    ("<pre>a<blockquote>kept</blockquote>b</pre>", "a\n  kept\nb"),
    ("<pre><div>line1</div><div>line2</div></pre>", "line1\nline2"),
    ("x<pre>\n  a\n\n   b<br>c  d\n</pre>y", "x\n\n  a\n\n   b\nc  d\n\ny"),
    ("x<br><br>y<br>", "x\n\ny"), ("<div>a</div><br> <br>b", "a\n\n\nb"),
    ("a<![foo[ bar ]]>b", "ab"), ("a<![CDATA[x]]>b", "ab"), ("a<!x>b<!>c", "abc"),
])
def test_page_text_keeps_lines_and_survives_markup(html, text):
    assert pages.render(html) == text


def test_any_markup_is_read_in_time():
    random.seed(8)
    parts = ["<", ">", "<!", "<![", "[", "]]>", "</", "<table>", "<td>", "</p>", "<pre>", "<ul><li>", "&#x110000;", "&amp", "--", "'", '"', "=", " ", "x", "<?", "<!--"]
    for _ in range(3000):
        pages.render("".join(random.choices(parts, k=random.randint(1, 12))))
    start = time.perf_counter()
    assert pages.render("<div><table><td>" + "<span>x" * 20_000 + "</b></div>" * 20_000) == "x" * 20_000
    assert time.perf_counter() - start < 10


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_counts_at_every_prefix_match_the_library(spark):
    from tokenizers import Tokenizer

    from marquee.llm import tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    random.seed(4)
    parts = ["a", "the", "'ll", "'", "  ", "\n", "é", "漢", "😀", "12", "!", "<|endoftext|>", "<|end", "ing", " wh", "\xa0", "_"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(150)] + [None, "x" * 5000]
    count = lambda s: len(library.encode(s, add_special_tokens=False).ids)
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    both = frame.select("text", tokens.prefix_token_counts(F.col("text"), path).alias("p"), tokens.token_counts(F.col("text"), path, 5).alias("c"))
    for row in both.collect():
        text = row.text or ""
        assert row.c.n_tokens == row.p[-1] == count(text) and row.p[row.c.fits] <= 5
        if len(text) < 200:
            assert row.p == [count(text[:i]) for i in range(len(text) + 1)]
