"""Hand-written boundary cases for the shared column expressions."""

from __future__ import annotations

import datetime as dt

from marquee.functions import columns as C


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_runtime_text(spark):
    got = one_column(spark, [181, 125, 0, 59, 60, None], "m int", C.runtime_text("m"))
    assert got == ["3h 1m", "2h 5m", "0h 0m", "0h 59m", "1h 0m", "0h 0m"]


def test_stars_round_halves_up(spark):
    got = one_column(spark, [5.0, 4.0, 9.0, 1.0, 0.0, None, 10.0], "r double", C.stars("r"))
    assert got == [3, 2, 5, 1, 0, 0, 5]


def test_date_text(spark):
    got = one_column(spark, [dt.date(2024, 1, 5), dt.date(2023, 9, 3), dt.date(2023, 12, 25), None], "d date",
                     C.date_text("d"))
    assert got == ["1/5/2024", "9/3/2023", "12/25/2023", ""]


def test_strict_date(spark):
    values = ["2023-7-4", "2023-07-04", "2021-02-30", "03/15/2021", "2023-07-04 10:00:00", "2023-07-04T00:00",
              "", None, "02023-01-01", " 2023-01-01", "2024-02-29", "2023-02-29"]
    got = one_column(spark, values, "s string", C.strict_date("s"))
    assert got == [dt.date(2023, 7, 4), dt.date(2023, 7, 4), None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_category_ignores_day_of_month(spark):
    as_of = dt.date(2024, 1, 31)
    rows = [
        (dt.date(2023, 8, 1), 9.0),   # 5 calendar months: latest, though 6 months minus a day
        (dt.date(2023, 7, 31), 9.0),  # 6 months: trending
        (dt.date(2023, 7, 31), 8.0),  # not above 8: null
        (dt.date(2025, 6, 1), None),  # future: latest even without a rating
        (dt.date(2020, 1, 1), None),  # old with no rating: null
        (None, 9.5),                  # no date: null
    ]
    df = spark.createDataFrame(rows, "d date, r double")
    got = [r[0] for r in df.select(C.category(as_of, "d", "r")).collect()]
    assert got == ["latest", "trending", None, "latest", None, None]


def test_title_contains_wildcards_and_literals(spark):
    titles = ["The Road", "theatre", "Cat_Dog", "CatXDog", "50% Off", "It's", "a\\b", "OTHER"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")

    def match(term):
        return sorted(r[0] for r in df.filter(C.title_contains("t", term)).collect())

    assert match("the") == sorted(["The Road", "theatre", "OTHER"])
    assert match("cat_dog") == sorted(["Cat_Dog", "CatXDog"])      # _ is any one character
    assert match("50%off") == ["50% Off"]                    # % is any run
    assert match("it's") == ["It's"]                         # quotes are literal
    assert match("a\\b") == ["a\\b"]                         # backslash is literal


def test_short_title_counts_code_points(spark):
    long = "A" * 24 + "B"
    emoji = "\U0001F600" * 25
    got = one_column(spark, [long, "A" * 24, emoji, None], "t string", C.short_title("t"))
    assert got == ["A" * 24 + "...", "A" * 24, "\U0001F600" * 24 + "...", None]


def test_image_url(spark):
    got = one_column(spark, ["/a.jpg", "", None], "p string", C.image_url("p", "https://img.example/x"))
    assert got == ["https://img.example/x/a.jpg", None, None]


def test_utc_date_independent_of_session_zone(spark):
    ts = dt.datetime(2023, 9, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_date("ts")).first()[0] == dt.date(2023, 9, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_base64_has_no_line_breaks(spark):
    data = bytes(range(256)) * 4
    got = spark.createDataFrame([(data,)], "b binary").select(C.base64_text("b")).first()[0]
    import base64

    assert "\n" not in got and "\r" not in got
    assert base64.b64decode(got) == data


def test_sorted_or_empty(spark):
    df = spark.createDataFrame([(["b", "a"],), (None,)], "g array<string>")
    assert [r[0] for r in df.select(C.sorted_or_empty("g")).collect()] == [["a", "b"], []]
