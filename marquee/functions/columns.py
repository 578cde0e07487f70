"""Column expressions shared by the catalog jobs.

Every helper returns a built-in Spark ``Column``, so the work stays inside
whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Prefix of every downloaded image URL; a document's image path is appended to it.
IMAGE_BASE = "https://img.catalog.invalid/t/p/original"

#: Length limits of the stored text columns, in Unicode code points.
TITLE_MAX = 250
OVERVIEW_MAX = {"movie": 1000, "tv": 2000}
PERSON_NAME_MAX = 250
COMMENT_NAME_MAX = 250
COMMENT_BODY_MAX = 1000
#: Longest runtime a stored movie may have, in minutes (one day minus a minute).
RUNTIME_MAX = 1439


def col(c: str | Column) -> Column:
    """A column from its name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def runtime_text(minutes: str | Column) -> Column:
    """Minutes as 'Hh Mm' (181 gives '3h 1m'); a missing runtime reads '0h 0m'."""
    m = F.coalesce(col(minutes), F.lit(0))
    return F.format_string("%dh %dm", F.floor(m / 60), m % 60)


def stars(rating: str | Column) -> Column:
    """A 0-10 rating on the 0-5 star scale, halves rounded up; no rating gives 0."""
    return F.round(F.coalesce(col(rating), F.lit(0.0)) * 5 / 10).cast("int")


def date_text(d: str | Column) -> Column:
    """A date as month/day/year without leading zeros; a missing date gives ''."""
    return F.coalesce(F.date_format(col(d), "M/d/yyyy"), F.lit(""))


def release_year(d: str | Column = "release_date") -> Column:
    """Calendar year of a release date."""
    return F.year(col(d))


def month_gap(as_of: dt.date, d: str | Column) -> Column:
    """Calendar months from ``d`` to ``as_of``; the day of month plays no part."""
    d = col(d)
    return ((F.lit(as_of.year) - F.year(d)) * 12 + F.lit(as_of.month) - F.month(d)).cast("int")


def category(as_of: dt.date, release_date: str | Column, rating: str | Column, months: int = 5,
             min_rating: float = 8) -> Column:
    """'latest' within ``months`` calendar months of ``as_of`` (future dates
    included), else 'trending' above ``min_rating``, else null."""
    d = col(release_date)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(month_gap(as_of, d) <= months, F.lit("latest"))
        .when(col(rating) > min_rating, F.lit("trending"))
    )


def strict_date(text: str | Column) -> Column:
    """Parse 'year-month-day' (one or two digit month and day); anything else,
    or an impossible date such as 2021-02-30, gives null."""
    s = col(text)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))


def image_url(path: str | Column, base: str = IMAGE_BASE) -> Column:
    """Download URL of an image path; null for a null or empty path."""
    p = col(path)
    return F.when(p != "", F.concat(F.lit(base), p))


def code_points(text: str | Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(col(text))


def like_contains(term: str) -> str:
    """LIKE pattern for 'contains ``term``' where % and _ in the term stay
    wildcards and every other character, backslash included, is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def title_contains(title: str | Column, term: str) -> Column:
    """Case-insensitive containment of a user term, % and _ acting as wildcards."""
    return F.lower(col(title)).like(like_contains(term.lower()))


def short_title(title: str | Column, width: int = 24) -> Column:
    """The title if at most ``width`` characters, else its first ``width`` and '...'."""
    t = col(title)
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def base64_text(b: str | Column) -> Column:
    """Standard base64 of a binary value, without line breaks."""
    return F.regexp_replace(F.base64(col(b)), r"[\r\n]", "")


def empty_strings() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def sorted_or_empty(arr: str | Column) -> Column:
    """An array sorted ascending, or [] when missing."""
    return F.coalesce(F.array_sort(col(arr)), empty_strings())


def trailer_url(key: str | Column, base: str = "https://www.youtube.com/embed/") -> Column:
    """Link that plays a trailer; null for a null or empty key."""
    k = col(key)
    return F.when(k != "", F.concat(F.lit(base), k))
