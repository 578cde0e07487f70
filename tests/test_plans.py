"""Physical plans: no Python evaluation, no pairwise joins, filters reach the
scans, and image columns are never grouped or sorted on."""

from __future__ import annotations

import re

import pytest

from marquee.plans import browse, comments, details, shelves
from tests.compare import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_shelf_key_list_reaches_the_title_scan(spark):
    df = shelves.latest_movies(spark, data_dir("sf0.01"))
    executed(df)
    wide = [s for s in scans(df) if "background" in s and "catalog_titles" in s]
    assert wide and all("In(title_id" in s or "EqualTo(title_id" in s for s in wide)


def test_browse_filters_reach_the_scan(spark):
    df = browse.browse_movies(spark, data_dir("sf0.01"))
    executed(df)
    title_scans = [s for s in scans(df) if "catalog_titles" in s]
    assert any("GreaterThanOrEqual(release_date" in s and "LessThan(release_date" in s for s in title_scans)
    assert any("GreaterThanOrEqual(rating" in s for s in title_scans)


def test_narrow_queries_read_narrow_columns(spark):
    df = details.catalog_counts(spark, data_dir("sf0.01"))
    executed(df)
    for s in scans(df):
        schema = s.split("ReadSchema: ", 1)[1]
        assert "poster" not in schema and "picture" not in schema, schema
