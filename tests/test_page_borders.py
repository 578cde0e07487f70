"""Pages found by stored borders against pages found by numbering the whole result."""

import pytest

from marquee.operators import browse as B
from marquee.plans import browse


@pytest.mark.parametrize("ids", [[], [5], list(range(3, 60, 3)), [1, 1, 1, 2, 4, 4, 4, 4, 4, 4, 4, 4, 9, 9]])
def test_every_page_is_the_same(spark, ids):
    df = spark.createDataFrame([(i, f"title {i}") for i in ids], "title_id long, title string").cache()
    borders = B.page_borders(df, 4).cache()
    assert borders.count() == -(-len(ids) // 4)
    for page in range(0, len(ids) // 4 + 3):
        want = sorted(map(tuple, B.browse_page(df, page, 4).collect()))
        assert sorted(map(tuple, B.page_within(df, borders, page, 4).collect())) == want


def test_a_page_is_a_key_range_of_the_scan(spark, sf001, capsys):
    browse.browse_stored_page(spark, sf001, page=10).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert len(scans) == 2 and all("GreaterThanOrEqual(title_id," in s and "LessThanOrEqual(title_id," in s for s in scans)
