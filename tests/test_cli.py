"""The command-line runner lists and runs jobs."""

import os
import tempfile

from marquee.__main__ import jobs, main
from tests.compare import data_dir


def test_run_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "shelf")
    main(["run", "shelves.popular_movies", data_dir("sf0.01"), out, "--k", "3"])
    assert spark.read.parquet(out).count() == 3
