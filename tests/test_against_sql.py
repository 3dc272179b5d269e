"""Every job with a stored SQL statement returns the same rows as DuckDB running it."""

import pytest

from oracle import check
from stormcell.plans.sql import load_all_sql

NAMES = sorted(load_all_sql())
# The streaming jobs and the incremental current tables keep state between
# runs; they are compared on the tables with odd rows and on the small scale.
SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, scale):
    message = check(spark, name, f"{data_root}/{scale}")
    assert message is None, message
