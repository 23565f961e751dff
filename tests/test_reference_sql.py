"""Every query with reference SQL returns the same rows in Spark and DuckDB."""

import os

import pytest

from optlake import jobs
from optlake.reference_sql import reference_queries
from tests.compare import diff

QUERIES = sorted(reference_queries())
SCALES = ["sf0.01", "odd"]


def _root(scale):
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name, scale):
    root = _root(scale)
    result = getattr(jobs, name)(spark, root)
    assert diff(result, reference_queries()[name], root) is None
