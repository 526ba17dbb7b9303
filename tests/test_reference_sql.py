"""Every job with a reference SQL statement matches it in DuckDB."""

import pytest

from keyfold.plans import ingest, load_sql, markets, reports, results, retail, sql_names
from tests.conftest import data_dir
from tests.oracle import compare

JOBS = {}
for module in (ingest, markets, reports, results, retail):
    for name in sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert set(sql_names()) == set(JOBS)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql(spark, name, sf):
    root = data_dir(sf)
    assert compare(JOBS[name](spark, root), root, load_sql(name)) is None
