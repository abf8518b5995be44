"""Every query with reference SQL returns exactly what the SQL states, over the sample tables.

The SQL is plain DuckDB written from each query's definition, so it checks
the Spark plans independently of how they are built.
"""

from __future__ import annotations

import pytest

from adrank import jobs
from adrank.plans import reference_sql, reference_sql_names
from tests.conftest import assert_same_rows, data_dir, duck_for

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]
SCALES = ["sf0.001", "sf0.01"]


@pytest.fixture(scope="module")
def ducks():
    return {s: duck_for(data_dir(s)) for s in SCALES + ["odd"]}


@pytest.mark.parametrize("scale", SCALES + ["odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, ducks, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    expected = ducks[scale].sql(reference_sql(name)).fetchall()
    got = df.collect()
    assert list(df.columns) == [c for c in ducks[scale].sql(reference_sql(name)).columns], name
    assert_same_rows(got, expected, f"{name} @ {scale}")
