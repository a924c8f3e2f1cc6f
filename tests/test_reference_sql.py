"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reelhouse import catalog
from reelhouse.plans import oracle
from tests.compare import diff, duck_rows, same_rows, spark_rows, table_paths
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", oracle.names())
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(catalog, name)(spark, folder)
    cols, expected = duck_rows(oracle.query_sql(name), table_paths(folder))
    assert df.columns == cols
    got = spark_rows(df)
    assert same_rows(got, expected), diff(got, expected)
