"""Each query equals its reference SQL on DuckDB, on regular and on odd data."""

import pytest
import support
from registry import BATCH

from cardledger.plans import reference_sql


def _check(spark, name, fn, scale):
    base = support.data_dir(scale)
    cols, got = support.spark_rows(fn(spark, base))
    want = support.sql_rows(support.duck(base), reference_sql(name), cols)
    assert got == want, support.diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_query_matches_sql(spark, name, scale):
    _check(spark, name, BATCH[name], scale)
