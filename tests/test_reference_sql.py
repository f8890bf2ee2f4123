"""Each job with reference SQL returns what the SQL returns, at sf0.01."""

from __future__ import annotations

import pytest

from quadro.plans import jobs
from quadro.reference import reference_sql

from .compare import diff, duck, rows_of

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    cols, expected = duck(sf001, SQL[name])
    df = getattr(jobs, name)(spark, sf001)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    e, a = rows_of(expected), rows_of(df.collect())
    assert e == a, diff(e, a)
