"""Each job with reference SQL must return exactly what the SQL states."""

from __future__ import annotations

import pytest

from tasteprint.plans import jobs
from tasteprint.plans.reference_sql import ORACLES
from tests.compare import assert_same, duck
from tests.conftest import folder

ORDERED = {"sort_topics"}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, data):
    f = folder(data)
    df = getattr(jobs, name, None)
    if df is None:
        pytest.skip(f"{name} runs as a scenario outside the library")
    result = df(spark, f)
    assert_same(result, duck(f), ORACLES[name], ordered=name in ORDERED)
