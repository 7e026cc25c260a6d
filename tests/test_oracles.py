"""Each exactly defined job against its SQL statement on the small and odd table sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from wardline.plans import jobs, oracles

NAMES = sorted(oracles.ORACLES)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duck(small_dir), oracles.ORACLES[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), oracles.ORACLES[name])
