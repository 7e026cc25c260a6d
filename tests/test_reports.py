"""Reports against their SQL statements on the small and odd table sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from wardline.plans import oracles, reports


@pytest.mark.parametrize("name", sorted(oracles.REPORTS))
def test_report_matches_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        assert_same(getattr(reports, name)(spark, folder), duck(folder), oracles.REPORTS[name])
