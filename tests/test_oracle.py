"""Each query with a SQL statement of its result must match it on the sf0.01 sample."""

import pytest

from parcelkit import jobs
from parcelkit.plans import (
    customer_history,
    customer_service,
    features,
)
from tests.oracle import assert_same, duck

# Columns whose value may differ between equally valid results (none at present: on the
# sample sizes the quantile sketch returns the exact discrete percentiles).
OPEN_COLUMNS: dict[str, set] = {}


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_overdue_packages_match_sql(spark, sf_small):
    """Packages whose newest loads are tied with different states may count as open or not, so they are left out."""
    con = duck(sf_small)
    tied = [row[0] for row in con.sql("""
        SELECT package_id FROM packages WHERE package_id IS NOT NULL
        QUALIFY _loaded_at IS NOT DISTINCT FROM max(_loaded_at) OVER (PARTITION BY package_id)
          AND count(DISTINCT lower(status)) OVER (PARTITION BY package_id, _loaded_at) > 1""").fetchall()]
    listed = ", ".join(map(repr, ["", *tied]))
    assert_same(jobs.overdue_packages(spark, sf_small).where(f"package_id not in ({listed})"), con,
                f"SELECT * FROM ({customer_service.OVERDUE_PACKAGES_SQL}) WHERE package_id NOT IN ({listed})")
