"""Shared fixtures for the Spark session, input tables and size limits."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cobasket import local_session, scratch_scope
from cobasket.plans import limits as size_limits
from tests.support import review_site
from tests.support.frames import settings

# Low enough that a few dozen rows produce hot keys, wide baskets, popular items and large groups.
TIGHT_LIMITS = {
    size_limits.MAX_ROWS_PER_KEY.setting: 6,
    size_limits.MAX_BASKET_WIDTH.setting: 5,
    size_limits.POPULAR_ITEM_ROWS.setting: 16,
    size_limits.MAX_CROWD_SIZE.setting: 2,
    size_limits.MAX_BROADCAST_BYTES.setting: 1,
    size_limits.FINISH_ROWS_PER_CORE.setting: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def session():
    spark_session = local_session(cores=4, memory="4g")
    spark_session.sparkContext.setLogLevel("ERROR")
    spark_session.conf.set("spark.sql.shuffle.partitions", 2)
    spark_session.conf.set(size_limits.STORE_BUCKETS.setting, 3)
    spark_session.conf.set("spark.sql.crossJoin.enabled", False)
    # Results must not depend on the session time zone.
    spark_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark_session
    spark_session.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture(params=["default", "tight"])
def limits(request, spark):
    """Run the test once with the default plans and once with the skew-handling plans."""
    with settings(spark, TIGHT_LIMITS if request.param == "tight" else {}):
        yield


@pytest.fixture
def tight_limits(spark):
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(scope="session")
def given_dirs() -> list[Path]:
    """Return the smallest dataset in ``TEST_DATA_DIR``. If unset, tests use only synthetic data."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    return [Path(data_dir, "sf0.001")] if data_dir else []


@pytest.fixture(scope="session")
def site() -> review_site.ReviewSite:
    return review_site.generate_review_site()


@pytest.fixture(scope="session")
def site_dir(site, tmp_path_factory) -> str:
    return review_site.write(site.tables(), tmp_path_factory.mktemp("site"))


@pytest.fixture(scope="session")
def empty_dir(site, tmp_path_factory) -> str:
    empty_tables = {name: table.slice(0, 0) for name, table in site.tables().items()}
    return review_site.write(empty_tables, tmp_path_factory.mktemp("empty"))
