"""Regression tests for physical plans that must scale to a large corpus."""

import re

import pytest

from cobasket.llm import licenses
from cobasket.llm.documents import store
from cobasket.llm.sentence_pieces import encode
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.queries.common import table
from tests.support.frames import settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_license_scan_avoids_python_udfs_and_respects_broadcast_limit(
    spark, monkeypatch, corpus_dir
):
    plans = []

    def store_spy(df, **metrics):
        plans.append(get_executed_plan(df))
        return store(df, **metrics)

    monkeypatch.setattr(licenses, "store", store_spy)
    with settings(
        spark,
        {MAX_BROADCAST_BYTES.setting: 1, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        plans.append(
            get_executed_plan(
                licenses.scan_licenses(table(spark, corpus_dir, "documents"))
            )
        )
    assert not re.search("Python|Arrow|ExistingRDD|Broadcast|Cartesian", "".join(plans))
