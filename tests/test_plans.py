"""Physical plans stay JVM-side, prune columns at the scan and combine before shuffles."""

import os

import pytest

from apiary.jobs import features as feat
from apiary.jobs import impute as imp
from apiary.jobs import ingest as ing
from apiary.jobs import quality as qual

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [feat.features_transform, feat.stats_lookup_join, feat.quantile_trim, ing.record_ingest, ing.quality_by_file, imp.impute_apply],
)
def test_no_python_in_plans(spark, tables, job):
    text = plan(job(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_projection_reaches_the_scan(spark, tables):
    text = plan(feat.threshold_flag(spark, tables))
    assert "ReadSchema: struct<row_id:bigint,ihs_to_gw_transmission_strength:double>" in text


def test_statistics_aggregate_partially_before_shuffle(spark, tables):
    text = plan(feat.sensor_stats(spark, tables))
    assert "partial_avg" in text and "Exchange hashpartitioning(sensor_id" in text


def test_one_statistics_join_per_batch(spark, tables):
    text = plan(feat.features_transform(spark, tables))
    assert text.count("Join") == 1


def test_top_three_per_rule_limits_before_shuffle(spark, tables):
    text = plan(qual.range_violation_examples(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text
