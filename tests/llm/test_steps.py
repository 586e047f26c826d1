"""Tests for the Spark configuration applied to materialized steps."""

from starcast.llm.steps import _step_settings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_config_is_restored_only_after_last_overlapping_step_exits(spark):
    session = spark.newSession()
    first = _step_settings(session)
    second = _step_settings(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
