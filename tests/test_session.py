"""Tests for the Spark session helpers."""

from unittest import mock

import pytest

from starloom.session import (
    STATE_STORE_SETTINGS,
    run_in_parallel,
    configure_state_store,
)


def test_configure_state_store_sets_only_missing_settings_on_cluster():
    existing_key, *missing_keys = STATE_STORE_SETTINGS
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "conf.get": {existing_key: "its own choice"}.get,
        }
    )
    configure_state_store(cluster_session)
    assert cluster_session.conf.set.call_args_list == [
        mock.call(key, STATE_STORE_SETTINGS[key]) for key in missing_keys
    ]


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
