"""Tests for running a catalog query by name against a snapshot."""

import pytest
from pyspark.errors import AnalysisException

from starloom import catalog
from starloom.plans.serving.sql import DAILY_STARS
from tests.support import assert_matches_sql


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["--help"])
    assert {query.__name__ for query in catalog.all_queries()} <= set(
        capsys.readouterr().out.split()
    )


def test_writes_full_result_and_fails_if_output_exists(spark, odd_snapshot, tmp_path):
    output_path = str(tmp_path / "stars")
    args = ["stars_per_day", "--snapshot", odd_snapshot, "--output", output_path]
    catalog.main(args, spark)
    assert_matches_sql(spark.read.parquet(output_path), odd_snapshot, DAILY_STARS)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        catalog.main(args, spark)
