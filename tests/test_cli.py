"""The command-line runner finds jobs by name."""

import pytest

from emporium.__main__ import find_job
from emporium.plans import features, profiling


def test_find_job_by_name():
    assert find_job("basic_stats") is profiling.basic_stats
    assert find_job("build_feature_table") is features.build_feature_table


def test_unknown_job_exits():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
