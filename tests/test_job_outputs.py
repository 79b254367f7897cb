"""What the multi-report jobs store equals the reports themselves."""

import os

import pytest

from epiframe.plans import states
from epiframe.sources.tables import read_table
from helpers import multiset


@pytest.fixture()
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_state_drilldown_stores_its_reports(spark, odd, scratch):
    county = read_table(spark, odd, "county_daily")
    counts = states.state_drilldown_job(county, scratch)
    reports = {
        "state_level_aggregation": states.state_totals(county),
        "top10_affected_states": states.top_states(county),
        "state_record_distribution": states.state_record_distribution(county),
    }
    assert counts.keys() == reports.keys()
    for name, report in reports.items():
        stored = spark.read.schema(report.schema).csv(f"{scratch}/output/{name}", header=True)
        assert stored.columns == report.columns
        assert multiset(stored.collect()) == multiset(report.collect())
        assert counts[name] == report.count()
