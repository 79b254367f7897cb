"""Every report equals its reference SQL run by DuckDB over the same tables (as a multiset)."""

import os

import pytest

from helpers import duck_views, multiset
from epiframe.plans import (
    county_quality,
)
from epiframe.streaming import county as county_stream
from epiframe.streaming import surges

STREAMS = {
    "county_stream_ingest": (county_stream.run_county_stream_ingest, county_quality.DEDUPE_COUNTY_DAILY_SQL),
    "state_daily_stream_totals": (
        county_stream.run_state_daily_stream_totals,
        county_stream.STATE_DAILY_STREAM_TOTALS_SQL,
    ),
}


def _check(spark, folder, run, sql):
    df = run(spark, folder)
    got = df.collect()
    rel = duck_views(folder).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert multiset(got) == multiset(rel.fetchall())


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_sql(spark, data_dir, name):
    run, sql = STREAMS[name]
    _check(spark, os.path.join(data_dir, "sf0.001"), run, sql)
