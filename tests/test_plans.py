"""Physical plan shape: pushed filters, pruned scans, broadcast joins, top-k, no Python on hot paths."""

import os

import pytest

from epiframe.plans import layout, mortality, panel, recovery, sql_reports, states, world_series
from epiframe.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_continent_report_aggregates_before_broadcasting_the_profile(spark, sf):
    df = mortality.run_continent_death_pct(spark, sf)
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "partial_sum" in text
    assert "ReadSchema: struct<country:string,confirmed:bigint,deaths:bigint>" in text


def test_scans_read_only_needed_columns(spark, sf):
    df = states.run_state_totals(spark, sf)
    scan = [line for line in plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "province_state:string,confirmed:bigint,deaths:bigint>" in scan
    assert "uid" not in scan.split("ReadSchema")[1]


def test_sql_filter_is_pushed_to_the_scan(spark, sf):
    text = plan(sql_reports.run_sql_top_infection(spark, sf))
    assert "PushedFilters: [" in text and "GreaterThan(population,0)" in text
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "run",
    [
        mortality.run_highest_death_country,
        mortality.run_top_deaths_per_capita,
        states.run_top_states,
        layout.run_country_record_distribution,
        recovery.run_fastest_recovery_growth,
        world_series.run_peak_death_date,
    ],
)
def test_top_k_reports_do_not_sort_everything(spark, sf, run):
    assert "TakeOrderedAndProject" in plan(run(spark, sf))


@pytest.mark.parametrize(
    "run",
    [
        mortality.run_country_death_pct,
        recovery.run_recovery_report_job,
        panel.run_provinces_vs_country_reconciliation,
        states.run_county_rolling_new_cases,
        world_series.run_country_spike_days,
    ],
)
def test_reports_stay_in_the_jvm(spark, sf, run):
    text = plan(run(spark, sf))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text


def test_recovery_windows_share_one_shuffle(spark, sf):
    text = plan(recovery.run_recovery_report_job(spark, sf))
    assert text.count("Exchange hashpartitioning(country") == 2  # reduce by (country, date), then window by country


def test_country_spike_stats_are_broadcast_not_shuffled_with_rows(spark, sf):
    text = plan(world_series.run_country_spike_days(spark, sf))
    assert "BroadcastHashJoin" in text


def test_world_spikes_use_scalar_subqueries(spark, sf):
    text = plan(world_series.run_spike_days(spark, sf))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_hot_state_is_combined_map_side(spark, sf):
    text = plan(states.state_totals(read_table(spark, sf, "county_daily")))
    assert "partial_sum" in text


def test_sql_reports_leave_session_views_alone(spark, sf):
    # A caller's own view with a name the SQL uses must survive a report.
    spark.range(3).createOrReplaceTempView("world")
    top = sql_reports.run_sql_top_infection(spark, sf)
    assert top.count() <= 10
    assert spark.table("world").count() == 3
    assert top.columns == ["country", "infection_per_1000"]
    spark.catalog.dropTempView("world")


def test_state_spike_days_scans_the_county_feed_once(spark, sf):
    text = plan(states.run_state_spike_days(spark, sf))
    assert text.count("FileScan parquet") == 1
    assert "BroadcastExchange" not in text
