"""Hand-sized cases with values worked out from the report definitions.

All rows are made up for the tests: three invented countries, one with a
trailing space in its profile name so that it does not match the panel.
"""

import datetime as dt

import pytest

from helpers import table
from epiframe.plans import mortality, recovery, sql_reports, states, world_series

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        ("2020-01-28", "Avia", 0, 0, 0), ("2020-01-29", "Avia", 10, 0, 0), ("2020-01-30", "Avia", 20, 1, 2),
        ("2020-01-31", "Avia", 30, 1, 4), ("2020-02-01", "Avia", 40, 2, 10), ("2020-02-02", "Avia", 50, 2, 9),
        ("2020-02-03", "Avia", 60, 3, 12), ("2020-02-05", "Avia", 90, 3, 12), ("2020-01-28", "Boro", 0, 0, 0),
        ("2020-01-29", "Boro", 8, 2, 6), ("2020-01-29", "Cyra", 6, 1, 0),
    ]
    return table(spark, "country_daily", [
        dict(date=d, country=c, confirmed=n, deaths=k, recovered=r, who_region="R1") for d, c, n, k, r in rows
    ])


@pytest.fixture(scope="module")
def profile(spark):
    return table(spark, "country_profile", [
        dict(country="Avia", continent="North", population=1000, total_cases=90, total_deaths=3, active_cases=75),
        dict(country="Boro", total_cases=8, total_deaths=2, active_cases=0),
        dict(country="Cyra ", continent="South", population=50, total_cases=6, active_cases=1),
    ])


@pytest.fixture(scope="module")
def world(spark):
    rows = [("2019-12-30", 10, 0), ("2019-12-31", 10, 0), ("2020-01-01", 10, 4), ("2020-01-02", 10, 6),
            ("2020-02-01", 10, 9), ("2020-02-02", 10, 6), ("2020-04-01", 10, 9), ("2020-04-02", 90, 3)]
    return table(spark, "global_daily", [dict(date=d, new_cases=n, new_deaths=k) for d, n, k in rows])


@pytest.fixture(scope="module")
def counties(spark):
    rows = [("East", "E1", 1, "2020-03-01", 1, 0), ("East", "E1", 1, "2020-03-02", 4, 1),
            ("East", "E2", 2, "2020-03-02", 2, 0), ("West", None, 3, "2020-03-02", 9, 2)]
    return table(spark, "county_daily", [
        dict(province_state=s, admin2=a, uid=u, date=d, confirmed=n, deaths=k, country="Varsenia",
             iso2="QV", iso3="QVA", code3="901", combined_key=f"{a}, {s}")
        for s, a, u, d, n, k in rows
    ])


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_global_daily_death_pct(panel):
    got = by(mortality.global_daily_death_pct(panel), "date")
    assert got[D("2020-01-28")]["global_death_percentage"] == 0.0
    assert got[D("2020-01-29")]["global_death_percentage"] == 12.5


def test_continent_death_pct_drops_unmatched_names(panel, profile):
    got = by(mortality.continent_death_pct(panel, profile), "continent")
    assert set(got) == {"North", None}
    assert got["North"]["continent_death_percentage"] == 4.0
    assert got[None]["continent_death_percentage"] == 25.0


def test_country_death_pct_and_highest(panel):
    got = by(mortality.country_death_pct(panel), "country")
    assert {k: v["death_percentage"] for k, v in got.items()} == {"Avia": 4.0, "Boro": 25.0, "Cyra": 16.67}
    assert [r["country"] for r in mortality.highest_death_country(panel).collect()] == ["Boro"]


def test_continent_death_pct_latest_counts_each_country_once(panel, profile):
    got = by(mortality.continent_death_pct_latest(panel, profile), "continent")
    assert got["North"]["continent_death_percentage"] == 3.33


def test_deaths_per_capita(profile):
    got = by(mortality.deaths_per_capita(profile), "country")
    assert got["Avia"]["deaths_per_capita"] == 0.003
    assert got["Boro"]["deaths_per_capita"] == 0.0 and got["Cyra "]["deaths_per_capita"] == 0.0
    assert got["Boro"]["population"] == 0 and got["Cyra "]["total_deaths"] == 0


def test_sql_top_infection_drops_unknown_population(spark, profile):
    got = [(r["country"], r["infection_per_1000"]) for r in sql_reports.sql_top_infection(spark, profile).collect()]
    assert got == [("Cyra ", 120.0), ("Avia", 90.0)]


def test_rolling_recovery_counts_rows_not_days(panel):
    got = by(recovery.rolling_recovery_avg(panel).filter("country = 'Avia'"), "date")
    assert got[D("2020-02-05")]["rolling_7day_recovery_avg"] == 7.0


def test_recovery_growth_and_fastest(panel):
    avia = recovery.recovery_growth(panel).filter("country = 'Avia'").orderBy("date").collect()
    assert [r["recovery_growth"] for r in avia] == [None, 0, 2, 2, 6, -1, 3, 0]
    fastest = recovery.fastest_recovery_growth(panel).collect()
    assert [(r["country"], r["date"], r["recovery_growth"]) for r in fastest] == [("Avia", D("2020-02-01"), 6)]


def test_peak_recovery_days_keeps_ties(panel):
    got = sorted((r["country"], r["date"]) for r in recovery.peak_recovery_days(panel).collect())
    assert got == [("Avia", D("2020-02-03")), ("Avia", D("2020-02-05")), ("Boro", D("2020-01-29")),
                   ("Cyra", D("2020-01-29"))]


def test_recovery_report_one_pass(panel):
    got = by(recovery.recovery_report(panel).filter("country = 'Avia'"), "date")
    assert got[D("2020-02-05")]["is_peak"] and got[D("2020-02-03")]["is_peak"]
    assert not got[D("2020-02-02")]["is_peak"]
    assert got[D("2020-02-05")]["rolling_7day_recovery_avg"] == 7.0
    assert got[D("2020-01-28")]["recovery_percentage"] == 0.0


def test_world_statistics_and_spikes(world):
    stats = world_series.new_case_stats(world).collect()[0]
    assert stats["mean_cases"] == 20.0 and round(stats["std_cases"], 6) == 28.284271
    spikes = world_series.spike_days(world).collect()
    assert [(r["date"], round(r["z_score"], 6)) for r in spikes] == [(D("2020-04-02"), 2.474874)]
    assert world_series.avg_new_cases(world).collect()[0][0] == 20.0


def test_peak_death_date_tie_goes_to_earliest(world):
    assert [tuple(r) for r in world_series.peak_death_date(world).collect()] == [(D("2020-02-01"), 9)]


def test_monthly_deaths_and_growth(world):
    months = [(r["year"], r["month"], r["monthly_deaths"]) for r in world_series.monthly_deaths(world).collect()]
    assert months == [(2019, 12, 0), (2020, 1, 10), (2020, 2, 15), (2020, 4, 12)]
    growth = [r["mom_growth_rate"] for r in world_series.mom_death_growth(world).collect()]
    assert growth == [None, None, 50.0, -20.0]


def test_sql_rolling_new_cases(spark, world):
    got = [round(r["rolling_7day_avg"], 6) for r in sql_reports.sql_rolling_new_cases(spark, world).orderBy("date").collect()]
    assert got == [10.0] * 7 + [21.428571]


def test_state_reports(counties):
    got = by(states.state_totals(counties), "province_state")
    assert (got["East"]["total_confirmed"], got["East"]["total_deaths"]) == (7, 1)
    assert (got["West"]["total_confirmed"], got["West"]["total_deaths"]) == (9, 2)
    dist = [(r["province_state"], r["record_count"]) for r in states.state_record_distribution(counties).collect()]
    assert dist == [("East", 3), ("West", 1)]
    skew = states.state_skew_summary(counties).collect()[0]
    assert (skew["max_record_count"], skew["min_record_count"]) == (3, 1)
    latest = by(states.state_totals_latest(counties), "province_state")
    assert latest["East"]["total_confirmed"] == 6 and latest["West"]["total_confirmed"] == 9


def test_continent_death_pct_aliased_takes_spelling_variants(spark, panel, profile):
    # 'Cyra' matches the profile 'Cyra ' only after trimming; the exact report drops it.
    exact = by(mortality.continent_death_pct(panel, profile), "continent")
    aliased = by(mortality.continent_death_pct_aliased(panel, profile), "continent")
    assert "South" not in exact
    assert (aliased["South"]["total_deaths"], aliased["South"]["total_confirmed"]) == (1, 6)
    assert aliased["South"]["continent_death_percentage"] == pytest.approx(16.67)
    assert aliased["North"] == exact["North"]


def test_continent_death_pct_aliased_merges_variants_of_one_profile(spark, profile):
    rows = [("2020-01-01", "Avia", 10, 1), ("2020-01-01", "AVIA*", 30, 3), ("2020-01-01", " ávia ", 60, 6),
            ("2020-01-01", "Zeno", 5, 5), ("2020-01-01", None, 7, 7)]
    variants = table(spark, "country_daily", [dict(date=d, country=c, confirmed=n, deaths=k) for d, c, n, k in rows])
    out = by(mortality.continent_death_pct_aliased(variants, profile), "continent")
    assert set(out) == {"North"}
    assert (out["North"]["total_deaths"], out["North"]["total_confirmed"]) == (10, 100)
    assert out["North"]["continent_death_percentage"] == 10.0


def test_state_spike_days_per_state(spark):
    # One county per state; West has a blank state. New cases per day follow from the cumulative counts.
    east = [0, 1, 2, 3, 4, 5, 6, 7, 8, 108]
    west = [0, 5, 10, 15, 20, 25, 30, 35, 40, 245]
    flat = [0, 3, 6, 9]
    rows = []
    for state, uid, series in (("East", 1, east), (None, 2, west), ("Flat", 3, flat)):
        for i, n in enumerate(series):
            rows.append(dict(province_state=state, uid=uid, date=str(D("2020-03-01") + dt.timedelta(days=i)),
                             confirmed=n, deaths=0))
    out = {(r["state"], r["date"]): r for r in states.state_spike_days(table(spark, "county_daily", rows)).collect()}
    assert set(out) == {("East", D("2020-03-10")), (None, D("2020-03-10"))}
    assert out[("East", D("2020-03-10"))]["new_cases"] == 100
    assert out[(None, D("2020-03-10"))]["new_cases"] == 205
    # Eight days of 1 and one of 100: mean 12, sample deviation 33, z = 88 / 33.
    assert out[("East", D("2020-03-10"))]["z_score"] == pytest.approx(88 / 33)


def test_state_rolling_new_cases_over_the_state_series(spark):
    rows = [(1, "East", "2020-03-01", 1), (1, "East", "2020-03-02", 4), (1, "East", "2020-03-04", 10),
            (2, " East ", "2020-03-02", 2), (2, " East ", "2020-03-03", 5)]
    county = table(spark, "county_daily", [
        dict(uid=u, province_state=s, date=d, confirmed=n, deaths=0) for u, s, d, n in rows
    ])
    got = {r["date"]: (r["state"], r["new_cases"], r["rolling_7day_avg"])
           for r in states.state_rolling_new_cases(county).collect()}
    # 03-01 has only first dates (no derived value); the other counts are 3, 3 and 6.
    assert got == {
        D("2020-03-02"): ("East", 3, 3.0), D("2020-03-03"): ("East", 3, 3.0), D("2020-03-04"): ("East", 6, 4.0),
    }
