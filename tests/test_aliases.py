"""Suggested country names, and continent reports that rename countries first."""

from epiframe.plans import mortality, panel
from epiframe.plans.aliases import country_alias_suggestions, rename_countries
from helpers import table


def _tables(spark):
    days = [("US", 100, 10), ("United Kingdom", 50, 1), ("Brunei", 30, 3), ("Kavo", 20, 0)]
    daily = table(spark, "country_daily", [
        {"country": c, "date": "2031-01-01", "confirmed": n, "deaths": d, "new_cases": 1} for c, n, d in days
    ])
    profile = table(spark, "country_profile", [
        {"country": c, "continent": k, "total_cases": 1}
        for c, k in [("USA", "West"), ("UK", "East"), ("Brunei ", "East"), ("Kavo", "East"), ("Kavo Islands", "East")]
    ])
    return daily, profile


def test_suggestions_share_half_of_the_shorter_name(spark):
    daily, profile = _tables(spark)
    latest = table(spark, "country_latest", [{"country": c} for c in ("US", "KAVO*", "X", "Islands")])
    rows = country_alias_suggestions(daily, latest, profile).collect()
    assert {tuple(r) for r in rows} == {
        ("US", 1, "USA", 1.0), ("Brunei", 1, "Brunei ", 1.0),
        ("KAVO*", 1, "Kavo", 1.0), ("KAVO*", 2, "Kavo Islands", 1.0), ("Islands", 1, "Kavo Islands", 1.0),
    }


def test_continent_reports_count_renamed_countries(spark):
    daily, profile = _tables(spark)
    pairs = [("US", "USA"), ("US", "USA"), ("United Kingdom", "UK"), ("Brunei", "Brunei "), ("Nowhere", "UK")]
    aliases = spark.createDataFrame(pairs, "name string, profile_name string")
    for report in (mortality.continent_death_pct, mortality.continent_death_pct_latest):
        assert {r.continent: r.total_confirmed for r in report(daily, profile).collect()} == {"East": 20}
        found = {r.continent: (r.total_confirmed, r.total_deaths) for r in report(daily, profile, aliases).collect()}
        assert found == {"West": (100, 10), "East": (100, 4)}
    series = panel.continent_daily_series(daily, profile, aliases).collect()
    assert {(r.continent, r.confirmed, r.new_cases) for r in series} == {("West", 100, 1), ("East", 100, 3)}
    assert rename_countries(daily, aliases).count() == daily.count()
