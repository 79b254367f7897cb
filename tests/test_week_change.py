"""Faults of reported weekly changes on hand-made snapshot rows."""

from epiframe.plans.week_change import week_change_faults

INF, NAN = float("inf"), float("nan")


def test_faults_by_kind(spark):
    cases = [
        # country, confirmed, last week, change, percentage, expected fault
        ("right", 150, 100, 50, 50.0, None),
        ("rounded", 4, 3, 1, 33.33, None),
        ("change", 150, 100, 40, 50.0, "week_change"),
        ("percentage", 150, 100, 50, 40.0, "week_pct_increase"),
        ("both", 150, 100, 40, 40.0, "both"),
        ("from zero", 5, 0, 5, INF, None),
        ("finite from zero", 5, 0, 5, 100.0, "week_pct_increase"),
        ("still zero", 0, 0, 0, 0.0, None),
        ("not a number", 0, 0, 0, NAN, "week_pct_increase"),
        ("no counts", None, 100, 7, 7.0, None),
        ("blank report", 150, 100, None, None, None),
    ]
    schema = (
        "country string, snapshot_date date, confirmed long, confirmed_last_week long, "
        "week_change long, week_pct_increase double"
    )
    rows = spark.createDataFrame([(c[0], None, *c[1:5]) for c in cases], schema)
    found = {r.country: r.fault for r in week_change_faults(rows).collect()}
    assert found == {c[0]: c[5] for c in cases if c[5]}
