"""Jobs read a table alike as one file and as a folder of part files, and notice changed input."""

from helpers import multiset, table

from epiframe.functions.names import normal_name
from epiframe.plans.ingest import run_ingest_country_latest, staging_ingest_all
from epiframe.plans.states import state_daily_totals
from epiframe.streaming.county import run_county_stream_ingest, run_state_daily_stream_totals


def _county_rows(count):
    return [
        {"uid": i, "province_state": "East\t" if i % 2 else "East", "date": "2031-01-01", "confirmed": i, "deaths": 0}
        for i in range(count)
    ]


def test_streams_read_a_folder_of_part_files(spark, scratch):
    rows = table(spark, "county_daily", _county_rows(20))
    rows.repartition(4).write.parquet(f"{scratch}/county_daily.parquet")
    assert multiset(run_county_stream_ingest(spark, scratch).select("uid").collect()) == multiset((i,) for i in range(20))
    assert sum(r.confirmed for r in run_state_daily_stream_totals(spark, scratch).collect()) == 190


def test_changed_input_is_staged_again(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"

    def staged(count):
        rows = table(spark, "country_latest", [{"country": f"c{i}"} for i in range(count)])
        rows.write.mode("overwrite").parquet(f"{source}/country_latest.parquet")
        return staging_ingest_all(spark, source, out, ["country_latest"]).collect()[0].rows_written

    assert [staged(3), staged(5)] == [3, 5]
    assert run_ingest_country_latest(spark, source, out).count() == 5
    assert staging_ingest_all(spark, source, out, ["country_latest"]).collect()[0].rows_read == 5


def test_white_space_and_case_of_names_do_not_matter(spark):
    rows = table(spark, "county_daily", _county_rows(4))
    assert [r.state for r in state_daily_totals(rows).collect()] == ["East"]
    names = spark.createDataFrame([("Kavomi* ",), ("KAVOMI\t",), ("Straße",), ("STRASSE",), (None,)], "name string")
    assert [r.n for r in names.select(normal_name("name").alias("n")).collect()] == [
        "kavomi", "kavomi", "strasse", "strasse", None
    ]
