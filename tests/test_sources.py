"""Raw CSV sources bound by header name, typed and staged; writers replace earlier output."""

import datetime as dt

import pytest

from epiframe.plans import ingest
from epiframe.schemas import COUNTRY_PROFILE, GLOBAL_DAILY
from epiframe.sources.sinks import write_csv, write_parquet
from epiframe.sources.tables import read_csv_inferred, read_csv_strings, read_csv_typed, read_raw_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_profile_csv_is_typed_by_header(spark, scratch):
    # Invented rows in the raw layout: a quoted comma in a header, a blank
    # population, a trailing space in a name and counts written as decimals.
    _write(
        f"{scratch}/profile.csv",
        'Country/Region,Continent,Population,TotalCases,NewCases,TotalDeaths,NewDeaths,TotalRecovered,'
        'NewRecovered,ActiveCases,"Serious,Critical",Tot Cases/1M pop,TotalTests,WHO Region\n'
        "Avia,North,1000,90.0,,3,,10,,77,,90000,500,R1\n"
        "Boro ,,,8,,x,,,,,,,,\n",
    )
    df = read_raw_csv(spark, f"{scratch}/profile.csv", COUNTRY_PROFILE)
    rows = {r["country"]: r for r in df.collect()}
    assert rows["Avia"]["total_cases"] == 90 and rows["Avia"]["serious_critical"] is None
    assert rows["Boro "]["population"] is None and rows["Boro "]["total_deaths"] is None
    staged = ingest.ingest_csv(spark, f"{scratch}/profile.csv", "country_profile", scratch)
    got = {r["country"]: r for r in staged.collect()}
    assert got["Boro "]["population"] == 0 and got["Boro "]["continent"] is None
    assert staged.columns == COUNTRY_PROFILE.column_names


def test_raw_world_csv_with_dotted_header(spark, scratch):
    # Invented world rows; the last column header contains a dot.
    _write(
        f"{scratch}/world.csv",
        "Date,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,"
        "Deaths / 100 Cases,Recovered / 100 Cases,Deaths / 100 Recovered,No. of countries\n"
        "2031-03-01,900,40,60,800,0,0,0,4.44,6.67,66.67,7\n"
        "2031-03-02,1000,50,70,880,100,10,10,5.0,7.0,71.43,9\n",
    )
    df = read_raw_csv(spark, f"{scratch}/world.csv", GLOBAL_DAILY)
    assert df.columns == GLOBAL_DAILY.column_names
    first = df.orderBy("date").collect()[0]
    assert first["date"] == dt.date(2031, 3, 1) and first["country_count"] == 7 and first["active"] == 800


def test_missing_required_column_fails_clearly(spark, scratch):
    _write(f"{scratch}/bad.csv", "Date,Confirmed\n2020-01-22,1\n")
    with pytest.raises(ValueError, match="columns missing"):
        read_raw_csv(spark, f"{scratch}/bad.csv", GLOBAL_DAILY)


def test_typed_inferred_and_text_readers(spark, scratch):
    _write(f"{scratch}/t.csv", "a,b\n1, x \n2,inf\n")
    typed = read_csv_typed(spark, f"{scratch}/t.csv", "a long, b double").collect()
    assert [r["a"] for r in typed] == [1, 2] and typed[0]["b"] is None
    assert dict(read_csv_inferred(spark, f"{scratch}/t.csv").dtypes)["a"] == "int"
    text = read_csv_strings(spark, f"{scratch}/t.csv").collect()
    assert text[0]["b"] == " x "


def test_writers_replace_and_count(spark, scratch):
    df = spark.range(5)
    assert write_parquet(df, f"{scratch}/p") == 5
    assert write_parquet(spark.range(3), f"{scratch}/p") == 3
    assert spark.read.parquet(f"{scratch}/p").count() == 3
    assert write_csv(spark.createDataFrame([(" a ",)], "s string"), f"{scratch}/c") == 1
    assert read_csv_strings(spark, f"{scratch}/c").collect()[0]["s"] == " a "


def test_csv_files_stay_small_enough_to_be_read_whole(spark, scratch):
    # Made-up text; its line breaks keep a file from being shared between tasks.
    rows = [(str(i), f"line {i}\nnext") for i in range(5)]
    assert write_csv(spark.createDataFrame(rows, "key string, note string").coalesce(1), scratch, rows_per_file=2) == 5
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(scratch)
    assert files.count() == 3
    assert sorted(map(tuple, read_csv_strings(spark, scratch, multi_line=True).collect())) == rows
