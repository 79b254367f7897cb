"""Delivered CSV files stage to the same rows as typed tables, awkward text included."""

import os

from pyspark.sql import functions as F

from epiframe.plans.csv_staging import stage_country_latest_csv, stage_csv_files
from epiframe.plans.ingest import stage
from epiframe.schemas import spec
from epiframe.sources.sinks import write_csv
from epiframe.sources.tables import read_csv_strings, read_table
from helpers import multiset, table

# Made up for the test: text that CSV readers tend to change.
AWKWARD = [" a ", "", 'say "x"', '"', "a,b", "line\nbreak", "line\r\nbreak", "a\rb", "back\\slash", 'end\\"', "É*", "\t", "#no", "NULL"]


def test_awkward_text_and_blanks_survive(spark, scratch):
    rows = [{"country": c, "who_region": None, "confirmed": i or None} for i, c in enumerate(AWKWARD)]
    latest = table(spark, "country_latest", rows)
    write_csv(latest, f"{scratch}/raw")
    report = stage_csv_files(spark, {"country_latest": f"{scratch}/raw"}, scratch)
    staged = spark.read.parquet(f"{scratch}/staging/country_latest")
    assert multiset(staged.collect()) == multiset(stage(latest, "country_latest").collect())
    got = {r.column: tuple(r)[2:] for r in report.collect()}
    n = len(AWKWARD)
    assert got["country"] == (n, 0, 0, None) and got["who_region"] == (n, 0, n, None)
    assert got["confirmed"] == (n, 1, 0, n * (n - 1) // 2) and got["week_pct_increase"] == (n, n, 0, None)


def test_every_table_stages_alike_from_csv(spark, data_dir, scratch):
    for name in ("country_daily", "country_profile", "global_daily"):
        given = read_table(spark, os.path.join(data_dir, "odd"), name)
        headers = {column: header for header, column in spec(name).raw_headers.items()}
        write_csv(given.withColumnsRenamed(headers), f"{scratch}/raw/{name}")
        stage_csv_files(spark, {name: f"{scratch}/raw/{name}"}, scratch)
        staged = spark.read.parquet(f"{scratch}/staging/{name}")
        assert multiset(staged.collect()) == multiset(stage(given, name).collect())


def test_ratio_columns_are_optional(spark, scratch):
    with open(f"{scratch}/latest.csv", "w") as f:
        f.write(
            "Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,Deaths / 100 Cases,"
            "Recovered / 100 Cases,Confirmed last week,1 week change,1 week % increase,WHO Region\n"
            "Kavo*,0,1,2,3,4,5,6,,7.25,8,9,Infinity,R\n"
        )
    full = stage_country_latest_csv(spark, f"{scratch}/latest.csv", f"{scratch}/full")
    assert [tuple(r) for r in full.collect()] == [("Kavo*", 0, 1, 2, 3, 4, 5, 6, 0.0, 7.25, 8, 9, float("inf"), "R")]
    write_csv(full.drop("deaths_per_100_cases", "recovered_per_100_cases"), f"{scratch}/short")
    short = stage_country_latest_csv(spark, f"{scratch}/short", f"{scratch}/out")
    assert short.columns == spec("country_latest").column_names
    assert [tuple(r) for r in short.collect()] == [("Kavo*", 0, 1, 2, 3, 4, 5, 6, 8, 9, float("inf"), "R")]


def test_many_tasks_share_a_file_without_line_breaks_in_text(spark, scratch):
    rows = [("a", 'say "x"', i) for i in range(20_000)]
    plain = spark.createDataFrame(rows, "place string, note string, n int").coalesce(1)
    write_csv(plain, f"{scratch}/raw 1%")
    broken = spark.createDataFrame([("b", "two\nlines", 1), ("", None, 2)], plain.schema).coalesce(1)
    broken.write.mode("append").options(header=True, escape='"').csv(f"{scratch}/raw 1%")
    path, key = f"{scratch}/raw 1%", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "64k")
        read = read_csv_strings(spark, path, multi_line=True)
        assert read.groupBy(F.spark_partition_id()).count().count() > 3
        expected = plain.union(broken).withColumn("n", F.col("n").cast("string"))
        assert multiset(read.collect()) == multiset(expected.collect())
    finally:
        spark.conf.set(key, before)
