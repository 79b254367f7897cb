"""Merges only ever add to a table, so stopping and repeating them is harmless."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from epiframe.operators.merge import append_batch, merge_into, read_merged
from epiframe.plans.county_quality import dedupe_county_daily, upsert_county_batch
from epiframe.sources.sinks import write_partitioned
from epiframe.streaming import county as county_stream
from helpers import multiset, table

SCHEMA = StructType([
    StructField("key", StringType(), True),
    StructField("date", DateType(), True),
    StructField("value", LongType(), True),
])
KEYS = ["key", "date"]


def _row(key, day, value):
    return key, day and dt.date.fromisoformat(day), value


def _merge(spark, path, *rows):
    merge_into(spark, path, spark.createDataFrame([_row(*r) for r in rows], SCHEMA), SCHEMA)


def _check(spark, path, *rows):
    got = read_merged(spark, path, SCHEMA, KEYS)
    assert got.columns == ["key", "date", "value"]
    assert multiset(got.collect()) == multiset(_row(*r) for r in rows)


def _files(folder):
    return {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_merge_replaces_and_inserts_and_keeps_stored_files(spark, scratch):
    path = f"{scratch}/totals[v1]"  # glob characters in a path are taken literally
    _merge(spark, path, ("a", "2021-05-30", 1), ("a", "2021-06-01", 2), ("b", "2021-06-02", 3), (None, "2021-07-01", 4))
    before = _files(path)
    _merge(spark, path, ("a", "2021-06-01", 0), ("c", "2021-06-03", 5))
    expected = [
        ("a", "2021-05-30", 1), ("a", "2021-06-01", 0), ("b", "2021-06-02", 3), ("c", "2021-06-03", 5),
        (None, "2021-07-01", 4),
    ]
    _check(spark, path, *expected)
    assert before < _files(path)
    _merge(spark, path, ("a", "2021-06-01", 0), ("c", "2021-06-03", 5))
    _check(spark, path, *expected)


def test_merge_matches_blank_key_parts(spark, scratch):
    path = f"{scratch}/daily"
    _merge(spark, path, (None, "2021-06-01", 1), ("a", None, 2), ("a", "2021-06-01", 3))
    _merge(spark, path, (None, "2021-06-01", 7), ("a", None, None))
    _check(spark, path, (None, "2021-06-01", 7), ("a", None, None), ("a", "2021-06-01", 3))


def test_reading_a_missing_table_is_empty_and_writes_nothing(spark, scratch):
    _check(spark, f"{scratch}/never_written")
    assert not os.path.exists(f"{scratch}/never_written")


def test_merged_table_can_be_compacted_into_a_new_folder(spark, scratch):
    old, new = f"{scratch}/old", f"{scratch}/new"
    _merge(spark, old, ("a", "2021-06-01", 1))
    _merge(spark, old, ("a", "2021-06-01", 2))
    append_batch(read_merged(spark, old, SCHEMA, KEYS), new, SCHEMA, version=0)
    assert spark.read.parquet(new).count() == 1
    _merge(spark, new, ("a", "2021-06-01", 1))
    _check(spark, new, ("a", "2021-06-01", 1))


def _counties(spark, confirmed, uids):
    return table(spark, "county_daily", [
        {"uid": i, "date": "2031-01-01", "confirmed": confirmed, "deaths": 0, "province_state": "East"} for i in uids
    ])


def test_upsert_after_a_stop_in_the_middle_of_a_merge(spark, scratch):
    staged, batch = _counties(spark, 1, range(6)), _counties(spark, 2, range(3, 9))
    path = f"{scratch}/county"
    staged.write.parquet(path)
    # What a broken off commit leaves behind: some of the batch's rows.
    append_batch(batch.where("uid < 5"), path, batch.schema, version=0)
    merged = upsert_county_batch(spark, path, batch)
    assert {r.uid: r.confirmed for r in merged.collect()} == {i: 1 if i < 3 else 2 for i in range(9)}
    assert merged.count() == 9


@pytest.mark.parametrize("job, read", [
    (county_stream.county_stream_ingest, county_stream.read_staged_county),
    (county_stream.state_daily_stream_totals, county_stream.read_state_totals),
])
def test_streams_resume_after_a_stop_in_the_middle_of_a_batch(spark, scratch, monkeypatch, job, read):
    arrived, out, progress = f"{scratch}/arrived", f"{scratch}/out", f"{scratch}/progress"
    _counties(spark, 3, range(5)).write.parquet(arrived)
    job(spark, arrived, out, progress)
    _counties(spark, 2, range(3, 9)).write.mode("append").parquet(arrived)

    def broken_off(batch, path, schema, version):
        append_batch(batch.where(F.xxhash64(*batch.columns) % 2 == 0), path, schema, version)
        raise RuntimeError("stopped")

    monkeypatch.setattr(county_stream, "append_batch", broken_off)
    with pytest.raises(Exception, match="stopped"):
        job(spark, arrived, out, progress)
    monkeypatch.undo()
    job(spark, arrived, out, progress)
    feed = spark.read.parquet(arrived)
    if read is county_stream.read_staged_county:
        expected = dedupe_county_daily(feed)
    else:
        expected = feed.groupBy("province_state", "date").agg(F.sum("confirmed"), F.sum("deaths"))
    assert multiset(read(spark, out).collect()) == multiset(expected.collect())


def test_partitioned_write_without_adaptive_execution_keeps_files_few(spark, scratch):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    df = spark.createDataFrame([(f"k{j}", d, j) for d in days for j in range(50)], SCHEMA).repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_partitioned(df, f"{scratch}/t", "date")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert len(_files(f"{scratch}/t")) <= len(days) + int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = spark.read.schema(SCHEMA).parquet(f"{scratch}/t").select(*SCHEMA.fieldNames())
    assert multiset(got.collect()) == multiset(df.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].splitlines()


def _sorted_without_text(df):
    """Whether sorting ``df`` by date takes a single sort, below the join that adds the text."""
    plan = _plan(df.sortWithinPartitions("date"))
    sorts = [i for i, line in enumerate(plan) if "Sort [" in line]
    return len(sorts) == 1 and any("Join" in line for line in plan[: sorts[0]])


def test_county_rows_are_sorted_and_merged_without_their_text(spark, scratch):
    county = table(spark, "county_daily", [
        dict(uid=1, province_state="A", combined_key="x, A", date=dt.date(2021, 6, 2), confirmed=2, deaths=0),
        dict(uid=1, province_state="A", combined_key="x, A", date=dt.date(2021, 6, 1), confirmed=1, deaths=0),
        dict(uid=1, province_state="B", combined_key="x, B", date=dt.date(2021, 6, 1), confirmed=3, deaths=None),
    ])
    reduced = dedupe_county_daily(county, by_date=True)
    assert _sorted_without_text(reduced)
    path = f"{scratch}/county"
    upsert_county_batch(spark, path, reduced)
    revised = reduced.where("date = DATE'2021-06-01'").withColumns({"confirmed": F.lit(0).cast("long"), "province_state": F.lit("C")})
    merged = upsert_county_batch(spark, path, revised)
    assert not [line for line in _plan(merged) if "Aggregate" in line and "combined_key" in line]
    got = merged.select("uid", "date", "province_state", "combined_key", "confirmed", "deaths").collect()
    assert multiset(got) == multiset([
        (1, dt.date(2021, 6, 1), "C", "x, A", 0, 0), (1, dt.date(2021, 6, 2), "A", "x, A", 2, 0),
    ])


def test_stream_sorts_its_batches_without_their_text(spark, scratch, monkeypatch):
    _counties(spark, 3, range(5)).write.parquet(f"{scratch}/arrived")
    seen = []

    def look(batch, *rest):
        seen.append(_sorted_without_text(batch))
        append_batch(batch, *rest)

    monkeypatch.setattr(county_stream, "append_batch", look)
    county_stream.county_stream_ingest(spark, f"{scratch}/arrived", f"{scratch}/out", f"{scratch}/progress")
    assert seen == [True]
    assert county_stream.read_staged_county(spark, f"{scratch}/out").count() == 5
