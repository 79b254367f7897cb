"""Laws the jobs must keep: equivalent plans agree, reruns are stable, round trips are exact."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import multiset, table
from epiframe.operators.joins import fits_broadcast, join_small, salted_join
from epiframe.plans import county_quality, ingest, layout, mortality, panel, snapshots, states
from epiframe.sources.tables import read_table
from epiframe.streaming import county as county_stream


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_salted_enrich_equals_broadcast_enrich_for_any_bucket_count(spark, sf):
    panel, profile = read_table(spark, sf, "country_daily"), read_table(spark, sf, "country_profile")
    expected = multiset(layout.broadcast_enrich(panel, profile).collect())
    for buckets in (1, 3, 8):
        assert multiset(layout.salted_enrich(panel, profile, buckets).collect()) == expected
    assert layout.salted_enrich(panel, profile).columns == layout.broadcast_enrich(panel, profile).columns


def test_salted_join_spreads_a_hot_key(spark):
    fact = spark.range(0, 3000).select(F.lit("hot").alias("k"), F.col("id"))
    dim = spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, v int")
    joined = salted_join(fact, dim, "k", buckets=6)
    assert joined.count() == 3000
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        per_task = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) > 1


def test_add_salt_is_deterministic_and_in_range(spark, sf):
    panel = read_table(spark, sf, "country_daily")
    first = layout.add_salt(panel, 5)
    assert multiset(first.collect()) == multiset(layout.add_salt(panel, 5).collect())
    bad = first.filter(
        (F.col("salt") < 0) | (F.col("salt") > 4)
        | (F.col("salted_key") != F.concat("country", F.lit("_"), F.col("salt").cast("string")))
    )
    assert bad.count() == 0 and first.count() == panel.count()
    assert dict(first.dtypes)["salt"] == "int"


def test_keyed_death_pct_equals_country_death_pct_before_rounding(spark, sf):
    latest = read_table(spark, sf, "country_latest")
    as_panel = latest.select("country", "confirmed", "deaths")
    keyed = {r["country"]: r for r in snapshots.keyed_death_pct(latest).collect()}
    panel = {r["country"]: r for r in mortality.country_death_pct(as_panel).collect()}
    assert set(keyed) == set(panel)
    for name, row in keyed.items():
        assert round(row["death_percentage"], 2) == panel[name]["death_percentage"]
        assert row["confirmed"] == panel[name]["total_confirmed"]


def test_dedupe_is_idempotent(spark, data_dir):
    county = read_table(spark, os.path.join(data_dir, "odd"), "county_daily")
    once = county_quality.dedupe_county_daily(county)
    twice = county_quality.dedupe_county_daily(once)
    assert multiset(once.collect()) == multiset(twice.collect())
    assert once.groupBy("uid", "date").count().filter("count > 1").count() == 0


def test_quarantine_splits_the_input_exactly(spark, data_dir, scratch):
    county = read_table(spark, os.path.join(data_dir, "odd"), "county_daily")
    quarantined = county_quality.quarantine_county_rows(spark, county, scratch)
    clean = spark.read.parquet(f"{scratch}/staging/county_daily_clean")
    both = clean.unionByName(quarantined.drop("reason"))
    assert multiset(both.collect()) == multiset(county.collect())
    rechecked = clean.withColumn("reason", county_quality.quarantine_reason(clean))
    assert rechecked.filter(F.col("reason").isNotNull()).count() == 0


def test_upsert_replaces_inserts_and_is_idempotent(spark, scratch):
    day = dt.date(2021, 6, 1)
    base = table(spark, "county_daily", [
        dict(uid=1, date="2021-06-01", confirmed=5, deaths=0, province_state="A"),
        dict(uid=2, date="2021-06-01", confirmed=7, deaths=1, province_state="A"),
        dict(uid=1, date="2021-05-31", confirmed=4, deaths=0, province_state="A"),
    ])
    path = f"{scratch}/staging/county_daily"
    base.write.parquet(path)
    batch = table(spark, "county_daily", [
        dict(uid=1, date="2021-06-01", confirmed=6, deaths=1, province_state="A"),
        dict(uid=3, date="2021-06-02", confirmed=1, deaths=0, province_state="B"),
    ])
    merged = county_quality.upsert_county_batch(spark, path, batch).collect()
    got = {(r["uid"], r["date"]): r["confirmed"] for r in merged}
    assert got == {(1, day): 6, (2, day): 7, (1, dt.date(2021, 5, 31)): 4, (3, dt.date(2021, 6, 2)): 1}
    again = county_quality.upsert_county_batch(spark, path, batch).collect()
    assert multiset(again) == multiset(merged)


def _split_into_files(spark, src, folder, parts):
    county = read_table(spark, src, "county_daily")
    rows = county.withColumn("_part", F.pmod(F.xxhash64(*county.columns), F.lit(parts)))
    for i in range(parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return county


def test_stream_ingest_resumes_after_a_stop(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    arrived = f"{scratch}/arrived"
    os.makedirs(arrived)
    staged = f"{scratch}/staged"
    checkpoint = f"{scratch}/checkpoint"
    county = _split_into_files(spark, src, f"{scratch}/parts", 3)
    parts = sorted(os.listdir(f"{scratch}/parts"))

    def deliver(i):
        for f in os.listdir(f"{scratch}/parts/{parts[i]}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{parts[i]}/{f}", f"{arrived}/{parts[i]}-{f}")

    deliver(0)
    county_stream.county_stream_ingest(spark, arrived, staged, checkpoint)
    deliver(1)
    deliver(2)
    county_stream.county_stream_ingest(spark, arrived, staged, checkpoint)
    county_stream.county_stream_ingest(spark, arrived, staged, checkpoint)
    result = county_stream.read_staged_county(spark, staged)
    expected = county_quality.dedupe_county_daily(county)
    assert multiset(result.collect()) == multiset(expected.collect())


def test_state_stream_totals_resume_without_double_counting(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    county = _split_into_files(spark, src, f"{scratch}/parts", 2)
    arrived = f"{scratch}/arrived"
    os.makedirs(arrived)
    parts = sorted(os.listdir(f"{scratch}/parts"))
    out, checkpoint = f"{scratch}/totals", f"{scratch}/checkpoint"
    for i in range(2):
        for f in os.listdir(f"{scratch}/parts/{parts[i]}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{parts[i]}/{f}", f"{arrived}/{parts[i]}-{f}")
        county_stream.state_daily_stream_totals(spark, arrived, out, checkpoint)
    county_stream.state_daily_stream_totals(spark, arrived, out, checkpoint)
    got = county_stream.read_state_totals(spark, out)
    expected = (
        county.filter(F.col("date").isNotNull())
        .groupBy("province_state", "date")
        .agg(F.sum(F.coalesce("confirmed", F.lit(0))).alias("confirmed"),
             F.sum(F.coalesce("deaths", F.lit(0))).alias("deaths"))
    )
    assert multiset(got.collect()) == multiset(expected.collect())


def test_partitioned_layout_round_trips_awkward_names(spark, scratch):
    # Invented country names: empty, blank, with outer spaces, '*', an accent, a slash, or like numbers.
    names = ["Kavomi", "Kavomi ", "Zeta*", "Côte", "A/B", "a=b", "", " ", "007", None]
    panel = table(spark, "country_daily", [
        dict(date="2020-01-0%d" % (i % 3 + 1), country=n, confirmed=i, who_region="R") for i, n in enumerate(names * 2)
    ])
    counts = layout.country_partitioned_layout(spark, panel, scratch)
    assert {r["country"]: r["rows"] for r in counts.collect()} == {n: 2 for n in names}
    stored = spark.read.schema(panel.schema).parquet(f"{scratch}/curated/partitioned_by_country").select(*panel.columns)
    assert multiset(stored.collect()) == multiset(panel.collect())
    folders = spark.read.parquet(f"{scratch}/curated/partitioned_by_country").select("country", "country_folder").distinct()
    assert folders.count() == len(names)
    again = layout.country_partitioned_layout(spark, panel, scratch)
    assert sum(r["rows"] for r in again.collect()) == panel.count()


def test_csv_round_trip_keeps_text_and_equals_typed_totals(spark, scratch):
    # Invented names with surrounding spaces, a quote and a comma.
    panel = table(spark, "country_daily", [
        dict(date="2020-01-01", country=" Lead", confirmed=12, who_region="R"),
        dict(date="2020-01-02", country="Trail ", confirmed=3, who_region="R"),
        dict(date=None, country='Quo"te, Ltd', confirmed=None, who_region="R"),
        dict(date="2020-01-03", country='Quo"te, Ltd', confirmed=5, who_region=None),
    ])
    got = layout.csv_round_trip_confirmed_by_country(spark, panel, f"{scratch}/csv")
    assert multiset(got.collect()) == multiset(layout.confirmed_by_country(panel).collect())


def test_staging_resumes_and_reruns_without_change(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    first = ingest.staging_ingest_all(spark, src, scratch, tables=("global_daily", "country_latest"))
    assert {r["table"] for r in first.collect()} == {"global_daily", "country_latest"}
    before = os.path.getmtime(f"{scratch}/staging/global_daily")
    full = ingest.staging_ingest_all(spark, src, scratch)
    rows = {r["table"]: (r["rows_read"], r["rows_written"]) for r in full.collect()}
    assert set(rows) == set(ingest.ALL_TABLES)
    assert all(a == b for a, b in rows.values())
    assert os.path.getmtime(f"{scratch}/staging/global_daily") == before
    assert rows["county_daily"][0] == pq.ParquetFile(f"{src}/county_daily.parquet").metadata.num_rows
    rerun = {r["table"]: (r["rows_read"], r["rows_written"]) for r in ingest.staging_ingest_all(spark, src, scratch).collect()}
    assert rerun == rows


def test_cached_reports_release_the_panel(spark, sf, scratch):
    panel = read_table(spark, sf, "country_daily")
    got = {r["report"]: r["rows"] for r in layout.cached_country_reports(spark, panel, scratch).collect()}
    assert got["panel_rows"] == 1 and got["country_record_distribution"] == 5
    assert got["confirmed_by_country"] == panel.select("country").distinct().count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert spark.read.parquet(f"{scratch}/analytics/panel_rows").collect()[0][0] == panel.count()


def test_approx_county_counts_within_error(spark, data_dir):
    county = read_table(spark, os.path.join(data_dir, "sf0.01"), "county_daily")
    exact = {r[0]: r[1] for r in county.groupBy("province_state").agg(F.countDistinct("uid")).collect()}
    approx = {r[0]: r[1] for r in states.approx_state_county_counts(county).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= max(0.05 * n, 2)
        if n == 1:
            assert approx[state] == 1


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    county = read_table(spark, os.path.join(data_dir, "sf0.01"), "county_daily")
    values = states.county_new_cases_with_state(county).filter(F.col("new_cases").isNotNull())
    by_state = {}
    for r in values.select("state", "new_cases").collect():
        by_state.setdefault(r[0], []).append(r[1])
    for row in states.approx_county_new_case_quantiles(county).collect():
        data = sorted(by_state[row["state"]])
        n = len(data)
        assert row["n_values"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_jobs_report_written_rows(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    panel, profile = read_table(spark, src, "country_daily"), read_table(spark, src, "country_profile")
    counts = mortality.death_percentage_job(panel, profile, scratch)
    assert counts["highest_death_country"] == 1
    stored = spark.read.parquet(f"{scratch}/analytics/continent_death_percentage")
    assert stored.count() == counts["continent_death_percentage"]
    assert stored.columns == ["continent", "total_deaths", "total_confirmed", "continent_death_percentage"]
    counts_again = mortality.death_percentage_job(panel, profile, scratch)
    assert counts_again == counts


def test_province_gap_fill_keeps_provinceless_series(spark):
    rows = [
        dict(country="Avia", province_state=None, date="2020-01-01", confirmed=5, recovered=1),
        dict(country="Avia", province_state=None, date="2020-01-03", confirmed=9),
        dict(country="Avia", province_state="North", date="2020-01-02", confirmed=3, deaths=1),
        dict(country="Avia", province_state="North", date="2020-01-02", confirmed=4),
        dict(country="Avia", province_state="North", date="2020-01-04", confirmed=6, deaths=2),
        dict(country="Avia", province_state="North", date=None, confirmed=99),
    ]
    got = panel.province_daily_gap_fill(table(spark, "province_daily", rows)).collect()
    expected = [
        ("Avia", None, dt.date(2020, 1, 1), 5, 0, 1, False),
        ("Avia", None, dt.date(2020, 1, 2), 5, 0, 1, True),
        ("Avia", None, dt.date(2020, 1, 3), 9, 0, 0, False),
        ("Avia", "North", dt.date(2020, 1, 2), 4, 1, 0, False),
        ("Avia", "North", dt.date(2020, 1, 3), 4, 1, 0, True),
        ("Avia", "North", dt.date(2020, 1, 4), 6, 2, 0, False),
    ]
    assert multiset(got) == multiset(expected)


def test_county_downward_revisions_after_dedupe(spark):
    rows = [
        dict(uid=1, date="2021-01-01", confirmed=10, deaths=2),
        dict(uid=1, date="2021-01-02", confirmed=8, deaths=None),
        dict(uid=1, date="2021-01-02", confirmed=7, deaths=None),
        dict(uid=1, date="2021-01-03", confirmed=None, deaths=1),
        dict(uid=1, date="2021-01-04", confirmed=9, deaths=3),
        dict(uid=2, date="2021-01-01", confirmed=4, deaths=0),
        dict(uid=2, date="2021-01-01", confirmed=4, deaths=0),
        dict(uid=2, date=None, confirmed=0, deaths=0),
    ]
    got = county_quality.county_downward_revisions(table(spark, "county_daily", rows)).collect()
    assert multiset(got) == multiset([
        (1, dt.date(2021, 1, 2), "confirmed", 10, 8, 2),
        (1, dt.date(2021, 1, 3), "deaths", 2, 1, 1),
    ])


def test_state_stream_totals_one_file_per_batch(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    county = _split_into_files(spark, src, f"{scratch}/parts", 3)
    arrived = f"{scratch}/arrived"
    os.makedirs(arrived)
    for part in sorted(os.listdir(f"{scratch}/parts")):
        for f in os.listdir(f"{scratch}/parts/{part}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{part}/{f}", f"{arrived}/{part}-{f}")
    out, checkpoint = f"{scratch}/totals", f"{scratch}/checkpoint"
    county_stream.state_daily_stream_totals(spark, arrived, out, checkpoint, files_per_trigger=1)
    assert sorted(f for f in os.listdir(f"{checkpoint}/commits") if not f.startswith(".")) == ["0", "1", "2"]
    expected = (
        county.filter(F.col("date").isNotNull())
        .groupBy("province_state", "date")
        .agg(F.sum(F.coalesce("confirmed", F.lit(0))).alias("confirmed"),
             F.sum(F.coalesce("deaths", F.lit(0))).alias("deaths"))
    )
    got = county_stream.read_state_totals(spark, out)
    assert multiset(got.collect()) == multiset(expected.collect())
    # A batch adds at most one file per shuffle partition.
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) <= 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_broadcast_check_bounds_rows_and_bytes(spark):
    small = spark.createDataFrame([("a", "x" * 1000, 1), ("b", None, 2)], "key string, note string, n bigint")
    # Per row: key 1 byte, note 1000 or 0 bytes, n 8 bytes.
    assert fits_broadcast(small, max_rows=2, max_bytes=1018)
    assert not fits_broadcast(small, max_rows=2, max_bytes=1017)
    assert not fits_broadcast(small, max_rows=1, max_bytes=10_000)
    fact = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "key string, v bigint")
    joined = join_small(fact, small, ["key"], max_broadcast_bytes=100)
    assert multiset(joined.select("key", "v", "n").collect()) == multiset([("a", 10, 1), ("b", 20, 2)])


def test_continuous_county_stream_merges_files_arriving_while_it_runs(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    county = _split_into_files(spark, src, f"{scratch}/parts", 2)
    parts = sorted(os.listdir(f"{scratch}/parts"))
    arrived, staged, checkpoint = f"{scratch}/arrived", f"{scratch}/staged", f"{scratch}/checkpoint"
    os.makedirs(arrived)

    def deliver(i):
        for f in os.listdir(f"{scratch}/parts/{parts[i]}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/parts/{parts[i]}/{f}", f"{arrived}/{parts[i]}-{f}")

    deliver(0)
    query = county_stream.county_stream_ingest(spark, arrived, staged, checkpoint, once=False, interval="1 second")
    try:
        query.processAllAvailable()
        deliver(1)
        query.processAllAvailable()
    finally:
        query.stop()
    result = county_stream.read_staged_county(spark, staged)
    expected = county_quality.dedupe_county_daily(county)
    assert multiset(result.collect()) == multiset(expected.collect())
