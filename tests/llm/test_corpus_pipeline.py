"""The corpus pipeline on rows without an identifier of their own."""

import random

import pytest

import corpus_pipeline


def test_rows_are_decided_one_by_one(spark, scratch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(500)]
    clean, leaked, first, repeated = (" ".join(rng.choices(words, k=120)) for _ in range(4))
    items = [(1, " ".join(leaked.split()[20:50]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, clean), (None, leaked), (None, first), (None, first + " end"), (1, first), (7, repeated), (7, repeated)]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string")
    docs = corpus_pipeline.number_rows(docs.repartition(2))
    for i, (_, stage) in enumerate([("", lambda spark, docs, root: docs), *corpus_pipeline.STAGES[1:]]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    found = {(r.doc_id, r.text): r.taken for r in docs.collect()}
    assert docs.count() == 3 and set(found) == {(None, clean), (1, first), (7, repeated)}
    assert sum(found.values()) == 1.5 * 3 * 120


def test_without_labels_clean_documents_and_all_columns_stay(spark, scratch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=80)), "web", f"k{i}", i, "t", "r") for i in range(12)] + [(99, None, None, "k99", 99, "t", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string, size long, Target string, _row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    with pytest.warns(UserWarning, match="no document has a quality label"):
        mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == [*docs.columns, "mix_size", "source_size", "mix_target", "taken", "repeats"]
    found = {r.doc_id: r for r in mix.collect()}
    assert set(found) == set(range(12))
    assert all((r.key, r.size, r.Target, r.mix_size) == (f"k{i}", i, "t", 80) for i, r in found.items())


def test_empty_tables_give_an_empty_mix(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality long").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    with pytest.warns(UserWarning):
        assert corpus_pipeline.run(spark, scratch).count() == 0
