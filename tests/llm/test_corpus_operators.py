"""Corpus operators against brute force on small tables with odd rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import (
    contamination,
    exact_copies,
    license_scan,
    passage_quality,
    personal_data,
    preference,
    pseudo_likelihood,
    repeated_bytes,
    simhash,
    source_mix,
)
from epiframe.llm.components import connected_components
from epiframe.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, content string, bits string"
WORDS = ["the", "Tree", "of", "Été", "long", "river", "x1", "and", "stone", "glass", "mit", "license", "apache", "ÉTÉ"]


def made_up_texts() -> list[str | None]:
    """Random word salad with NULL, empty, blank and long texts, exact copies and near copies."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(30)]
    shared = " ".join(rng.choices(WORDS, k=40))
    texts += [None, "", " \t\n", "one", texts[0], texts[0].replace(" ", "\n ", 3), shared + " a", "b " + shared]
    texts += ["aaaa" * 100, texts[1] + " tail", " ".join(rng.choices(WORDS, k=3000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def plain(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def test_exact_copies_keep_the_smallest_identifier(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", t or "")].append(i)
    found = by_id(exact_copies.exact_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert found[i][1:] == (ids[0], len(ids), i == ids[0], digest)


def test_near_copies_match_all_pairs(docs, texts):
    prints = [simhash.simhash(t) & (2**64 - 1) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    found = by_id(simhash.near_copies(docs))
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(texts))] == [
        (f"{p:016x}", r) for p, r in zip(prints, root, strict=True)
    ]


def test_full_buckets_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    # All share their upper half, and so a bucket of each choice of blocks there.
    values = [rng.getrandbits(12) | rng.getrandbits(1) << 31 for _ in range(600)]
    distinct = spark.createDataFrame([(v,) for v in sorted(set(values))], "bits long")
    pairs = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    for rows in (10_000, 50):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", rows)
        groups = defaultdict(set)
        for row in simhash.comparison_groups(distinct, 600, 2).collect():
            groups[row.group].add(row.bits)
        met = {p for members in groups.values() for p in pairs if members.issuperset(p)}
        assert met == pairs
        assert max(map(len, groups.values())) <= (len(set(values)) if rows > 600 else 3 * rows)


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_bit_planes_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 130, dtype=np.uint64)
    values[65:] = values[:65] ^ (np.uint64(1) << rng.integers(0, 64, 65).astype(np.uint64)) ^ np.uint64(0b1011)
    a, b = simhash.close_pairs(values, simhash.bit_planes(values), radius)
    found = {(int(x), int(y)) for x, y in zip(a, b, strict=True) if y < len(values)}
    assert found == {
        (i, j) for i, x in enumerate(values) for j, y in enumerate(values) if int(x ^ y).bit_count() <= radius
    }


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_benchmark_windows_match_a_scan(spark, docs, texts):
    long_text = plain(texts[-1])
    items = [(1, " ".join(long_text[50:75])), (2, "one"), (3, None), (4, ""), (5, texts[2]), (10, "never seen words")]
    found = by_id(contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")))
    windows = defaultdict(set)
    for item, text in items:
        words = plain(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    for i, text in enumerate(texts):
        words, hit, names = plain(text), set(), set()
        for window, of_items in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    names |= of_items
                    hit |= set(range(k, k + len(window)))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(names))


@pytest.mark.parametrize("most_contexts", [5000, 1])
def test_repeated_bytes_match_a_scan(docs, texts, monkeypatch, most_contexts):
    monkeypatch.setattr(repeated_bytes, "MOST_CONTEXTS", most_contexts)
    found, seen = by_id(repeated_bytes.remove_repeated(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (
            sum(gone), len(re.findall(b"\1+", bytes(gone))), kept
        )


def test_repeated_bytes_keep_rows_apart_that_share_an_identifier(spark):
    rng = random.Random(8)
    a, b, c, d = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(4))
    rows = [(1, a), (None, b), (None, c + a[:200]), (5, d), (5, d), (5, d), (5, a[100:300] + b[:50]), (5, "short"), (5, "short")]
    # A gram that several texts share in different surroundings, in a row that is repeated too.
    rows += [(7, c[:150] + d[:150])] * 2
    found = repeated_bytes.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    kept = sorted((r.doc_id or 99, bytes(r.kept).decode(), r.n_removed) for r in found.collect())
    assert kept == sorted(
        [(1, a, 0), (99, b, 0), (5, d, 0), (5, "", 400), (5, "", 400), (5, b[:50], 200), (5, "short", 0), (5, "short", 0)]
        + [(99, c[150:], 350), (7, c[:150], 150), (7, "", 300)]
    )


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for size in (2, 3, 6):
        for count in range(1, 40):
            text = np.append(rng.integers(1, size, count), 0)
            assert suffix_array(text, size, 10**6).tolist() == sorted(range(count + 1), key=lambda i: text[i:].tolist())


def test_mix_meets_its_budgets(docs, texts):
    rows = source_mix.mix_sources(docs).collect()
    sizes = [len(re.findall("[^ \t-\r]+", t or "")) for t in texts]
    taken, target = defaultdict(int), {}
    for r in rows:
        source = None if r.doc_id % 7 == 0 else r.doc_id % 4
        assert r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
        target[source] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(rows) == sorted(source_mix.mix_sources(docs).collect())


@pytest.mark.parametrize("quality", [1.0, 0.1])
def test_mix_ranges_are_even_for_any_quality(spark, quality):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        keys = spark.range(40_000).selectExpr(
            "if(id % 3 = 0, 'small', 'large') AS source", f"-ln(rand(5) + 1e-12) / {quality} AS key"
        )
        ranges = source_mix.in_key_ranges(keys)
    finally:
        spark.conf.set(setting, before)
    sizes = [r["count"] for r in ranges.groupBy("range").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
    borders = ranges.groupBy("source", "range").agg({"key": "min", "*": "count"}).orderBy("source", "range").collect()
    assert borders == sorted(borders, key=lambda r: (r["source"], r["min(key)"]))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_rules_equal_the_plain_patterns():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("a.@+- 1234567890().é4.", k=rng.randint(0, 40)))
        expected = []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = sum(c.isdigit() for c in m[0])
                if kind == "email" or (kind == "phone" and 9 <= digits <= 15):
                    expected.append((kind, *m.span()))
                elif kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")):
                    expected.append((kind, *m.span()))
        assert [s for s in personal_data.rule_spans(text) if s[0] != "card"] == expected


def test_tagger_adds_what_the_rules_miss(spark):
    # Invented contact data.
    text = "card 4111 1111 1111 1111 or call (212) 555-0107 now"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = by_id(personal_data.personal_data(rows))
    assert [(s.kind, text[s.start : s.end], s.by_rule) for s in found[1].spans] == [
        ("card", "4111 1111 1111 1111", True),
        ("phone", "(212) 555-0107", False),
    ]
    assert found[2].spans == found[3].spans == []


def test_license_phrases_match_a_scan(docs, texts):
    found = by_id(license_scan.scan_licenses(docs))
    for i, text in enumerate(texts):
        words = plain(text)
        expected = [
            (k, label)
            for label, phrase in license_scan.PHRASES
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        spans = [(s.start, s.label) for s in found[i].spans or [] if s.is_phrase]
        assert (found[i].n_words, sorted(spans)) == (len(words), sorted(expected))


def test_license_notices_follow_their_template(spark):
    cases = {
        "x all rights reserved": {("proprietary", 1, 4)},
        "all rights and rights reserved": set(),
        "text licensed under CC BY-NC 4.0": {("cc-by-nc", 1, 6)},
        "text licensed under CC BY 4.0": {("cc-by", 1, 5)},
        "you may not use this same file except in compliance with the license": {("apache", 0, 13)},
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(rows))
    for i, expected in enumerate(cases.values()):
        assert {(s.label, s.start, s.end) for s in found[i].spans or []} == expected


def test_quality_learns_junk_in_a_part_of_the_text():
    rng = random.Random(5)
    clean = [" ".join(rng.choices(WORDS, k=200)) for _ in range(200)]
    junk = [t + " " + "BUY!! NOW!! " * 60 for t in clean]
    passages = [passage_quality.passage_features(t) for t in clean + junk]
    labels = np.array([1.0] * 200 + [0.0] * 200)
    model = passage_quality.AttentionModel().fit(passages[::2], labels[::2], steps=300)
    assert ((model.score(passages[1::2]) > 0.5) == labels[1::2]).mean() > 0.95


def test_word_model_uses_the_neighbours(spark):
    text = "red apple green leaf blue water " * 300
    rows = spark.createDataFrame([(1, text), (2, None), (3, "red water apple blue " * 50)], "doc_id long, text string")
    model = pseudo_likelihood.fit_word_model(rows.where("doc_id < 3"))
    found = by_id(pseudo_likelihood.score_likelihood(rows, model))
    assert found[1].mean_log_likelihood > found[3].mean_log_likelihood
    assert (found[2].n_words, found[2].log_likelihood, found[2].mean_log_likelihood) == (0, 0.0, None)


def test_word_model_beats_counts_on_unseen_text_however_files_are_split(spark, monkeypatch):
    # Several copies of the network.
    monkeypatch.setattr(pseudo_likelihood, "WORDS_PER_COPY", 40_000)
    rng = random.Random(6)
    nouns, verbs = ([f"{kind}{i}" for i in range(3000)] for kind in ("n", "v"))

    def made_up(size):
        return " ".join(f"the {nouns[int(rng.paretovariate(0.7)) % 3000]} {rng.choice(verbs)} now" for _ in range(size))

    rows = [(i, made_up(rng.randint(20, 300))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    unseen = spark.createDataFrame([(i, made_up(200)) for i in range(20)] + [(99, "Zzz unheardof")], docs.schema)
    means = []
    for split in (docs.repartition(7), docs.orderBy("text").coalesce(2)):
        model = pseudo_likelihood.fit_word_model(split)
        means.append({i: r.mean_log_likelihood for i, r in by_id(pseudo_likelihood.score_likelihood(unseen, model)).items()})
    assert means[0] == pytest.approx(means[1], rel=1e-5)
    counts = pseudo_likelihood.WordModel(model.vocabulary, model.tree, pseudo_likelihood.WindowNetwork.untrained(model.tree))
    by_count = by_id(pseudo_likelihood.score_likelihood(unseen, counts))
    assert all(means[0][i] > by_count[i].mean_log_likelihood + 0.5 for i in range(20))


def test_word_model_reads_its_texts_twice(spark):
    """Once to count the words and once to type them, for training and scoring together."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def watched(text):
        reads.add(1)
        return text

    rows = spark.createDataFrame([(i, f"red apple {i} leaf") for i in range(50)], "doc_id long, text string")
    docs = rows.select("doc_id", watched("text").alias("text"))
    assert len(by_id(pseudo_likelihood.score_likelihood(docs, pseudo_likelihood.fit_word_model(docs)))) == 50
    assert reads.value == 100


def test_type_probabilities_sum_to_one():
    tree = pseudo_likelihood.WordTree([b"a", b"b"], np.array([5.0, 3.0]), np.ones(pseudo_likelihood.ENDINGS))
    network = pseudo_likelihood.WindowNetwork.untrained(tree)
    rng = np.random.default_rng(1)
    for weights in network.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)
    texts = [np.array([0, kind, 1], dtype=np.int16) for kind in range(pseudo_likelihood.EDGE)]
    assert np.exp(network.log_probabilities(texts)[1::3]).sum() == pytest.approx(1, abs=1e-4)


def test_word_shares_sum_to_one(spark):
    words = [(f"w{i}", i % 7 + 1) for i in range(6000)]
    docs = spark.createDataFrame([(i, f"{w} " * n) for i, (w, n) in enumerate(words)], "doc_id long, text string")
    vocabulary = pseudo_likelihood.count_words(docs)
    assert {bytes(r.word).decode(): r.uses for r in vocabulary.collect()} == dict(words)
    tree = pseudo_likelihood.grow_tree(docs, vocabulary)
    rest = defaultdict(int)
    for word, uses in words:
        kind = int(tree.types([word.encode()])[0])
        if kind < pseudo_likelihood.OWN_WORDS:
            assert tree.uses[kind] == uses
        else:
            rest[kind - pseudo_likelihood.OWN_WORDS] += uses
    assert [rest[i] for i in range(pseudo_likelihood.ENDINGS)] == tree.ending_uses.tolist()


def test_preference_pairs_share_the_prompt_once(spark):
    # Invented chat turns.
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None)]
    schema = "pair_id long, turn long, role string, text string"
    better = spark.createDataFrame([*start, (1, 3, "assistant", "yes"), (2, 0, "user", "only here")], schema)
    worse = spark.createDataFrame([*start, (1, 3, "assistant", "no"), (1, 4, "user", "why")], schema)
    (row,) = preference.format_preferences(better, worse).collect()
    assert row.prompt_turns == 3 and row.prompt.count("hello") == 1
    assert [s.text for s in row.chosen if s.learn] == ["yes", "<|end|>\n"]
    assert [s.text for s in row.rejected if s.learn] == ["no", "<|end|>\n"]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_copies.exact_copies(none),
        simhash.near_copies(none),
        source_mix.mix_sources(none),
        contamination.find_items(none, items),
        repeated_bytes.remove_repeated(none),
        personal_data.personal_data(none),
        license_scan.scan_licenses(none),
        pseudo_likelihood.score_likelihood(none, pseudo_likelihood.fit_word_model(none)),
    ):
        assert result.collect() == []
