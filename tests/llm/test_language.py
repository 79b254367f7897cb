"""Language identification on sentences made up for the test."""

from epiframe.llm import language

# Made-up sentences from a few words of each language.
WORDS = {
    "en": "the house was quiet and they thought about what the weather would bring this night",
    "de": "das haus war still und sie dachten darüber nach was das wetter heute nacht bringen würde",
    "fr": "la maison était calme et ils pensaient à ce que le temps leur apporterait cette nuit",
}


def _docs(spark, extra=()):
    rows = []
    for code, text in WORDS.items():
        words = text.split()
        rows += [(len(rows), " ".join(words[i:] + words[:i]), code) for i in range(len(words))]
    return spark.createDataFrame(rows + list(extra), "doc_id long, text string, lang string")


def test_new_sentences_get_their_language(spark):
    model = language.fit_language(_docs(spark, [(None, None, "en"), (900, "...", None)]))
    new = [("en", "What would they bring?"), ("de", "Würde das Haus bringen?"), ("fr", "Ce temps était calme")]
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(new)], "doc_id long, text string, lang string")
    rows = language.predict_language(docs, model).collect()
    assert [r.lang_pred for r in rows] == [r.lang for r in rows]
    assert all(0.5 < r.score <= 1 for r in rows)


def test_texts_without_letters_and_clashing_columns(spark):
    model = language.fit_language(_docs(spark))
    docs = spark.createDataFrame(
        [(1, None, "kept", 3.0), (2, "", "kept", 3.0), (3, "12 + 4!", "kept", 3.0)],
        "doc_id long, text string, `a.b` string, score double",
    )
    out = language.predict_language(docs, model)
    assert out.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    assert {(r["a.b"], r.lang_pred, r.score) for r in out.collect()} == {("kept", "und", 0.0)}
    assert language.predict_language(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_known(spark):
    model = language.fit_language(_docs(spark).where("lang = 'xx'"))
    assert {r.lang_pred for r in language.predict_language(_docs(spark), model).collect()} == {"und"}


def test_pieces_cover_every_sequence_once(monkeypatch):
    text = "Übermäßig lange Texte " * 9
    whole = sorted(b for part in language.ngram_buckets(text) for b in part)
    monkeypatch.setattr(language, "PIECE", 7)
    assert sorted(b for part in language.ngram_buckets(text) for b in part) == whole
    assert len(whole) == sum(len(text) - n for n in range(language.LONGEST))


def test_large_languages_are_learned_from_a_part(spark):
    docs = _docs(spark)
    few = language.fit_language(docs, fit_documents=8)
    assert few.languages == ["de", "en", "fr"]
    assert few.predict("they thought about the weather")[0] == "en"
