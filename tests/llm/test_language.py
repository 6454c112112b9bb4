"""Tests for language identification accuracy on held-out documents."""

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_rows, create_df
from tillhouse.llm import language
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.queries import document_languages

# Ten synthetic languages of six letters each, enough to require two filter planes.
ALPHABETS = {
    f"l{n}": "".join(chr(0x4E00 + 6 * n + i) for i in range(6)) for n in range(10)
}


def fit(spark, examples, **kwargs) -> language.LanguageFilters:
    return language.fit_filters(
        create_df(spark, examples, "lang string, text string"), **kwargs
    )


def predict(spark, filters, *texts) -> list[tuple]:
    predictions_df = language.identify_language(
        documents(spark, enumerate(texts)), filters
    )
    return [row[1:] for row in sorted(collect_rows(predictions_df))]


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels_df = read_documents(spark, medium_data).select("doc_id", "lang")
    rows = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 250 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98


def test_distinguishes_many_languages_despite_label_noise(spark):
    examples = [
        (lang, random_text(0, 400, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    noise = [
        ("l0", random_text(1, 40, ALPHABETS["l9"])),
        (None, "abc"),
        ("unwritten", None),
    ]
    filters = fit(spark, examples + noise)
    assert filters.planes.shape[0] == 2 and sorted(filters.languages) == list(ALPHABETS)

    texts = [random_text(2, 8, alphabet) for alphabet in ALPHABETS.values()]
    predictions = predict(spark, filters, *texts, None, "", "12 !? 😀", "unseen")
    assert [lang for lang, _ in predictions[:10]] == list(ALPHABETS)
    assert predictions[10:13] == [("und", 0.0)] * 3 and predictions[13][0] in ALPHABETS


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    examples = [("rich", random_text(0, 3000)), ("poor", random_text(0, 50, "αβγ"))]
    filters = fit(spark, examples, slots_per_ngram=1)
    assert filters.false_positive_rates[0] > 0.4
    mostly_unseen_text = (
        random_text(1, 600, "абвгдежзик") + " " + random_text(1, 300, "αβγ")
    )
    ((lang, score),) = predict(spark, filters, mostly_unseen_text)
    assert lang == "poor" and score < 0.4


def test_prediction_ignores_case_and_length_and_is_undetermined_without_training_data(
    spark,
):
    filters = fit(
        spark, [("a", random_text(0, 200, "abcé")), ("x", random_text(0, 100, "xyzß"))]
    )
    text = random_text(1, 30, "abcé") + " "
    baseline, uppercase, repeated = predict(
        spark, filters, text, text.upper(), text * 3000
    )
    assert baseline == uppercase and repeated == (
        "a",
        pytest.approx(baseline[1], abs=0.02),
    )
    assert predict(spark, fit(spark, []), text) == [("und", 0.0)]
