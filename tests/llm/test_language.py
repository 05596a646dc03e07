"""Tests for language identification, using three synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from hashmark.llm import language, queries
from hashmark.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.builders import values
from tests.llm.samples import documents, random_text

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeiouprst", "cc": "αβγδεζηθι"}
TRAINING_ROWS = [
    (doc_id, random_text(30, doc_id, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for doc_id in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (50, "123 !", "ee"), (51, "no label", None)]
    return train_language_model(
        documents(spark, TRAINING_ROWS + invalid_rows, "lang string")
    )


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + order]
            for order in language.NGRAM_ORDERS
            for start in range(len(text) + 3 - order)
        }

    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in map(extract_ngrams, right)]
            for a in map(extract_ngrams, left)
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    train_texts = [text for _, text, _ in TRAINING_ROWS]
    test_texts = [random_text(20, 1, "aeikrβ"), random_text(20_000, 1)]
    targets = np.array(
        [[lang == label for label in model.languages] for _, _, lang in TRAINING_ROWS]
    )
    expected = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts)
        + language.RIDGE_PENALTY * np.eye(len(train_texts)),
        targets,
    )
    assert language._compute_language_scores(
        pa.array(test_texts), model
    ) == pytest.approx(expected, abs=1e-3)


def test_classifies_and_retains_long_texts_with_large_alphabets(spark):
    # Three more synthetic languages with 300 ideographs each. The last is excluded from training.
    alphabets = {
        lang: "".join(chr(0x4E00 + 300 * index + offset) for offset in range(300))
        for index, lang in enumerate("xyz")
    }
    training_rows = [
        (doc_id, random_text(150, doc_id, alphabets[lang]), lang)
        for lang in "xy"
        for doc_id in range(12)
    ]
    ideograph_model = train_language_model(
        documents(spark, training_rows, "lang string")
    )
    long_texts = {
        lang: random_text(60_000, lang, alphabet)
        for lang, alphabet in alphabets.items()
    }
    rows = [
        (1, long_texts["x"]),
        (2, long_texts["y"]),
        (3, long_texts["z"]),
        (4, f"{training_rows[0][1]} {long_texts['z']}"),
    ]
    docs = documents(spark, rows)
    assert values(
        identify_language(docs.where("doc_id < 3"), ideograph_model),
        "doc_id",
        "lang_pred",
    ) == [(1, "x"), (2, "y")]
    assert values(filter_by_language_score(docs, ideograph_model), "doc_id") == [1, 2]


def test_classifies_short_and_long_unseen_texts(spark, model):
    rows = [
        (None, random_text(num_words, "new", ALPHABETS[lang]).upper(), lang)
        for lang in ALPHABETS
        for num_words in (8, 10**5)
    ]
    docs = documents(spark, rows + rows[:1], "lang string")
    predictions = values(identify_language(docs, model), "lang", "lang_pred", "score")
    assert len(predictions) == 7
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def test_text_without_letters_is_undetermined_and_rejected(spark, model):
    docs = documents(
        spark, [*enumerate([None, "", "12 + 3 🏈"]), (9, TRAINING_ROWS[0][1])]
    )
    assert (
        values(identify_language(docs.where("doc_id < 9"), model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert values(filter_by_language_score(docs, model)) == values(
        docs.where("doc_id = 9")
    )


def test_text_in_unknown_script_is_rejected(spark, model):
    assert filter_by_language_score(
        documents(spark, [(1, random_text(30, 1, "бгджзлпф"))]), model
    ).isEmpty()


def test_empty_model_predicts_undetermined_and_retains_texts_with_letters(spark):
    docs = documents(spark, [(1, "text", None), (2, "?", None)], "lang string")
    empty_model = train_language_model(docs.limit(0))
    assert train_language_model(docs).languages == empty_model.languages == ()
    assert values(identify_language(docs, empty_model), "lang_pred") == ["und", "und"]
    assert values(filter_by_language_score(docs, empty_model), "doc_id") == [1]


def test_document_languages_job_is_accurate_on_held_out_documents(spark, medium_data):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    held_out = (
        queries.document_languages(spark, medium_data)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
