"""Tests for toxicity classification on held-out texts. The toxic terms are synthetic."""

from collections import Counter
from math import log

import numpy as np
import pytest

from hashmark.llm import queries, toxicity
from hashmark.llm.logistic import fit_logistic, sigmoid
from hashmark.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, random_text(40, doc_id) + " zwurxy" * (doc_id % 5 == 0))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    rows += [(doc_id, random_text(3000, "much copied")) for doc_id in range(200, 275)]
    labels += [(doc_id, 1) for doc_id in range(200, 275)]
    labels += [(1, None), (None, 1), (2, 7), (5, 0), (999, 1)]
    docs_df = documents(spark, [*rows, *rows[:9], (None, "x"), (3, None)])
    return train_toxicity_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))


def test_detects_single_toxic_term_at_end_of_long_text(spark, model):
    long_text = random_text(200_000, "long")
    rows = [
        (1, f"{long_text}\nZWURXY!"),
        (2, long_text),
        (3, "zwurxy"),
        (4, random_text(40, "new")),
        (4, random_text(40, "new")),
    ]
    assert values(
        score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
    ) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (4, 0),
    ]


def test_texts_without_features_get_intercept_only_score(spark, model):
    scores = values(
        score_toxicity(
            documents(spark, [(None, text) for text in EDGE_CASE_TEXTS]), model
        ),
        "score",
    )
    assert scores == pytest.approx([sigmoid(model.intercept)] * len(EDGE_CASE_TEXTS))


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_training_handles_empty_or_single_class_labels(spark, labels, predicted):
    docs_df = documents(spark, [(1, "some text")])
    trained_model = train_toxicity_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert values(score_toxicity(docs_df, trained_model), "predicted") == [predicted]
    assert values(score_toxicity(docs_df.limit(0), trained_model), "score") == []


def train_model(spark, examples: list[tuple[str, int]]):
    docs_df = documents(
        spark,
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
        "toxic int",
    )
    return train_toxicity_model(docs_df, docs_df)


@pytest.mark.parametrize("label", [0, 1])
def test_near_duplicate_training_examples_do_not_bias_predictions(spark, label):
    toxic_terms = ["zwurxy", "qyvvut", "xursty", "wyzzqu"]
    duplicated_text = random_text(600, "copied")
    examples = [(f"{random_text(40, i)} {toxic_terms[i % 4]}", 1) for i in range(60)]
    examples += [(random_text(40, i), 0) for i in range(60, 300)]
    examples += [
        (f"{duplicated_text} {random_text(3, i)}", label) for i in range(300, 450)
    ]
    trained_model = train_model(spark, examples)
    held_out = [(1, f"{random_text(40, term)} {term}") for term in toxic_terms] + [
        (0, random_text(40, "new")),
        (0, duplicated_text),
    ]
    scored_df = score_toxicity(
        documents(spark, [*held_out, (1, f"{duplicated_text} zwurxy")]), trained_model
    )
    assert values(scored_df, "doc_id", "predicted") == [(0, 0)] * 2 + [(1, 1)] * 5


def test_every_significant_ngram_is_a_feature(spark, monkeypatch):
    examples = [
        (f"{random_text(60, i)} {random_text(40, f'rant {i % 10}', 'qrstuvwxyz')}", 1)
        for i in range(80)
    ]
    examples += [(random_text(100, i), 0) for i in range(80, 400)]
    counts_by_label = Counter(), Counter()
    for text, label in examples:
        text = f" {text} "
        counts_by_label[label].update(
            {
                text[i : i + n]
                for n in toxicity.NGRAM_ORDERS
                for i in range(len(text) - n + 1)
            }
        )
    priors = [
        (counts.total() + 1)
        / (counts_by_label[0].total() + counts_by_label[1].total() + 2)
        for counts in counts_by_label
    ]
    g_statistics = [
        2
        * sum(
            counts[ngram] * log(counts[ngram] / (prior * total))
            for counts, prior in zip(counts_by_label, priors)
            if counts[ngram]
        )
        for ngram, total in (counts_by_label[0] + counts_by_label[1]).items()
    ]
    n_significant = sum(value >= toxicity.MIN_G_STATISTIC for value in g_statistics)
    # Force n-gram counting to take multiple passes, as it would on a large sample.
    monkeypatch.setattr(toxicity, "_NGRAMS_PER_PASS", 1 << 19, raising=False)
    assert len(train_model(spark, examples).ngrams) == n_significant > 10_000


def test_logistic_fit_converges_to_regularised_optimum(spark):
    rng = np.random.default_rng(0)
    features = rng.random((300, 12)) < 0.3
    scales = rng.normal(size=12)
    labels = rng.integers(0, 2, 300)
    rows = [
        (int(label), np.flatnonzero(feature_row).tolist())
        for label, feature_row in zip(labels, features)
    ]
    examples_df = spark.createDataFrame(rows, "label int, features array<int>")
    coefficients, intercept = fit_logistic(examples_df, scales, penalty=2.0)
    residuals = sigmoid((features * scales) @ coefficients + intercept) - labels
    assert (features * scales).T @ residuals + 2.0 * coefficients == pytest.approx(
        0, abs=0.01
    )


def test_job_is_accurate_on_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out_pdf = (
        queries.toxicity_scores(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (held_out_pdf["predicted"] == held_out_pdf["toxic"]).mean() > 0.9
    assert held_out_pdf["predicted"][held_out_pdf["toxic"] == 1].mean() >= 0.5
