"""Tests that classifier predictions survive a save/load round trip. The texts and the toxic term are synthetic."""

import pytest

from hashmark.llm.language import identify_language, train_language_model
from hashmark.llm.model_files import (
    load_language_model,
    load_toxicity_model,
    save_model,
)
from hashmark.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import values
from tests.llm.samples import documents, random_text

CLASSIFIERS = {
    "language": (train_language_model, load_language_model, identify_language),
    "toxicity": (
        lambda docs: train_toxicity_model(docs, docs),
        load_toxicity_model,
        score_toxicity,
    ),
}


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, kind):
    train, load, predict = CLASSIFIERS[kind]
    rows = [(doc_id, random_text(20, doc_id), "aa", 0) for doc_id in range(60)]
    rows += [
        (doc_id, f"{random_text(20, doc_id, 'qrstuvw')} zwurxy", "bé", 1)
        for doc_id in range(60, 80)
    ]
    docs = documents(spark, rows, "lang string, toxic int")
    path = str(tmp_path / "model.npz")
    model = train(docs)
    save_model(spark, model, path)
    assert len(set(values(predict(docs, model), "score"))) > 1
    assert values(predict(docs, load(spark, path))) == values(predict(docs, model))
    with pytest.raises(Exception, match="already exists"):
        save_model(spark, model, path)
