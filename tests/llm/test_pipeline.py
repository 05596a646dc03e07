"""End-to-end tests for the five-stage corpus pipeline."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hashmark.storage import materialize
from tests.builders import make_arrow_table, values
from tests.llm.samples import documents, random_text

COLUMNS = "lang string, source string, n_chars long"
QUESTION = random_text(20, "question")


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        make_arrow_table([(1, QUESTION)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table([], f"doc_id long, text string, {COLUMNS}"),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    texts = {
        1: f"{random_text(100, 1)}\nA footer for everyone",
        2: f"{random_text(100, 2)}\nA footer for everyone",
        3: "12345 !!!",
        4: None,
        5: f"{random_text(100, 2)} and so on",
        6: f"{random_text(100, 6)} {QUESTION}",
        None: random_text(100, "no id"),
    }
    rows = [(doc_id, text, "aa", "web", None) for doc_id, text in texts.items()]
    rows += [(7, random_text(100, 7), None, None, None)] * 2
    docs_df = documents(spark, rows, COLUMNS)
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, doc_ids_by_stage[name] = result_df, values(result_df, "doc_id")
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 2, 5, 6, 7, 7],
        "line_dedup": [None, 1, 2, 5, 6, 7, 7],
        "near_dedup": [None, 1, 2, 6, 7],
        "decontamination": [None, 1, 2, 7],
    }
    cleaned_rows = values(docs_df.filter("doc_id = 2"), "text", "n_chars", "score")
    assert cleaned_rows == [(random_text(100, 2), len(random_text(100, 2)), "extra")]

    # The web source's quota is 5/7 of 404 words, which rounds to its three documents. The null source gets one epoch.
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert values(mixed_df, "doc_id", "epoch") == [(None, 1), (1, 1), (2, 1), (7, 1)]


def test_pipeline_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_data, tmp_path, monkeypatch
):
    calls = []
    failures = [F.raise_error(F.lit("stopped")).cast("string")]

    def make_tagging_stage(tag: str):
        def stage(spark, docs_df, sf_dir):
            calls.append(tag)
            suffix = failures.pop() if tag == "b" and failures else F.lit(tag)
            return materialize(docs_df, "inner").withColumn(
                "source", F.concat("source", suffix)
            )

        return tag, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_tagging_stage, "abc")))
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, small_data, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, small_data, str(tmp_path))
    assert calls == ["a", "b", "b", "c"]
    assert values(resumed_df) == values(corpus_pipeline.run(spark, small_data))
