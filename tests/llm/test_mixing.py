"""Tests for weighted source mixing."""

import random

import pytest
from pyspark.sql import functions as F

from hashmark.llm import queries
from hashmark.llm.corpus import deterministic_uniform
from hashmark.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from tests.builders import make_df, values
from tests.llm.samples import documents

SIZED_DOC_SCHEMA = "source string, size long, quality double"
WEIGHT_SCHEMA = "source string, weight double"


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        [(source,) for source in ("b", None, "🏈", "￿", "B", "", "b")],
        "source string",
    )
    expected = [(None, 1), ("", 5), ("B", 2), ("b", 1), ("￿", 5), ("🏈", 2)]
    assert values(assign_round_robin_weights(docs, (5, 2, 1))) == expected


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs = make_df(spark, [("",), (" a\tb\x0bc\n",), ("a b",)], "text string")
    assert values(docs.select(word_count(F.col("text")))) == [0, 1, 3]


def test_mix_matches_sort_and_prefix_sum_reference(spark):
    rng = random.Random(0)
    rows = [
        (i, "", "hot", rng.randint(1, 30), rng.choice([0.1, 10.0])) for i in range(3000)
    ]
    rows += [(5000 + i, "", None, 100, 1.0) for i in range(100)] + [
        (9000, "", "tiny", 10, 1.0)
    ]
    docs = documents(spark, rows, SIZED_DOC_SCHEMA).withColumn(
        "draw", -F.log(deterministic_uniform(F.lit(0), "doc_id")) / F.col("quality")
    )
    weights = make_df(spark, [("hot", 1.0), (None, 1.0), ("tiny", 8.0)], WEIGHT_SCHEMA)
    mixed = (
        mix_sources(docs, weights, F.col("quality"), budget=30_030)
        .toPandas()
        .fillna({"source": "null"})
    )

    # The tiny source is capped at three epochs, and the other two split the remaining budget.
    assert dict(zip(mixed["source"], mixed["target"])) == {
        "tiny": 30,
        "hot": 15_000,
        "null": 15_000,
    }
    for _, source_docs in mixed.sort_values("draw").groupby("source"):
        epochs, remainder = divmod(
            source_docs["target"].iloc[0], source_docs["size"].sum()
        )
        assert list(source_docs["copies"]) == list(
            epochs
            + (source_docs["size"].cumsum() - source_docs["size"] / 2 <= remainder)
        )
    mean_copies = mixed[mixed["source"] == "hot"].groupby("quality")["copies"].mean()
    assert mean_copies[10.0] > 20 * mean_copies[0.1]


def test_mix_handles_duplicates_nulls_and_invalid_values(spark):
    rows = [(1, None, "a", 5, None)] * 2 + [
        (None, "", "a", 10, float("nan")),
        (3, "", "a", None, 1.0),
    ]
    rows += [
        (4, "", "a", 10, -1.0),
        (5, "", "unweighted", 20, 1.0),
        (6, "", "empty", 0, 1.0),
    ]
    weights = make_df(
        spark,
        [("a", 1.0), ("empty", 5.0), ("unweighted", float("nan")), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    mixed = mix_sources(
        documents(spark, rows, SIZED_DOC_SCHEMA), weights, F.col("quality")
    )
    assert values(mixed, "doc_id", "target", "taken") == [
        (None, 50, 20),
        (1, 50, 10),
        (1, 50, 10),
        (3, 50, 0),
        (4, 50, 10),
        (5, 0, 0),
        (6, 0, 0),
    ]
    epochs = values(explode_copies(mixed).where("doc_id > 0"), "doc_id", "epoch")
    assert epochs == [(1, 1), (1, 1), (1, 2), (1, 2), (4, 1)]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], SIZED_DOC_SCHEMA)
    assert values(mix_sources(docs, assign_round_robin_weights(docs, (1,)))) == []


def test_source_mix_job_samples_each_source_close_to_target(spark, small_data):
    mixed = queries.source_mix(spark, small_data).toPandas()
    source_stats = mixed.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert source_stats["target"].sum() == pytest.approx(mixed["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["largest"] / 2
    ).all()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
