"""Tests for vectorized text batch operations against per-text Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import arrays
from hashmark.llm.corpus import spread

TEXT_BATCHES = st.lists(st.text("abAB é🏈\n\t", max_size=12), min_size=2, max_size=6)


@settings(max_examples=100)
@given(TEXT_BATCHES)
def test_split_words_respects_text_boundaries_in_sliced_batch(texts):
    words = arrays.split_words(pa.array(texts)[1:], arrays.ASCII_WHITESPACE)
    tokens = [word.encode() for word in words.vocabulary.take(words.ids).to_pylist()]
    actual = [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [text.encode().lower().split() for text in texts[1:]]


@settings(max_examples=100)
@given(TEXT_BATCHES)
def test_ngram_hashes_are_independent_of_batching_and_chunk_size(monkeypatch, texts):
    def hash_ngrams(batch: list[str]) -> list[set[int]]:
        row_indices, hashes = np.divmod(
            np.concatenate(
                list(arrays.hash_character_ngrams(pa.array(batch), (1, 4), 50))
            ),
            1 << 50,
        )
        return [
            set(hashes[row_indices == row].tolist()) - {0} for row in range(len(batch))
        ]

    unbatched_hashes = [hash_ngrams([text])[0] for text in texts]
    with monkeypatch.context() as patch:
        patch.setattr(arrays, "NGRAMS_AT_ONCE", 5)
        assert hash_ngrams(texts) == unbatched_hashes
    for text, hashes in zip(texts, unbatched_hashes):
        padded = "".join(max(character, " ") for character in f" {text.lower()} ")
        assert len(hashes) == len(
            {
                padded[start : start + n]
                for n in (1, 4)
                for start in range(len(padded) - n + 1)
            }
        )


def test_spread_repartitions_single_small_file_across_all_cores(spark, tmp_path):
    path = str(tmp_path / "with space")
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(30_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS text"
    ).write.parquet(path)
    assert (
        spread(spark.read.parquet(path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == num_cores
    )
