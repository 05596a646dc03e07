"""Tests for SetSketch, and for near-duplicate clustering against an all-pairs reference."""

import random

import numpy as np
import pytest

from hashmark.llm import corpus, near_duplicates, queries, set_sketch
from hashmark.llm.arrays import lengths_to_offsets
from hashmark.llm.near_duplicates import (
    BLOCK_NODES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hashmark.llm.set_sketch import JointEstimate
from hashmark.llm.statements import NEAR_DUPLICATES_SQL
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sort_rows, random_text, words


def sketches(sets: list[range], num_registers: int = 240) -> np.ndarray:
    elements = np.concatenate([np.array(members, np.uint64) for members in sets])
    return set_sketch.build_sketches(
        elements, lengths_to_offsets(list(map(len, sets))), num_registers
    )


def reference_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized_texts = [tuple((text or "").encode().lower().split()) for text in texts]
    shingle_sets = [
        {
            tokens[start : start + 5]
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            intersection_size = len(left & right)
            if intersection_size and 100 * intersection_size >= 75 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(
        [range(5), range(3, 9000), range(9000), range(0)]
    )
    assert (set_sketch.merge_sketches(left, right) == union).all() and (
        set_sketch.merge_sketches(left, empty) == left
    ).all()


@pytest.mark.parametrize(
    ("left", "right"), [(range(7), range(1, 8)), (range(1000), range(750))]
)
def test_joint_estimate_is_unbiased_with_no_false_negatives_at_threshold(left, right):
    paired_sketches = [
        sketches(
            [
                range(members.start + offset, members.stop + offset)
                for offset in range(0, 10**6, 2000)
            ]
        )
        for members in (left, right)
    ]
    estimate = JointEstimate(
        *paired_sketches, np.full(500, len(left)), np.full(500, len(right))
    )
    assert (
        estimate.similarity.mean() == pytest.approx(0.75, abs=0.006)
        and estimate.similarity.std() < 0.032
    )
    assert estimate.may_reach(0.75).all() and not estimate.may_reach(0.97).any()
    assert (paired_sketches[0] == paired_sketches[1]).reshape(-1, 5).all(
        axis=1
    ).mean() == pytest.approx(0.75**5, abs=0.01)


@pytest.mark.parametrize("block_nodes", [3, BLOCK_NODES])
def test_clusters_match_all_pairs_reference(spark, block_nodes):
    rng = random.Random(0)
    word_stream = words(400, "stream")

    def replace_random_words(base_words: list[str], num_edits: int) -> str:
        edit_positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"x{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        # Most of these pairs fall just below the threshold, so comparing with the bucket leader resolves few of them.
        *(
            replace_random_words(words(90, "crowd"), rng.choice([2, 2, 3]))
            for _ in range(120)
        ),
        *(" ".join(word_stream[start : start + 74]) for start in range(0, 200, 10)),
        *(
            f"{random_text(60, 'passage')} {random_text(15, seed)}"
            for seed in range(40)
        ),
        *["Two words", "two  WORDS\n", "two words more", "É", "é"],
        *(
            replace_random_words(words(30_000, "long"), num_edits)
            for num_edits in (0, 500, 3000)
        ),
    ]
    rng.shuffle(texts)
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_nodes=block_nodes
    )
    assert values(result.drop("text_key")) == reference_clusters(texts)


def test_shared_passage_avoids_pairwise_comparison_of_large_buckets(spark, monkeypatch):
    captured_dfs = []
    original_open_tiles = near_duplicates._open_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_open_tiles",
        lambda *args: captured_dfs.append(args[1]) or original_open_tiles(*args),
    )
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    texts = [
        f"{random_text(100, 'passage')} {random_text(10 + doc_id % 30, doc_id)}"
        for doc_id in range(600)
    ]
    result = near_duplicate_groups(documents(spark, enumerate(texts)), block_nodes=20)

    # With 96 shingles in common, two texts are near duplicates if their suffixes total at most 32 words.
    assert values(result, "doc_id", "component_id") == [
        (doc_id, doc_id * (doc_id % 30 > 12)) for doc_id in range(600)
    ]
    assert captured_dfs[0].filter("other_blocks > 1").isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    expected_rows = [
        (1, text),
        (2, other_text),
        (2, "unrelated"),
        (None, text),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs = documents(
        spark, [*expected_rows, (1, text), (2, f"{text} more"), (3, text), (4, None)]
    )
    assert values(drop_near_duplicates(docs)) == sort_rows(
        values(documents(spark, expected_rows))
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert values(drop_near_duplicates(documents(spark, []))) == []


def test_near_duplicates_job_matches_reference_sql(spark, small_data):
    assert_same_rows(
        queries.near_duplicates(spark, small_data),
        run_sql(NEAR_DUPLICATES_SQL, small_data),
    )
