"""Tests for the FM-index and benchmark overlap detection against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import queries
from hashmark.llm.arrays import lengths_to_offsets
from hashmark.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from hashmark.llm.fm_index import FmIndex, build_suffix_array
from tests.builders import make_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sort_rows, random_text

ITEM_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(
    docs: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    rows = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sort_rows(rows)


@settings(max_examples=150)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 9),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5), max_size=6),
)
def test_fm_index_locates_all_occurrences(motif, repeats, patterns):
    text = [*motif * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    index = FmIndex(np.array(text))
    lengths = np.array(list(map(len, patterns)), int)
    symbols = np.array(
        [
            symbol if symbol in text else -1
            for pattern in patterns
            for symbol in pattern
        ],
        int,
    )
    range_starts, counts = index.search(
        symbols, lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, positions in zip(
        patterns, np.split(index.locate(range_starts, counts), np.cumsum(counts))
    ):
        assert sorted(positions) == [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]


@pytest.mark.parametrize("block_bytes", [150, BLOCK_BYTES])
def test_overlap_matches_reference_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(3, 9))) for item_id in range(20)]
    items += [
        (100, items[0][1]),
        items[1],
        (None, "only this"),
        (101, None),
        (102, "..."),
        (2, "é b"),
    ]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_text(rng.randint(1, 60)) for _ in range(80)),
                make_text(50_000),
            ]
        )
    ]
    docs += [(None, "Only, this"), (None, "only"), (None, "this"), docs[20]]
    result = find_contamination(
        documents(spark, docs),
        make_df(spark, items, ITEM_SCHEMA),
        window=4,
        block_bytes=block_bytes,
    )
    assert values(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_overlap(docs, items, 4)


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs = documents(spark, [(1, "é🏈 One two, THREE four! end")])
    items = make_df(spark, [(1, "one two three four")], ITEM_SCHEMA)
    result = find_contamination(docs, items, window=3).first()
    assert ([tuple(span) for span in result.hit_spans], result.clean_text) == (
        [(3, 22)],
        "é🏈 ! end",
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(
        spark,
        [
            (1, f"secret {random_text(19, 1)}"),
            (2, f"secret {random_text(20, 2)}"),
            (3, None),
        ],
    )
    items = make_df(spark, [(1, "Secret")], ITEM_SCHEMA)
    assert values(drop_contaminated(docs, items)) == values(docs.filter("doc_id > 1"))
    assert values(drop_contaminated(docs, items.limit(0))) == values(docs)
    assert values(drop_contaminated(docs.limit(0), items)) == []


def test_benchmark_overlap_job_matches_reference(spark, small_data):
    docs, items = (
        list(
            zip(
                *pq.read_table(f"{small_data}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    assert values(queries.benchmark_overlap(spark, small_data).drop("spans")) == [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            20 * num_matched >= max(num_words, 1),
        )
        for doc_id, num_words, num_matched, item_ids in reference_overlap(
            docs, items, 13
        )
    ]
